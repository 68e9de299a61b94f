"""Continuous event generation: ticks in, purchase, stock and footfall messages out.

Events draw from the dimensions as they are when the stream starts for the first
time.  That snapshot lies in the stream's checkpoint, so a restart goes on with the
same customers, stores, products and prices, whatever has changed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caisse.operators.generators import Draws, draw_messages, draw_tables
from caisse.sources.messages import MessageSink, publish
from caisse.sources.versioned import current_version, publish_version
from caisse.streaming.epochs import start_epochs


def fixed_dimensions(spark: SparkSession, dims: dict[str, DataFrame], checkpoint: str) -> dict[str, Draws]:
    """The stream's own snapshot of the dimensions, taken at its first start.

    The tables become visible together, so a start that failed half-way leaves none.
    """
    root = f"{checkpoint}/dimensions"
    version = current_version(spark, root) or publish_version(
        spark, root, {name: table for name, (table, _) in draw_tables(**dims).items()})
    kept = {name: spark.read.parquet(f"{root}/{version}/{name}") for name in dims}
    return {name: (table, table.count()) for name, table in kept.items()}


def stream_events(ticks: DataFrame, dims: dict[str, DataFrame], sink: MessageSink, checkpoint: str,
                  seed: int = 42, available_now: bool = True) -> StreamingQuery:
    """Start turning a stream of ticks into messages for ``sink``.

    ``dims`` holds ``client``, ``magasin``, ``produit``, ``capteur`` and ``camera``; they are
    read at the first start only.  What a tick gives depends on the snapshot, the tick and
    the seed alone, so an epoch that runs again makes the same messages.
    """
    tables = fixed_dimensions(ticks.sparkSession, dims, checkpoint)

    def process(batch: DataFrame, epoch_id: int) -> None:
        publish(draw_messages(batch, tables, seed), sink, epoch_id=epoch_id)

    return start_epochs(ticks, process, checkpoint, available_now)
