"""Event generation against the dimensions: purchases, stock readings and footfall counts.

Input is a table of ticks ``(tick_id, at)`` of any size and a seed; every
choice is a deterministic draw (see :mod:`caisse.functions.draws`), so the
output depends only on the ticks, the dimensions and the seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.functions.baskets import lines_total
from caisse.functions.draws import draw_choice, draw_int
from caisse.functions.money import to_money
from caisse.functions.timefmt import epoch_seconds, iso_timestamp
from caisse.operators.catalog import in_stock_catalog
from caisse.operators.sampling import assign_foreign_key, index_dimension, sample_distinct, sample_rows

# Payment modes as the purchase generator draws them: card three times out of five.
PAYMENT_MODES = ["CB", "CB", "CB", "ESPECE", "VIREMENT"]
STOCK_SHARE = 0.3
FOOTFALL_SHARE = 0.2

#: Dimension keys numbered from 0 in ``_idx``, and how many there are.
Draws = tuple[DataFrame, int]


def _envelope(source: str) -> F.Column:
    return F.struct(F.lit(source).alias("source"), epoch_seconds(F.col("at")).alias("timestamp"))


def draw_tables(client: DataFrame, magasin: DataFrame, produit: DataFrame, capteur: DataFrame,
                camera: DataFrame) -> dict[str, Draws]:
    """The numbered keys that events draw from; products are those in stock, with their price.

    An empty dimension or catalog is rejected.
    """
    return {"client": index_dimension(client, "client_id"), "magasin": index_dimension(magasin, "magasin_id"),
            "produit": index_dimension(in_stock_catalog(produit), "produit_id", ["prix"]),
            "capteur": index_dimension(capteur, "capteur_id"), "camera": index_dimension(camera, "camera_id")}


def generate_purchases(ticks: DataFrame, client: DataFrame, magasin: DataFrame, produit: DataFrame,
                       seed: int = 42) -> DataFrame:
    """One purchase record per tick: customer, store, 1 to 5 distinct in-stock products with
    quantity 1 to 3 at catalog price, exact total, payment mode, ISO time and envelope.

    Empty dimensions or catalog are rejected before anything is built.
    """
    return draw_purchases(ticks, index_dimension(client, "client_id"), index_dimension(magasin, "magasin_id"),
                          index_dimension(in_stock_catalog(produit), "produit_id", ["prix"]), seed)


def draw_purchases(ticks: DataFrame, clients: Draws, stores: Draws, catalog: Draws, seed: int) -> DataFrame:
    """:func:`generate_purchases` from numbered dimensions."""
    base = ticks.select("tick_id", "at")
    base = assign_foreign_key(base, "tick_id", None, "client_id", seed, "client", indexed=clients)
    base = assign_foreign_key(base, "tick_id", None, "magasin_id", seed, "store", indexed=stores)
    picks = sample_distinct(ticks.select("tick_id"), "tick_id", None, "produit_id", seed, indexed=catalog)
    lines = (picks.join(catalog[0].select("produit_id", "prix"), "produit_id", "inner")
             .select("tick_id", "position", "produit_id",
                     draw_int(1, 3, seed, "qty", F.col("tick_id"), F.col("position")).alias("quantite"),
                     to_money(F.col("prix")).cast("decimal(10,2)").alias("prix_unitaire")))
    packed = F.struct("position", "produit_id", "quantite", "prix_unitaire")
    details = (lines.groupBy("tick_id").agg(F.sort_array(F.collect_list(packed)).alias("_l"))
               .select("tick_id", F.transform("_l", lambda x: F.struct(
                   x["produit_id"].alias("produit_id"), x["quantite"].alias("quantite"),
                   x["prix_unitaire"].alias("prix_unitaire"))).alias("details")))
    return (base.join(details, "tick_id", "inner")
            .select("tick_id", "client_id", "magasin_id", iso_timestamp(F.col("at")).alias("date_achat"),
                    lines_total(F.col("details")).alias("montant_total"),
                    draw_choice(PAYMENT_MODES, seed, "pay", F.col("tick_id")).alias("mode_paiement"),
                    "details", _envelope("transaction-generator").alias("metadata")))


def generate_stock_events(ticks: DataFrame, capteur: DataFrame, produit: DataFrame, magasin: DataFrame,
                          seed: int = 42) -> DataFrame:
    """On about 30% of ticks, one stock reading: sensor, in-stock product, store, level 0 to 100."""
    return draw_stock_events(ticks, index_dimension(capteur, "capteur_id"),
                             index_dimension(in_stock_catalog(produit), "produit_id"),
                             index_dimension(magasin, "magasin_id"), seed)


def draw_stock_events(ticks: DataFrame, sensors: Draws, catalog: Draws, stores: Draws, seed: int) -> DataFrame:
    """:func:`generate_stock_events` from numbered dimensions."""
    out = sample_rows(ticks.select("tick_id", "at"), STOCK_SHARE, seed, "stock", "tick_id")
    out = assign_foreign_key(out, "tick_id", None, "capteur_id", seed, "sensor", indexed=sensors)
    out = assign_foreign_key(out, "tick_id", None, "produit_id", seed, "product", indexed=catalog)
    out = assign_foreign_key(out, "tick_id", None, "magasin_id", seed, "stock_store", indexed=stores)
    return out.select("tick_id", F.lit("stock_update").alias("type"), "capteur_id", "produit_id", "magasin_id",
                      draw_int(0, 100, seed, "level", F.col("tick_id")).alias("niveau_stock"),
                      iso_timestamp(F.col("at")).alias("timestamp"), _envelope("stock-sensor").alias("metadata"))


def generate_footfall_events(ticks: DataFrame, camera: DataFrame, seed: int = 42) -> DataFrame:
    """On about 20% of ticks (independently of stock readings), one head count 0 to 15 for a camera."""
    return draw_footfall_events(ticks, index_dimension(camera, "camera_id"), seed)


def draw_footfall_events(ticks: DataFrame, cameras: Draws, seed: int) -> DataFrame:
    """:func:`generate_footfall_events` from numbered cameras."""
    kept = sample_rows(ticks.select("tick_id", "at"), FOOTFALL_SHARE, seed, "foot", "tick_id")
    out = assign_foreign_key(kept, "tick_id", None, "camera_id", seed, "camera", indexed=cameras)
    return out.select("tick_id", F.lit("frequentation").alias("type"), "camera_id",
                      draw_int(0, 15, seed, "visitors", F.col("tick_id")).alias("nombre_clients"),
                      iso_timestamp(F.col("at")).alias("timestamp"), _envelope("camera-sensor").alias("metadata"))


def draw_messages(ticks: DataFrame, tables: dict[str, Draws], seed: int) -> DataFrame:
    """The messages of all three event families that ``ticks`` give, from :func:`draw_tables`."""
    return event_messages(
        draw_purchases(ticks, tables["client"], tables["magasin"], tables["produit"], seed),
        draw_stock_events(ticks, tables["capteur"], tables["produit"], tables["magasin"], seed),
        draw_footfall_events(ticks, tables["camera"], seed))


def event_messages(purchases: DataFrame, stock: DataFrame, footfall: DataFrame) -> DataFrame:
    """The three generated families as messages: purchases keyed by customer, others without key."""
    from caisse.functions.encode import encode_json, encode_key
    p = purchases.select(F.lit("transactions").alias("topic"), encode_key(F.col("client_id")).alias("key"),
                         encode_json(F.struct(*[c for c in purchases.columns if c != "tick_id"])).alias("value"))
    s = stock.select(F.lit("stock-events").alias("topic"), F.lit(None).cast("binary").alias("key"),
                     encode_json(F.struct(*[c for c in stock.columns if c != "tick_id"])).alias("value"))
    f = footfall.select(F.lit("frequentation-events").alias("topic"), F.lit(None).cast("binary").alias("key"),
                        encode_json(F.struct(*[c for c in footfall.columns if c != "tick_id"])).alias("value"))
    return p.unionByName(s).unionByName(f)
