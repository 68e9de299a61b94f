"""Reading tables from a folder of Parquet files.

Every retail table is read with its declared schema, so a producer that adds
or retypes a column fails loudly at the scan instead of silently changing a
report.  Other tables are read with the schema stored in their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caisse.schemas import DECLARED


def table_location(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``base_dir``; declared schema when one exists."""
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_location(base_dir, name))
