"""Sampling and key-assignment jobs over the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caisse.operators import catalog, sampling
from caisse.sources.tables import read_table


def sample_rows(spark: SparkSession, base_dir: str, p: float = 0.3, seed: int = 42,
                tag: str = "stock") -> DataFrame:
    """Customer rows kept independently with probability ``p`` (reproducible)."""
    return sampling.sample_rows(read_table(spark, base_dir, "client"), p, seed, tag, "client_id")


def assign_foreign_key(spark: SparkSession, base_dir: str, seed: int = 42, tag: str = "store") -> DataFrame:
    """Every sensor with a store drawn uniformly with replacement."""
    sensors = read_table(spark, base_dir, "capteur").select("capteur_id")
    return sampling.assign_foreign_key(sensors, "capteur_id", read_table(spark, base_dir, "magasin"),
                                       "magasin_id", seed, tag).select("capteur_id", "magasin_id")


def sample_distinct(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Every customer with 1 to 5 distinct in-stock products."""
    clients = read_table(spark, base_dir, "client").select("client_id")
    stock = read_table(spark, base_dir, "produit").where("stock > 0").select("produit_id")
    return sampling.sample_distinct(clients, "client_id", stock, "produit_id", seed)
