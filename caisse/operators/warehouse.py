"""The sales warehouse: facts with the dimension values that applied to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caisse.operators.purchases import purchase_lines
from caisse.operators.sales import normalized_category
from caisse.plans.asof import version_as_of


def sales_facts(purchases: DataFrame, magasin: DataFrame, produit: DataFrame, history: DataFrame) -> DataFrame:
    """Every purchase line with its store's region, product category and the customer's contact version.

    The version is the one of ``history`` that was valid when the purchase was made, so
    later contact batches never change a line.  Unknown stores and products give '?', a
    customer without a version null.  Contacts and stores are looked up per purchase,
    before its lines are listed.
    """
    dated = version_as_of(purchases, history, "client_id", "achat_le", "valid_from", "version", "contact_version")
    placed = dated.join(magasin.select("magasin_id", "region"), "magasin_id", "left")
    lines = purchase_lines(placed, "region", "contact_version")
    return lines.join(produit.select("produit_id", "categorie"), "produit_id", "left").select(
        "purchase_id", "position", "achat_le", "client_id", "contact_version", "magasin_id",
        F.coalesce("region", F.lit("?")).alias("region"), "produit_id",
        normalized_category(F.col("categorie")).alias("categorie"), "quantite", "montant_ligne")
