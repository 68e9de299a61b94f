"""Customer reports: spend, RFM scores, purchase gaps, cohorts, duplicates, demographics."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caisse.functions.timefmt import utc_micros
from caisse.functions.baskets import sold_revenue
from caisse.functions.text import email_norm, name_key
from caisse.functions.timefmt import hours_between
from caisse.plans.gaps import gap_summary
from caisse.plans.graph import connected_components
from caisse.plans.ranking import count_below

DEFAULT_AS_OF = dt.datetime(2025, 12, 1, 0, 0, 0)


def customer_spend_summary(purchases: DataFrame) -> DataFrame:
    """Per buying customer: purchases, spend, distinct stores, first and last purchase.

    Spend is summed inside each purchase first, so the grouping sees one row
    per purchase; a customer holding a large share of purchases is combined
    map-side before the shuffle.
    """
    per_purchase = purchases.select("client_id", "magasin_id", "achat_le",
                                    sold_revenue(F.col("details")).alias("spend"))
    return (per_purchase.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("n_purchases"),
                 F.sum("spend").cast("decimal(38,2)").alias("spend"),
                 F.countDistinct("magasin_id").alias("n_stores"),
                 F.min("achat_le").alias("first_at"),
                 F.max("achat_le").alias("last_at"))
            .withColumn("avg_basket", F.col("spend").cast("double") / F.col("n_purchases")))


def customer_rfm_segments(purchases: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and spend scores 1 to 5 relative to all buyers.

    A score is ``1 + floor(5 * c / N)`` with ``c`` the buyers strictly worse
    on that measure and ``N`` all buyers, so ties share a score.  ``c`` is
    computed by the range-parallel :func:`count_below`, never by one global
    sort in a single task.
    """
    summary = customer_spend_summary(purchases).select(
        "client_id", "n_purchases", "spend",
        F.floor((F.lit(utc_micros(as_of)) - F.unix_micros("last_at"))
                / F.lit(86400e6)).cast("int").alias("recency_days"))
    # one row per buyer, reused by the three rankings: computed once
    summary = summary.withColumn("_neg_recency", -F.col("recency_days")).persist(StorageLevel.MEMORY_AND_DISK)
    ranked = count_below(summary, "n_purchases", "_c_f")
    ranked = count_below(ranked, "spend", "_c_m")
    ranked = count_below(ranked, "_neg_recency", "_c_r")
    n = summary.select(F.count(F.lit(1))).scalar()

    def score(c: str):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / n)).cast("int")

    return ranked.select(
        "client_id", "recency_days", "n_purchases", "spend",
        score("_c_r").alias("r_score"), score("_c_f").alias("f_score"),
        score("_c_m").alias("m_score")
    ).withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                     F.col("m_score").cast("string")))


def repeat_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Hours between consecutive purchases of each customer with two or more purchases.

    All gaps of a customer add up to the time from the first to the last purchase.
    """
    n_gaps = F.col("n_events") - 1
    return (gap_summary(purchases, ["client_id"], "achat_le").where(n_gaps > 0)
            .select("client_id", n_gaps.alias("n_gaps"),
                    (hours_between(F.col("last_at"), F.col("first_at")) / n_gaps).alias("mean_gap_h"),
                    "min_gap_h", "max_gap_h"))


def signup_cohort_retention(client: DataFrame, purchases: DataFrame) -> DataFrame:
    """Share of each sign-up month's customers who buy in each month relative to sign-up.

    Purchases are first reduced to distinct (customer, month) pairs, combined
    map-side, so a heavy buyer adds one row per month to the join.
    """
    cohorts = (client.where(F.col("date_inscription").isNotNull())
               .select("client_id", F.trunc(F.col("date_inscription").cast("date"), "month").alias("cohort")))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    buying = (purchases.select("client_id", F.trunc(F.to_date("achat_le"), "month").alias("month"))
              .distinct())
    offsets = (buying.join(cohorts, "client_id", "inner")
               .select("cohort", "client_id",
                       ((F.year("month") - F.year("cohort")) * 12
                        + F.month("month") - F.month("cohort")).cast("int").alias("month_offset")))
    active = offsets.groupBy("cohort", "month_offset").agg(
        F.countDistinct("client_id").alias("active"))
    return (active.join(sizes, "cohort", "inner")
            .select("cohort", "month_offset", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def customer_email_duplicates(client: DataFrame) -> DataFrame:
    """E-mail addresses (case and edge spaces ignored) held by two or more customer rows."""
    return (client.select(email_norm(F.col("email")).alias("email_norm"), "client_id")
            .where(F.col("email_norm").isNotNull())
            .groupBy("email_norm")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.sort_array(F.collect_list("client_id")).alias("client_ids"))
            .where(F.col("n_customers") >= 2))


def duplicate_links(client: DataFrame) -> DataFrame:
    """``(client_id, group_key)``: the e-mail and the name-plus-birth-date each customer shares."""
    by_email = client.select("client_id", F.concat(F.lit("e:"), email_norm(F.col("email"))).alias("grp"))
    person = F.concat_ws("\u0001", name_key(F.col("nom")), name_key(F.col("prenom")),
                         F.col("date_naissance").cast("string"))
    by_person = (client.where(F.col("nom").isNotNull() & F.col("prenom").isNotNull()
                              & F.col("date_naissance").isNotNull())
                 .select("client_id", F.concat(F.lit("p:"), person).alias("grp")))
    return by_email.where(F.col("grp").isNotNull()).unionByName(by_person)


def customer_duplicate_clusters(client: DataFrame) -> DataFrame:
    """Customers that are probably one person: connected components of shared e-mails and
    identical (NFC, trimmed, lower-cased) name plus birth date; clusters of two or more.

    Only keys shared by two or more customers enter the component search.
    """
    links = duplicate_links(client)
    shared = links.groupBy("grp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    links = links.join(shared.select("grp"), "grp", "left_semi")
    components = connected_components(links, "client_id", "grp", "cluster_id")
    sizes = components.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "cluster_id")
            .where(F.col("cluster_size") >= 2)
            .select("client_id", "cluster_id", "cluster_size"))


def person_lookup(client: DataFrame) -> DataFrame:
    """``(client_id, person_id)`` for every customer: the smallest id among the records of the same person."""
    clusters = customer_duplicate_clusters(client).select("client_id", "cluster_id")
    return (client.select("client_id").join(clusters, "client_id", "left")
            .select("client_id", F.coalesce("cluster_id", "client_id").alias("person_id")))


def customer_master_records(client: DataFrame, lookup: DataFrame, spend: DataFrame) -> DataFrame:
    """One record per person of ``lookup``, merged from their customer records, with all their purchases.

    Each field is the newest one that is filled, so fields can come from different
    records; the greatest ``client_id`` is the newest.  ``spend`` is a spend summary per
    customer; its customers without a record are left out.
    """
    def newest(field: str):
        return F.max_by(field, F.when(F.col(field).isNotNull(), F.col("client_id"))).alias(field)

    records = (client.withColumn("email_norm", email_norm(F.col("email"))).join(lookup, "client_id")
               .join(spend.select("client_id", "n_purchases", "spend"), "client_id", "left"))
    return records.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        *[newest(c) for c in ("nom", "prenom", "email_norm", "date_naissance", "sexe", "ville")],
        F.coalesce(F.sum("n_purchases"), F.lit(0)).alias("n_purchases"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,2)").alias("spend"))


def age_years(birth, as_of: dt.date):
    """Whole years from ``birth`` to ``as_of`` (one less before the birthday in that year)."""
    d = F.lit(as_of)
    before_birthday = ((F.month(d) < F.month(birth))
                       | ((F.month(d) == F.month(birth)) & (F.dayofmonth(d) < F.dayofmonth(birth))))
    return F.year(d) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def customer_demographics(client: DataFrame, as_of: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Customers by normalized gender code (H, F, AUTRE, else INCONNU) and age band."""
    sexe = F.upper(F.trim("sexe"))
    age = age_years(F.col("date_naissance"), as_of)
    band = (F.when(F.col("date_naissance").isNull(), "?")
            .when(age < 18, "<18").when(age <= 24, "18-24").when(age <= 34, "25-34")
            .when(age <= 44, "35-44").when(age <= 54, "45-54").when(age <= 64, "55-64")
            .otherwise("65+"))
    return (client.select(F.when(sexe.isin("H", "F", "AUTRE"), sexe).otherwise("INCONNU").alias("sexe"),
                          band.alias("age_band"))
            .groupBy("sexe", "age_band").agg(F.count(F.lit(1)).alias("n_customers")))
