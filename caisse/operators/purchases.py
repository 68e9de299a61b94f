"""Landed purchase records: validation, quarantine, one clean row per purchase, lines.

A landed record is the decoded value of one message on topic ``transactions``
plus its key (``cle``) and broker receipt time (``recu_le``).  The broker can
deliver a record twice (a replay: identical row) and the producer can resend
it (a retry: same payload, later receipt).  Both are one purchase, received
at the earliest ``recu_le``.

Validity, checked in this order (the first failure is the quarantine reason):

* ``missing_field`` - client_id, magasin_id, montant_total, mode_paiement or
  date_achat is NULL;
* ``bad_time``      - date_achat is not ISO ``yyyy-MM-ddTHH:mm:ss`` with an
  optional 1 to 6 digit fraction and no zone, or names no real time;
* ``no_lines``      - details is NULL or empty;
* ``bad_line``      - a line with a NULL produit_id, quantite or prix_unitaire.

Values are kept as sent: case, spaces, totals and unknown keys are reports'
business, not the ingest's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.functions.baskets import lines_total
from caisse.functions.money import line_amount
from caisse.functions.timefmt import iso_timestamp, parse_iso_utc

# Every field of a landed record except the receipt time: equal payloads are one purchase.
PAYLOAD = ["cle", "client_id", "magasin_id", "date_achat", "montant_total", "mode_paiement",
           "details", "metadata"]

PURCHASE_COLUMNS = ["purchase_id", "client_id", "magasin_id", "achat_le", "montant_total",
                    "mode_paiement", "details", "n_lignes", "sent_epoch", "recu_le"]


def rejection_reason(rec: DataFrame | None = None) -> Column:
    """First failed validity check of a landed record, NULL when the record is valid."""
    c = F.col
    missing = (c("client_id").isNull() | c("magasin_id").isNull() | c("montant_total").isNull()
               | c("mode_paiement").isNull() | c("date_achat").isNull())
    bad_time = parse_iso_utc(c("date_achat")).isNull()
    no_lines = c("details").isNull() | (F.size("details") == 0)
    bad_line = F.exists("details", lambda x: x.isNull() | x["produit_id"].isNull()
                        | x["quantite"].isNull() | x["prix_unitaire"].isNull())
    return (F.when(missing, F.lit("missing_field"))
            .when(bad_time, F.lit("bad_time"))
            .when(no_lines, F.lit("no_lines"))
            .when(bad_line, F.lit("bad_line")))


def quarantine(achat: DataFrame) -> DataFrame:
    """Every rejected landed record (repeats included) with its first failing check."""
    return (achat.withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull())
            .select("cle", "date_achat", "recu_le", "reason"))


def _esc(text: Column) -> Column:
    """Text field in the identity string: backslash and '|' escaped, NULL as \\N."""
    return F.coalesce(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|")),
                      F.lit("\\N"))


def _num(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("\\N"))


def purchase_identity(prefix: str = "") -> Column:
    """Unambiguous text of a purchase payload (all fields but the receipt time).

    Text fields are escaped, NULLs are spelled ``\\N``, lines are
    ``produit_id,quantite,prix_unitaire`` joined by ';'.  Equal payloads give
    equal text and different payloads different text, so its MD5 is a stable
    purchase identifier that does not depend on partitioning or reruns.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    lines = F.when(c("details").isNull(), F.lit("\\N")).otherwise(F.array_join(F.transform(
        c("details"), lambda x: F.concat_ws(",", _num(x["produit_id"]), _num(x["quantite"]),
                                            _num(x["prix_unitaire"]))), ";"))
    meta = F.when(c("metadata").isNull(), F.lit("\\N")).otherwise(
        F.concat(_esc(c("metadata")["source"]), F.lit(","), _num(c("metadata")["timestamp"])))
    return F.concat_ws("|", _esc(c("cle")), _num(c("client_id")), _num(c("magasin_id")),
                       _esc(c("date_achat")), _num(c("montant_total")), _esc(c("mode_paiement")),
                       lines, meta)


def purchase_id() -> Column:
    return F.md5(purchase_identity())


def clean_purchases(achat: DataFrame) -> DataFrame:
    """One row per purchase: valid records, replays and retries merged, earliest receipt kept.

    Plan: invalid records are filtered in the scan's stage; the merge is one
    hash aggregation keyed on the whole payload, with map-side partial
    aggregation, so replays collapse before the shuffle and a hot customer or
    store does not concentrate rows (the key is the full record).
    """
    merged = (achat.where(rejection_reason().isNull())
              .groupBy(*PAYLOAD).agg(F.min("recu_le").alias("recu_le")))
    return merged.select(
        purchase_id().alias("purchase_id"),
        "client_id", "magasin_id",
        parse_iso_utc(F.col("date_achat")).alias("achat_le"),
        "montant_total", "mode_paiement", "details",
        F.size("details").cast("int").alias("n_lignes"),
        F.col("metadata.timestamp").alias("sent_epoch"),
        "recu_le",
    )


def purchase_keys(achat: DataFrame) -> DataFrame:
    """Who bought where and when: the purchases of :func:`clean_purchases` without their contents.

    Copies are merged by identifier, so no record is shuffled whole.
    """
    return (achat.where(rejection_reason().isNull())
            .select(purchase_id().alias("purchase_id"), "client_id", "magasin_id",
                    parse_iso_utc(F.col("date_achat")).alias("achat_le")).distinct())


def purchase_lines(purchases: DataFrame, *carried: str) -> DataFrame:
    """One row per line of each purchase, in order (position 1, 2, ...), with its exact amount.

    A product listed twice gives two rows; quantities of 0 or below are kept.
    ``carried`` names further purchase columns that each line keeps.
    Narrow transformation: no shuffle.
    """
    exploded = purchases.select("purchase_id", "client_id", "magasin_id", "achat_le", *carried,
                                F.posexplode("details").alias("pos", "line"))
    return exploded.select(
        "purchase_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "client_id", "magasin_id", "achat_le",
        F.col("line.produit_id").alias("produit_id"),
        F.col("line.quantite").alias("quantite"),
        F.col("line.prix_unitaire").alias("prix_unitaire"),
        line_amount(F.col("line.prix_unitaire"), F.col("line.quantite")).alias("montant_ligne"),
        *carried,
    )


def sold_lines(purchases: DataFrame) -> DataFrame:
    """Lines that count as sales: quantity above zero."""
    return purchase_lines(purchases).where(F.col("quantite") > 0)


def repaired_purchases(achat: DataFrame) -> DataFrame:
    """Purchases recovered from rejected records that lack only a readable time or a total.

    The producer's second clock (``metadata.timestamp``) stands in for a time that is
    missing or unreadable, the sum of all lines for a missing total.  A record is
    recovered if it then passes every check.  Copies are merged as in
    :func:`clean_purchases`.  A record that is a known purchase but for the repaired
    fields, a damaged copy, gives no row.
    """
    rest = PAYLOAD + ["sent_date", "sent_total"]  # the rest of a record, with the two fields aside
    aside = achat.withColumns({"sent_date": F.col("date_achat"), "sent_total": F.col("montant_total")})
    bad_time, no_total = parse_iso_utc(F.col("date_achat")).isNull(), F.col("montant_total").isNull()
    clock = F.timestamp_micros((F.col("metadata.timestamp") * 1_000_000).cast("bigint"))
    repaired = (aside.where(rejection_reason().isNotNull() & (bad_time | no_total))
                .withColumns({"time_repaired": bad_time, "total_repaired": no_total})
                .withColumns({"date_achat": F.when(bad_time, iso_timestamp(clock)).otherwise(F.col("date_achat")),
                              "montant_total": F.when(no_total, lines_total(F.col("details"))).otherwise(F.col("montant_total"))})
                .where(rejection_reason().isNull())
                .groupBy(*rest, "time_repaired", "total_repaired").agg(F.min("recu_le").alias("recu_le")))

    def keyed(records: DataFrame) -> DataFrame:
        blank = {"date_achat": F.lit(None).cast("string"), "montant_total": F.lit(None).cast("decimal(18,2)")}
        return records.withColumns(blank).withColumn("same", purchase_id())

    known = keyed(aside.where(rejection_reason().isNull())).select(
        F.col("same").alias("known"), F.col("sent_date").alias("known_date"), F.col("sent_total").alias("known_total"))
    recovered = repaired.withColumns({"achat_le": parse_iso_utc(F.col("date_achat")), "total": F.col("montant_total")})
    is_known = ((F.col("same") == F.col("known"))
                & (F.col("time_repaired") | (F.col("sent_date") == F.col("known_date")))
                & (F.col("total_repaired") | (F.col("sent_total") == F.col("known_total"))))
    return keyed(recovered).join(known, is_known, "left_anti").select(
        "client_id", "magasin_id", "achat_le", F.col("total").alias("montant_total"), "mode_paiement", "details",
        "recu_le", "time_repaired", "total_repaired")
