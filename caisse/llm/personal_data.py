"""Finding personal data in texts with Spark SQL functions only.

A regular expression proposes spans of each kind, a validator (Luhn for card
numbers, mod 97 for bank accounts, ranges for addresses) confirms them, and words
near a span raise or lower its score.  The four certain kinds are always
reported; the others only when their score reaches ``MIN_SCORE``.

Positions are code points.  They come from splitting the text at its matches and
adding up the lengths of the parts, so a text is read once per kind however many
matches it has.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.6
#: Characters on either side of a span that are searched for context words.
CONTEXT = 40
#: Matches whose positions are added up together; keeps texts with very many matches linear.
RUN = 256


@dataclass(frozen=True)
class Kind:
    """``base`` kinds are reported whenever the validator agrees; ``needs`` must occur in the text."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    needs: str
    base: bool
    score: float
    near: str
    unlike: str = r"(?i)\b(order|invoice|version|build|isbn|sku|sha1?|md5)\b"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _small_parts(value: Column) -> Column:
    numbers = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return F.forall(numbers, lambda p: (F.length(p) < 4) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))


def _luhn(value: Column) -> Column:
    return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))


def _mod_97(value: Column) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda total, c: F.when(
        F.ascii(c) >= 65, (total * 100 + F.ascii(c) - 55) % 97).when(
        F.ascii(c) >= 48, (total * 10 + F.ascii(c) - 48) % 97).otherwise(total))
    return F.length(plain).between(15, 34) & (rest == 1)


# Possessive quantifiers and the look-behind at the start find the same matches as the plain
# patterns, without retrying every suffix of a long run or running out of stack.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), "@", True, 0.9, r"(?i)\b(e-?mail|contact|write|reply)\b"),
    Kind("ip", r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         _small_parts, ".", True, 0.7, r"(?i)\b(ip|host|server|address|login)\b"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++",
         _luhn, "", True, 0.8, r"(?i)\b(card|visa|master ?card|amex|credit|debit|payment)\b"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(10, 15), "+", True, 0.8,
         r"(?i)\b(phone|tel|call|mobile|cell|fax|whatsapp)\b"),
    Kind("iban", r"(?=[A-Z]{2}[0-9])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?+[A-Z0-9]{4}){2,7}+(?:\x20?+[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
         _mod_97, "", False, 0.7, r"(?i)\b(iban|bank|account|konto|compte|cuenta)\b"),
    Kind("national_id", r"(?=[0-9])(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda v: F.lit(True), "-", False, 0.4, r"(?i)\b(ssn|social security|tax id)\b"),
    Kind("local_phone", r"(?=[(0-9])(?<![0-9])(?<!\+[0-9]{1,3}[\x20.-]{0,2}\(?)\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
         lambda v: F.lit(True), "", False, 0.4, r"(?i)\b(phone|tel|call|mobile|cell|fax)\b"),
]
BASE = [k.name for k in KINDS if k.base]


def _matches(text: Column, digits: Column, kind: Kind) -> Column:
    """All matches of a kind with the lengths of the text before each and of the match itself."""
    gaps, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    every = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    nothing = F.slice(F.array(F.struct(F.lit("").alias("gap"), F.lit("").alias("value"))), 1, 0)
    possible = F.contains(text, F.lit(kind.needs)) if kind.needs else F.lit(True)
    return F.when(possible if kind.name == "email" else digits & possible, every).otherwise(nothing)


def match_ends(matches: Column) -> Column:
    """Where each match ends: a running sum, taken over runs of ``RUN`` matches to stay linear."""
    size = lambda m: F.length(m["gap"]) + F.coalesce(F.length(m["value"]), F.lit(0))
    last_run = F.floor((F.greatest(F.size(matches), F.lit(1)) - 1) / RUN).cast("int")
    runs = F.transform(F.sequence(F.lit(0), last_run), lambda b: F.slice(matches, b * RUN + 1, F.lit(RUN)))
    before = lambda b: F.aggregate(F.slice(matches, F.lit(1), b * RUN), F.lit(0), lambda a, m: a + size(m))
    nothing = F.array().cast("array<int>")
    return F.flatten(F.transform(runs, lambda run, b: F.aggregate(
        run, F.struct(before(b).alias("at"), nothing.alias("ends")),
        lambda a, m: F.struct((a["at"] + size(m)).alias("at"),
                              F.concat(a["ends"], F.array(a["at"] + size(m))).alias("ends")),
        lambda a: a["ends"])))


def _spans(matches: Column, ends: Column, order: int, kind: Kind) -> Column:
    """Confirmed spans of one kind.  The last entry of ``matches`` is the text after the last match."""
    after = F.slice(F.transform(matches, lambda m: F.left(m["gap"], F.lit(CONTEXT))), F.lit(2), F.size(matches))
    placed = F.filter(F.arrays_zip(matches.alias("match"), ends.alias("end"), after.alias("after")),
                      lambda x: x["match"]["value"].isNotNull() & kind.valid(x["match"]["value"]))

    def span(x: Column) -> Column:
        around = F.concat_ws(" ", F.right(x["match"]["gap"], F.lit(CONTEXT)), x["after"])
        score = (F.lit(kind.score) + F.when(around.rlike(kind.near), 0.3).otherwise(0.0)
                 - F.when(around.rlike(kind.unlike), 0.3).otherwise(0.0))
        return F.struct((x["end"] - F.length(x["match"]["value"])).alias("start"), F.lit(order).alias("kind_order"),
                        x["end"].alias("end"), F.lit(kind.name).alias("kind"),
                        F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias("score"),
                        x["match"]["value"].alias("value"))

    spans = F.transform(placed, span)
    return spans if kind.base else F.filter(spans, lambda s: s["score"] >= MIN_SCORE)


def find_personal_data(docs: DataFrame, column: str = "personal_data") -> DataFrame:
    """Add the spans found in ``text`` as an array of structs, by start and then kind.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``score`` (0 to 1) and ``value``.  A null or empty text has none.  Spans of
    one kind never overlap; those of different kinds may.  All columns of
    ``docs`` stay; one named ``column`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"),
                       text.rlike("[0-9]").alias("digits"))  # all kinds but e-mail have digits
    names = [k.name for k in KINDS]
    found = held.select("row", *[_matches(F.col("text"), F.col("digits"), k).alias(k.name) for k in KINDS])
    placed = found.select("row", *names, *[match_ends(F.col(n)).alias(f"{n}_ends") for n in names])
    spans = placed.select("row", F.array_sort(F.concat(*[
        _spans(F.col(k.name), F.col(f"{k.name}_ends"), i, k) for i, k in enumerate(KINDS)])).alias("spans"))
    return spans.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != column],
                        F.col("spans").alias(column))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_counts(docs: DataFrame) -> DataFrame:
    """Per document: number of spans of each certain kind, a digest of those spans and a list of all spans."""
    found = find_personal_data(docs.select("doc_id", "text"), "found").select("doc_id", "found")
    sure = F.filter("found", lambda s: s["kind_order"] < len(BASE))
    return found.select(
        "doc_id", *[F.size(F.filter("found", lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")
                    for name in BASE],
        F.sha2(_listed(sure), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
