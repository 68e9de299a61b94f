"""Scanning texts for credentials, with a random forest that removes false positives.

Every long run of letters and digits is a candidate, and so is every value of six
characters or more that is assigned to a credential name.  Most are not secrets: card
numbers, checksums, identifiers made of words.  The forest learns from findings that
people have labelled.  It looks at the candidate itself (length, how its characters
follow each other, how much of it is made of dictionary words), at the path of the
document and at the words next to it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caisse.llm.personal_data import match_ends

#: A credential name and the sign that assigns a value to it, as in ``API_KEY=``, ``"password": "`` or ``token = '``.
ASSIGNED = (r"(?i:secret|token|passw(?:or)?d|passphrase|pwd|credential|(?<![a-z])key|(?:api|access|private)key)"
            r"""[\w.-]{0,12}["']?\s{0,2}[:=]{1,2}>?\s{0,2}""")
_QUOTED = rf"""(?<={ASSIGNED}["'])[^"'\r\n]{{6,}}+(?=["'])"""
#: Calls and lookups, as in ``token = read(``, are code and not values.
_PLAIN = rf"""(?<={ASSIGNED})(?![=:>])(?![^\s"'`<>,;&(){{}}\[\]]*+[(\[{{])[^\s"'`<>,;&(){{}}\[\]]{{6,}}+"""
#: ``=`` belongs to a value only as padding at its end.
_LONG = r"""(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_"'=-]))?+"""
#: Looks for a name only after a sign that assigns, as most words follow none.
CANDIDATE = rf"""(?<![A-Za-z0-9+/_-])(?:(?<=[:=>]\s{{0,2}}["']?)(?:{_QUOTED}|{_PLAIN})|{_LONG})"""
#: Words that stand before values that look random but are no secrets.
CHECKSUM = r"(?:sha[-_]?\d*|md5|checksum|commit|revision|digest|hash|etag|uuid|guid|isbn|order|invoice|card)"
NEIGHBOURHOOD = 40
#: Findings the forest may learn from; the rest of a larger table is left out.
MOST_FINDINGS = 20_000
MIN_SCORE = 0.5

#: Common words of four letters or more, of which names, identifiers and sentences are made.
DICTIONARY = """
    access account active address admin after also available back because before between book both build
    business cache call case change client close code common company config connect content control copy count
    country create current custom data date default delete device document down each email enable error event
    every example file filter find first follow form found from general give good great group help here high
    image import index info issue item keep know last level line link list local long look main make match
    member menu message method model more name next node number object only open option order other over page
    part pass people place point post print process product profile project public question read record remote
    report request result right sample save search select send server service session show source stand start
    state status still stop store string system table take task test text that their then there these this time
    title type under update user value version very view want when where which will with word work world write
    year your
""".split()
#: The most frequent letter pairs of English text.
LETTER_PAIRS = ["th", "he", "in", "er", "an", "re", "on", "at", "en", "nd", "ti", "es", "or", "te", "of", "ed", "is",
                "it", "al", "ar", "st", "to", "nt", "ng", "se", "ha", "as", "ou", "io", "le"]


def candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """One row per candidate: ``doc_id, start, end, value, before, after, path``.

    Positions are code points.  A null or empty text has no candidates.  ``path``
    names the column that tells where a document comes from.
    """
    text = F.coalesce("text", F.lit(""))
    gaps, found = F.split(text, CANDIDATE, -1), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    where = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    # Most texts hold no candidate; one search settles that, before the two that cut a text up.
    matched = docs.where(text.rlike(CANDIDATE)).select("doc_id", where.alias("path"), F.zip_with(gaps, found, lambda g, v: F.struct(
        g.alias("gap"), v.alias("value"))).alias("matches"))
    after = F.slice("matches", F.lit(2), F.size("matches"))
    last = F.concat(F.array(F.lit("")), F.transform("matches", lambda m: F.coalesce(m["value"], F.lit(""))))
    placed = matched.select("doc_id", "path", F.explode(F.arrays_zip(
        F.col("matches").alias("match"), match_ends(F.col("matches")).alias("end"), after.alias("next"),
        F.slice(last, F.lit(1), F.size("matches")).alias("last"))).alias("m"))
    value = F.col("m.match.value")
    return placed.where(value.isNotNull()).select(
        "doc_id", (F.col("m.end") - F.length(value)).alias("start"), F.col("m.end").alias("end"), value.alias("value"),
        F.right(F.concat("m.last", "m.match.gap"), F.lit(NEIGHBOURHOOD)).alias("before"),
        F.coalesce(F.left("m.next.gap", F.lit(NEIGHBOURHOOD)), F.lit("")).alias("after"), "path")


def _share(value: Column, pattern: str) -> Column:
    """Share of the characters that a pattern covers."""
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def features() -> dict[str, Column]:
    """What the forest sees of a candidate."""
    value, plain = F.col("value"), F.lower("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    flag = lambda column, pattern: F.col(column).rlike(pattern).cast("double")
    return {
        "length": F.length(value).cast("double"),
        "digits": _share(value, "[0-9]"),
        "capitals": _share(value, "[A-Z]"),
        "kind_changes": (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / F.length(value),
        "usual_pairs": _share(plain, "|".join(LETTER_PAIRS)),
        "dictionary": _share(plain, "|".join(sorted(DICTIONARY, key=len, reverse=True))),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "test_path": flag("path", r"(?i)(test|example|sample|fixture|mock|docs?/)"),
        "code_path": flag("path", r"(?i)\.(py|js|ts|java|go|rb|php|sh|env|ya?ml|json|cfg|ini|conf|properties)$"),
        "credential_near": flag("before", r"(?i)(secret|token|passw|pwd|api.?key|auth|credential|private)"),
        "credential_name": flag("before", rf"""(?:{ASSIGNED})["']?$"""),
        "assigned": flag("before", r"""[:=]\s*["']?$"""),
        "quoted": flag("after", r"""^["']"""),
        "checksum_near": flag("before", rf"(?i){CHECKSUM}"),
        "checksum_name": flag("before", rf"(?i){CHECKSUM}[a-z]*[^A-Za-z0-9]{{0,6}}$"),
        "placeholder": flag("value", r"(?i)(your|example|change.?me|dummy|sample|placeholder|insert|xxxx|\*\*\*|(.)\2{5})"),
    }


def measured(rows: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns of candidates and their features, as the forest reads them."""
    return rows.select(*kept, *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"f_{n}")
                                for n, c in features().items()])


def fit_forest(findings: DataFrame, trees: int = 30, depth: int = 6) -> PipelineModel | None:
    """Fit the forest on labelled findings: the columns of :func:`candidates` and ``is_secret`` (0 or 1).

    At most ``MOST_FINDINGS`` rows are used, drawn by a hash of the value.  Returns
    None when they are not of both labels, as there is nothing to tell apart.
    """
    drawn = (findings.where(F.col("is_secret").isNotNull())
             .orderBy(F.xxhash64("value", "doc_id", "start")).limit(MOST_FINDINGS))
    table = measured(drawn, F.col("is_secret").cast("double").alias("label")).checkpoint()
    if table.select("label").distinct().count() < 2:
        return None
    columns = VectorAssembler(inputCols=[f"f_{n}" for n in features()], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=17).fit(columns.transform(table))
    return PipelineModel([columns, forest])


def scan_secrets(docs: DataFrame, findings: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, start, end, score, value_sha256`` for every candidate that the forest takes for a secret.

    The value itself is not returned.  Without labelled findings of both kinds every
    candidate is reported, with score 1.  Repeated documents give repeated rows.
    """
    found = candidates(docs, path)
    kept = ["doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256")]
    forest = fit_forest(findings)
    if forest is None:
        return found.select(*kept[:3], F.lit(1.0).alias("score"), kept[3])
    scored = forest.transform(measured(found, *kept))
    return (scored.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= MIN_SCORE)
            .select("doc_id", "start", "end", "score", "value_sha256"))
