"""Mixing documents from several sources so that each source contributes its target number of words.

A document can belong to several sources at once.  Documents with the same set of
sources form one group, and only the groups' word counts decide how much of each
group is used for which source: a flow from the groups to the sources' targets.
Every further repetition of a group costs more than the one before, so the flow of
least cost repeats documents as little and as evenly as the targets allow.

Each group then takes whole rounds of all its documents and, for the rest, documents
in the order of a seeded hash.  The gap that they leave is closed by one document of
about its size, or by the next one in exchange for one that is as much smaller.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caisse.llm.sizes import stored

#: Times a document may be used.
MOST_COPIES = 3
#: Ranges of the seeded hash in which sizes are added up before any document is ranked.
RANGES = 4096
#: Most distinct sets of sources; their word counts are planned in one process.
MOST_GROUPS = 100_000

Source = str | None


def count_words(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sizes: dict[Source, int], total: int, weights: Sequence[float] = (1, 2, 3),
                   most_copies: int = MOST_COPIES) -> dict[Source, float]:
    """Share ``total`` words among the sources by weight, at most ``most_copies`` times a source's own size.

    ``weights`` are dealt to the sources in order of their names, null last, again and
    again.  What a source can't take is shared among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    targets: dict[Source, float] = {}
    while open_sources := [s for s in names if s not in targets]:
        left = total - sum(targets.values())
        by_weight = sum(weight[s] for s in open_sources)
        share = {s: left * weight[s] / by_weight for s in open_sources}
        full = {s: float(most_copies * sizes[s]) for s in open_sources if share[s] > most_copies * sizes[s]}
        targets |= full or share
    return targets


def _way_to_room(start: int, flow: list[dict[int, int]], members: list[list[int]],
                 room: list[int]) -> list[tuple[int, int, int]]:
    """Shortest chain of moves ``(group, from source, to source)`` that ends at a source with room.

    The first move brings new words of group ``start`` (from source -1).  The others
    take words of a group out of a full source and give them to another of its sources.
    """
    came = {s: (start, -1) for s in flow[start]}
    queue = deque(came)
    while queue:
        source = queue.popleft()
        if room[source]:
            moves = []
            while source >= 0:
                group, before = came[source]
                moves.append((group, before, source))
                source = before
            return moves
        for group in members[source]:
            if flow[group][source]:
                for other in flow[group]:
                    if other not in came:
                        came[other] = (group, source)
                        queue.append(other)
    return []


def route_words(groups: list[tuple[list[Source], int]], targets: dict[Source, float],
                most_copies: int = MOST_COPIES) -> list[int]:
    """Words to take of each group ``(sources, words)``: a flow of most words at least cost.

    A word costs more with each repetition, whatever its group.  So the cheapest flow is
    found one repetition at a time: all groups offer their words once more, and each
    sends what still fits along shortest paths.
    """
    number = {s: k for k, s in enumerate(targets)}
    room = [round(t) for t in targets.values()]
    flow = [{number[s]: 0 for s in sources} for sources, _ in groups]
    members: list[list[int]] = [[] for _ in targets]
    for group, sources in enumerate(flow):
        for source in sources:
            members[source].append(group)
    taken = [0] * len(groups)
    for _ in range(most_copies):
        for group, (_, spare) in enumerate(groups):
            while spare and (moves := _way_to_room(group, flow, members, room)):
                amount = min(spare, room[moves[0][2]], *(flow[g][before] for g, before, _ in moves if before >= 0))
                for g, before, source in moves:
                    flow[g][source] += amount
                    if before >= 0:
                        flow[g][before] -= amount
                room[moves[0][2]] -= amount
                spare -= amount
                taken[group] += amount
    return taken


def _chosen_once_more(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with ``rounds`` and ``more``: whether the seeded order takes them once more, up to ``rest`` words.

    ``plan`` has one row per group, at most ``MOST_GROUPS``.
    """
    upto = F.sum("words").over(Window.partitionBy("group").orderBy("range"))
    ranges = sized.groupBy("group", "range").agg(F.sum("size").alias("words")).withColumn("upto", upto)
    cut = (ranges.join(F.broadcast(plan), "group").where(F.col("upto") > F.col("rest"))
           .groupBy("group").agg(F.min(F.struct("range", F.col("rest") - F.col("upto") + F.col("words"))).alias("cut"))
           .select("group", F.col("cut.range").alias("last"), F.col("cut.col2").alias("left")))
    dealt = sized.join(F.broadcast(plan), "group").join(F.broadcast(cut), "group", "left")
    inside = Window.partitionBy("group").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    ranked = dealt.where(F.col("range") == F.col("last")).withColumn("more", F.sum("size").over(inside) <= F.col("left"))
    others = dealt.where(~F.col("range").eqNullSafe(F.col("last"))).withColumn(
        "more", F.coalesce(F.col("range") < F.col("last"), F.lit(False)))
    return ranked.unionByName(others).select(
        "doc_id", "group", "names", "size", "range", "place", "rounds", "rest", "more")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = MOST_COPIES,
                seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """How often to use each document, and the sources with their sizes and targets.

    ``docs`` has ``doc_id``, ``text`` and ``sources``, an array of names; null is a name
    too.  The first result has ``doc_id``, ``sources``, ``size`` (words) and ``copies``, the
    second ``source``, ``source_size`` and ``target``.  The targets add up to the words
    of all documents.  Documents without sources are not used.
    Rows with one id are used alike.  More than ``MOST_GROUPS`` distinct sets of sources
    are an error.  Other columns are ignored.
    """
    spark = docs.sparkSession
    names = F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>"))))
    place = F.xxhash64(F.lit(seed), "doc_id")
    sized = stored(docs.select("doc_id", F.to_json(names).alias("group"), names.alias("names"),
                               count_words(F.col("text")).alias("size"), place.alias("place"),
                               F.pmod(place, F.lit(RANGES)).cast("int").alias("range")), "document-sizes")
    groups = (sized.groupBy("group").agg(F.sum("size").alias("words"), F.first("names").alias("names"))
              .orderBy("group").limit(MOST_GROUPS + 1).collect())
    if len(groups) > MOST_GROUPS:
        raise ValueError(f"more than {MOST_GROUPS} distinct sets of sources")
    sizes: dict[Source, int] = {}
    for row in groups:
        for source in row.names:
            sizes[source] = sizes.get(source, 0) + row.words
    targets = source_targets(sizes, sum(row.words for row in groups), weights, most_copies)
    taken = route_words([(row.names, row.words) for row in groups], targets, most_copies)
    plan = spark.createDataFrame([(row.group, *divmod(n, row.words or 1)) for row, n in zip(groups, taken)],
                                 "group string, rounds bigint, rest bigint")

    chosen = stored(_chosen_once_more(sized, plan), "chosen-documents")
    more = F.col("more")
    gaps = chosen.groupBy("group").agg(
        (F.max("rest") - F.sum(F.when(more, F.col("size")).otherwise(0))).alias("gap"),
        F.min(F.when(~more, F.struct("range", "place", "doc_id", "size"))).alias("next"))
    off = F.abs(F.col("size") - F.when(more, F.col("next.size") - F.col("gap")).otherwise(F.col("gap")))
    closing = (chosen.join(F.broadcast(gaps), "group").where(off < F.col("gap"))
               .groupBy("group", "next").agg(F.min(F.struct(off.alias("off"), "more", "place", "doc_id")).alias("best")))
    changes = ((more == F.col("best.more")) & F.col("doc_id").eqNullSafe(F.col("best.doc_id"))
               | F.col("best.more") & ~more & F.col("doc_id").eqNullSafe(F.col("next.doc_id")))
    mixed = chosen.join(F.broadcast(closing), "group", "left").select(
        "doc_id", F.col("names").alias("sources"), "size",
        (F.col("rounds") + (more != F.coalesce(changes, F.lit(False))).cast("int")).alias("copies"))
    return mixed, spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes],
                                        "source string, source_size bigint, target double")
