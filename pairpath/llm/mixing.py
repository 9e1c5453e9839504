"""Mixing sources to target weights with Sainte-Laguë apportionment of words."""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.functions.ranking import running_total

# Weights of the sources in their order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
# Words in the mix, as a share of all words.
SHARE = 1.5
# No text is used more often than this.
MOST_REPEATS = 2
SHARDS = 24
WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sizes: list[int], weights: list[float]) -> list[float]:
    """Words per source: ``SHARE`` of all words by weight, at most ``MOST_REPEATS`` times the source.

    What a source can't take is dealt to the others by weight until none is above its limit.
    """
    left, unmet = SHARE * sum(sizes), set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    while unmet:
        each = left / sum(weights[i] for i in unmet)
        full = {i for i in unmet if each * weights[i] >= MOST_REPEATS * sizes[i]}
        for i in full or unmet:
            targets[i] = MOST_REPEATS * sizes[i] if full else each * weights[i]
        left -= sum(targets[i] for i in full)
        unmet -= full or unmet
    return [float(t) for t in targets]


def _seats(votes: list[float], seats: int) -> list[int]:
    """Seats per party by the highest quotients of votes and 2 * seats held + 1. Ties go to the earlier party.

    Rounding by a common divisor that gives too few seats leaves about one seat
    per party to deal singly, whatever the number of seats.
    """
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    share = max(0.0, seats - len(votes) / 2) / total
    held = [max(0, int(v * share - 0.5)) for v in votes]
    queue = [(-v / (2 * h + 1), i) for i, (v, h) in enumerate(zip(votes, held)) if v > 0]
    heapify(queue)
    for _ in range(seats - sum(held)):
        i = queue[0][1]
        held[i] += 1
        heapreplace(queue, (-votes[i] / (2 * held[i] + 1), i))
    return held


def apportion(votes: list[float], seats: int, shards: int) -> list[list[int]]:
    """Seats per party and shard: each seat goes to the highest quotient of votes and 2 * seats held + 1.

    The seats form one sequence that the shards cut evenly, so every shard has
    about the same shares. More seats never take one away from a party, so a
    shard's seats are what its end of the sequence adds to its beginning.
    """
    ends = [_seats(votes, -(-seats * k // shards)) for k in range(shards + 1)]
    return [[end[i] - begin[i] for begin, end in zip(ends, ends[1:])] for i in range(len(votes))]


def plan_mix(totals: list[tuple[str | None, int]],
             shards: int = SHARDS) -> list[tuple[str | None, int, float, list[int]]]:
    """``(source, source_size, target, words of each shard)`` per source, given the words of each.

    Words are dealt singly, so a source keeps its share however large the
    others are. Sources are taken by code point, NULL last.
    """
    totals = sorted(totals, key=lambda t: (t[0] is None, t[0] or ""))
    sizes = [size for _, size in totals]
    targets = target_sizes(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(totals))])
    quotas = apportion(targets, round(sum(targets)), shards)
    return [(name, size, target, quota) for (name, size), target, quota in zip(totals, targets, quotas)]


def mix_sources(documents: DataFrame, seed: int = 29) -> DataFrame:
    """One row ``(doc_id, size, source_size, target, taken, shard)`` per document row.

    The documents of a source, in seeded order, form a circle of words. The mix
    takes the source's quota of words in a row from a seeded start, going round
    again if it needs more than all, one shard after the other. ``taken`` counts
    a document's words in the mix, repeats included; all but the two documents
    at the ends are taken whole, once or more.
    ``shard`` is the one that takes the document first, NULL if none does.
    NULL sources form one source, a NULL text has no words, and an empty table
    gives no rows. The driver sees one row per source.
    """
    spark = documents.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = documents.select("doc_id", "source", size.alias("size")).withColumn("mix", F.xxhash64(F.lit(seed), "doc_id"))
    placed = running_total(sized, ["source"], ["mix", "doc_id", "size"], "size", "at")
    plan = plan_mix([tuple(r) for r in placed.groupBy("source").agg(F.sum("size")).collect()])
    sources = spark.createDataFrame(
        [(name, total, target, [sum(quota[:k + 1]) for k in range(len(quota))]) for name, total, target, quota in plan],
        "name string, source_size long, target double, quota_ends array<long>")
    wanted = F.least(F.element_at("quota_ends", -1), F.col("source_size") * MOST_REPEATS)
    sources = sources.withColumn("wanted", wanted).withColumn(
        "start", F.pmod(F.xxhash64(F.lit(seed), "name"), F.greatest(F.lit(1), "source_size")))
    rows = placed.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
    # Seen from the start of the selection, the document covers begin .. begin + size of the circle.
    rows = rows.withColumn("begin", F.when(F.col("source_size") > 0, F.pmod(
        F.col("at") - F.col("start"), F.greatest("source_size", F.lit(1)))).otherwise(0))
    rows = rows.withColumn("rounds", F.expr("wanted div greatest(source_size, 1)")).withColumn(
        "rest", F.col("wanted") - F.col("rounds") * F.col("source_size"))
    within = lambda start: F.greatest(F.lit(0), F.least(F.col("rest"), start + F.col("size")) - F.greatest(start, F.lit(0)))
    taken = F.col("rounds") * F.col("size") + within(F.col("begin")) + within(F.col("begin") - F.col("source_size"))
    first = F.when(F.col("begin") < F.col("wanted"), F.col("begin")).otherwise(0)
    shard = F.when(F.col("taken") > 0, F.size(F.filter("quota_ends", lambda end: end <= F.col("first"))))
    return rows.withColumn("taken", taken.cast("long")).withColumn("first", first).select(
        "doc_id", "size", "source_size", "target", "taken", shard.alias("shard"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as document rows with all their columns; a document taken twice appears twice.

    A document of which the mix takes a part at an end of the selection is
    rounded to whole copies.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    times = mix_sources(documents).where("taken > 0").groupBy("doc_id").agg(F.max(copies).alias("_copies"))
    again = F.explode(F.array_repeat(F.lit(1), F.col("_copies")))
    return documents.join(times, "doc_id").withColumn("_copy", again).select(*documents.columns)
