"""Current ratings, user profiles, co-rated movie pairs and the co-rating table.

The co-rating table answers: for every pair of movies, which users currently
rate both, and with what two ratings?  Each user with k current ratings adds
k(k-1)/2 pairs from a self-join on the user, far more than there are ratings.
They are shuffled once, by their first movie, and aggregated where they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpath.functions.dedup import latest_per_key
from pairpath.functions.ranking import number_within_groups, top_k_per_group

# Movies of one user handled together when pairing; a user with more current
# ratings is split into chunks of about this size so its pairs spread over tasks.
PAIR_CHUNK_SIZE = 2048

# A movie with over one in so many ratings is hot; its pairs are dealt to so many groups.
HOT_SHARE, HOT_GROUPS = 1000, 32

# Sections of movies; pairs are added up in a cell for every two of them.
SECTIONS = 16

RATER_TYPE = "array<struct<user_id:string,rating1:int,rating2:int>>"


def dedup_rating_events(events: DataFrame) -> DataFrame:
    """One row per event_id; rows sharing an event_id are copies of one rating act."""
    return events.dropDuplicates(["event_id"])


def latest_rating_acts(events: DataFrame) -> DataFrame:
    """Per (user_id, movie_id) the deciding act: greatest rated_at, then greatest event_id.

    Withdrawals (NULL rating) are kept here so that callers merging state can
    see them; :func:`current_ratings` drops them.
    """
    return latest_per_key(events, ["user_id", "movie_id"], ["rated_at", "event_id"],
                          ["rating", "rated_at", "event_id"])


def current_ratings(events: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: the latest act wins and a withdrawal removes it.

    Arrival order does not matter, repeated deliveries count once, and ratings
    outside 1..10 are kept as they are.
    """
    return latest_rating_acts(events).where(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating", "rated_at", "event_id")


def user_profiles(current: DataFrame) -> DataFrame:
    """One row per user with a current rating: ``ratings`` maps movie_id to rating."""
    return current.groupBy("user_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("movie_id", "rating")))).alias("ratings"))


def profile_items(current: DataFrame) -> DataFrame:
    """Each user's movies in byte order of movie_id with 0-based ``pos`` and the rating."""
    numbered = number_within_groups(current.select("user_id", "movie_id", "rating"), ["user_id"], ["movie_id"])
    return numbered.select("user_id", F.col("pos").cast("int").alias("pos"), "movie_id", "rating")


def item_pairs(current: DataFrame, chunk_size: int = PAIR_CHUNK_SIZE) -> DataFrame:
    """Every pair item1 < item2 of movies a user currently rates, with both ratings.

    A self-join on the user.  To keep a very active user from landing in one
    task, each user's movies are hashed into ceil(k / chunk_size) chunks on the
    left side and the right side is repeated once per chunk; the join key is
    (user, chunk), so a user with k movies becomes k/chunk_size balanced tasks.
    Users below the chunk size are not repeated at all.
    """
    base = current.select("user_id", "movie_id", "rating")
    sizes = base.groupBy("user_id").agg(F.count(F.lit(1)).alias("_k"))
    sized = base.join(sizes, "user_id").withColumn(
        "_chunks", F.greatest(F.lit(1), F.ceil(F.col("_k") / F.lit(chunk_size))).cast("int"))
    left = sized.select("user_id", F.pmod(F.xxhash64("movie_id"), F.col("_chunks")).cast("int").alias("_chunk"),
                        F.col("movie_id").alias("item1"), F.col("rating").alias("rating1"))
    right = sized.select("user_id", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_chunk"),
                         F.col("movie_id").alias("item2"), F.col("rating").alias("rating2"))
    return (left.join(right, ["user_id", "_chunk"]).where(F.col("item1") < F.col("item2"))
            .select("user_id", "item1", "item2", "rating1", "rating2"))


def deal_by_first_movie(pairs: DataFrame, rated: DataFrame) -> DataFrame:
    """Pair records with a ``group``, dealt to tasks by item1 and group; ``rated`` has a ``movie_id`` per rating.

    All rows of a movie pair have one group, so aggregating by item1, group and
    item2 needs no further shuffle.  A user's rows of one item1 stay together on
    their way and compress to little more than item2.  Only hot movies, which
    are few, have more than one group.
    """
    counts = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    total = rated.agg(F.count(F.lit(1)).alias("total"))
    hot = counts.join(F.broadcast(total), F.col("n") * HOT_SHARE > F.col("total")).select(
        F.col("movie_id").alias("item1"), F.lit(True).alias("hot"))
    group = F.when(F.col("hot"), F.pmod(F.xxhash64("item2"), F.lit(HOT_GROUPS))).otherwise(F.lit(-1))
    others = [c for c in pairs.columns if c != "item1"]
    return pairs.join(F.broadcast(hot), "item1", "left").select("item1", group.alias("group"), *others).repartition("item1", "group")


def pairs_in_cells(current: DataFrame) -> DataFrame:
    """The records of :func:`item_pairs` without the user, with a ``cell``, made in the task that adds them up.

    Movies are hashed into sections, and all pairs of two sections belong to
    one cell.  A user's ratings in two sections are sent to their cell as two
    lists and paired there, so an active user sends a few lists per rating
    instead of a record per pair.
    """
    section = F.pmod(F.xxhash64("movie_id"), F.lit(SECTIONS)).cast("int")
    parts = current.select("user_id", "movie_id", "rating").repartition("user_id").groupBy(
        "user_id", section.alias("section")).agg(F.collect_list(F.struct("movie_id", "rating")).alias("part"))
    met = parts.toDF("user_id", "s1", "part1").join(parts.toDF("user_id", "s2", "part2"), "user_id").where(
        (F.col("s1") < F.col("s2")) | ((F.col("s1") == F.col("s2")) & (F.size("part1") > 1)))
    dealt = met.select((F.col("s1") * SECTIONS + F.col("s2")).alias("cell"), "part1", "part2").repartition("cell")
    both = dealt.select("cell", F.inline("part1").alias("m1", "r1"), "part2").select(
        "cell", "m1", "r1", F.inline("part2").alias("m2", "r2"))
    # Within one section the lists are the same and hold every pair both ways round.
    both = both.where((F.col("m1") < F.col("m2")) | ((F.col("m1") > F.col("m2")) & (F.col("cell") % (SECTIONS + 1) != 0)))
    first = F.col("m1") < F.col("m2")
    return both.select("cell", F.least("m1", "m2").alias("item1"), F.greatest("m1", "m2").alias("item2"),
                       F.when(first, F.col("r1")).otherwise(F.col("r2")).alias("rating1"),
                       F.when(first, F.col("r2")).otherwise(F.col("r1")).alias("rating2"))


def per_pair(current: DataFrame, *sums: Column) -> DataFrame:
    """One row per movie pair with the aggregates ``sums`` of its pair records."""
    return pairs_in_cells(current).groupBy("cell", "item1", "item2").agg(*sums).drop("cell")


def co_ratings_from_pairs(pairs: DataFrame, rated: DataFrame) -> DataFrame:
    """Group pair records into one row per movie pair with its raters, by user_id descending."""
    raters = F.sort_array(F.collect_list(F.struct("user_id", "rating1", "rating2")), asc=False)
    dealt = deal_by_first_movie(pairs.select("item1", "item2", "user_id", "rating1", "rating2"), rated)
    return dealt.groupBy("item1", "group", "item2").agg(raters.cast(RATER_TYPE).alias("raters")).drop("group")


def co_ratings(current: DataFrame) -> DataFrame:
    """For every pair of movies, the users whose current ratings cover both, with the two ratings."""
    return co_ratings_from_pairs(item_pairs(current), current)


def pair_support(current: DataFrame) -> DataFrame:
    """Per movie pair, how many users currently rate both."""
    return per_pair(current, F.count(F.lit(1)).alias("n_raters"))


def top_co_rated_pairs(current: DataFrame, k: int = 100) -> DataFrame:
    """The k movie pairs with the most common raters, ranked 1..k (ties by item1, item2)."""
    support = pair_support(current)
    top = support.orderBy(F.desc("n_raters"), "item1", "item2").limit(k)
    return (top_k_per_group(top.withColumn("_all", F.lit(0)), ["_all"],
                            [F.desc("n_raters"), "item1", "item2"], k)
            .select(F.col("rank").cast("int"), "item1", "item2", "n_raters"))


def format_co_ratings(co: DataFrame) -> DataFrame:
    """Render rows as ``(item1,item2)<TAB>[(user,r1,r2),...]`` with no spaces."""
    rendered = F.transform("raters", lambda r: F.concat(F.lit("("), r["user_id"], F.lit(","),
                                                          r["rating1"].cast("string"), F.lit(","),
                                                          r["rating2"].cast("string"), F.lit(")")))
    return co.select(F.concat(F.lit("("), F.col("item1"), F.lit(","), F.col("item2"), F.lit(")\t["),
                              F.array_join(rendered, ","), F.lit("]")).alias("value"),
                     "item1", "item2")
