"""Movies that many users like together, or one after the other."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpath.functions.ranking import stored


def _least_share(share: str, n: int) -> float:
    """The limit for the miners that admits exactly the counts of at least ``share`` of ``n`` users.

    They take a double; half a user less than the least such count keeps its rounding from mattering.
    """
    least = -(-Fraction(share) * n // 1)
    return max(float(least) - 0.5, 0.0) / n


def movie_association_rules(current: DataFrame, min_rating: int = 8, min_support: str = "0.02",
                            min_confidence: str = "0.5") -> DataFrame:
    """Rules ``antecedent`` -> ``consequent`` from every set of movies that ``min_support`` of the users like.

    ``current`` has the users' current ratings ``(user_id, movie_id, rating)``;
    a user who likes nothing counts among the users. The shares are decimal
    numbers in text, so that limits are compared exactly. Frequent sets of any
    size are mined by FP-growth, which splits the users' lists by movie over
    the cluster.
    """
    liked = F.collect_list(F.when(F.col("rating") >= min_rating, F.col("movie_id"))).alias("items")
    users = stored(current.groupBy("user_id").agg(liked).select("items"), "association_rules")
    n = users.count()
    empty = "antecedent array<string>, consequent string, n_users long, confidence double, lift double"
    if not n:
        return users.sparkSession.createDataFrame([], empty)
    model = FPGrowth(itemsCol="items", minSupport=_least_share(min_support, n)).fit(users)
    sets = stored(model.freqItemsets.select(F.sort_array("items").alias("items"), "freq"), "association_rules")
    rules = sets.where("size(items) > 1").select("items", F.col("freq").alias("n_users"), F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "n_users")
    alone = sets.where("size(items) = 1").select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent"))
    counted = rules.join(sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent")), "antecedent")
    limit = Fraction(min_confidence)
    sure = counted.where(F.col("n_users") * limit.denominator >= F.col("n_antecedent") * limit.numerator)
    confidence = F.col("n_users") / F.col("n_antecedent")
    return sure.join(alone, "consequent").select("antecedent", "consequent", "n_users", confidence.alias("confidence"),
                                                 (confidence / (F.col("n_consequent") / F.lit(n))).alias("lift"))


def frequent_rating_sequences(events: DataFrame, min_rating: int = 8, min_support: str = "0.02") -> DataFrame:
    """``(movies, n_users)``: the orders in which ``min_support`` of the users came to like two or more movies.

    A user comes to like a movie with the first rating of ``min_rating`` or
    more; movies liked at the same moment have no order. Patterns are mined by
    prefix projection over the cluster.
    """
    first = events.where(F.col("rating") >= min_rating).groupBy("user_id", "movie_id").agg(F.min("rated_at").alias("at"))
    together = first.groupBy("user_id", "at").agg(F.collect_list("movie_id").alias("movies"))
    lists = together.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("at", "movies"))).alias("steps"))
    users = stored(lists.select(F.col("steps.movies").alias("sequence")), "rating_sequences")
    n = users.count()
    if not n:
        return users.sparkSession.createDataFrame([], "movies array<string>, n_users long")
    found = PrefixSpan(minSupport=_least_share(min_support, n), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(users)
    single = F.forall("sequence", lambda step: F.size(step) == 1) & (F.size("sequence") > 1)
    return found.where(single).select(F.flatten("sequence").alias("movies"), F.col("freq").alias("n_users"))
