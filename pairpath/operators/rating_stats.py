"""Descriptive statistics and data-quality reports over the rating feed and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairpath.functions.columns import seconds_between, utc_day
from pairpath.functions.ranking import top_k_per_group


def movie_rating_stats(current: DataFrame) -> DataFrame:
    """Per movie: number, mean, least and greatest of its current ratings."""
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").cast("double").alias("mean_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def user_rating_stats(current: DataFrame) -> DataFrame:
    """Per user: number and mean of current ratings and the span of their rating times."""
    return current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").cast("double").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))


def movie_rating_histogram(current: DataFrame) -> DataFrame:
    """Per movie and rating value, how many users currently give it."""
    return current.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_users"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) for each distinct genre name of each catalogue movie."""
    return (movies.select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"))
            .where(F.col("genre").isNotNull()))


def _rated_genres(current: DataFrame, movies: DataFrame) -> DataFrame:
    # Ratings per (movie) first, then join: the join sees one row per movie, not
    # one per rating, so the popular movie does not skew it.
    per_movie = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    return per_movie.join(movie_genres(movies), "movie_id")


def genre_rating_stats(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: current ratings received, distinct movies contributing and the mean rating."""
    return _rated_genres(current, movies).groupBy("genre").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies"),
        (F.sum("s") / F.sum("n")).cast("double").alias("mean_rating"))


def top_movies_per_genre(current: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per genre the k movies with the most current ratings (ties by movie_id)."""
    rated = _rated_genres(current, movies).select("genre", "movie_id", F.col("n").alias("n_ratings"))
    return top_k_per_group(rated, ["genre"], [F.desc("n_ratings"), "movie_id"], k).select(
        "genre", F.col("rank").cast("int"), "movie_id", "n_ratings")


def daily_rating_activity(events: DataFrame) -> DataFrame:
    """Per UTC day of rated_at: events, ratings, withdrawals, distinct users and movies."""
    acts = events.dropDuplicates(["event_id"]).withColumn("day", utc_day(F.col("rated_at")))
    return acts.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"), F.count("rating").alias("n_ratings"),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("n_withdrawals"),
        F.countDistinct("user_id").alias("n_users"), F.countDistinct("movie_id").alias("n_movies"))


def late_rating_report(events: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per UTC day of arrival: events, late ones (> late_after_s), clock-skewed ones and the worst lateness."""
    acts = (events.dropDuplicates(["event_id"])
            .withColumn("day", utc_day(F.col("received_at")))
            .withColumn("lateness", seconds_between(F.col("received_at"), F.col("rated_at"))))
    return acts.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"), F.count(F.when(F.col("lateness") > late_after_s, 1)).alias("n_late"),
        F.count(F.when(F.col("lateness") < 0, 1)).alias("n_skewed"),
        F.max("lateness").cast("double").alias("max_lateness_s"))


def orphan_ratings(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie ids of the feed that the catalogue does not know, with events, users and first rating time."""
    # The anti-join runs first: the catalogue side is small and the orphans are rare,
    # so the aggregation only sees the few rows that survive.
    orphans = events.join(movies.select("movie_id"), "movie_id", "left_anti")
    return orphans.groupBy("movie_id").agg(
        F.countDistinct("event_id").alias("n_events"), F.countDistinct("user_id").alias("n_users"),
        F.min("rated_at").alias("first_rated_at"))


RATING_CHECKS = ("rating_out_of_range", "rated_after_received", "unknown_movie", "repeated_event", "late_over_1h")


def flag_rating_events(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Every feed row with a ``failed`` array naming the row-level checks it fails."""
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    joined = events.join(known, "movie_id", "left")
    failed = F.array_compact(F.array(
        F.when(F.col("rating").isNotNull() & ~F.col("rating").between(1, 10), F.lit("rating_out_of_range")),
        F.when(F.col("rated_at") > F.col("received_at"), F.lit("rated_after_received")),
        F.when(F.col("_known").isNull(), F.lit("unknown_movie")),
        F.when(seconds_between(F.col("received_at"), F.col("rated_at")) > 3600.0, F.lit("late_over_1h")),
    ))
    return joined.withColumn("failed", failed).drop("_known")


def rating_quarantine(flagged: DataFrame) -> DataFrame:
    """Rows failing a range, clock or catalogue check, with the names of the checks they fail."""
    hard = F.filter("failed", lambda c: c != F.lit("late_over_1h"))
    return flagged.withColumn("failed", hard).where(F.size("failed") > 0)


def validate_rating_events(flagged: DataFrame) -> DataFrame:
    """Counts of rows failing each check, always all five; one pass plus a distinct count."""
    row_counts = flagged.agg(
        *[F.count(F.when(F.array_contains("failed", c), 1)).alias(c) for c in RATING_CHECKS if c != "repeated_event"],
        F.count(F.lit(1)).alias("_rows"), F.countDistinct("event_id").alias("_events"))
    pairs = [F.struct(F.lit(c).alias("check"), F.col(c).alias("n_rows")) for c in RATING_CHECKS
             if c != "repeated_event"]
    pairs.append(F.struct(F.lit("repeated_event").alias("check"), (F.col("_rows") - F.col("_events")).alias("n_rows")))
    return row_counts.select(F.explode(F.array(*pairs)).alias("c")).select("c.check", "c.n_rows")


def user_retention(events: DataFrame) -> DataFrame:
    """Per week in which users began rating, how many of them are active 0, 1, 2... weeks later.

    Weeks start on Monday, UTC. The feed is first reduced to one row per user
    and week, so the window over a user never holds more rows than there are weeks.
    """
    weeks = events.select("user_id", F.trunc(utc_day(F.col("rated_at")), "week").alias("week")).distinct()
    began = F.min("week").over(Window.partitionBy("user_id")).alias("cohort_week")
    active = weeks.select("week", began).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")).agg(
        F.count(F.lit(1)).alias("n_users"))
    # All users of a cohort are active in its first week.
    everyone = F.max("n_users").over(Window.partitionBy("cohort_week"))
    return active.withColumn("share", F.col("n_users") / everyone)


def reconcile_ratings(feed: DataFrame, exported: DataFrame) -> DataFrame:
    """Ratings ``(user_id, movie_id, rating)`` that only one side has or that differ between the two."""
    keys = ["user_id", "movie_id"]
    sides = feed.select(*keys, F.col("rating").alias("feed_rating")).join(
        exported.select(*keys, F.col("rating").alias("file_rating")), keys, "full")
    status = F.when(F.col("file_rating").isNull(), "feed_only").when(
        F.col("feed_rating").isNull(), "file_only").otherwise("different")
    return sides.where(~F.col("feed_rating").eqNullSafe(F.col("file_rating"))).select(
        *keys, status.alias("status"), "feed_rating", "file_rating")
