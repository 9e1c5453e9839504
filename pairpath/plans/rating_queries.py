"""Rating queries over the ``rating_events`` feed and the ``movies`` catalogue.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
SQL constants state the same results for DuckDB over views named after the
tables, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairpath.operators import rating_stats as stats
from pairpath.operators import rating_models as models
from pairpath.operators import (coordination, incremental, liking_patterns, ratings, recommendation_quality as quality,
                                similarity)
from pairpath.session import scratch_dir
from pairpath.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_events")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.current_ratings(_events(spark, tables_dir))


CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) AS rn
  FROM rating_events) WHERE rn = 1 AND rating IS NOT NULL
"""

CO_RATINGS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT a.movie_id AS item1, b.movie_id AS item2,
       list({{'user_id': a.user_id, 'rating1': a.rating, 'rating2': b.rating}} ORDER BY a.user_id DESC) AS raters
FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2
"""

DEDUP_RATING_EVENTS_SQL = """
SELECT event_id, user_id, movie_id, rating, rated_at, received_at, client, review FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM rating_events) WHERE rn = 1
"""

USER_PROFILES_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT user_id, map_from_entries(list(struct_pack(k := movie_id, v := rating) ORDER BY movie_id)) AS ratings
FROM cur GROUP BY user_id
"""

PROFILE_ITEMS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY movie_id) - 1 AS INTEGER) AS pos,
       movie_id, rating FROM cur
"""

ITEM_PAIRS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT a.user_id, a.movie_id AS item1, b.movie_id AS item2, a.rating AS rating1, b.rating AS rating2
FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
"""

PAIR_SUPPORT_SQL = f"""
WITH pairs AS ({ITEM_PAIRS_SQL})
SELECT item1, item2, count(*) AS n_raters FROM pairs GROUP BY 1, 2
"""

TOP_CO_RATED_PAIRS_SQL = f"""
WITH s AS ({PAIR_SUPPORT_SQL})
SELECT CAST(rank AS INTEGER) AS rank, item1, item2, n_raters FROM (
  SELECT row_number() OVER (ORDER BY n_raters DESC, item1, item2) AS rank, * FROM s) WHERE rank <= 100
"""

MOVIE_RATING_STATS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating FROM cur GROUP BY movie_id
"""

USER_RATING_STATS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating, min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at FROM cur GROUP BY user_id
"""

MOVIE_RATING_HISTOGRAM_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT movie_id, rating, count(*) AS n_users FROM cur GROUP BY movie_id, rating
"""

_GENRE_RATINGS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL}),
g AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movies)
SELECT g.genre, c.movie_id, c.rating FROM cur c JOIN g ON c.movie_id = g.movie_id WHERE g.genre IS NOT NULL
"""

GENRE_RATING_STATS_SQL = f"""
SELECT genre, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM ({_GENRE_RATINGS_SQL}) GROUP BY genre
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, n_ratings FROM (
  SELECT genre, movie_id, n_ratings,
         row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, movie_id) AS rank
  FROM (SELECT genre, movie_id, count(*) AS n_ratings FROM ({_GENRE_RATINGS_SQL}) GROUP BY 1, 2))
WHERE rank <= 10
"""

DAILY_RATING_ACTIVITY_SQL = f"""
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n_events, count(rating) AS n_ratings,
       count(*) FILTER (WHERE rating IS NULL) AS n_withdrawals, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies
FROM ({DEDUP_RATING_EVENTS_SQL}) GROUP BY 1
"""

LATE_RATING_REPORT_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE lateness > 3600) AS n_late, count(*) FILTER (WHERE lateness < 0) AS n_skewed,
       max(lateness) AS max_lateness_s
FROM (SELECT *, (epoch_us(received_at) - epoch_us(rated_at)) / 1000000.0 AS lateness
      FROM ({DEDUP_RATING_EVENTS_SQL})) GROUP BY 1
"""

ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(DISTINCT event_id) AS n_events, count(DISTINCT user_id) AS n_users,
       min(rated_at) AS first_rated_at
FROM rating_events WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

VALIDATE_RATING_EVENTS_SQL = """
SELECT 'rating_out_of_range' AS "check", count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT BETWEEN 1 AND 10) AS n_rows FROM rating_events
UNION ALL SELECT 'rated_after_received', count(*) FILTER (WHERE rated_at > received_at) FROM rating_events
UNION ALL SELECT 'unknown_movie', count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) FROM rating_events
UNION ALL SELECT 'repeated_event', count(*) - count(DISTINCT event_id) FROM rating_events
UNION ALL SELECT 'late_over_1h', count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 3600000000) FROM rating_events
"""


def dedup_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.dedup_rating_events(_events(spark, tables_dir))


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _current(spark, tables_dir)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.user_profiles(_current(spark, tables_dir))


def profile_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.profile_items(_current(spark, tables_dir))


def item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.item_pairs(_current(spark, tables_dir))


def co_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.co_ratings(_current(spark, tables_dir))


def pair_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.pair_support(_current(spark, tables_dir))


def top_co_rated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.top_co_rated_pairs(_current(spark, tables_dir), k=100)


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.movie_rating_stats(_current(spark, tables_dir))


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.user_rating_stats(_current(spark, tables_dir))


def movie_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.movie_rating_histogram(_current(spark, tables_dir))


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.genre_rating_stats(_current(spark, tables_dir), read_table(spark, tables_dir, "movies"))


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_movies_per_genre(_current(spark, tables_dir), read_table(spark, tables_dir, "movies"), k=10)


def daily_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.daily_rating_activity(_events(spark, tables_dir))


def late_rating_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.late_rating_report(_events(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.orphan_ratings(_events(spark, tables_dir), read_table(spark, tables_dir, "movies"))


def validate_rating_events(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Check counts; failing rows are first written to ``quarantine_path``, by default under the checkpoint root."""
    flagged = stats.flag_rating_events(_events(spark, tables_dir), read_table(spark, tables_dir, "movies"))
    stats.rating_quarantine(flagged).write.parquet(quarantine_path or scratch_dir(spark, "quarantine"))
    return stats.validate_rating_events(flagged)


_PAIR_MOMENTS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL})
SELECT a.movie_id AS item1, b.movie_id AS item2, count(*) AS n_common,
       sum(a.rating::BIGINT) AS s1, sum(b.rating::BIGINT) AS s2,
       sum(a.rating::BIGINT * a.rating) AS s11, sum(b.rating::BIGINT * b.rating) AS s22,
       sum(a.rating::BIGINT * b.rating) AS s12
FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2
"""

ITEM_COSINE_SIMILARITY_SQL = f"""
SELECT item1, item2, n_common,
       CASE WHEN s11 <> 0 AND s22 <> 0 THEN s12 / (sqrt(s11::DOUBLE) * sqrt(s22::DOUBLE)) END AS cosine
FROM ({_PAIR_MOMENTS_SQL})
"""

ITEM_PEARSON_SIMILARITY_SQL = f"""
SELECT item1, item2, n_common,
       CASE WHEN n_common >= 2 AND v1 <> 0 AND v2 <> 0 THEN cov::DOUBLE / (sqrt(v1::DOUBLE) * sqrt(v2::DOUBLE)) END
       AS pearson
FROM (SELECT *, n_common * s12 - s1 * s2 AS cov, n_common * s11 - s1 * s1 AS v1, n_common * s22 - s2 * s2 AS v2
      FROM ({_PAIR_MOMENTS_SQL}))
"""

_DIRECTED_SIMILARITIES_SQL = f"""
WITH s AS (SELECT * FROM ({ITEM_COSINE_SIMILARITY_SQL}) WHERE n_common >= 3 AND cosine IS NOT NULL)
SELECT item1 AS movie_id, item2 AS other_movie_id, cosine, n_common FROM s
UNION ALL SELECT item2, item1, cosine, n_common FROM s
"""

SIMILAR_ITEMS_TOP_K_SQL = f"""
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_movie_id, cosine, n_common FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id
                               ORDER BY round(cosine, 9) DESC, n_common DESC, other_movie_id) AS rank
  FROM ({_DIRECTED_SIMILARITIES_SQL})) WHERE rank <= 10
"""

ITEM_BASED_RECOMMENDATIONS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL}),
sims AS (SELECT movie_id AS j, other_movie_id AS movie_id, cosine AS sim FROM ({_DIRECTED_SIMILARITIES_SQL})),
scored AS (
  SELECT c.user_id, s.movie_id, sum(s.sim * c.rating) / sum(abs(s.sim)) AS score
  FROM cur c JOIN sims s ON c.movie_id = s.j GROUP BY 1, 2 HAVING sum(abs(s.sim)) > 0),
cand AS (SELECT * FROM scored s WHERE NOT EXISTS (
  SELECT 1 FROM cur c WHERE c.user_id = s.user_id AND c.movie_id = s.movie_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank FROM cand)
WHERE rank <= 10
"""


def item_cosine_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.item_cosine_similarity(_current(spark, tables_dir))


def item_pearson_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.item_pearson_similarity(_current(spark, tables_dir))


def similar_items_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_items_top_k(_current(spark, tables_dir), k=10, min_common=3)


def item_based_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.item_based_recommendations(_current(spark, tables_dir), k=10, min_common=3)


BASELINE_RATING_PREDICTOR_SQL = f"""
WITH u AS (SELECT * FROM ({CURRENT_RATINGS_SQL}) WHERE rating BETWEEN 1 AND 10),
g AS (SELECT avg(rating) AS mu, count(*) AS n FROM u),
m AS (SELECT movie_id, count(*) AS n, sum(rating - (SELECT mu FROM g)) / (25 + count(*)) AS bm FROM u GROUP BY 1),
us AS (SELECT user_id, count(*) AS n, sum(rating - (SELECT mu FROM g) - m.bm) / (10 + count(*)) AS bu
       FROM u JOIN m USING (movie_id) GROUP BY 1)
SELECT 'global' AS kind, '' AS id, n, mu AS value FROM g
UNION ALL SELECT 'movie', movie_id, n, bm FROM m
UNION ALL SELECT 'user', user_id, n, bu FROM us
"""

APPROX_TOP_MOVIES_SQL = """
SELECT movie_id, count(DISTINCT event_id) AS est_events FROM rating_events GROUP BY 1
ORDER BY est_events DESC, movie_id LIMIT 20
"""


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.approx_distinct_raters(_events(spark, tables_dir))


def approx_daily_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.approx_daily_distinct_users(_events(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.approx_rating_quantiles(_current(spark, tables_dir))


def approx_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.approx_top_movies(_events(spark, tables_dir), k=20)


def baseline_rating_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.baseline_rating_predictor(_current(spark, tables_dir), lm=25.0, lu=10.0)


def als_factorization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.als_factorization(_current(spark, tables_dir))


def minhash_similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.minhash_similar_items(_current(spark, tables_dir), threshold=0.5, min_raters=20)


CURRENT_RATINGS_MERGE_SQL = CURRENT_RATINGS_SQL


def current_ratings_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Current ratings maintained by daily arrival batches; ``store_dir`` keeps the stored table between runs."""
    store_dir = store_dir or scratch_dir(spark, "current_ratings_merge")
    return incremental.current_ratings_merge(_events(spark, tables_dir), store_dir)


CO_RATINGS_INCREMENTAL_SQL = CO_RATINGS_SQL


def co_ratings_incremental(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Co-ratings maintained by daily arrival batches; ``store_dir`` keeps the stored tables between runs."""
    store_dir = store_dir or scratch_dir(spark, "co_ratings_incremental")
    return incremental.co_ratings_incremental(_events(spark, tables_dir), store_dir)


USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', rated_at)) AS DATE) AS week
           FROM rating_events),
c AS (SELECT week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM w),
n AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, count(*) AS n_users FROM c GROUP BY 1, 2)
SELECT cohort_week, week_no, n_users, n_users / first_value(n_users) OVER (PARTITION BY cohort_week ORDER BY week_no)
FROM n
"""


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.user_retention(_events(spark, tables_dir))


def movie_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return liking_patterns.movie_association_rules(_current(spark, tables_dir))


def frequent_rating_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return liking_patterns.frequent_rating_sequences(_events(spark, tables_dir))


COORDINATED_RATERS_SQL = f"""
WITH RECURSIVE cur AS ({CURRENT_RATINGS_SQL}),
partner AS (
  SELECT a.user_id AS a, b.user_id AS b FROM cur a JOIN cur b
    ON a.movie_id = b.movie_id AND a.rating = b.rating AND a.user_id <> b.user_id
    AND abs(epoch_us(a.rated_at) - epoch_us(b.rated_at)) <= 21600000000
  GROUP BY 1, 2 HAVING count(*) >= 2),
joined(a, b) AS (
  SELECT a, a FROM partner
  UNION
  SELECT joined.a, partner.b FROM joined JOIN partner ON partner.a = joined.b),
named AS (SELECT a, min(b) AS group_id FROM joined GROUP BY a)
SELECT a AS user_id, group_id, count(*) AS n_partners FROM partner JOIN named USING (a) GROUP BY 1, 2
"""


def coordinated_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who at least twice gave a movie the same rating as another user within six hours."""
    return coordination.coordinated_raters(_current(spark, tables_dir), max_gap_hours=6, min_common=2)


_TRAINING_SQL = """
SELECT user_id, movie_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) AS rn
  FROM rating_events WHERE rated_at < TIMESTAMPTZ '2026-06-01 00:00:00+00') WHERE rn = 1 AND rating IS NOT NULL
"""

RECOMMENDATION_QUALITY_SQL = f"""
WITH t AS MATERIALIZED ({_TRAINING_SQL}),
new AS MATERIALIZED (
  SELECT DISTINCT user_id, movie_id FROM rating_events e
  WHERE rated_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND rating IS NOT NULL AND user_id IN (SELECT user_id FROM t)
    AND NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = e.user_id AND t.movie_id = e.movie_id)),
u AS (SELECT DISTINCT user_id FROM new),
s AS (SELECT a.movie_id AS m, b.movie_id AS j,
             sum(a.rating::DOUBLE * b.rating) / (sqrt(sum(a.rating::DOUBLE * a.rating)) * sqrt(sum(b.rating::DOUBLE * b.rating))) AS s
      FROM t a JOIN t b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2
      HAVING count(*) >= 3 AND sum(a.rating::DOUBLE * a.rating) > 0 AND sum(b.rating::DOUBLE * b.rating) > 0),
scores AS (
  SELECT 'item_based' AS method, user_id, s.m AS movie_id, round(sum(s * rating) / sum(abs(s)), 9) AS score
  FROM t JOIN u USING (user_id) JOIN s ON s.j = t.movie_id GROUP BY ALL HAVING sum(abs(s)) > 0
  UNION ALL
  SELECT 'popular', user_id, movie_id, n FROM u, (SELECT movie_id, count(*) AS n FROM t GROUP BY 1)),
top AS (SELECT * FROM scores WHERE NOT EXISTS (
          SELECT 1 FROM t WHERE t.user_id = scores.user_id AND t.movie_id = scores.movie_id)
        QUALIFY row_number() OVER (PARTITION BY method, user_id ORDER BY score DESC, movie_id) <= 10),
hits AS (SELECT method, count(*) AS n_hits, count(DISTINCT user_id) AS lucky FROM top JOIN new USING (user_id, movie_id) GROUP BY 1)
SELECT method, (SELECT count(*) FROM u) AS n_users, CAST(coalesce(n_hits, 0) AS BIGINT) AS n_hits,
       coalesce(lucky, 0) / nullif((SELECT count(*) FROM u), 0) AS hit_rate
FROM (VALUES ('popular'), ('item_based')) AS v(method) LEFT JOIN hits USING (method)
"""


def recommendation_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.recommendation_quality(_events(spark, tables_dir))
