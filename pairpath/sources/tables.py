"""Reading the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the input tables; reading with them avoids inference and
# rejects files whose columns do not fit.
RATING_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("review", T.StringType()),
])

LINKS_SCHEMA = T.StructType([
    T.StructField("link_id", T.LongType()),
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("changed_at", T.TimestampType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("added_at", T.TimestampType()),
])

ROUTE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "rating_events": RATING_EVENTS_SCHEMA,
    "rating_lines": TEXT_LINES_SCHEMA,
    "edge_lines": TEXT_LINES_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "links": LINKS_SCHEMA,
    "route_requests": ROUTE_REQUESTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
