"""Delimited text lines: typed parsing, strict failure or quarantine, and per-file validation reports.

Input lines arrive as a table ``(file, line_no, value)`` - what ``spark.read.text``
with ``_metadata.file_path`` gives for raw files (see :func:`lines_from_files`).
A line is valid when it splits (no trimming) into at least three fields and the
third is a signed 32-bit integer; later fields are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairpath.functions.columns import is_int32_text, literal_split
from pairpath.functions.dedup import latest_per_key
from pairpath.functions.ranking import number_chunks, stored
from pairpath.session import scratch_dir

RATING_DELIMITER = "::"
EDGE_DELIMITER = ","


class MalformedLineError(ValueError):
    """A strict read met a line that is not ``a<sep>b<sep>int[<sep>...]``."""

    def __init__(self, file: str, line_no: int, text: str):
        super().__init__(f"malformed line {file}:{line_no}: {text!r}")
        self.file, self.line_no, self.text = file, line_no, text


@dataclass
class ParsedLines:
    """Valid rows as a typed table, and the malformed lines set aside."""

    rows: DataFrame
    quarantine: DataFrame


def lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as ``(file, line_no, value)``.

    Each file block is read by one task in file order, so a line's number is
    its offset in its block plus the lines of the file's earlier blocks; the
    lines are stored once and never sorted or range-shuffled.
    """
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq"), "value"))
    numbered = number_chunks(stored(raw, "lines"), ["file"], "_block", "_seq", name="_pos")
    return numbered.select("file", (F.col("_pos") + 1).alias("line_no"), "value")


def _valid(fields: Column) -> Column:
    return (F.size(fields) >= 3) & is_int32_text(F.get(fields, 2))


def malformed_mask(lines: DataFrame, delimiter: str) -> DataFrame:
    fields = literal_split(F.col("value"), delimiter)
    return lines.withColumn("_fields", fields).withColumn("_valid", _valid(F.col("_fields")))


def first_malformed(lines: DataFrame, delimiter: str):
    """The malformed line with the least (file, line_no), or None; one small aggregate."""
    marked = malformed_mask(lines, delimiter).where(~F.col("_valid"))
    row = marked.agg(F.min(F.struct("file", "line_no", "value")).alias("m")).first()
    return None if row is None or row["m"] is None else row["m"]


def parse_lines(lines: DataFrame, delimiter: str, names: tuple[str, str, str], strict: bool = True,
                check_first: bool = False) -> ParsedLines:
    """Parse ``(file, line_no, value)`` lines into ``(file, line_no, names...)``.

    Strict: a malformed line fails the job.  With ``check_first`` the check is
    one up-front aggregate that names the first malformed line (least file,
    then line_no) before anything runs; otherwise the failure is raised lazily
    inside the integer column by whichever task meets a malformed line, which
    costs no extra pass.  Not strict: malformed lines are skipped and returned
    as ``quarantine (file, line_no, text)``.
    """
    a, b, c = names
    if strict and check_first:
        bad = first_malformed(lines, delimiter)
        if bad is not None:
            raise MalformedLineError(bad["file"], bad["line_no"], bad["value"])
    marked = malformed_mask(lines, delimiter)
    third = F.get(F.col("_fields"), 2).cast("int")
    if strict and not check_first:
        message = F.concat(F.lit("malformed line "), F.col("file"), F.lit(":"), F.col("line_no").cast("string"),
                           F.lit(": "), F.col("value"))
        third = F.when(F.col("_valid"), third).otherwise(F.raise_error(message).cast("int"))
        kept = marked
    else:
        kept = marked.where(F.col("_valid"))
    rows = kept.select("file", "line_no", F.get(F.col("_fields"), 0).alias(a), F.get(F.col("_fields"), 1).alias(b),
                       third.alias(c))
    quarantine = marked.where(~F.col("_valid")).select("file", "line_no", F.col("value").alias("text"))
    return ParsedLines(rows, quarantine)


def keep_quarantine(parsed: ParsedLines, strict: bool, folder: str | None = None) -> DataFrame:
    """The valid rows; unless strict, malformed lines are first written as Parquet to ``folder``.

    Without a folder they go to a fresh one named ``quarantine`` under the checkpoint root.
    """
    if not strict:
        spark = parsed.quarantine.sparkSession
        parsed.quarantine.write.parquet(folder or scratch_dir(spark, "quarantine"))
    return parsed.rows


def read_rating_lines(lines: DataFrame, strict: bool = True, check_first: bool = False) -> ParsedLines:
    """``user::movie::rating[::...]`` lines as ``(file, line_no, user_id, movie_id, rating)``."""
    return parse_lines(lines, RATING_DELIMITER, ("user_id", "movie_id", "rating"), strict, check_first)


def read_edge_lines(lines: DataFrame, strict: bool = True, check_first: bool = False) -> ParsedLines:
    """``src,dst,weight[,...]`` lines as ``(file, line_no, src, dst, weight)``."""
    return parse_lines(lines, EDGE_DELIMITER, ("src", "dst", "weight"), strict, check_first)


def validate_files(lines: DataFrame, delimiter: str) -> DataFrame:
    """Per file: line count, malformed count and the first malformed line number (NULL when none)."""
    marked = malformed_mask(lines, delimiter)
    return marked.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("_valid"), 1)).alias("n_malformed"),
        F.min(F.when(~F.col("_valid"), F.col("line_no"))).alias("first_malformed"),
    )


def last_line_wins(rows: DataFrame, keys: tuple[str, str], value: str) -> DataFrame:
    """Per key pair, the value of the valid line with the greatest (file, line_no)."""
    return latest_per_key(rows, list(keys), ["file", "line_no"], [value])
