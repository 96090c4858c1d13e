"""Edge-list and ratings text as typed tables.

Input is a table of text lines ``(line_id, file, line_no, text)``, or a folder
of text files, whose lines are numbered here. Every line is
classified by the rules in ``edgewise.functions.text`` with column
expressions, so parsing runs inside Spark's generated code, partition by
partition, with no Python per row.

Two reading modes:

* strict readers (``strict_edges``, ``strict_ratings``) return the typed
  rows, and the job fails when any line is malformed, the way a loader
  without validation behaves;
* validating readers keep the good rows and route the rest to a quarantine
  table with file, line number and reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.functions.text import edge_line_fields, rating_line_fields
from edgewise.sources.tables import item_vertex, user_vertex

LINE_COLUMNS = ("line_id", "file", "line_no", "text")


def read_text_files(spark: SparkSession, path: str, named_by: str | None = None) -> DataFrame:
    """Lines of the text files under a folder, each with its split of the file: (file, path, split, place, text).

    A line ends with LF, CR or CRLF. ``file`` is the file's path, or the value of the partition column ``named_by``
    in a folder with one file for each of its values. ``split`` is where the part of the file that a task read begins,
    and ``place`` grows from line to line within it. Both depend on how files are split for reading, so they are
    of use only in rows that were saved: ``number_lines`` turns them into line numbers.
    """
    columns = "value string" + (f", `{named_by}` string" if named_by else "")
    name = F.col(f"`{named_by}`") if named_by else F.col("_metadata.file_path")
    return spark.read.schema(columns).text(path).select(
        name.alias("file"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("text"))


def number_lines(saved: DataFrame) -> DataFrame:
    """Saved lines with ``line_no``, counted from 1 in each file, in place of path, split and place.

    A line's number is the number of lines in earlier splits of its file plus its place in the own one. ``saved`` must
    hold every line that was read. There is one row a split to sum up, so no file's lines are ever gathered.
    """
    splits = saved.groupBy("path", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    rest = [c for c in saved.columns if c not in ("file", "path", "split", "place")]
    return saved.join(before, ["path", "split"]).select("file", (F.col("place") + F.col("shift")).alias("line_no"), *rest)


def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Lines with kind ('blank' | 'comment' | 'edge' | 'malformed'), reason, src, dst."""
    f = edge_line_fields(F.col("text"))
    return lines.select(*LINE_COLUMNS, *[c.alias(k) for k, c in f.items()])


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Lines with valid, reason, user, item, rating, n_fields, blank."""
    f = rating_line_fields(F.col("text"))
    return lines.select(*LINE_COLUMNS, *[c.alias(k) for k, c in f.items()])


def _where(c: DataFrame) -> Column:
    return F.concat(F.coalesce(F.col("file"), F.lit("?")), F.lit(":"),
                    F.coalesce(F.col("line_no").cast("string"), F.lit("?")))


def strict_edges(lines: DataFrame) -> DataFrame:
    """(src, dst) of every edge line; the job fails on the first malformed line, whatever columns are read."""
    c = classify_edge_lines(lines).where(F.col("kind").isin("edge", "malformed"))
    fail = F.raise_error(F.concat(F.lit("malformed edge-list line at "), _where(c),
                                  F.lit(" ("), F.col("reason"), F.lit(")")))
    sound = F.when(F.col("kind") == "malformed", fail.cast("boolean")).otherwise(True)
    return c.where(sound).select("src", "dst")


def edge_quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "malformed").select(*LINE_COLUMNS, "reason")


def strict_ratings(lines: DataFrame) -> DataFrame:
    """Encoded rating edges (src = 2*user, dst = 2*item+1, rating); any rejected line fails the job."""
    c = classify_rating_lines(lines)
    fail = F.raise_error(F.concat(F.lit("malformed ratings line at "), _where(c),
                                  F.lit(" ("), F.col("reason"), F.lit(")")))
    sound = F.when(~F.col("valid"), fail.cast("boolean")).otherwise(True)
    return c.where(sound).select(user_vertex(F.col("user")).alias("src"), item_vertex(F.col("item")).alias("dst"),
                    F.col("rating"))


def rating_quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(~F.col("valid")).select(*LINE_COLUMNS, "reason")


def valid_rating_edges(classified: DataFrame) -> DataFrame:
    """Accepted ratings lines with provenance and bipartite-encoded ids."""
    return (classified.where(F.col("valid"))
            .select("line_id", F.col("user").alias("user_id"), F.col("item").alias("item_id"), "rating",
                    user_vertex(F.col("user")).alias("src"), item_vertex(F.col("item")).alias("dst")))


def valid_edges(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "edge").select("line_id", "src", "dst")
