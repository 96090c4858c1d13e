"""Removal of line runs that stand earlier in the corpus, from a suffix array over line ids.

Each text is a sequence of line ids. Prefix doubling names the suffixes by their first 1, 2, 4, ... lines:
the name at twice the depth is made of the names at a place and one depth further on. Suffixes with the
same name form an interval of the suffix array whose common prefix has at least that many lines. Only
members of such intervals go to the next depth, until all names are unique. The deepest interval in which
a place isn't the first gives the repeated run that starts there, and overlapping runs join up.

By default a run is judged by its words and may have any number of lines. Then suffixes are named once, by
as many lines as it takes to reach the least number of words, and the same is done backwards from each
line. Every line of a longer repeated run lies in one of these shortest runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.operators.saved import SavedTables

#: Fewest words of a repeated run that is taken out.
MIN_WORDS = 10
_WORD = r"[^\x20\x09-\x0D]+"


def _intervals(names: DataFrame, depth: int, *more: str) -> DataFrame:
    """Places whose name repeats, with whether an earlier place has the same name."""
    place = F.struct("key", "line")
    groups = names.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("name", "first")
    return names.join(groups, "name").select("key", "line", "name", *more, (F.col("first") != place).alias("later"), F.lit(depth).alias("depth"))


def _joined(names: DataFrame, ahead: int) -> DataFrame:
    """Names of two stretches, the second one `ahead` lines further on in the same text."""
    there = F.first("name").over(Window.partitionBy("key").orderBy("line").rangeBetween(ahead, ahead))
    return names.select("key", "line", "name", there.alias("next")).where("next is not null").select("key", "line", F.xxhash64("name", "next").alias("name"))


def _runs_by_lines(lines: DataFrame, min_lines: int, tables: SavedTables) -> DataFrame:
    """(key, line, end) of runs of at least min_lines lines that stand earlier."""
    level, depth = tables.save(_intervals(lines.select("key", "line", F.xxhash64("value").alias("name")), 1)), 1
    found = []
    while True:
        if depth < min_lines < 2 * depth:  # the least length lies between two depths
            found.append(tables.save(_intervals(_joined(level, min_lines - depth), min_lines)))
        if depth >= min_lines:
            found.append(level)
        level, depth = tables.save(_intervals(_joined(level, depth), 2 * depth)), 2 * depth
        if level.isEmpty():
            break
    runs = level.select("key", "line", "depth", "later").where("later")
    for part in found:
        runs = runs.union(part.select("key", "line", "depth", "later").where("later"))
    return runs.select("key", "line", (F.col("line") + F.col("depth")).alias("end"))


def _shortest(lines: Column, min_words: int, seed: int) -> Column:
    """Name, first line and end of the fewest leading lines that have min_words words; the name is null without them."""
    start = F.struct(F.lit(0).alias("words"), F.lit(seed).cast("long").alias("name"), F.lit(2**31 - 1).alias("line"), F.lit(0).alias("end"))
    run = F.aggregate(lines, start, lambda run, x: F.when(run["words"] >= min_words, run).otherwise(F.struct(
        (run["words"] + x["words"]).alias("words"), F.xxhash64(run["name"], x["name"]).alias("name"), F.least(run["line"], x["line"]).alias("line"), F.greatest(run["end"], x["end"]).alias("end"))))
    return F.struct(F.when(run["words"] >= min_words, run["name"]).alias("name"), run["line"].alias("line"), run["end"].alias("end"))


def _runs_by_words(lines: DataFrame, min_words: int, tables: SavedTables) -> DataFrame:
    """(key, line, end) of the shortest runs of at least min_words words that stand earlier."""
    order = Window.partitionBy("key").orderBy("line")
    words = lines.select("key", "line", "n_lines", F.xxhash64("value").alias("name"), F.least(F.regexp_count("value", F.lit(_WORD)), F.lit(min_words)).alias("words")).where("words > 0")
    one = F.struct("line", "end", "name", "words")
    near = words.withColumn("end", F.coalesce(F.lead("line").over(order), "n_lines")).select(
        "key", F.collect_list(one).over(order.rowsBetween(0, min_words - 1)).alias("ahead"), F.reverse(F.collect_list(one).over(order.rowsBetween(1 - min_words, 0))).alias("back"))
    runs = tables.save(near.select("key", F.explode(F.array(_shortest(F.col("ahead"), min_words, 1), _shortest(F.col("back"), min_words, 2))).alias("run")).select("key", "run.*").where("name is not null"))
    return _intervals(runs, 0, "end").where("later").select("key", "line", "end")


def repeated_line_runs(docs: DataFrame, min_lines: int | None = None, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(key, first, last): runs of lines that stand earlier in the corpus, joined where they touch.

    A run counts from min_words words on, however many lines it has; lines without a word are skipped in
    the comparison and belong to the line before. With min_lines, a run counts from so many lines on
    instead. Lines are cut at line feeds and numbered from 0; places are ordered by key and line.
    """
    tables = SavedTables(docs.sparkSession, "repeated-lines")
    cut = F.split(F.col(text), "\n", -1)
    lines = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.size(cut).alias("n_lines"), F.posexplode(cut).alias("line", "value"))
    runs = _runs_by_words(lines, max(1, min_words), tables) if min_lines is None else _runs_by_lines(lines, min_lines, tables)
    runs = runs.groupBy("key", "line").agg(F.max("end").alias("end"))
    order = Window.partitionBy("key").orderBy("line")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = runs.withColumn("run", F.when(before >= F.col("line"), 0).otherwise(1)).withColumn("run", F.sum("run").over(order))
    return marked.groupBy("key", "run").agg(F.min("line").alias("first"), (F.max("end") - 1).alias("last")).select(F.col("key").alias(key), "first", "last")


def drop_repeated_lines(docs: DataFrame, min_lines: int | None = None, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """docs with its columns, and the text without the lines of runs that stand earlier; n_lines_removed is added.

    Runs count from min_words words on, or from min_lines lines on if that is given. The first copy of
    every run stays. A null text stays null, and a text of which nothing is left becomes
    empty. Keys are expected to be unique and not null. A column named n_lines_removed is replaced.
    """
    runs = repeated_line_runs(docs, min_lines, key, text, min_words).groupBy(F.col(key).alias("key of the run")).agg(
        F.collect_list(F.struct("first", "last")).alias("runs of the text"), F.sum(F.col("last") - F.col("first") + 1).alias("lines of the runs"))
    joined = docs.drop("n_lines_removed").join(runs, F.col(key) == F.col("key of the run"), "left")
    runs_of = F.col("runs of the text")
    left = F.filter(F.split(F.col(text), "\n", -1), lambda line, i: ~F.exists(runs_of, lambda r: (r["first"] <= i) & (i <= r["last"])))
    return joined.withColumn(text, F.when(runs_of.isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))) \
        .withColumn("n_lines_removed", F.coalesce("lines of the runs", F.lit(0)).cast("long")).drop("key of the run", "runs of the text", "lines of the runs")


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that stand earlier in the corpus."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
