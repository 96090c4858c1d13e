"""Published tables over raw edge-list and ratings text (``follow_lines``, ``rating_lines``).

Strict scans, quarantine lists, per-file load reports and the load jobs that
write typed tables plus a quarantine table. SQL models of the line rules for
DuckDB sit next to the functions (``<FUNCTION>_SQL``); they spell out the
same rules in DuckDB's dialect, including the Unicode digit mapping.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.text import _digit_table, edge_line_fields, rating_line_fields
from edgewise.operators.iterate import materialize, scratch_folder
from edgewise.operators.saved import SavedTables
from edgewise.sources.sink import write_and_read_back, write_result
from edgewise.sources.tables import read_table
from edgewise.sources.text_lines import (classify_edge_lines, classify_rating_lines, edge_quarantine,
                                         number_lines, rating_quarantine, read_text_files, strict_edges,
                                         strict_ratings, valid_edges, valid_rating_edges)

log = logging.getLogger(__name__)


def follow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follow_lines").select("line_id", "file", "line_no", "text")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines").select("line_id", "file", "line_no", "text")


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


# ---------------------------------------------------------------------------
# Edge-list text


def edge_list_strict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge of the edge-list text; fails as soon as a malformed line is read."""
    return strict_edges(follow_lines(spark, data_dir))


def edge_list_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed edge-list line with its location and reason."""
    return edge_quarantine(classify_edge_lines(follow_lines(spark, data_dir)))


def edge_file_report(lines: DataFrame) -> DataFrame:
    c = classify_edge_lines(lines)
    k = F.col("kind")
    return (c.groupBy("file")
            .agg(F.count(F.lit(1)).alias("lines"), _count(k == "edge").alias("edges"),
                 _count(k == "comment").alias("comments"), _count(k == "blank").alias("blanks"),
                 _count(k == "malformed").alias("malformed"),
                 _count((k == "edge") & (F.col("src") == F.col("dst"))).alias("self_loops")))


def edge_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, edges, comments, blanks, malformed lines and self-loops."""
    return edge_file_report(follow_lines(spark, data_dir))


@dataclass
class EdgeLoad:
    edges: DataFrame        # line_id, src, dst (read back from the written table)
    quarantine: DataFrame   # line_id, file, line_no, text, reason
    report: dict[str, int]  # edges, skipped, malformed


def load_edge_list(lines: DataFrame, folder: str) -> EdgeLoad:
    """Parse edge-list lines, write ``folder/edges``, ``folder/quarantine`` and the counts in ``folder/report``.

    The classified lines are cached once so the two writes and the report
    read the text a single time.
    """
    classified = materialize(classify_edge_lines(lines))
    edges = write_and_read_back(valid_edges(classified), f"{folder}/edges")
    quarantine = write_and_read_back(edge_quarantine(classified), f"{folder}/quarantine")
    row = classified.agg(_count(F.col("kind") == "edge").alias("edges"),
                         _count(F.col("kind").isin("blank", "comment")).alias("skipped"),
                         _count(F.col("kind") == "malformed").alias("malformed")).first()
    classified.unpersist()
    report = row.asDict()
    write_result(lines.sparkSession.createDataFrame([row]), f"{folder}/report")
    log.info("edge-list load into %s: %s", folder, report)
    return EdgeLoad(edges, quarantine, report)


def edge_list_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load job over the edge-list text; returns the written edge table (line_id, src, dst)."""
    folder = folder or scratch_folder(spark, "edge-load")
    return load_edge_list(follow_lines(spark, data_dir), folder).edges


# ---------------------------------------------------------------------------
# Ratings text


def ratings_strict_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded rating edges of the ratings text; fails on the first rejected line."""
    return strict_ratings(rating_lines(spark, data_dir))


def rating_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings line the reader rejects, with its location and reason."""
    return rating_quarantine(classify_rating_lines(rating_lines(spark, data_dir)))


def rating_file_report(lines: DataFrame) -> DataFrame:
    c = classify_rating_lines(lines)
    v = F.col("valid")
    r = F.col("rating")
    return (c.groupBy("file")
            .agg(F.count(F.lit(1)).alias("lines"), _count(v).alias("valid"), _count(~v).alias("rejected"),
                 _count(F.col("blank")).alias("blank"),
                 _count(v & (F.col("n_fields") > 3)).alias("extra_fields"),
                 _count(v & ((r < 0) | (r > 5))).alias("out_of_range")))


def rating_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, valid, rejected, blank, lines with extra fields, out-of-range ratings."""
    return rating_file_report(rating_lines(spark, data_dir))


@dataclass
class RatingLoad:
    edges: DataFrame        # line_id, user_id, item_id, rating, src, dst
    quarantine: DataFrame   # line_id, file, line_no, text, reason
    report: dict[str, int]  # valid, rejected


def load_ratings(lines: DataFrame, folder: str) -> RatingLoad:
    """Parse ratings lines, write ``folder/ratings``, ``folder/quarantine`` and the counts in ``folder/report``."""
    classified = materialize(classify_rating_lines(lines))
    edges = write_and_read_back(valid_rating_edges(classified), f"{folder}/ratings")
    quarantine = write_and_read_back(rating_quarantine(classified), f"{folder}/quarantine")
    row = classified.agg(_count(F.col("valid")).alias("valid"),
                         _count(~F.col("valid")).alias("rejected")).first()
    classified.unpersist()
    report = row.asDict()
    write_result(lines.sparkSession.createDataFrame([row]), f"{folder}/report")
    log.info("ratings load into %s: %s", folder, report)
    return RatingLoad(edges, quarantine, report)


def ratings_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load job over the ratings text; returns the written rating edge table."""
    folder = folder or scratch_folder(spark, "ratings-load")
    return load_ratings(rating_lines(spark, data_dir), folder).edges


# ---------------------------------------------------------------------------
# Folders of text files


def load_files(spark: SparkSession, path: str, folder: str, fields: dict[str, Column], rejected: Column, skipped: Column,
               named_by: str | None = None) -> DataFrame:
    """Parse all text files under ``path``; write ``folder/accepted``, ``folder/quarantine`` and ``folder/report``.

    ``fields`` are the typed columns of a line, a reason among them; ``rejected`` and ``skipped`` say which lines are
    which. Returns (file, line_no, fields) of all lines that aren't skipped. The text is read once: what is saved
    of a line before it has its number are its typed fields, and the text only where it is rejected.
    """
    tables = SavedTables(spark, "lines")
    read = read_text_files(spark, path, named_by).withColumns({**fields, "rejected": rejected, "skipped": skipped})
    saved = tables.save(read.withColumn("text", F.when(F.col("rejected"), F.col("text"))))
    lines = number_lines(saved).where("not skipped")
    kept = ["file", "line_no", *fields]
    accepted = write_and_read_back(lines.where("not rejected").select(kept), f"{folder}/accepted")
    quarantine = write_and_read_back(lines.where("rejected").select(*kept, "text"), f"{folder}/quarantine")
    write_result(saved.groupBy("file").agg(F.count("*").alias("lines"), _count(F.col("skipped")).alias("skipped"),
                                           _count(F.col("rejected")).alias("rejected")), f"{folder}/report")
    tables.drop(saved)
    return accepted.unionByName(quarantine.select(kept))


def load_edge_files(spark: SparkSession, path: str, folder: str | None = None, named_by: str | None = None) -> DataFrame:
    """Load job over a folder of edge-list files: (file, line_no, src, dst, reason) of every line that isn't skipped."""
    f = edge_line_fields(F.col("text"))
    return load_files(spark, path, folder or scratch_folder(spark, "edge-files"), {k: f[k] for k in ("src", "dst", "reason")},
                      f["kind"] == "malformed", f["kind"].isin("blank", "comment"), named_by)


def load_rating_files(spark: SparkSession, path: str, folder: str | None = None, named_by: str | None = None) -> DataFrame:
    """Load job over a folder of ratings dumps: (file, line_no, user, item, rating, reason) of every line."""
    f = rating_line_fields(F.col("text"))
    return load_files(spark, path, folder or scratch_folder(spark, "rating-files"),
                      {k: f[k] for k in ("user", "item", "rating", "reason")}, ~f["valid"], F.lit(False), named_by)


# ---------------------------------------------------------------------------
# SQL models of the line rules (DuckDB dialect)


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _int_ok(f: str) -> str:
    return f"coalesce(regexp_full_match({f}, '[+-]?\\p{{Nd}}+'), false)"


def _int_val(f: str) -> str:
    src, dst = _digit_table()
    return f"try_cast(translate({f}, {_sql_str(src)}, {_sql_str(dst)}) as bigint)"


def _int_status(f: str) -> str:
    return (f"case when {f} is null or not {_int_ok(f)} then 'not_integer' "
            f"when {_int_val(f)} is null then 'out_of_range' else 'ok' end")


_EDGE_CLASSIFIED = f"""
with t as (select line_id, file, line_no, text,
                  regexp_replace(text, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') as tt
           from follow_lines),
f as (select *, string_split_regex(tt, '[ \\t\\n\\x0B\\f\\r]+') as fs from t),
g as (select *, len(fs) as n, fs[1] as f0, fs[2] as f1 from f),
h as (select *, {_int_status('f0')} as s0, {_int_status('f1')} as s1 from g),
c as (select line_id, file, line_no, text, f0, f1,
             case when tt = '' then 'blank' when starts_with(tt, '#') then 'comment'
                  when n < 2 then 'malformed' when s0 <> 'ok' or s1 <> 'ok' then 'malformed'
                  else 'edge' end as kind,
             case when n < 2 then 'too_few_fields' when s0 <> 'ok' then s0 when s1 <> 'ok' then s1 end as reason
      from h)
"""

EDGE_LIST_QUARANTINE_SQL = _EDGE_CLASSIFIED + """
select line_id, file, line_no, text, reason from c where kind = 'malformed'
"""

EDGE_FILE_SUMMARY_SQL = _EDGE_CLASSIFIED + f"""
select file, count(*) as lines, count(*) filter (where kind = 'edge') as edges,
       count(*) filter (where kind = 'comment') as comments, count(*) filter (where kind = 'blank') as blanks,
       count(*) filter (where kind = 'malformed') as malformed,
       count(*) filter (where kind = 'edge' and {_int_val('f0')} = {_int_val('f1')}) as self_loops
from c group by file
"""

EDGE_LIST_LOAD_SQL = _EDGE_CLASSIFIED + f"""
select line_id, {_int_val('f0')} as src, {_int_val('f1')} as dst from c where kind = 'edge'
"""

#: Every line with its kind; src, dst and reason as a load job gives them.
EDGE_LINES_SQL = _EDGE_CLASSIFIED + f""",
typed as (select line_id, file, line_no, kind, case when kind = 'edge' then {_int_val('f0')} end as src,
                 case when kind = 'edge' then {_int_val('f1')} end as dst, case when kind = 'malformed' then reason end as reason from c)
"""

_RATING_CLASSIFIED = f"""
with t as (select line_id, file, line_no, text,
                  string_split(regexp_replace(text, '\\t+$', ''), chr(9)) as fs from rating_lines),
g as (select *, len(fs) as n, fs[1] as f0, fs[2] as f1,
             regexp_replace(fs[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') as f2 from t),
h as (select *, case when regexp_full_match(f2,
             '[+-]?(NaN|Infinity|(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))')
             then try_cast(regexp_replace(f2, '[fFdD]$', '') as double) end as r from g),
c as (select line_id, file, line_no, text, n, r, f0, f1,
             case when n < 3 then 'too_few_fields' when {_int_status('f0')} <> 'ok' then 'bad_user'
                  when {_int_status('f1')} <> 'ok' then 'bad_item' when r is null then 'bad_rating' end as reason
      from h)
"""

RATING_LINES_QUARANTINE_SQL = _RATING_CLASSIFIED + """
select line_id, file, line_no, text, reason from c where reason is not null
"""

RATING_FILE_SUMMARY_SQL = _RATING_CLASSIFIED + """
select file, count(*) as lines, count(*) filter (where reason is null) as valid,
       count(*) filter (where reason is not null) as rejected,
       count(*) filter (where regexp_full_match(text, '[ \\t\\n\\x0B\\f\\r]*')) as blank,
       count(*) filter (where reason is null and n > 3) as extra_fields,
       count(*) filter (where reason is null and (r < 0 or r > 5)) as out_of_range
from c group by file
"""

RATINGS_LOAD_SQL = _RATING_CLASSIFIED + f"""
select line_id, {_int_val('f0')} as user_id, {_int_val('f1')} as item_id, r as rating,
       2 * {_int_val('f0')} as src, 2 * {_int_val('f1')} + 1 as dst
from c where reason is null
"""
