"""Edge-list and ratings text rules: SQL models on DuckDB and small hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.errors.exceptions.base import PySparkException
from py4j.protocol import Py4JJavaError

from edgewise.plans import text_loads as tl
from edgewise.sources.text_lines import classify_edge_lines, classify_rating_lines, strict_edges, strict_ratings
from tests.compare import assert_same_rows, duck

CASES = [
    (tl.edge_list_quarantine, tl.EDGE_LIST_QUARANTINE_SQL, ["line_id"]),
    (tl.edge_file_summary, tl.EDGE_FILE_SUMMARY_SQL, ["file"]),
    (tl.edge_list_load, tl.EDGE_LIST_LOAD_SQL, ["line_id"]),
    (tl.rating_lines_quarantine, tl.RATING_LINES_QUARANTINE_SQL, ["line_id"]),
    (tl.rating_file_summary, tl.RATING_FILE_SUMMARY_SQL, ["file"]),
    (tl.ratings_load, tl.RATINGS_LOAD_SQL, ["line_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_model(spark, small_dir, fn, sql, key):
    assert_same_rows(fn(spark, small_dir), duck(small_dir, sql), key)


def _lines(spark, texts):
    rows = [(i + 1, "f.txt", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file string, line_no int, text string")


def test_edge_list_example(spark):
    lines = _lines(spark, ["# c", "1 2", "1\t2", "", "2   3 9", "3 3"])
    assert [tuple(r) for r in strict_edges(lines).collect()] == [(1, 2), (1, 2), (2, 3), (3, 3)]


def test_edge_line_reasons(spark):
    texts = ["  ７ 8\r", "+5\t-6", "9", "1,2", "- 3", "99999999999999999999 1", "1 x", "  ", "  # x 1 2",
             "12\t13\tjunk words"]
    got = {r.line_no: (r.kind, r.reason, r.src, r.dst) for r in classify_edge_lines(_lines(spark, texts)).collect()}
    assert got[1] == ("edge", None, 7, 8)
    assert got[2] == ("edge", None, 5, -6)
    assert got[3] == ("malformed", "too_few_fields", None, None)
    assert got[4] == ("malformed", "too_few_fields", None, None)
    assert got[5] == ("malformed", "not_integer", None, None)
    assert got[6] == ("malformed", "out_of_range", None, None)
    assert got[7] == ("malformed", "not_integer", None, None)
    assert got[8][0] == "blank" and got[9][0] == "comment"
    assert got[10] == ("edge", None, 12, 13)


def test_strict_edges_fail_on_malformed(spark):
    with pytest.raises((Py4JJavaError, PySparkException)):
        strict_edges(_lines(spark, ["1 2", "x y"])).collect()


def test_rating_line_rules(spark):
    texts = ["1\t2\t3.5\tx", "1\t2", "a\t2\t3", "", "1\t\t4", "1\t2\t3,5", "1\t2\tNA", "1\t2\t4.0\r",
             "1\t2\t1e0", "#1\t2\t3", "user\titem\trating", "1\t2\t4\t\t", " 1\t2\t3"]
    got = {r.line_no: (r.reason, r.rating, r.n_fields) for r in classify_rating_lines(_lines(spark, texts)).collect()}
    assert got[1] == (None, 3.5, 4)
    assert got[2][0] == "too_few_fields"
    assert got[3][0] == "bad_user"
    assert got[4][0] == "too_few_fields"
    assert got[5][0] == "bad_item"
    assert got[6][0] == "bad_rating" and got[7][0] == "bad_rating"
    assert got[8] == (None, 4.0, 3)
    assert got[9] == (None, 1.0, 3)
    assert got[10][0] == "bad_user" and got[11][0] == "bad_user"
    assert got[12] == (None, 4.0, 3)
    assert got[13][0] == "bad_user"


def test_strict_ratings_example_and_failure(spark):
    assert [tuple(r) for r in strict_ratings(_lines(spark, ["1\t2\t3.5\tx"])).collect()] == [(2, 5, 3.5)]
    for bad in (["1\t2"], ["a\t2\t3"], ["4611686018427387904\t1\t3"]):
        with pytest.raises((Py4JJavaError, PySparkException)):
            strict_ratings(_lines(spark, bad)).collect()
