"""Load jobs over folders of text files: line numbers do not depend on how files are split for reading."""

from __future__ import annotations

import re

import pytest

from edgewise.plans import text_loads
from edgewise.sources.text_lines import classify_edge_lines


@pytest.fixture
def split_bytes(spark):
    """Sets how many bytes of a file one task reads at most."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    yield lambda size: [spark.conf.set(n, v) for n, v in zip(names, (size, 1))]
    for n, v in before.items():
        spark.conf.set(n, v)


#: Made-up files with every kind of line end, skipped and malformed lines, and long lines that span several splits.
FILES = {"one.txt": "# head\n1 2\r\n\r\n3 4\r5\n" + "6 7 " + "x" * 900 + "\n" + "8 ９\n" * 60, "two.txt": "".join(f"{i} {i + 1}\n" for i in range(100)) + "last one", "empty.txt": ""}


@pytest.mark.parametrize("size", [311, 10**8])
def test_edges_and_rejected_lines_have_their_numbers(spark, tmp_path, split_bytes, size):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    split_bytes(size)
    rows = text_loads.load_edge_files(spark, str(tmp_path), str(tmp_path / "_loaded")).collect()
    lines = [(name, i, line) for name, text in FILES.items() for i, line in enumerate(re.split("\r\n|\r|\n", text)[:None if text[-1:] not in "\r\n" else -1], 1)]
    typed = classify_edge_lines(spark.createDataFrame([(0, *x) for x in lines], "line_id long, file string, line_no int, text string"))
    expected = {(r["file"], r["line_no"], r["src"], r["dst"], r["reason"]) for r in typed.where("kind in ('edge', 'malformed')").collect()}
    assert len(rows) == len(expected) and {(r["file"].rsplit("/", 1)[-1], *r[1:]) for r in rows} == expected
    rejected = spark.read.parquet(str(tmp_path / "_loaded/quarantine")).collect()
    assert {(r["line_no"], r["text"], r["reason"]) for r in rejected} == {(5, "5", "too_few_fields"), (101, "last one", "not_integer")}
    report = spark.read.parquet(str(tmp_path / "_loaded/report")).collect()
    assert sum(r["lines"] for r in report) == len(lines) and sum(r["skipped"] for r in report) == 2


def test_ratings_files(spark, tmp_path, split_bytes):
    (tmp_path / "dump.tsv").write_text("1\t2\t3.5\n\nuser\titem\trating\n7\t8\t4\textra\n")
    split_bytes(20)
    rows = text_loads.load_rating_files(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 1, 2, 3.5, None), (2, None, None, None, "too_few_fields"), (3, None, None, None, "bad_user"), (4, 7, 8, 4.0, None)]
