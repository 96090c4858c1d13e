"""The corpus pipeline's filters where documents have a null or repeated doc_id."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_row_is_judged_on_its_own(spark, tmp_path):
    # Insults are made up for the test.
    rng = random.Random(8)
    write = lambda: " ".join(f"t{rng.randrange(2000)}" for _ in range(40))
    rows = [(key, write() if key % 2 else " ".join(["blockhead", *write().split()[1:], "blockhead"]), "en", "s") for key in range(600)]
    item, copy = write(), write()
    bad = " ".join(["blockhead", *write().split()])
    clean = [write() for _ in range(3)]
    odd = [(None, bad), (7000, bad + " more"), (7000, clean[0]), (None, f"x {item} y"), (7001, f"z {item} y"), (7001, clean[1]), (7002, copy), (7002, copy + " end"), (None, clean[2])]
    rows += [(key, text, "en", "s") for key, text in odd]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(key, key % 2, 0) for key in range(500)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = docs
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, out, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        out = spark.read.parquet(f"{tmp_path}/{i}")
    left = [r["text"] for r in out.where("doc_id is null or doc_id >= 7000").collect()]
    assert out.columns == docs.columns and set(clean) <= set(left)
    assert len(left) == 4 and len([x for x in left if x.startswith(copy)]) == 1
