"""Iterative models and whole jobs against the numpy brute-force versions (sf0.01)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from edgewise.plans import jobs
from edgewise.plans import rating_graph as rg
from edgewise.plans import text_loads as tl
from tests import brute
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def rating_edges(small_dir):
    return duck(small_dir, rg.BIPARTITE_ENCODE_SQL)


@pytest.fixture(scope="module")
def text_rating_edges(small_dir):
    return duck(small_dir, tl.RATINGS_LOAD_SQL)[["src", "dst", "rating"]]


@pytest.fixture(scope="module")
def text_follow_edges(small_dir):
    return duck(small_dir, tl.EDGE_LIST_LOAD_SQL)[["src", "dst"]]


def test_sgd(spark, small_dir, rating_edges):
    assert_same_rows(rg.sgd(spark, small_dir), brute.sgd(rating_edges, 3), ["vertex_id"], rel=1e-9)


def test_sgd_gradients_are_one_round(spark, small_dir, rating_edges):
    got = rg.sgd_gradients(spark, small_dir).select("vertex_id", "updated").withColumnRenamed("updated", "factors")
    assert_same_rows(got, brute.sgd(rating_edges, 1), ["vertex_id"], rel=1e-9)


def test_als(spark, small_dir, rating_edges):
    assert_same_rows(rg.als(spark, small_dir), brute.als(rating_edges, 3), ["vertex_id"], rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("side", ["item", "user"])
def test_als_half_steps(spark, small_dir, rating_edges, side):
    fn = rg.als_item_step if side == "item" else rg.als_user_step
    assert_same_rows(fn(spark, small_dir), brute.als_half(rating_edges, side), ["vertex_id"], rel=1e-7,
                     abs_=1e-9)


def test_svdpp(spark, small_dir, rating_edges):
    expected, _ = brute.svdpp(rating_edges, 2)
    assert_same_rows(rg.svdpp(spark, small_dir), expected, ["vertex_id"], rel=1e-9, abs_=1e-12)


def _probe_predictions(small_dir, model: pd.DataFrame, predict) -> pd.DataFrame:
    probes = duck(small_dir, "select probe_id, user_id, item_id, rating from rating_probes")
    by_id = model.set_index("vertex_id")
    preds = []
    for u, i in zip(2 * probes.user_id, 2 * probes.item_id + 1):
        preds.append(predict(by_id.loc[u], by_id.loc[i]) if u in by_id.index and i in by_id.index else None)
    pred = pd.Series(preds, dtype="float64")
    return pd.DataFrame({"probe_id": probes.probe_id, "prediction": pred, "err": probes.rating - pred})


def test_als_probe_predict(spark, small_dir, rating_edges):
    model = brute.als(rating_edges, 3)
    expected = _probe_predictions(small_dir, model,
                                  lambda u, i: float(np.clip(np.dot(u.factors, i.factors), 0, 5)))
    assert expected.prediction.isna().any() and expected.prediction.notna().any()
    assert_same_rows(rg.als_probe_predict(spark, small_dir), expected, ["probe_id"], rel=1e-7, abs_=1e-9)


def test_svdpp_probe_predict(spark, small_dir, rating_edges):
    model, mu = brute.svdpp(rating_edges, 2)
    expected = _probe_predictions(
        small_dir, model, lambda u, i: float(np.clip(mu + u.bias + i.bias + np.dot(i.v1, u.v2), 0, 5)))
    assert_same_rows(rg.svdpp_probe_predict(spark, small_dir), expected, ["probe_id"], rel=1e-9, abs_=1e-12)


def test_predict_svdpp_from_start_state(spark, small_dir, rating_edges):
    model, mu = brute.svdpp(rating_edges, 0)
    g = brute.Indexed(rating_edges.src, rating_edges.dst)
    v1, v2 = np.stack(model.v1), np.stack(model.v2)
    ys = np.zeros_like(v2)
    np.add.at(ys, g.s, v2[g.d])
    users = np.unique(g.s)
    v2[users] = v1[users] + model.norm.to_numpy()[users, None] * ys[users]
    b = model.bias.to_numpy()
    pred = np.clip(mu + b[g.s] + b[g.d] + (v1[g.d] * v2[g.s]).sum(1), 0, 5)
    expected = pd.DataFrame({"src": rating_edges.src, "dst": rating_edges.dst, "prediction": pred})
    assert_same_rows(rg.predict_svdpp(spark, small_dir), expected, None, rel=1e-9, abs_=1e-12)


def test_library_als_scores_every_probe(spark, small_dir, tmp_path):
    got = rg.als_recommender(spark, small_dir, str(tmp_path / "model")).toPandas()
    probes = duck(small_dir, "select probe_id, user_id, item_id from rating_probes")
    known = duck(small_dir, "select distinct user_id, item_id from ratings where rating is not null")
    users, items = set(known.user_id), set(known.item_id)
    merged = probes.merge(got, on="probe_id")
    assert len(merged) == len(probes) == len(got)
    expect_null = ~(merged.user_id.isin(users) & merged.item_id.isin(items))
    assert (merged.prediction.isna() == expect_null).all()
    assert np.isfinite(merged.prediction[~expect_null]).all()
    assert spark.read.parquet(str(tmp_path / "model" / "user_factors")).count() == len(users)


def test_pagerank_job(spark, small_dir, text_follow_edges, tmp_path):
    got = jobs.pagerank_job(spark, small_dir, str(tmp_path / "job"), rounds=40)
    assert_same_rows(got, brute.pagerank(text_follow_edges, 40), ["id"], rel=1e-12, abs_=1e-12)
    quarantine = spark.read.parquet(str(tmp_path / "job" / "load" / "quarantine"))
    assert quarantine.count() == len(duck(small_dir, tl.EDGE_LIST_QUARANTINE_SQL))


def test_trustrank_job(spark, small_dir, text_follow_edges, tmp_path):
    seeds = duck(small_dir, "select vertex_id, score from trust_seeds")
    got = jobs.trustrank_job(spark, small_dir, str(tmp_path / "job"), rounds=30, save_every=7)
    assert_same_rows(got, brute.trustrank(text_follow_edges, seeds, 30), ["id"], rel=1e-11, abs_=1e-12)


def test_sgd_job(spark, small_dir, text_rating_edges, tmp_path):
    got = jobs.sgd_job(spark, small_dir, str(tmp_path / "job"), rounds=12, save_every=5)
    assert_same_rows(got, brute.sgd(text_rating_edges, 12), ["vertex_id"], rel=1e-9)


def test_als_job(spark, small_dir, text_rating_edges, tmp_path):
    got = jobs.als_job(spark, small_dir, str(tmp_path / "job"), rounds=4, save_every=3)
    assert_same_rows(got, brute.als(text_rating_edges, 4), ["vertex_id"], rel=1e-7, abs_=1e-9)


def test_svdpp_job(spark, small_dir, text_rating_edges, tmp_path):
    r = jobs.SVDPP_JOB_RATE
    expected, _ = brute.svdpp(text_rating_edges, 6, r, r, r, r)
    got = jobs.svdpp_job(spark, small_dir, str(tmp_path / "job"), rounds=6)
    assert_same_rows(got, expected, ["vertex_id"], rel=1e-12, abs_=1e-12)


def test_job_resumes_from_saved_round(spark, small_dir, text_rating_edges, tmp_path):
    from edgewise.plans import factor

    folder, edges = str(tmp_path / "job"), spark.createDataFrame(text_rating_edges)
    settings = dict(save_every=4, gamma=0.001, lam=0.001)
    _, _, _, stopped = factor.saved_factor_run("sgd", edges, folder, 9, stop_after=5, **settings)
    assert stopped.last(9) == 5 and stopped.last(4) is None
    state, done, _, saved = factor.saved_factor_run("sgd", edges, folder, 9, **settings)
    assert done == 9 and saved.folder == stopped.folder
    got = state.select(state["id"].alias("vertex_id"), "factors")
    assert_same_rows(got, brute.sgd(text_rating_edges, 9), ["vertex_id"], rel=1e-9)
    saved.clear()
    assert saved.last(9) == 5  # what the stopped run left isn't this run's to delete


def test_saved_rounds_of_other_input_or_settings_are_not_taken(spark, tmp_path):
    from edgewise.plans import rank

    pairs = [(1, 2), (2, 3), (3, 1), (3, 4)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    _, done, first = rank.saved_rank_run(edges, str(tmp_path), 6, save_every=2)
    assert done == 6 and [first.last(r) for r in (5, 6, 7)] == [None, 6, 6]  # rounds before the last one are gone
    more = [*pairs, (4, 1)]
    got, _, other = rank.saved_rank_run(spark.createDataFrame(more, "src long, dst long"), str(tmp_path), 6, save_every=2)
    assert other.folder != first.folder
    assert_same_rows(got, brute.pagerank(pd.DataFrame(more, columns=["src", "dst"]), 6), ["id"], rel=1e-12)
    assert rank.saved_rank_run(edges, str(tmp_path), 6, reset=0.2)[2].folder != first.folder
    fewer, done, _ = rank.saved_rank_run(edges, str(tmp_path), 3)
    assert done == 3
    assert_same_rows(fewer, brute.pagerank(pd.DataFrame(pairs, columns=["src", "dst"]), 3), ["id"], rel=1e-12)
