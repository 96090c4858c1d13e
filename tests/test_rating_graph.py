"""Rating-graph tables against their SQL models on DuckDB (sf0.01)."""

from __future__ import annotations

import pytest

from edgewise.plans import rating_graph as rg
from tests.compare import assert_same_rows, duck

CASES = [
    (rg.bipartite_encode, rg.BIPARTITE_ENCODE_SQL, None),
    (rg.bipartite_decode, rg.BIPARTITE_DECODE_SQL, ["vertex_id"]),
    (rg.rating_graph_counts, rg.RATING_GRAPH_COUNTS_SQL, None),
    (rg.global_mean, rg.GLOBAL_MEAN_SQL, None),
    (rg.factor_init, rg.FACTOR_INIT_SQL, ["vertex_id"]),
    (rg.triplets_dst, rg.TRIPLETS_DST_SQL, None),
    (rg.triplets_both, rg.TRIPLETS_BOTH_SQL, None),
    (rg.predict_dot, rg.PREDICT_DOT_SQL, None),
    (rg.residual_dot, rg.RESIDUAL_DOT_SQL, None),
    (rg.agg_vec_src, rg.AGG_VEC_SRC_SQL, ["vertex_id"]),
    (rg.agg_vec_both, rg.AGG_VEC_BOTH_SQL, ["vertex_id"]),
    (rg.als_regularizer, rg.ALS_REGULARIZER_SQL, ["vertex_id"]),
    (rg.als_normal_eq, rg.ALS_NORMAL_EQ_SQL, ["vertex_id"]),
    (rg.svdpp_bias_norm, rg.SVDPP_BIAS_NORM_SQL, ["vertex_id"]),
    (rg.svdpp_user_refresh, rg.SVDPP_USER_REFRESH_SQL, ["vertex_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_model(spark, small_dir, fn, sql, key):
    assert_same_rows(fn(spark, small_dir), duck(small_dir, sql), key)
