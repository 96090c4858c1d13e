"""Published tables over the rating graph (the ``ratings`` and ``rating_probes`` tables).

The rating graph is bipartite: every ratings row with a rating is an edge
from user vertex 2*user_id to item vertex 2*item_id + 1 (repeats kept,
out-of-range ratings used as given). Stand-in vertex states for the
single-step tables are the deterministic mod-97 vectors of
``edgewise.functions.standins``; they are attached to edges by joins on the
vertex id, as any per-vertex state table would be.

Each public function takes a SparkSession and the folder holding the tables
and returns a DataFrame whose rows are computed on the executors. Where SQL
can state the result, it is kept next to the function as ``<FUNCTION>_SQL``
(DuckDB dialect) and the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions import vectors as vec
from edgewise.functions.standins import implicit_vector, mod97_vector
from edgewise.operators.graph import degree_table, dense_index, vertex_ids
from edgewise.operators.iterate import scratch_folder
from edgewise.operators.messages import aggregate_messages, triplets
from edgewise.plans import factor
from edgewise.sources.sink import write_and_read_back
from edgewise.sources.tables import (decode_vertex, item_vertex, rating_edges, rating_probes,
                                     read_table, user_vertex)

log = logging.getLogger(__name__)

D = factor.D
LAMBDA_ALS = 0.01
SGD_RATE = 0.001
SGD_REG = 0.001
FEW_ROUNDS_SGD = 3
FEW_ROUNDS_ALS = 3
FEW_ROUNDS_SVDPP = 2


def _vertex_vectors(edges: DataFrame, name: str = "f", implicit: bool = False) -> DataFrame:
    """(id, <name>) for every vertex of the rating graph: its stand-in vector."""
    vector = implicit_vector(F.col("id"), D) if implicit else mod97_vector(F.col("id"), D)
    return vertex_ids(edges).select("id", vector.alias(name))


# ---------------------------------------------------------------------------
# Encoding and sizes


def bipartite_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating edges (src = 2*user_id, dst = 2*item_id + 1, rating), one per rated row."""
    return rating_edges(spark, data_dir)


BIPARTITE_ENCODE_SQL = """
select 2 * user_id as src, 2 * item_id + 1 as dst, rating from ratings where rating is not null
"""


def bipartite_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of the rating graph with its side and original id."""
    side, raw = decode_vertex(F.col("id"))
    return vertex_ids(rating_edges(spark, data_dir)).select(F.col("id").alias("vertex_id"),
                                                            side.alias("side"), raw.alias("raw_id"))


BIPARTITE_DECODE_SQL = """
select distinct 2 * user_id as vertex_id, 'user' as side, user_id as raw_id from ratings where rating is not null
union
select distinct 2 * item_id + 1, 'item', item_id from ratings where rating is not null
"""


def rating_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows, null ratings, edges, users, items, vertices, distinct pairs, out-of-range edges."""
    r = read_table(spark, data_dir, "ratings").select("user_id", "item_id", "rating")
    edge = F.col("rating").isNotNull()
    counts = r.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~edge, 1)).alias("null_ratings"),
        F.count(F.when(edge, 1)).alias("edges"),
        F.count_distinct(F.when(edge, F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(edge, F.col("item_id"))).alias("items"),
        F.count_distinct(F.when(edge, F.col("user_id")), F.col("item_id")).alias("distinct_pairs"),
        F.count(F.when(edge & ((F.col("rating") < 0) | (F.col("rating") > 5)), 1)).alias("out_of_range"))
    return counts.select("rows", "null_ratings", "edges", "users", "items",
                         (F.col("users") + F.col("items")).alias("vertices"), "distinct_pairs",
                         "out_of_range")


RATING_GRAPH_COUNTS_SQL = """
select count(*) as rows, count(*) filter (where rating is null) as null_ratings,
       count(rating) as edges,
       count(distinct user_id) filter (where rating is not null) as users,
       count(distinct item_id) filter (where rating is not null) as items,
       count(distinct user_id) filter (where rating is not null)
         + count(distinct item_id) filter (where rating is not null) as vertices,
       (select count(*) from (select distinct user_id, item_id from ratings where rating is not null) p)
         as distinct_pairs,
       count(*) filter (where rating < 0 or rating > 5) as out_of_range
from ratings
"""


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: mu = mean rating over all edges, n = number of edges."""
    return factor.global_mean(rating_edges(spark, data_dir))


GLOBAL_MEAN_SQL = "select avg(rating) as mu, count(rating) as n from ratings where rating is not null"


# ---------------------------------------------------------------------------
# Stand-in state, triplets and predictions


def _vector_sql(v: str, offset: int = 0) -> str:
    comps = [f"(((({v}) % 97) * {31 + 2 * k} + {17 * (k + 1) + offset}) % 97) / 97.0::double"
             for k in range(D)]
    return "[" + ", ".join(comps) + "]"


def _dot_sql(a: list[str], b: list[str]) -> str:
    return " + ".join(f"({x}) * ({y})" for x, y in zip(a, b))


def _comps_sql(v: str, offset: int = 0) -> list[str]:
    return [f"(((({v}) % 97) * {31 + 2 * k} + {17 * (k + 1) + offset}) % 97) / 97.0::double"
            for k in range(D)]


_EDGES_SQL = ("e as (select 2 * user_id as src, 2 * item_id + 1 as dst, rating from ratings "
              "where rating is not null)")


def factor_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start vectors of every rating-graph vertex: factors and implicit vector y, d = 8."""
    return vertex_ids(rating_edges(spark, data_dir)).select(
        F.col("id").alias("vertex_id"), mod97_vector(F.col("id"), D).alias("factors"),
        implicit_vector(F.col("id"), D).alias("y"))


FACTOR_INIT_SQL = f"""
with {_EDGES_SQL}, v as (select src as id from e union select dst from e)
select id as vertex_id, {_vector_sql('id')} as factors, {_vector_sql('id', 29)} as y from v
"""


def triplets_dst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating edge with the implicit vector of its item attached."""
    e = rating_edges(spark, data_dir)
    return triplets(e, _vertex_vectors(e, "vec", implicit=True), "dst").select(
        "src", "dst", "rating", "dst_vec")


TRIPLETS_DST_SQL = f"with {_EDGES_SQL} select src, dst, rating, {_vector_sql('dst', 29)} as dst_vec from e"


def triplets_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating edge with the start vectors of both endpoints attached."""
    e = rating_edges(spark, data_dir)
    return triplets(e, _vertex_vectors(e, "vec"), "both").select(
        "src", "dst", "rating", "src_vec", "dst_vec")


TRIPLETS_BOTH_SQL = (f"with {_EDGES_SQL} select src, dst, rating, {_vector_sql('src')} as src_vec, "
                     f"{_vector_sql('dst')} as dst_vec from e")


def _dot_prediction(trip: DataFrame) -> Column:
    return factor.prediction(F.col("src_vec"), F.col("dst_vec"), D, 0.0, 5.0)


def predict_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamped dot-product prediction for every rating edge from the start vectors."""
    trip = triplets_both(spark, data_dir)
    return trip.select("src", "dst", "rating", _dot_prediction(trip).alias("prediction"))


_PRED_SQL = f"least(greatest({_dot_sql(_comps_sql('src'), _comps_sql('dst'))}, 0.0), 5.0)"

PREDICT_DOT_SQL = f"with {_EDGES_SQL} select src, dst, rating, {_PRED_SQL} as prediction from e"


def residual_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge the prediction error, with the root mean square error over all edges.

    The RMSE is one aggregated value; it is computed first and attached to
    every row as a constant, which keeps the per-edge pass a plain projection.
    """
    trip = triplets_both(spark, data_dir)
    err = trip.select("src", "dst", (F.col("rating") - _dot_prediction(trip)).alias("err"))
    rmse = err.agg(F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse")).first()["rmse"]
    return err.withColumn("rmse", F.lit(rmse).cast("double"))


RESIDUAL_DOT_SQL = f"""
with {_EDGES_SQL}, r as (select src, dst, rating - {_PRED_SQL} as err from e)
select src, dst, err, sqrt(avg(err * err) over ()) as rmse from r
"""


def agg_vec_src(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: edge count and elementwise sum of the implicit vectors of the items it rated."""
    e = rating_edges(spark, data_dir)
    trip = triplets(e, _vertex_vectors(e, "y", implicit=True), "dst")
    return (trip.groupBy("src").agg(F.count(F.lit(1)).alias("n"),
                                    *vec.sum_components(F.col("dst_y"), D, "y"))
            .select(F.col("src").alias("vertex_id"), "n", vec.pack("y", D).alias("ysum")))


AGG_VEC_SRC_SQL = f"""
with {_EDGES_SQL}, t as (select src, {_vector_sql('dst', 29)} as y from e)
select src as vertex_id, count(*) as n,
       [{", ".join(f"sum(y[{k + 1}])" for k in range(D))}] as ysum
from t group by src
"""


def agg_vec_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex: edge count and elementwise sum of the start vectors at the other end of its edges.

    Every rating edge sends one vector message each way (the item's vector to
    the user, the user's to the item); the two sides are stacked into one
    message frame and summed with a single grouped aggregate, which Spark
    combines map-side before the shuffle.
    """
    e = rating_edges(spark, data_dir)
    trip = _with_factors(e)
    msgs = {f"f{k}": F.col("dst_f").getItem(k) for k in range(D)}
    back = {f"f{k}": F.col("src_f").getItem(k) for k in range(D)}
    msgs["n"] = back["n"] = F.lit(1)
    agg = aggregate_messages(trip, to_src=msgs, to_dst=back)
    return agg.select(F.col("id").alias("vertex_id"), F.col("n").cast("bigint").alias("n"),
                      vec.pack("f", D).alias("fsum"))


AGG_VEC_BOTH_SQL = f"""
with {_EDGES_SQL},
m as (select src as id, {_vector_sql('dst')} as f from e
      union all
      select dst as id, {_vector_sql('src')} as f from e)
select id as vertex_id, count(*) as n,
       [{", ".join(f"sum(f[{k + 1}])" for k in range(D))}] as fsum
from m group by id
"""


# ---------------------------------------------------------------------------
# Gradient factorization


def _with_factors(e: DataFrame) -> DataFrame:
    """Rating edges with the start vectors of both endpoints as src_f and dst_f."""
    return triplets(e, _vertex_vectors(e, "f"), "both")


def sgd_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed per-vertex gradient of one full-batch round from the start vectors."""
    e = rating_edges(spark, data_dir)
    g = factor.sgd_updates(_with_factors(e), D, SGD_RATE, SGD_REG, 0.0, 5.0)
    start = _vertex_vectors(e, "f")
    return (start.join(g, "id").select(
        F.col("id").alias("vertex_id"), vec.pack("g", D).alias("grad"),
        F.array(*[F.col("f").getItem(k) + F.col(f"g{k}") for k in range(D)]).alias("updated")))


def sgd(spark: SparkSession, data_dir: str, rounds: int = FEW_ROUNDS_SGD) -> DataFrame:
    """Biasless full-batch gradient factorization, d = 8, gamma = lambda = 0.001."""
    out = factor.sgd(rating_edges(spark, data_dir), rounds, D, SGD_RATE, SGD_REG)
    return out.select(F.col("id").alias("vertex_id"), "factors")


# ---------------------------------------------------------------------------
# Alternating least squares


def als_regularizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex: out-degree * lambda (zero for items) and own edge count * lambda."""
    deg = degree_table(rating_edges(spark, data_dir))
    return deg.select(F.col("id").alias("vertex_id"),
                      (F.col("out_degree") * F.lit(LAMBDA_ALS)).alias("reg"),
                      ((F.col("out_degree") + F.col("in_degree")) * F.lit(LAMBDA_ALS)).alias("reg_own"))


ALS_REGULARIZER_SQL = f"""
with {_EDGES_SQL}, s as (select src as id, 1 as o from e union all select dst, 0 from e)
select id as vertex_id, sum(o) * {LAMBDA_ALS}::double as reg, count(*) * {LAMBDA_ALS}::double as reg_own
from s group by id
"""


def _side_vectors(e: DataFrame, side: str) -> DataFrame:
    """(id, factors) stand-in vectors of the user ('src') or item ('dst') vertices."""
    return (e.select(F.col(side).alias("id")).distinct()
            .select("id", mod97_vector(F.col("id"), D).alias("factors")))


def als_normal_eq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: edge count, right-hand side sum r*x and upper-triangle Gram matrix of user vectors."""
    e = rating_edges(spark, data_dir)
    eqs = factor.normal_equations(e, _side_vectors(e, "src"), "item", D)
    return eqs.select(F.col("id").alias("vertex_id"), "n", "b", "a")


ALS_NORMAL_EQ_SQL = f"""
with {_EDGES_SQL}, t as (select dst, rating, {_vector_sql('src')} as x from e)
select dst as vertex_id, count(*) as n,
       [{", ".join(f"sum(rating * x[{k + 1}])" for k in range(D))}] as b,
       [{", ".join(f"sum(x[{i + 1}] * x[{j + 1}])" for i in range(D) for j in range(i, D))}] as a
from t group by dst
"""


def als_item_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """New item factors solved from the fixed stand-in user vectors."""
    e = rating_edges(spark, data_dir)
    items = factor.solve_half(factor.normal_equations(e, _side_vectors(e, "src"), "item", D), LAMBDA_ALS)
    return items.select(F.col("id").alias("vertex_id"), "factors")


def als_user_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """New user factors solved from the fixed stand-in item vectors."""
    e = rating_edges(spark, data_dir)
    users = factor.solve_half(factor.normal_equations(e, _side_vectors(e, "dst"), "user", D), LAMBDA_ALS)
    return users.select(F.col("id").alias("vertex_id"), "factors")


def als(spark: SparkSession, data_dir: str, rounds: int = FEW_ROUNDS_ALS) -> DataFrame:
    """Alternating least squares, d = 8, ridge 0.01 times each vertex's own edge count."""
    out = factor.als(rating_edges(spark, data_dir), rounds, D, LAMBDA_ALS)
    return out.select(F.col("id").alias("vertex_id"), "factors")


def _score_probes(spark: SparkSession, data_dir: str, users: DataFrame, items: DataFrame,
                  prediction: Column) -> DataFrame:
    """Every probe with a prediction from user state (u_*) and item state (i_*); null when either is missing."""
    probes = rating_probes(spark, data_dir).select(
        "probe_id", user_vertex(F.col("user_id")).alias("src"), item_vertex(F.col("item_id")).alias("dst"),
        "rating")
    scored = factor.score_pairs(probes, users, items, lambda: prediction)
    return scored.select("probe_id", "prediction", (F.col("rating") - F.col("prediction")).alias("err"))


def als_probe_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probes scored by the 3-round least-squares model: prediction and error."""
    model = als(spark, data_dir)
    users = model.where("vertex_id % 2 = 0").select(F.col("vertex_id").alias("src"), F.col("factors").alias("u_f"))
    items = model.where("vertex_id % 2 <> 0").select(F.col("vertex_id").alias("dst"), F.col("factors").alias("i_f"))
    pred = factor.prediction(F.col("u_f"), F.col("i_f"), D, 0.0, 5.0)
    return _score_probes(spark, data_dir, users, items, pred)


# ---------------------------------------------------------------------------
# SVD++


def svdpp_bias_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex: edge count, mean rating minus the global mean, and 1/sqrt(count)."""
    e = rating_edges(spark, data_dir)
    mu = factor.mean_rating(e)
    return factor.bias_and_norm(e, mu).select(F.col("id").alias("vertex_id"), "n", "bias", "norm")


SVDPP_BIAS_NORM_SQL = f"""
with {_EDGES_SQL}, m as (select avg(rating) as mu from e),
s as (select src as id, rating from e union all select dst, rating from e)
select id as vertex_id, count(*) as n, sum(rating) / count(*) - (select mu from m) as bias,
       1.0 / sqrt(count(*)) as norm
from s group by id
"""


def _svdpp_start(e: DataFrame) -> tuple[DataFrame, float]:
    mu = factor.mean_rating(e)
    return factor.svdpp_initial(e, mu, D), mu


def svdpp_user_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase one of SVD++: every user's v2 = v1 + norm * sum of its items' implicit vectors."""
    e = rating_edges(spark, data_dir)
    ys = factor.implicit_sums(e, _vertex_vectors(e, "v2", implicit=True), D)
    users = (e.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
             .select(F.col("src").alias("id"), mod97_vector(F.col("src"), D).alias("v1"),
                     (F.lit(1.0) / F.sqrt(F.col("n").cast("double"))).alias("norm")))
    return users.join(ys, "id").select(
        F.col("id").alias("vertex_id"), vec.axpy(F.col("norm"), F.col("ysum"), F.col("v1"), D).alias("v2"))


SVDPP_USER_REFRESH_SQL = f"""
with {_EDGES_SQL}, t as (select src, {_vector_sql('dst', 29)} as y from e),
g as (select src, count(*) as n, [{", ".join(f"sum(y[{k + 1}])" for k in range(D))}] as ys from t group by src)
select src as vertex_id,
       [{", ".join(f"{c} + (1.0 / sqrt(n)) * ys[{k + 1}]" for k, c in enumerate(_comps_sql('src')))}] as v2
from g
"""


def _refreshed_triplets(e: DataFrame) -> tuple[DataFrame, float]:
    start, mu = _svdpp_start(e)
    refreshed = factor.refresh_users(e, start, D)
    return factor.svdpp_triplets(e, refreshed), mu


def predict_svdpp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Biased SVD++ prediction per rating edge from the start state after the user refresh."""
    e = rating_edges(spark, data_dir)
    trip, mu = _refreshed_triplets(e)
    pred = factor.clamp(F.lit(mu) + F.col("u_bias") + F.col("i_bias")
                        + vec.dot(F.col("i_v1"), F.col("u_v2"), D), 0.0, 5.0)
    return trip.select("src", "dst", pred.alias("prediction"))


def svdpp_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed per-vertex SVD++ updates (dv1, dv2, db) of one pass from the refreshed start state."""
    e = rating_edges(spark, data_dir)
    trip, mu = _refreshed_triplets(e)
    upd = factor.svdpp_updates(trip, mu, D, 0.0, 5.0, **factor.SVDPP_RATES)
    return upd.select(F.col("id").alias("vertex_id"), vec.pack("p", D).alias("dv1"),
                      vec.pack("y", D).alias("dv2"), "db")


def _svdpp_model(spark: SparkSession, data_dir: str, rounds: int) -> tuple[DataFrame, float]:
    return factor.svdpp(rating_edges(spark, data_dir), rounds, D)


def svdpp(spark: SparkSession, data_dir: str, rounds: int = FEW_ROUNDS_SVDPP) -> DataFrame:
    """SVD++ training, d = 8, usual learning rates, two rounds; the model state per vertex."""
    state, mu = _svdpp_model(spark, data_dir, rounds)
    return state.select(F.col("id").alias("vertex_id"), "v1", "v2", "bias", "norm",
                        F.lit(mu).cast("double").alias("mu"))


def svdpp_probe_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probes scored by the two-round SVD++ model: prediction and error."""
    state, mu = _svdpp_model(spark, data_dir, FEW_ROUNDS_SVDPP)
    users = state.where("id % 2 = 0").select(F.col("id").alias("src"), F.col("v2").alias("u_v2"), F.col("bias").alias("u_b"))
    items = state.where("id % 2 <> 0").select(F.col("id").alias("dst"), F.col("v1").alias("i_v1"), F.col("bias").alias("i_b"))
    pred = factor.clamp(F.lit(mu) + F.col("u_b") + F.col("i_b") + vec.dot(F.col("i_v1"), F.col("u_v2"), D),
                        0.0, 5.0)
    return _score_probes(spark, data_dir, users, items, pred)


# ---------------------------------------------------------------------------
# Library ALS recommender


def als_recommender(spark: SparkSession, data_dir: str, folder: str | None = None,
                    rank: int = D, reg: float = LAMBDA_ALS, iterations: int = 10,
                    seed: int = 7) -> DataFrame:
    """Spark ML's ALS trained on the ratings table, scoring every held-out probe.

    Spark ML needs 32-bit ids, so users and items are renumbered densely
    (``dense_index``, no Python per row and no single-partition window). The user
    and item factor tables are written to ``folder`` (keyed by the original
    ids) and the probe RMSE is logged. Probes whose user or item has no
    training rating get a null prediction.
    """
    from pyspark.ml.recommendation import ALS

    r = read_table(spark, data_dir, "ratings").where(F.col("rating").isNotNull()).select(
        "user_id", "item_id", "rating")

    def dense(col: str, name: str) -> DataFrame:
        indexed = dense_index(r.select(col).distinct(), name)
        too_many = F.raise_error(F.lit(f"more {col} values than 32-bit ids"))
        return indexed.select(col, F.when(F.col(name) > F.lit(2 ** 31 - 1), too_many)
                              .otherwise(F.col(name)).cast("int").alias(name))

    users, items = dense("user_id", "u"), dense("item_id", "i")
    train = r.join(users, "user_id").join(items, "item_id").select("u", "i", "rating")
    model = ALS(rank=rank, regParam=reg, maxIter=iterations, implicitPrefs=False, userCol="u",
                itemCol="i", ratingCol="rating", coldStartStrategy="nan", seed=seed,
                nonnegative=False).fit(train)
    folder = folder or scratch_folder(spark, "als-model")
    user_f = write_and_read_back(
        model.userFactors.join(users, F.col("id") == F.col("u")).select("user_id", "features"),
        f"{folder}/user_factors")
    item_f = write_and_read_back(
        model.itemFactors.join(items, F.col("id") == F.col("i")).select("item_id", "features"),
        f"{folder}/item_factors")
    probes = rating_probes(spark, data_dir)
    dot = F.aggregate(F.zip_with(F.col("uf"), F.col("if_"), lambda a, b: a * b), F.lit(0.0),
                      lambda acc, x: acc + x)
    scored = (probes.join(user_f.withColumnRenamed("features", "uf"), "user_id", "left")
              .join(item_f.withColumnRenamed("features", "if_"), "item_id", "left")
              .select("probe_id", "rating", dot.cast("double").alias("prediction")))
    rmse = scored.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse"),
                      F.count("prediction").alias("scored")).first()
    log.info("ALS probe RMSE %s over %s scored probes", rmse["rmse"], rmse["scored"])
    return scored.select("probe_id", "prediction")
