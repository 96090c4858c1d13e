"""Rating-matrix factorization on the bipartite rating graph.

Edges are (src = 2*user, dst = 2*item + 1, rating); vertex state is a table
keyed by ``id``. Three models:

* Gradient factorization (full batch): per edge e = r - clamp(u.q, lo, hi);
  the user gains gamma*(e*q - lambda*u) and the item gamma*(e*u - lambda*q),
  summed over all of a vertex's edges, all from the previous round's values.
  Gradients are summed, not averaged, so steps grow with degree and hub
  vertices can diverge to infinite or NaN values; those are results.
* Alternating least squares: every item solves
  (sum x x^T + lambda*n_j*I) y = sum r*x from the current user factors, then
  every user solves the same from the new item factors.
* SVD++: global mean mu, per-vertex bias and norm 1/sqrt(n); each round first
  refreshes every user's second vector v2 = v1 + norm * sum of its items' v2,
  then applies the summed per-edge updates to v1, v2 and bias of every vertex.

Training keeps the rating edges as blocks of arrays, each user's edges in one
block (``operators.blocks``). A round is two stages: the blocks of users send
one sum to each item they have edges with, and the blocks of items send the new
item back. So a blockbuster item is no burden, and no edge moves after the
start. Single steps are also there as joins and grouped aggregates of column
expressions, for tables that show what one of them does.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions import vectors as vec
from edgewise.functions.standins import IMPLICIT_OFFSET, implicit_vector, mod97_vector, mod97_vectors
from edgewise.operators.blocks import EDGES_AT_ONCE, LinkBlocks, Sent, Work, at_sources, at_targets, edge_sums, edge_values, group_sums, to_sources, to_targets
from edgewise.operators.iterate import SavedRounds, cut, run_key, run_saved
from edgewise.operators.messages import aggregate_messages
from edgewise.operators.solve import solve_rows, solve_spd

D = 8
#: Rounds that run as one Spark job, where they take stages of their own.
ROUNDS_PER_JOB = 25
#: A task of its own pays from so many ratings on.
LEAST_RATINGS = 100_000
#: The same for least squares, where each rating comes with a good part of a system to solve.
LEAST_RATINGS_SOLVED = 20_000
FACTORS = "id long, factors array<double>"


def clamp(x: Column, lo: float, hi: float) -> Column:
    """min(max(x, lo), hi) with null and NaN passed through.

    Spark's ``greatest`` skips nulls and orders NaN above every number, so
    both cases are handled first: a missing value stays missing and a
    diverged (NaN) prediction stays NaN.
    """
    return F.when(x.isNull() | F.isnan(x), x).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def _start_factors(d: int) -> Work:
    """Every user and item vertex gets its deterministic start vector."""
    return lambda block, _own, _received: ({"factors": mod97_vectors(block["ids"], d)}, iter(()))


def _side(state: DataFrame, key: str, prefix: str, cols: list[str]) -> DataFrame:
    return state.select(F.col("id").alias(key), *[F.col(c).alias(f"{prefix}{c}") for c in cols])


class FactorRounds:
    """Rounds of one of the models over rating edges in blocks, which lie with their users.

    ``initial`` makes the state before the first round. ``works`` are the steps of a round, and ``opening`` sends what the
    first of them needs to know of a state. A state moves with every step, so they may leave out what no later step
    reads; ``last`` are the steps of a round that returns the whole state.
    """

    def __init__(self, links: LinkBlocks, initial: list[Work], schema: str, opening: Work, works: list[Work], last: list[Work] | None = None) -> None:
        self.links, self.initial, self.schema, self.opening, self.works, self.last = links, initial, schema, opening, works, last or works

    def start(self, saved: DataFrame | None = None) -> None:
        self.state = self.links.begin(self.initial) if saved is None else self.links.state(saved)

    def advance(self, rounds: int) -> bool:
        while rounds > 0:
            now = min(rounds, ROUNDS_PER_JOB) if self.links.n > 1 else rounds
            before, self.state = self.state, self.links.run(self.state, [self.opening, *self.works * (now - 1), *self.last])
            before.unpersist()
            rounds -= now
        return False

    def table(self) -> DataFrame:
        return self.links.table(self.state, self.schema)

    def result(self, rounds: int) -> DataFrame:
        """The state after so many rounds from the start."""
        self.start()
        self.advance(rounds)
        out = cut(self.table())
        self.state.unpersist()
        return out


def _blocks(edges: DataFrame, partitions: int | None, least: int = LEAST_RATINGS) -> LinkBlocks:
    return LinkBlocks(edges, "rating", partitions, least=least)


# ---------------------------------------------------------------------------
# Gradient factorization


def prediction(u: Column, q: Column, d: int, lo: float, hi: float) -> Column:
    return clamp(vec.dot(u, q, d), lo, hi)


@cache
def _sgd_messages(d: int, gamma: float, lam: float, lo: float, hi: float) -> tuple[Column, dict[str, Column], dict[str, Column]]:
    """An edge's error, and the messages to its source and its destination, which read the error as a column."""
    u, q = F.col("src_f"), F.col("dst_f")
    err = F.col("_err")
    to_src = {f"g{k}": F.lit(gamma) * (err * q.getItem(k) - F.lit(lam) * u.getItem(k)) for k in range(d)}
    to_dst = {f"g{k}": F.lit(gamma) * (err * u.getItem(k) - F.lit(lam) * q.getItem(k)) for k in range(d)}
    return (F.col("rating") - prediction(u, q, d, lo, hi)).alias("_err"), to_src, to_dst


def sgd_updates(trip: DataFrame, d: int, gamma: float, lam: float, lo: float, hi: float) -> DataFrame:
    """Summed per-vertex updates (id, g0..g{d-1}) from triplets with src_f and dst_f."""
    err, to_src, to_dst = _sgd_messages(d, gamma, lam, lo, hi)
    return aggregate_messages(trip.select("src", "dst", "src_f", "dst_f", err), to_src=to_src, to_dst=to_dst)


def sgd_rounds(links: LinkBlocks, d: int = D, gamma: float = 0.001, lam: float = 0.001, lo: float = 0.0, hi: float = 5.0) -> FactorRounds:
    def show(block: dict, own: dict, _received: dict) -> tuple[dict, Sent]:
        return own, to_sources(block, own["factors"])

    def users(block: dict, own: dict, received: dict) -> tuple[dict, Sent]:
        factors, home = own["factors"].copy(), block["home"]
        all_u, all_q = factors[home], at_sources(received, (d,))

        def step(own: np.ndarray, other: np.ndarray, rating: np.ndarray) -> np.ndarray:
            err = rating - np.clip((own * other).sum(1), lo, hi)
            return gamma * (err[:, None] * other - lam * own)

        factors[home] += edge_sums(block, "source", lambda s, t, rating: step(all_u[s], all_q[t], rating), d)
        return {"factors": factors}, to_targets(block, edge_sums(block, "target", lambda s, t, rating: step(all_q[t], all_u[s], rating), d))

    def items(block: dict, own: dict, received: dict) -> tuple[dict, Sent]:
        return show(block, {"factors": own["factors"] + at_targets(block, received, (d,))}, {})

    return FactorRounds(links, [_start_factors(d)], FACTORS, show, [users, items])


def sgd(edges: DataFrame, rounds: int = 3, d: int = D, gamma: float = 0.001, lam: float = 0.001,
        lo: float = 0.0, hi: float = 5.0, partitions: int | None = None) -> DataFrame:
    """Full-batch gradient factorization: (id, factors) for every vertex."""
    links = _blocks(edges, partitions)
    out = sgd_rounds(links, d, gamma, lam, lo, hi).result(rounds)
    links.release()
    return out


# ---------------------------------------------------------------------------
# Alternating least squares


@cache
def _equation_columns(d: int) -> tuple[list[Column], list[Column]]:
    """The sums over a vertex's edges (x, rating) that make up its normal equations, and those sums packed as b and a."""
    x, r = F.col("x"), F.col("rating")
    sums = ([F.count(F.lit(1)).alias("n")]
            + [F.sum(r * x.getItem(k)).alias(f"b{k}") for k in range(d)]
            + [F.sum(p).alias(f"a{j}") for j, p in enumerate(vec.outer_upper(x, d))])
    return sums, [vec.pack("b", d).alias("b"), vec.pack("a", vec.upper_size(d)).alias("a")]


def normal_equations(edges: DataFrame, factors: DataFrame, solve_for: str, d: int = D) -> DataFrame:
    """Per vertex of side ``solve_for`` ('item' or 'user'): n, b = sum r*x, a = upper(sum x x^T).

    x is the factor of the opposite endpoint of each edge.
    """
    key, other = ("dst", "src") if solve_for == "item" else ("src", "dst")
    trip = edges.join(factors.select(F.col("id").alias(other), F.col("factors").alias("x")), other)
    sums, packed = _equation_columns(d)
    return trip.groupBy(key).agg(*sums).select(F.col(key).alias("id"), "n", *packed)


def solve_half(eqs: DataFrame, lam: float) -> DataFrame:
    """(id, factors) solving (A + lam*n*I) y = b for every row of ``eqs``."""
    ridge = F.lit(lam) * F.col("n")
    return eqs.select("id", solve_spd(F.col("a"), F.col("b"), ridge).alias("factors"))


def _equation_sums(other: np.ndarray, rating: np.ndarray, begins: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """n, b and a of the normal equations of each group of edges, from the vectors at the ``other`` ends.

    A product of two components is computed once a vertex, not once an edge, and one column of sums at a time.
    """
    x, d = np.ascontiguousarray(vectors.T), vectors.shape[1]
    sums = np.empty((1 + d + vec.upper_size(d), len(begins)))
    sums[0] = np.diff(np.append(begins, len(other)))
    for k in range(d):
        sums[1 + k] = group_sums(rating * x[k][other], begins)
    for k, (i, j) in enumerate(zip(*np.triu_indices(d)), 1 + d):
        sums[k] = group_sums((x[i] * x[j])[other], begins)
    return np.ascontiguousarray(sums.T)


def _solve_sums(sums: np.ndarray, d: int, lam: float) -> np.ndarray:
    return solve_rows(sums[:, 1 + d:], sums[:, 1:1 + d], lam * sums[:, 0])


def _solve_sources(block: dict, vectors: np.ndarray, lam: float) -> np.ndarray:
    """The solution for each source of a block's edges, from the vectors at their destinations.

    With n edges, X their vectors and r their ratings, it is also X^T c with (X X^T + lam*n*I) c = r. That
    is a system of n unknowns, far less work than one of d for the many sources with one or two edges.
    """
    degree, order, begins, d = block["degree"], block["by_source"], block["begins"], vectors.shape[1]
    target = np.repeat(np.arange(len(begins), dtype=np.int32), np.diff(np.append(begins, len(order))))[order]
    rating, first, few = block["value"][order], np.cumsum(degree) - degree, d // 2 if lam > 0 else 0
    solved = np.empty((len(degree), d))
    for n in range(1, few + 1):
        alike = np.flatnonzero(degree == n)
        for begin in range(0, len(alike), EDGES_AT_ONCE // n):
            some = alike[begin:begin + EDGES_AT_ONCE // n]
            edges = first[some] + np.arange(n)[:, None]
            x = [vectors[target[e]] for e in edges]
            products = np.column_stack([np.einsum("ij,ij->i", x[i], x[j]) for i, j in zip(*np.triu_indices(n))])
            c = solve_rows(products, rating[edges].T, np.full(len(some), lam * n))
            solved[some] = sum(c[:, k, None] * x[k] for k in range(n))
    many = degree > few
    if many.any():
        theirs, counts = np.repeat(many, degree), degree[many]
        solved[many] = _solve_sums(_equation_sums(target[theirs], rating[theirs], np.cumsum(counts) - counts, vectors), d, lam)
    return solved


def als_rounds(links: LinkBlocks, d: int = D, lam: float = 0.01) -> FactorRounds:
    """Each round solves the items from the users' factors, then the users from the new items.

    Neither needs its old factors for that, so only the items' new ones are kept, for the whole state after the last round.
    """
    width = 1 + d + vec.upper_size(d)

    def from_users(block: dict, factors: np.ndarray) -> tuple[dict, Sent]:
        return {}, to_targets(block, _equation_sums(block["source"], block["value"], block["begins"], factors))

    def opening(block: dict, own: dict, _received: dict) -> tuple[dict, Sent]:
        return from_users(block, own["factors"][block["home"]])

    def items(block: dict, _own: dict, received: dict) -> tuple[dict, Sent]:
        factors, sums = np.zeros((len(block["ids"]), d)), at_targets(block, received, (width,))
        rated = np.flatnonzero(sums[:, 0])
        factors[rated] = _solve_sums(sums[rated], d, lam)
        return {"rated": rated, "factors": factors[rated]}, to_sources(block, factors)

    def users(block: dict, _own: dict, received: dict) -> tuple[dict, Sent]:
        return from_users(block, _solve_sources(block, at_sources(received, (d,)), lam))

    def all_factors(block: dict, own: dict, received: dict) -> tuple[dict, Sent]:
        factors = np.empty((len(block["ids"]), d))
        factors[own["rated"]] = own["factors"]
        factors[block["home"]] = _solve_sources(block, at_sources(received, (d,)), lam)
        return {"factors": factors}, iter(())

    return FactorRounds(links, [_start_factors(d)], FACTORS, opening, [items, users], [items, all_factors])


def als(edges: DataFrame, rounds: int = 3, d: int = D, lam: float = 0.01,
        partitions: int | None = None) -> DataFrame:
    """Alternating least squares with ridge lam * own rating count: (id, factors)."""
    links = _blocks(edges, partitions, LEAST_RATINGS_SOLVED)
    out = als_rounds(links, d, lam).result(rounds)
    links.release()
    return out


def als_models(edges: DataFrame, sizes: tuple[int, ...], ridges: tuple[float, ...], rounds: int = 10,
               partitions: int | None = None) -> DataFrame:
    """One least-squares model for each size d with each ridge weight: (d, reg, id, factors). All share the edges' blocks."""
    links = _blocks(edges, partitions, LEAST_RATINGS_SOLVED)
    models = [als_rounds(links, d, reg).result(rounds).select(F.lit(d).alias("d"), F.lit(float(reg)).alias("reg"), "id", "factors") for d in sizes for reg in ridges]
    links.release()
    return reduce(DataFrame.unionByName, models)


# ---------------------------------------------------------------------------
# SVD++


def global_mean(edges: DataFrame) -> DataFrame:
    """One row: mu = sum of ratings / n, and n."""
    return edges.agg((F.sum("rating") / F.count(F.lit(1))).alias("mu"), F.count(F.lit(1)).alias("n"))


def mean_rating(edges: DataFrame) -> float:
    """The global mean as a driver-side scalar (one aggregated row)."""
    return float(global_mean(edges).first()["mu"])


def bias_and_norm(edges: DataFrame, mu: float) -> DataFrame:
    """Per vertex: n, bias = mean rating - mu, norm = 1/sqrt(n)."""
    sides = F.array(F.struct(F.col("src").alias("id"), F.col("rating").alias("r")),
                    F.struct(F.col("dst").alias("id"), F.col("rating").alias("r")))
    return (edges.select(F.inline(sides)).groupBy("id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("r").alias("s"))
            .select("id", "n", (F.col("s") / F.col("n") - F.lit(mu)).alias("bias"),
                    (F.lit(1.0) / F.sqrt(F.col("n").cast("double"))).alias("norm")))


def svdpp_initial(edges: DataFrame, mu: float, d: int = D) -> DataFrame:
    """Start state (id, v1, v2, bias, norm): deterministic vectors, v2 = y."""
    return bias_and_norm(edges, mu).select(
        "id", mod97_vector(F.col("id"), d).alias("v1"), implicit_vector(F.col("id"), d).alias("v2"),
        "bias", "norm")


def implicit_sums(edges_by_dst: DataFrame, state: DataFrame, d: int = D) -> DataFrame:
    """Per user: elementwise sum of v2 (the implicit vector y) of the items it rated."""
    trip = edges_by_dst.join(state.select(F.col("id").alias("dst"), F.col("v2").alias("y")), "dst")
    return (trip.groupBy("src").agg(*vec.sum_components(F.col("y"), d, "y"))
            .select(F.col("src").alias("id"), vec.pack("y", d).alias("ysum")))


def refresh_users(edges_by_dst: DataFrame, state: DataFrame, d: int = D) -> DataFrame:
    """Phase one: every user's v2 = v1 + norm * sum of its items' v2; items unchanged."""
    ys = implicit_sums(edges_by_dst, state, d)
    v2 = F.when(F.col("ysum").isNotNull(), vec.axpy(F.col("norm"), F.col("ysum"), F.col("v1"), d)) \
        .otherwise(F.col("v2"))
    return state.join(ys, "id", "left").select("id", "v1", v2.alias("v2"), "bias", "norm")


SVDPP_RATES = {"gamma1": 0.007, "gamma2": 0.007, "gamma6": 0.005, "gamma7": 0.015}


@cache
def _svdpp_messages(mu: float, d: int, lo: float, hi: float, gamma1: float, gamma2: float, gamma6: float,
                    gamma7: float) -> tuple[Column, dict[str, Column], dict[str, Column]]:
    """An edge's error, and the messages to its user and its item, which read the error as a column."""
    p, u2, bu, nu = F.col("u_v1"), F.col("u_v2"), F.col("u_bias"), F.col("u_norm")
    q, y, bi = F.col("i_v1"), F.col("i_v2"), F.col("i_bias")
    pred = clamp(F.lit(mu) + bu + bi + vec.dot(q, u2, d), lo, hi)
    err = F.col("_err")
    g2, g7 = F.lit(gamma2), F.lit(gamma7)
    upd_y = [g2 * (err * nu * q.getItem(k) - g7 * y.getItem(k)) for k in range(d)]
    to_src = {**{f"p{k}": g2 * (err * q.getItem(k) - g7 * p.getItem(k)) for k in range(d)},
              **{f"y{k}": upd_y[k] for k in range(d)},
              "db": F.lit(gamma1) * (err - F.lit(gamma6) * bu)}
    to_dst = {**{f"p{k}": g2 * (err * u2.getItem(k) - g7 * q.getItem(k)) for k in range(d)},
              **{f"y{k}": upd_y[k] for k in range(d)},
              "db": F.lit(gamma1) * (err - F.lit(gamma6) * bi)}
    return (F.col("rating") - pred).alias("_err"), to_src, to_dst


def svdpp_updates(trip: DataFrame, mu: float, d: int = D, lo: float = 0.0, hi: float = 5.0,
                  gamma1: float = 0.007, gamma2: float = 0.007, gamma6: float = 0.005,
                  gamma7: float = 0.015) -> DataFrame:
    """Summed per-vertex updates (id, p0.., y0.., db) from triplets carrying u_* and i_* state."""
    err, to_src, to_dst = _svdpp_messages(mu, d, lo, hi, gamma1, gamma2, gamma6, gamma7)
    trip = trip.select("src", "dst", "u_v1", "u_v2", "u_bias", "u_norm", "i_v1", "i_v2", "i_bias", err)
    return aggregate_messages(trip, to_src=to_src, to_dst=to_dst)


def svdpp_sides(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The whole state keyed by src with columns u_*, and keyed by dst with columns i_*."""
    cols = ["v1", "v2", "bias", "norm"]
    return _side(state, "src", "u_", cols), _side(state, "dst", "i_", cols)


def svdpp_triplets(edges: DataFrame, state: DataFrame) -> DataFrame:
    users, items = svdpp_sides(state)
    return edges.join(users, "src").join(items, "dst")


def svdpp_rounds(links: LinkBlocks, mu: float, d: int = D, lo: float = 0.0, hi: float = 5.0, **rates: float) -> FactorRounds:
    g1, g2, g6, g7 = ({**SVDPP_RATES, **rates}[name] for name in ("gamma1", "gamma2", "gamma6", "gamma7"))
    width = 2 * d + 1

    def ratings(block: dict, _own: dict, _received: dict) -> tuple[dict, Sent]:
        begins = block["begins"]
        return {}, to_targets(block, np.column_stack([group_sums(block["value"], begins), np.diff(np.append(begins, len(block["value"])))]))

    def initial(block: dict, _own: dict, received: dict) -> tuple[dict, Sent]:
        """The state of ``svdpp_initial``."""
        ids, home, total = block["ids"], block["home"], at_targets(block, received, (2,))
        total[home] += np.column_stack([np.bincount(block["source"], block["value"], len(home)), block["degree"]])
        return {"v1": mod97_vectors(ids, d), "v2": mod97_vectors(ids, d, IMPLICIT_OFFSET), "bias": total[:, 0] / total[:, 1] - mu, "norm": 1.0 / np.sqrt(total[:, 1])}, iter(())

    def items_of(block: dict) -> np.ndarray:
        return np.delete(np.arange(len(block["ids"])), block["home"])

    def show(block: dict, own: dict, _received: dict) -> tuple[dict, Sent]:
        """The users' v2 is made anew in every round, so only the items' goes on."""
        return own | {"v2": own["v2"][items_of(block)]}, to_sources(block, np.column_stack([own["v1"], own["v2"], own["bias"]]))

    def moved(own: dict, at: np.ndarray, v1: np.ndarray, v2: np.ndarray, bias: np.ndarray) -> dict:
        new = {c: own[c].copy() for c in ("v1", "v2", "bias")}
        for c, by in (("v1", v1), ("v2", v2), ("bias", bias)):
            new[c][at] += by
        return own | new

    def users(block: dict, own: dict, received: dict, last: bool = False) -> tuple[dict, Sent]:
        home, known, n = block["home"], at_sources(received, (width,)), block["degree"].astype(float)
        q, y, bi = np.ascontiguousarray(known[:, :d]), np.ascontiguousarray(known[:, d:2 * d]), known[:, 2 * d]
        p, bu, norm = own["v1"][home], own["bias"][home], own["norm"][home]
        implicit = edge_sums(block, "source", lambda _s, t, _rating: y[t], d)
        u2 = p + norm[:, None] * implicit
        errors = block | {"value": edge_values(block, lambda s, t, rating: rating - np.clip(mu + bu[s] + bi[t] + np.einsum("ij,ij->i", q[t], u2[s]), lo, hi))}
        # What is the same for all edges of a vertex is left out of the sums and multiplied afterwards.
        pulls = edge_sums(errors, "source", lambda _s, t, e: np.column_stack([e[:, None] * q[t], e]), d + 1)
        to_items = edge_sums(errors, "target", lambda s, _t, e: np.column_stack([e[:, None] * u2[s], e * norm[s], e, np.ones(len(e))]), d + 3)
        refreshed, pull = np.empty((len(block["ids"]), d)), pulls[:, :d]
        refreshed[items_of(block)], refreshed[home] = own["v2"], u2
        new = moved(own | {"v2": refreshed}, home, g2 * (pull - g7 * n[:, None] * p), g2 * (norm[:, None] * pull - g7 * implicit), g1 * (pulls[:, d] - g6 * n * bu))
        return new if last else new | {"v2": own["v2"]}, to_targets(block, to_items)

    def items(block: dict, own: dict, received: dict, last: bool = False) -> tuple[dict, Sent]:
        if not last:
            v2 = np.zeros((len(block["ids"]), d))
            v2[items_of(block)] = own["v2"]
            own = own | {"v2": v2}
        sums = at_targets(block, received, (d + 3,))
        rated = np.flatnonzero(sums[:, d + 2])
        pull, normed, error, n = sums[rated, :d], sums[rated, d, None], sums[rated, d + 1], sums[rated, d + 2]
        q, y, bias = own["v1"][rated], own["v2"][rated], own["bias"][rated]
        new = moved(own, rated, g2 * (pull - g7 * n[:, None] * q), g2 * (normed * q - g7 * n[:, None] * y), g1 * (error - g6 * n * bias))
        return (new, iter(())) if last else show(block, new, {})

    schema = "id long, v1 array<double>, v2 array<double>, bias double, norm double"
    return FactorRounds(links, [ratings, initial], schema, show, [users, items], [partial(users, last=True), partial(items, last=True)])


def svdpp(edges: DataFrame, rounds: int = 2, d: int = D, lo: float = 0.0, hi: float = 5.0,
          partitions: int | None = None, **rates: float) -> tuple[DataFrame, float]:
    """SVD++ training: returns (state with id, v1, v2, bias, norm) and mu."""
    links, mu = _blocks(edges, partitions), mean_rating(edges)
    out = svdpp_rounds(links, mu, d, lo, hi, **rates).result(rounds)
    links.release()
    return out, mu


# ---------------------------------------------------------------------------
# Restartable long runs


def saved_factor_run(model: str, edges: DataFrame, folder: str, rounds: int, *, d: int = D,
                     save_every: int = 50, stop_after: int | None = None,
                     partitions: int | None = None,
                     **params) -> tuple[DataFrame, int, float | None, SavedRounds]:
    """Run ``model`` ('sgd' | 'als' | 'svdpp') saving state under ``folder`` every
    ``save_every`` rounds; a restart with the same input and settings resumes at the last saved round.

    Returns (state, rounds done, mu or None, saved rounds to clear once the result is written).
    """
    if model not in ("sgd", "als", "svdpp"):
        raise ValueError(f"unknown model {model!r}")
    saved = SavedRounds(edges.sparkSession, folder, run_key([edges], model=model, d=d, **params))
    links, mu = _blocks(edges, partitions, LEAST_RATINGS_SOLVED if model == "als" else LEAST_RATINGS), None
    if model == "svdpp":
        mu = mean_rating(edges)
        run = svdpp_rounds(links, mu, d, **params)
    else:
        run = (sgd_rounds if model == "sgd" else als_rounds)(links, d, **params)
    state, done = run_saved(saved, run, rounds, save_every=save_every, stop_after=stop_after)
    links.release()
    return state, done, mu, saved


# ---------------------------------------------------------------------------
# Scoring


def score_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame,
                predict: Callable[[], Column]) -> DataFrame:
    """Left-join user (u_*) and item (i_*) state onto (src, dst, ...) pairs and predict.

    Pairs whose user or item has no state get a null prediction.
    """
    joined = pairs.join(users, "src", "left").join(items, "dst", "left")
    return joined.withColumn("prediction", predict())
