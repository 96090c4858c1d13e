"""Plain numpy versions of the iterative models, written directly from their definitions.

They loop over every round on whole arrays, with no partitioning, early stop or
join, and serve as independent checks of the Spark jobs on small tables.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

D = 8


def start_vectors(ids: np.ndarray, offset: int = 0) -> np.ndarray:
    v = np.asarray(ids, dtype=np.int64) % 97
    return np.stack([((v * (31 + 2 * k) + 17 * (k + 1) + offset) % 97) / 97.0 for k in range(D)], axis=1)


class Indexed:
    """Edges over dense vertex positions."""

    def __init__(self, src, dst):
        self.ids = np.unique(np.concatenate([np.asarray(src), np.asarray(dst)]))
        self.s = np.searchsorted(self.ids, np.asarray(src))
        self.d = np.searchsorted(self.ids, np.asarray(dst))
        self.n = len(self.ids)


def pagerank(edges: pd.DataFrame, rounds: int, reset: float = 0.15) -> pd.DataFrame:
    g = Indexed(edges.src, edges.dst)
    o = np.bincount(g.s, minlength=g.n).astype(float)
    r = np.full(g.n, reset)
    for _ in range(rounds):
        m = np.zeros(g.n)
        np.add.at(m, g.d, r[g.s] / o[g.s])
        r = reset + (1 - reset) * m
    return pd.DataFrame({"id": g.ids, "rank": r})


def trustrank(edges: pd.DataFrame, seeds: pd.DataFrame, rounds: int, keep: bool = True,
              reset: float = 0.15) -> pd.DataFrame:
    g = Indexed(edges.src, edges.dst)
    o = np.bincount(g.s, minlength=g.n).astype(float)
    has_in = np.bincount(g.d, minlength=g.n) > 0
    score = pd.Series(seeds.score.to_numpy(), index=seeds.vertex_id).reindex(g.ids).fillna(0.0).to_numpy()
    r = np.full(g.n, reset)
    for _ in range(rounds):
        m = np.zeros(g.n)
        np.add.at(m, g.d, r[g.s] / o[g.s])
        other = r if keep else 0.0
        r = np.where(has_in, (1 - reset) * m, other) + reset * score
    return pd.DataFrame({"id": g.ids, "rank": r})


def sgd(edges: pd.DataFrame, rounds: int, gamma: float = 0.001, lam: float = 0.001) -> pd.DataFrame:
    g = Indexed(edges.src, edges.dst)
    f = start_vectors(g.ids)
    r = edges.rating.to_numpy()
    with np.errstate(all="ignore"):
        for _ in range(rounds):
            u, q = f[g.s], f[g.d]
            e = r - np.clip((u * q).sum(1), 0, 5)
            upd = np.zeros_like(f)
            np.add.at(upd, g.s, gamma * (e[:, None] * q - lam * u))
            np.add.at(upd, g.d, gamma * (e[:, None] * u - lam * q))
            f = f + upd
    return pd.DataFrame({"vertex_id": g.ids, "factors": list(f)})


def _solve_side(f: np.ndarray, own: np.ndarray, other: np.ndarray, r: np.ndarray, n: int,
                lam: float) -> dict[int, np.ndarray]:
    out = {}
    order = np.argsort(own, kind="stable")
    own_s, other_s, r_s = own[order], other[order], r[order]
    bounds = np.flatnonzero(np.diff(own_s)) + 1
    for idx in np.split(np.arange(len(own_s)), bounds):
        if len(idx) == 0:
            continue
        x = f[other_s[idx]]
        a = x.T @ x + lam * len(idx) * np.eye(D)
        out[own_s[idx[0]]] = np.linalg.solve(a, (r_s[idx][:, None] * x).sum(0))
    return out


def als(edges: pd.DataFrame, rounds: int, lam: float = 0.01) -> pd.DataFrame:
    g = Indexed(edges.src, edges.dst)
    f = start_vectors(g.ids)
    r = edges.rating.to_numpy()
    for _ in range(rounds):
        for pos, y in _solve_side(f, g.d, g.s, r, g.n, lam).items():
            f[pos] = y
        for pos, y in _solve_side(f, g.s, g.d, r, g.n, lam).items():
            f[pos] = y
    return pd.DataFrame({"vertex_id": g.ids, "factors": list(f)})


def als_half(edges: pd.DataFrame, side: str, lam: float = 0.01) -> pd.DataFrame:
    """One half-step from the start vectors: solve 'item' (dst) or 'user' (src) vertices."""
    g = Indexed(edges.src, edges.dst)
    f = start_vectors(g.ids)
    r = edges.rating.to_numpy()
    own, other = (g.d, g.s) if side == "item" else (g.s, g.d)
    sol = _solve_side(f, own, other, r, g.n, lam)
    keys = sorted(sol)
    return pd.DataFrame({"vertex_id": g.ids[keys], "factors": [sol[k] for k in keys]})


def svdpp(edges: pd.DataFrame, rounds: int, g1=0.007, g2=0.007, g6=0.005, g7=0.015,
          lo: float = 0.0, hi: float = 5.0) -> tuple[pd.DataFrame, float]:
    g = Indexed(edges.src, edges.dst)
    r = edges.rating.to_numpy()
    mu = r.mean()
    n = np.bincount(g.s, minlength=g.n) + np.bincount(g.d, minlength=g.n)
    sums = np.bincount(g.s, weights=r, minlength=g.n) + np.bincount(g.d, weights=r, minlength=g.n)
    bias = sums / n - mu
    norm = 1.0 / np.sqrt(n)
    v1, v2 = start_vectors(g.ids), start_vectors(g.ids, 29)
    users = np.unique(g.s)
    for _ in range(rounds):
        ys = np.zeros_like(v2)
        np.add.at(ys, g.s, v2[g.d])
        v2 = v2.copy()
        v2[users] = v1[users] + norm[users, None] * ys[users]
        p, u2, bu, nu = v1[g.s], v2[g.s], bias[g.s], norm[g.s]
        q, y, bi = v1[g.d], v2[g.d], bias[g.d]
        e = r - np.clip(mu + bu + bi + (q * u2).sum(1), lo, hi)
        gy = g2 * (e[:, None] * nu[:, None] * q - g7 * y)
        dv1, dv2, db = np.zeros_like(v1), np.zeros_like(v2), np.zeros(g.n)
        np.add.at(dv1, g.s, g2 * (e[:, None] * q - g7 * p))
        np.add.at(dv1, g.d, g2 * (e[:, None] * u2 - g7 * q))
        np.add.at(dv2, g.s, gy)
        np.add.at(dv2, g.d, gy)
        np.add.at(db, g.s, g1 * (e - g6 * bu))
        np.add.at(db, g.d, g1 * (e - g6 * bi))
        v1, v2, bias = v1 + dv1, v2 + dv2, bias + db
    return pd.DataFrame({"vertex_id": g.ids, "v1": list(v1), "v2": list(v2), "bias": bias,
                         "norm": norm, "mu": mu}), mu
