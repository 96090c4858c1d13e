"""Column builders for short dense vectors stored as ``array<double>``.

Latent factors are arrays of a fixed, small length ``d``. Every operation is
unrolled into ``d`` scalar expressions so that it stays inside whole-stage
codegen, and vector sums are ``d`` plain ``sum`` aggregates so that Spark's
partial (map-side) aggregation combines messages before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def component(v: Column, k: int) -> Column:
    return v.getItem(k)


def dot(a: Column, b: Column, d: int) -> Column:
    """a . b, summed left to right over components 0..d-1."""
    return reduce(lambda acc, k: acc + a.getItem(k) * b.getItem(k),
                  range(1, d), a.getItem(0) * b.getItem(0))


def scale(s: Column | float, v: Column, d: int) -> Column:
    return F.array(*[v.getItem(k) * s for k in range(d)])


def add(x: Column, y: Column, d: int) -> Column:
    return F.array(*[x.getItem(k) + y.getItem(k) for k in range(d)])


def axpy(alpha: Column | float, x: Column, y: Column, d: int) -> Column:
    """y + alpha * x."""
    return F.array(*[y.getItem(k) + x.getItem(k) * alpha for k in range(d)])


def combine(terms: list[tuple[Column | float, Column]], d: int) -> Column:
    """sum_i c_i * v_i, component by component."""
    def comp(k: int) -> Column:
        return reduce(lambda acc, t: acc + t[1].getItem(k) * t[0],
                      terms[1:], terms[0][1].getItem(k) * terms[0][0])
    return F.array(*[comp(k) for k in range(d)])


def outer_upper(v: Column, d: int) -> list[Column]:
    """Upper triangle of v v^T read row by row: (0,0),(0,1)..(0,d-1),(1,1)..(d-1,d-1)."""
    return [v.getItem(i) * v.getItem(j) for i in range(d) for j in range(i, d)]


def upper_size(d: int) -> int:
    return d * (d + 1) // 2


def sum_components(v: Column, d: int, prefix: str) -> list[Column]:
    """``d`` sum aggregates, one per component, named prefix0..prefix{d-1}."""
    return [F.sum(v.getItem(k)).alias(f"{prefix}{k}") for k in range(d)]


def pack(prefix: str, d: int) -> Column:
    """Gather columns prefix0..prefix{d-1} back into one array."""
    return F.array(*[F.col(f"{prefix}{k}") for k in range(d)])


def vector_sum(v: Column, d: int, prefix: str) -> list[Column]:
    """Aggregates giving the elementwise sum of v; pack() them after groupBy."""
    return sum_components(v, d, prefix)
