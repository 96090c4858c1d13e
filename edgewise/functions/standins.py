"""Deterministic per-vertex start states.

Random starting factors make results differ from run to run and from one
partition layout to another. These formulas give every vertex its own
reproducible vector (or scalar) from its id alone, so a recomputed partition
yields identical values and results can be checked against an independent
SQL model.

The values are fixed by the formulas below:
  latent component k of vertex v:   ((v*(31+2k) + 17*(k+1)) mod 97) / 97
  implicit (y) component k:          ((v*(31+2k) + 17*(k+1) + 29) mod 97) / 97
  scalar probe state of vertex v:    ((v*7919 + 104729) mod 1000) / 1000
Ids are reduced modulo the divisor before multiplying, which gives the same
residue without 64-bit overflow for large ids.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

FACTOR_MODULUS = 97
IMPLICIT_OFFSET = 29


def mod97_component(v: Column, k: int, offset: int = 0) -> Column:
    m = FACTOR_MODULUS
    r = F.pmod(F.pmod(v, F.lit(m)) * F.lit(31 + 2 * k) + F.lit(17 * (k + 1) + offset), F.lit(m))
    return r.cast("double") / F.lit(float(m))


def mod97_vector(v: Column, d: int = 8, offset: int = 0) -> Column:
    """The deterministic latent vector of vertex id ``v`` (offset 29 for y)."""
    return F.array(*[mod97_component(v, k, offset) for k in range(d)])


def mod97_vectors(ids: np.ndarray, d: int = 8, offset: int = 0) -> np.ndarray:
    """The same vectors for an array of ids, one in each row."""
    k = np.arange(d)
    return ((ids % FACTOR_MODULUS)[:, None] * (31 + 2 * k) + 17 * (k + 1) + offset) % FACTOR_MODULUS / float(FACTOR_MODULUS)


def implicit_vector(v: Column, d: int = 8) -> Column:
    return mod97_vector(v, d, IMPLICIT_OFFSET)


def probe_state(v: Column) -> Column:
    """A scalar in [0, 1) per vertex, used as a stand-in rank or trust value."""
    r = F.pmod(F.pmod(v, F.lit(1000)) * F.lit(7919) + F.lit(104729), F.lit(1000))
    return r.cast("double") / F.lit(1000.0)
