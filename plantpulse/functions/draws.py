"""Reproducible random draws as column expressions.

A draw is a hash of a seed and the identity of what is drawn (a row id and a field name), so it
does not depend on how rows are partitioned or in which order tasks run, unlike ``rand(seed)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: Column, *identity: Column | str) -> Column:
    """A U[0, 1) draw fixed by the seed and the identity columns."""
    h = F.xxhash64(seed, *identity)
    return F.shiftright(h, 11).bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def normal(seed: Column, *identity: Column | str, mean: float = 0.0, sd: float = 1.0) -> Column:
    """An N(mean, sd) draw by the Box-Muller transform of two uniforms."""
    u1 = F.lit(1.0) - uniform(seed, *identity, F.lit("u1"))  # in (0, 1], so the log is finite
    u2 = uniform(seed, *identity, F.lit("u2"))
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def bernoulli(p: Column | float, seed: Column, *identity: Column | str) -> Column:
    """True with chance ``p``."""
    p = p if isinstance(p, Column) else F.lit(float(p))
    return uniform(seed, *identity) < p


def between(lo: float, hi: float, seed: Column, *identity: Column | str) -> Column:
    """A U[lo, hi) draw."""
    return F.lit(lo) + F.lit(hi - lo) * uniform(seed, *identity)
