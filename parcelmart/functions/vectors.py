"""Dense-vector arithmetic on ``array<float>`` columns, evaluated in double precision.

These are higher-order SQL functions, so they stay inside the JVM and whole-stage
code generation; no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long arrays (NULL if either is NULL)."""
    prods = F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def norm(a: Column | str) -> Column:
    sq = F.transform(_c(a), lambda x: x.cast("double") * x.cast("double"))
    return F.sqrt(F.aggregate(sq, F.lit(0.0).cast("double"), lambda acc, v: acc + v))


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity; NULL when a vector is NULL or empty, lengths differ, or a norm is 0."""
    a, b = _c(a), _c(b)
    na, nb = norm(a), norm(b)
    ok = (
        a.isNotNull()
        & b.isNotNull()
        & (F.size(a) > 0)
        & (F.size(a) == F.size(b))
        & (na > 0)
        & (nb > 0)
    )
    return F.when(ok, dot(a, b) / (na * nb))
