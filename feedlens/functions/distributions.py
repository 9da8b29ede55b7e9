"""Distribution functions evaluated in the JVM through Apache Commons Math, bundled with Spark.

``reflect`` is not allowed inside aggregates, so these are applied to the small rows of test
statistics after aggregation. Tails are computed directly, never as 1 - cdf, so p-values far
below machine epsilon keep their digits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom: I_x(dof/2, 1/2), x = dof/(dof+t^2)."""
    x = (dof / (dof + t * t)).cast("double")
    p = _call(_BETA, "regularizedBeta", x, (dof / 2.0).cast("double"), F.lit(0.5).cast("double"))
    return F.when(t.isNotNull() & dof.isNotNull() & (dof > 0), p)


def normal_cdf(z: Column) -> Column:
    """P(Z <= z) for a standard normal, as erfc(-z / sqrt 2) / 2."""
    arg = (-z / math.sqrt(2.0)).cast("double")
    return F.when(z.isNotNull(), _call(_ERF, "erfc", arg) / 2.0)


def normal_sf(z: Column) -> Column:
    """P(Z >= z) for a standard normal."""
    arg = (z / math.sqrt(2.0)).cast("double")
    return F.when(z.isNotNull(), _call(_ERF, "erfc", arg) / 2.0)


def chi_square_sf(x: Column, dof: Column) -> Column:
    """P(X >= x) for a chi-square variable with ``dof`` degrees of freedom: Q(dof/2, x/2)."""
    q = _call(_GAMMA, "regularizedGammaQ", (dof / 2.0).cast("double"), (x / 2.0).cast("double"))
    return F.when(x.isNotNull() & dof.isNotNull() & (dof > 0), q)


def poisson_cdf_table(mean: float = 1.0, eps: float = 1e-17) -> list[float]:
    """P(Poisson(mean) <= k) for k = 0, 1, ... until the remaining mass is below ``eps``."""
    out, term, total, k = [], math.exp(-mean), 0.0, 0
    while True:
        total += term
        out.append(total)
        if 1.0 - total < eps or k > 60:
            return out
        k += 1
        term *= mean / k


def poisson_weight(u: Column, mean: float = 1.0) -> Column:
    """Smallest k >= 0 with u <= P(Poisson(mean) <= k): the inverse-cdf draw for a uniform u."""
    table = poisson_cdf_table(mean)
    expr = None
    for k, cdf in enumerate(table):
        expr = F.when(u <= F.lit(cdf), F.lit(k)) if expr is None else expr.when(u <= F.lit(cdf), F.lit(k))
    return expr.otherwise(F.lit(len(table)))
