"""Statistics used by the experiment read-outs, as Column expressions."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

from eventmetrics.functions.columns import col

SHIP = "SHIP"
HOLD = "HOLD"
INSUFFICIENT = "INSUFFICIENT"


def pooled_rate(x: str | Column, n: str | Column) -> Column:
    """x / n, or 0.0 when n is 0 or missing."""
    return F.when(col(n) > 0, col(x).cast("double") / col(n).cast("double")).otherwise(F.lit(0.0))


def wald_interval(p1: Column, n1: Column, p2: Column, n2: Column, z: float = 1.96):
    """Unpooled Wald interval for p2 - p1; both bounds NULL unless n1 > 0 and n2 > 0."""
    diff = p2 - p1
    se = F.sqrt(p1 * (F.lit(1.0) - p1) / n1.cast("double") + p2 * (F.lit(1.0) - p2) / n2.cast("double"))
    ok = (n1 > 0) & (n2 > 0)
    low = F.when(ok, diff - F.lit(z) * se)
    high = F.when(ok, diff + F.lit(z) * se)
    return diff, low, high


def relative_change(new: Column, base: Column) -> Column:
    """(new - base) / base, NULL when either is NULL or base is 0."""
    return F.when(base != 0, (new - base) / base)


def verdict(ci_low: Column, breached: Column) -> Column:
    """SHIP when the interval's lower bound is above 0 and the guardrail holds."""
    return (F.when(ci_low.isNull(), F.lit(INSUFFICIENT))
            .when((ci_low > 0) & ~F.coalesce(breached, F.lit(False)), F.lit(SHIP))
            .otherwise(F.lit(HOLD)))


@pandas_udf(DoubleType())
def chi2_1dof_upper_tail(x: pd.Series) -> pd.Series:
    """P(X >= x) for a chi-square law with one degree of freedom: erfc(sqrt(x / 2))."""
    return x.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v))
                 else math.erfc(math.sqrt(max(v, 0.0) / 2.0))).astype("float64")


@pandas_udf(StringType())
def format_fixed(x: pd.Series, digits: pd.Series) -> pd.Series:
    """Fixed-point text of a double, rounded from its exact binary value, ties to even."""
    return pd.Series([None if v is None or pd.isna(v) else format(float(v), f".{int(d)}f")
                      for v, d in zip(x, digits)], dtype="object")
