"""Small statistical expressions shared by the profile operators."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sample_skewness(g1: Column, n: Column) -> Column:
    """Bias-corrected G1 from Spark's population skewness g1.

    A constant column (g1 null, n >= 3) has skewness 0.0; fewer than three
    values give null.
    """
    nd = n.cast("double")
    corrected = g1 * F.sqrt(nd * (nd - 1)) / (nd - 2)
    return F.when(n < 3, F.lit(None).cast("double")).otherwise(F.coalesce(corrected, F.lit(0.0)))


def sample_kurtosis(g2: Column, n: Column) -> Column:
    """Bias-corrected excess kurtosis G2 from Spark's population excess kurtosis."""
    nd = n.cast("double")
    corrected = (nd - 1) / ((nd - 2) * (nd - 3)) * ((nd + 1) * g2 + 6)
    return F.when(n < 4, F.lit(None).cast("double")).otherwise(F.coalesce(corrected, F.lit(0.0)))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded, 0.0 when whole is 0."""
    return F.when(whole > 0, F.round(part.cast("double") * 100.0 / whole, digits)).otherwise(F.lit(0.0))


# --- Student's t tail probability -------------------------------------------------

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularised incomplete beta (Lentz's method)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


NEARLY_NORMAL = 1_000_000


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    if df > NEARLY_NORMAL:
        # The incomplete beta loses digits here; the normal tail with its first correction in 1/df does not.
        t = abs(t)
        density = math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
        return math.erfc(t / math.sqrt(2)) + density * t * (t * t + 1) / (2 * df)
    x = df / (df + t * t)
    return regularized_incomplete_beta(df / 2.0, 0.5, x)


def correlation_p_value(r: float, n: int) -> float:
    """p-value of a correlation coefficient r over n rows (0.0 when |r| = 1)."""
    if r is None or n is None or n < 3 or math.isnan(r):
        return float("nan")
    if abs(r) >= 1.0:
        return 0.0
    t = r * math.sqrt((n - 2) / (1.0 - r * r))
    return t_two_sided_p(t, n - 2)


@F.pandas_udf(T.DoubleType())
def correlation_p_value_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    """Vectorised wrapper: one p-value per (r, n) row of a pair table."""
    out = np.empty(len(r))
    for i, (ri, ni) in enumerate(zip(r.to_numpy(), n.to_numpy())):
        out[i] = correlation_p_value(None if pd.isna(ri) else float(ri), None if pd.isna(ni) else int(ni))
    return pd.Series(out)
