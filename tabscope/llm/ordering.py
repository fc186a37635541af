"""Dealing documents into ranges of ids, so that order can be followed without one sorting task."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 16 << 20
NO_ID = np.iinfo(np.int64).min


def id_ranges(docs: DataFrame, id_col: str, size: Column, range_bytes: int = RANGE_BYTES):
    """A function from ids to range numbers; ranges rise with the ids and hold about ``range_bytes`` each.

    Only the limits of the ranges, found by approximate quantiles, reach the
    driver.  A missing id counts as the smallest.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    total = docs.agg(F.sum(size)).first()[0] or 0
    count = int(total // range_bytes) + 1
    shares = [i / count for i in range(1, count)]
    limits = docs.agg(F.percentile_approx(key, F.array(*map(F.lit, shares)), F.lit(10 * count))).first()[0] \
        if shares else []
    limits = np.unique(np.array(limits or [], dtype=np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, ids.to_numpy(), side="left"))

    return key, range_of(key), len(limits) + 1
