"""One-to-one matching of two lists of timed events, such as noted and detected shots."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _take_in_turn(noted: np.ndarray, detected: np.ndarray, tolerance: int) -> tuple[list[int], list[int]]:
    """Positions of matched events of two rising lists.

    A detected event too early for one noted event is too early for all later ones, so both lists
    are walked once.
    """
    i = j = 0
    left, right = [], []
    while i < len(noted) and j < len(detected):
        if detected[j] < noted[i] - tolerance:
            j += 1
        elif detected[j] > noted[i] + tolerance:
            i += 1
        else:
            left.append(i)
            right.append(j)
            i, j = i + 1, j + 1
    return left, right


def match_events(noted: DataFrame, detected: DataFrame, keys: Sequence[str], tolerance_ps: int) -> DataFrame:
    """``keys, noted_ps, detected_ps``: every event of either list once, matched ones in one row.

    Both inputs have ``keys`` and ``clock_ps``.  In clock order each noted event takes the earliest
    detected one that is still free and at most ``tolerance_ps`` before or after it.  Events more
    than the tolerance apart from all others cannot affect each other, so a key's events are first
    cut wherever that much time passes without one; a task walks one such stretch at a time.
    """
    keys = list(keys)
    events = noted.select(*keys, "clock_ps", F.lit(True).alias("noted")).unionByName(
        detected.select(*keys, "clock_ps", F.lit(False).alias("noted")))
    in_order = Window.partitionBy(*keys).orderBy("clock_ps")
    gap = F.col("clock_ps") - F.lag("clock_ps").over(in_order) > tolerance_ps
    events = events.withColumn("_cut", gap.cast("int"))
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("_stretch", F.coalesce(F.sum("_cut").over(so_far), F.lit(0)))
    types = {f.name: f.dataType.simpleString() for f in events.schema}

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = (np.sort(rows.loc[rows["noted"] == side, "clock_ps"].to_numpy()) for side in (True, False))
        left, right = _take_in_turn(a, b, tolerance_ps)
        alone = [np.delete(a, left), np.delete(b, right)]
        none = [[None] * len(x) for x in alone]
        out = pd.DataFrame({
            "noted_ps": pd.array([*a[left], *alone[0], *none[1]], "Int64"),
            "detected_ps": pd.array([*b[right], *none[0], *alone[1]], "Int64"),
        })
        for i, k in enumerate(keys):
            out.insert(i, k, rows[k].iloc[0])
        return out

    schema = ", ".join([*[f"`{k}` {types[k]}" for k in keys], "noted_ps bigint, detected_ps bigint"])
    return events.groupBy(*keys, "_stretch").applyInPandas(walk, schema)
