"""Months in which a series changes its level or trend for good.

A series is cut into runs that each follow a line of their own, where more cuts
must pay for themselves.  All places for cuts are weighed at once by dynamic
programming over the months of the series, of which there are a few hundred at
most; each series is a group of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.timeparts import month_index

SERIES = ("survey_id", "area_code", "industry_code")
#: Fewest values of a run, and what a cut costs in squared usual changes.
MIN_RUN, CUT_COST = 12, 10
#: Costs that differ by less are equal.
EQUAL = 1e-12


def _run_costs(t: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances from its least-squares line for each run [i, j)."""
    t, y = t - t.mean(), y - y.mean()
    sums = [np.concatenate([[0], np.cumsum(v)]) for v in (np.ones(len(t)), t, y, t * t, t * y, y * y)]
    n, st, sy, stt, sty, syy = (s[None, :] - s[:, None] for s in sums)
    n = np.where(n > 0, n, 1)
    spread = stt - st * st / n
    return np.maximum(syy - sy * sy / n - (sty - st * sy / n) ** 2 / np.where(spread > 0, spread, 1), 0)


def find_breaks(t: np.ndarray, y: np.ndarray) -> list[int]:
    """Places at which runs of the cheapest segmentation begin, but for the first."""
    n = len(y)
    usual = np.median(np.abs(np.diff(y))) if n >= 2 * MIN_RUN else 0
    if usual == 0:
        return []
    costs, cut = _run_costs(t, y), CUT_COST * usual**2 * np.log(n)
    best = np.full(n + 1, np.inf)
    cuts: list[list[int]] = [[] for _ in range(n + 1)]
    for end in range(MIN_RUN, n + 1):
        best[end] = costs[0, end]
        starts = np.arange(MIN_RUN, end - MIN_RUN + 1)
        if len(starts):
            totals = best[starts] + costs[starts, end] + cut
            if totals.min() < best[end] - EQUAL:
                equal = starts[totals <= totals.min() + EQUAL]
                start = min(equal.tolist(), key=lambda s: (len(cuts[s]), [*cuts[s], s]))
                best[end], cuts[end] = totals.min(), [*cuts[start], start]
    return cuts[n]


def _breaks_of(series: pa.Table) -> pa.Table:
    series = series.sort_by("t")
    t, y = series["t"].to_numpy().astype(float), np.log(series["value"].to_numpy().astype(float))
    starts = find_breaks(t, y)
    bounds = [0, *starts, len(y)]
    lines = [np.polynomial.Polynomial.fit(t[a:b], y[a:b], 1) for a, b in zip(bounds, bounds[1:])] if starts else []
    jumps = [after(t[s]) - before(t[s]) for s, before, after in zip(starts, lines, lines[1:])]
    picked = series.take(pa.array(starts, pa.int64())).select([*SERIES, "month"])
    return picked.append_column("jump", pa.array(jumps, pa.float64()))


def series_breaks(figures: DataFrame) -> DataFrame:
    """One row per lasting change of a survey's series.

    ``month`` is the first one of the new run, and ``jump`` the difference of the
    lines of both runs there, in logarithms.  Only positive values count; series
    with fewer than two runs' worth of them, or that mostly stay the same, have
    no breaks.
    """
    rows = figures.where("value > 0").select(*SERIES, "month", "value").distinct().withColumn("t", month_index("month"))
    return rows.groupBy(*SERIES).applyInArrow(
        _breaks_of, "survey_id long, area_code string, industry_code string, month date, jump double")
