"""Forecasts of survey figures that add up to the forecast totals.

Every series is forecast by itself.  Totals are steadier than their parts, so
the parts are then fitted to them in turn, by area and by industry, and totals
become the sums of the fitted parts.  All figures of a survey are forecast in
one task; their number is that of its areas, industries and months.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.timeparts import month_from_index, month_index
from statmart.operators.survey_grids import ALL_INDUSTRIES, NATIONAL

#: Years whose figures for the same month are used, months that tell how far the
#: level has moved since, and rounds of fitting.
YEARS, RECENT, ROUNDS = 3, 6, 20


def forecast_series(values: np.ndarray) -> np.ndarray:
    """The next month of each row of monthly values, NaN where unknown.

    The same month of earlier years is brought to the present level, and the
    geometric mean of these is the forecast.  Otherwise the latest value holds.
    """
    months = values.shape[1]
    found = np.full((YEARS, len(values)), np.nan)
    for year in range(1, YEARS + 1):
        start = months - 12 * year - RECENT
        if start >= 0:
            now, then = values[:, -RECENT:], values[:, start : start + RECENT]
            moved = np.ma.median(np.ma.masked_invalid(np.where((now > 0) & (then > 0), now / np.where(then > 0, then, 1), np.nan)), axis=1)
            found[year - 1] = values[:, months - 12 * year] * moved.filled(np.nan)
    usable = found > 0
    logs = np.where(usable, np.log(np.where(usable, found, 1)), 0).sum(axis=0) / np.maximum(usable.sum(axis=0), 1)
    known = ~np.isnan(values)
    latest = values[np.arange(len(values)), months - 1 - np.argmax(known[:, ::-1], axis=1)]
    return np.where(usable.any(axis=0), np.exp(logs), np.maximum(np.nan_to_num(latest), 0))


def add_up(grid: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Fit parts to totals, then make every total the sum of its parts.

    The first row and column hold the totals.  A total without parts stays.
    """
    grid = np.where(present, grid, 0.0)
    parts = grid[1:, 1:]
    for _ in range(ROUNDS):
        for axis, totals, known in ((1, grid[1:, 0], present[1:, 0]), (0, grid[0, 1:], present[0, 1:])):
            sums = parts.sum(axis=axis)
            usable = known & (sums > 0) & (totals > 0)
            if usable.any():
                # Totals of both directions may differ as a whole; their proportions count.
                scale = grid[0, 0] / totals[usable].sum() if usable.all() and grid[0, 0] > 0 else 1.0
                factor = np.where(usable, totals * scale / np.where(sums > 0, sums, 1), 1)
                parts *= np.expand_dims(factor, axis)
    grid[1:, 0] = np.where(present[1:, 1:].any(axis=1), parts.sum(axis=1), grid[1:, 0])
    return np.concatenate([np.where(present[1:].any(axis=0), grid[1:].sum(axis=0), grid[0])[None], grid[1:]])


def _forecast(figures: pa.Table) -> pa.Table:
    areas, industries = ([total, *sorted(set(figures[c].to_pylist()) - {total})] for c, total in (
        ("area_code", NATIONAL), ("industry_code", ALL_INDUSTRIES)))
    month = figures["t"].to_numpy()
    first, last = int(month.min()), int(month.max())
    values = np.full((len(areas), len(industries), last - first + 1), np.nan)
    row, column = {a: i for i, a in enumerate(areas)}, {c: i for i, c in enumerate(industries)}
    places = [row[a] for a in figures["area_code"].to_pylist()], [column[c] for c in figures["industry_code"].to_pylist()], month - first
    values[places] = figures["value"].cast(pa.float64()).to_numpy()
    present = ~np.isnan(values[:, :, :-1]).all(axis=2)
    rows = []
    for target in (last, last + 1) if present.any() else ():
        known = values[:, :, : target - first].reshape(-1, target - first)
        grid = add_up(forecast_series(known).reshape(present.shape), present)
        rows += [(figures["survey_id"][0].as_py(), areas[a], industries[i], target, float(grid[a, i])) for a, i in np.argwhere(present)]
    return pa.table(list(map(list, zip(*rows))) or [[]] * 5, schema=pa.schema([
        ("survey_id", pa.int64()), ("area_code", pa.string()), ("industry_code", pa.string()), ("t", pa.int32()), ("forecast", pa.float64())]))


def reconciled_forecast(figures: DataFrame) -> DataFrame:
    """Forecasts for each survey's latest month, from those before it, and for the
    month after, from all.

    Every series with a value before the latest month has both.  In each area
    the industries add up to ``SVT``, and for each industry the areas to the
    national figure, given the full grids that surveys publish.
    """
    rows = figures.select("survey_id", "area_code", "industry_code", month_index("month").alias("t"), "value").distinct()
    found = rows.groupBy("survey_id").applyInArrow(
        _forecast, "survey_id long, area_code string, industry_code string, t int, forecast double")
    return found.select("survey_id", "area_code", "industry_code", month_from_index("t").alias("month"), "forecast")
