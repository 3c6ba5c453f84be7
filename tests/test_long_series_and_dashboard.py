"""Linked series and the dashboard table against plain computation."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import pytest

from statmart import jobs
from statmart.operators import long_series as LS


def linked(surveys, figures):
    continues, data = dict(surveys), defaultdict(dict)
    for survey, area, industry, month, value in figures:
        if value is not None:
            data[survey, area, industry][month] = value
    found = {}
    for newest in continues:
        if any(c == newest and s != newest for s, c in continues.items()):
            continue
        chain = [newest]
        while (older := continues[chain[-1]]) in continues and older not in chain:
            chain.append(older)
        for area, industry in {k[1:] for k in data}:
            factor = 1.0
            for i, survey in enumerate(chain):
                own = data.get((survey, area, industry), {})
                if i:
                    newer = data.get((chain[i - 1], area, industry), {})
                    new, old = (sum(d[m] for m in own.keys() & newer.keys()) for d in (newer, own))
                    if not new or not old:
                        break
                    factor *= new / old
                for month, value in own.items():
                    found.setdefault((newest, area, industry, month), (survey, value * factor))
    return found


def assert_linked(got, want):
    rows = {(r.survey_id, r.area_code, r.industry_code, r.month): (r.source_id, r.value) for r in got}
    assert len(rows) == len(got) and rows.keys() == want.keys() and want
    assert all(rows[k][0] == s and math.isclose(rows[k][1], v, rel_tol=1e-9) for k, (s, v) in want.items())


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_linked_series_of_whole_tables(spark, request, scale):
    folder = request.getfixturevalue(scale)
    surveys = [(r.survey_id, r.continues) for r in spark.read.parquet(f"{folder}/surveys.parquet").collect()]
    figures = spark.read.parquet(f"{folder}/survey_figures.parquet").select("survey_id", "area_code", "industry_code", "month", "value").collect()
    assert_linked(jobs.linked_long_series(spark, folder).collect(), linked(surveys, figures))


def test_chains_with_loops_gaps_and_two_heirs(spark):
    # Made up: 4 and 5 continue 3, which continues 2, then 1; 6 and 7 name each other; 8 names itself; 9 an unknown one.
    surveys = [(1, 4), (2, 1), (3, 2), (4, 3), (5, 3), (6, 7), (7, 6), (8, 8), (9, 99)]
    month = lambda m: datetime.date(2020, m, 1)
    figures = [(s, "00000", "37", month(m), 10 * s + m) for s in range(1, 10) for m in range(1, 5)]
    figures = [f for f in figures if (f[0], f[3].month) not in {(5, 1), (3, 4)}] + [(5, "01000", "37", month(1), 0), (3, "01000", "37", month(1), 4), figures[0]]
    got = LS.linked_long_series(
        spark.createDataFrame(surveys, "survey_id long, continues long"),
        spark.createDataFrame(figures, "survey_id long, area_code string, industry_code string, month date, value long"))
    assert_linked(got.collect(), linked(surveys, figures))
