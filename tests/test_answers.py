"""API answer validation and parsing, checked against a plain-Python reading
over whole answer tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import answers_reference as A
from statmart.sources.tables import read_source


def _load(spark, folder):
    responses = read_source(spark, folder, "extract_responses")
    requests = read_source(spark, folder, "extract_requests")
    rows = [r.asDict() for r in responses.collect()]
    return responses, requests, rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def answers(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return _load(spark, folder)


def test_refresh_lands_good_answers_and_builds_their_mart(answers, spark, scratch):
    from statmart import context as CX
    from statmart.operators import stages as S
    from statmart.plans import refresh as RF

    responses, _, rows = answers
    good = {rid: r for rid, r in A.latest_by_request(rows).items() if r["status"] == 200 and A.header_ok(r["body"])}
    mart = RF.refresh_from_responses(spark, responses, CX.new_database(spark, "t_answers"), scratch)
    raw = spark.createDataFrame(
        [x for rid, r in good.items() for x in A.parse(rid, r["body"])],
        "request_id bigint, line_no int, item string, industry string, area string, period string, unit string, value bigint")
    assert Counter(map(tuple, mart.collect())) == Counter(map(tuple, S.single_plan_mart(raw).collect()))
    assert set(os.listdir(f"{scratch}/landed")) == {f"{rid}.csv" for rid in good}
    some = min(good)
    with open(f"{scratch}/landed/{some}.csv", "rb") as f:
        assert f.read() == good[some]["body"].encode()
