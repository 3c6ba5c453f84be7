"""Fetching on executors with an injected transport (no network)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from statmart.sources.stats_api import fetch_answers, requests_from_extract

HEADER = "表章項目,事業活動の産業,地域,時間軸（年・四半期・月）,unit,value"


def test_requests_from_stored_parameters(spark, sf001):
    stored = spark.read.parquet(os.path.join(sf001, "extract_requests.parquet"))
    req = requests_from_extract(stored)
    assert req.count() == stored.count()
    first = req.where(F.size("params") > 0).first()
    assert "table" in dict(first.params)


def test_default_transport_travels_without_the_package(spark, scratch):
    import pickle
    import subprocess
    import sys

    from pyspark import cloudpickle

    from statmart.sources.stats_api import http_transport

    source, function = os.path.join(scratch, "answer.csv"), os.path.join(scratch, "transport")
    with open(source, "w", encoding="utf-8") as f:
        f.write(HEADER)
    with open(function, "wb") as f:
        f.write(cloudpickle.dumps(http_transport(), pickle.HIGHEST_PROTOCOL))
    # A process that cannot import the package, as on a plain worker.
    code = ("import pickle, sys; sys.modules['statmart'] = None; "
            "print(pickle.load(open(sys.argv[1], 'rb'))('file://' + sys.argv[2], {}, 5)[0])")
    done = subprocess.run([sys.executable, "-c", code, function, source], capture_output=True, text=True, cwd=scratch)
    assert done.stdout.strip() == "200", done.stderr


def test_malformed_address_leaves_no_credential(spark):
    # The key is made up; its URL-encoded form must not appear either.
    req = spark.createDataFrame([(1, "no address", {})], "request_id bigint, url string, params map<string,string>")
    row = fetch_answers(req, credential=("appId", "made up/key")).first()
    assert row.status is None and row.error == "ValueError"


def test_answer_that_quotes_the_credential_is_masked(spark):
    # The key and the error page are made up.
    def transport(url, params, timeout):
        from urllib.parse import urlencode

        return 403, "text/html", f"{params['appId']} refused: {urlencode(params)}".encode()

    req = spark.createDataFrame([(1, "http://api", {})], "request_id bigint, url string, params map<string,string>")
    row = fetch_answers(req, transport, credential=("appId", "made up/key")).first()
    assert row.body == "*** refused: appId=***"
