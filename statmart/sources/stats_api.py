"""Fetch statistics API answers on executors.

Requests are rows (request_id, url, params); ``params`` is a map, or a list of
(name, value) pairs where a name may repeat.  Each executor task
fetches its requests through a transport function and returns one answer row
per request: status, content type, body and fetch time, with failures
(timeouts, refused connections) recorded as NULL status instead of raised,
so one bad request never fails the batch.  The caller's credential is added
to each request's parameters inside the task and appears in no row or error
text.  Answers should be stored once (they are the input of validation and
landing) because a retried task fetches again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from statmart.sources.masking import key_pattern

ANSWER_SCHEMA = (
    "request_id bigint, attempt int, status int, content_type string, body string, "
    "fetched_at timestamp, error string"
)

#: Answers that a task holds at a time.
ANSWERS_AT_ONCE = 100

# transport(url, params, timeout) -> (status, content_type, body bytes), or None
# when nobody answers.  It gets params as a dict or list of pairs, as requested.
Transport = Callable[[str, dict | list, float], tuple[int, str, bytes] | None]


def http_transport() -> Transport:
    """A transport that gets the URL with the parameters as its query.

    It uses the standard library alone, so workers need not have this package.
    """

    def get(url: str, params: dict | list, timeout: float) -> tuple[int, str, bytes]:
        import urllib.error
        import urllib.parse
        import urllib.request

        pairs = params.items() if isinstance(params, dict) else params
        query = urllib.parse.urlencode([(name, "" if value is None else value) for name, value in pairs])
        full = f"{url}{'&' if '?' in url else '?'}{query}" if query else url
        try:
            with urllib.request.urlopen(full, timeout=timeout) as answer:
                return answer.status or 200, answer.headers.get("Content-Type"), answer.read()
        except urllib.error.HTTPError as err:
            return err.code, err.headers.get("Content-Type") if err.headers else None, err.read() or b""

    return get


def fetch_answers(
    requests: DataFrame,
    transport: Transport | None = None,
    credential: tuple[str, str] | None = None,
    timeout: float = 60.0,
    attempt: int = 1,
) -> DataFrame:
    """One answer row per request row, fetched inside executor tasks.

    ``credential`` is a (parameter name, value) pair added to every request;
    it is never written to the output and is masked where an answer quotes it,
    in whatever encoding.
    """
    send = transport or http_transport()
    secret = credential
    quoted = key_pattern(secret[1]) if secret and secret[1] else None
    as_pairs = isinstance(requests.schema["params"].dataType, ArrayType)

    def fetch(batches):
        import datetime

        import pandas as pd

        # Answers are far larger than requests, so they leave in small parts.
        for pdf in (batch[i : i + ANSWERS_AT_ONCE] for batch in batches for i in range(0, len(batch), ANSWERS_AT_ONCE)):
            out = []
            for rid, url, params in zip(pdf["request_id"], pdf["url"], pdf["params"]):
                if as_pairs:
                    q = [(p["name"], p["value"]) for p in (params if params is not None else [])]
                    q += [secret] if secret else []
                else:
                    q = dict(params or {}) | dict([secret] if secret else [])
                status = ctype = body = error = None
                try:
                    status, ctype, raw = send(url, q, timeout) or (None, None, None)
                    body = raw.decode("utf-8", errors="replace") if raw is not None else None
                except Exception as exc:  # the answer is recorded as failed
                    error = type(exc).__name__  # a message may quote the credential
                if quoted:  # error pages may quote the request
                    body, ctype = (t and quoted.sub("***", t) for t in (body, ctype))
                out.append((int(rid), attempt, status, ctype, body,
                            datetime.datetime.now(datetime.timezone.utc), error))
            yield pd.DataFrame(out, columns=["request_id", "attempt", "status", "content_type", "body",
                                             "fetched_at", "error"])

    return requests.select("request_id", "url", "params").mapInPandas(fetch, ANSWER_SCHEMA)


def requests_from_extract(extract_requests: DataFrame) -> DataFrame:
    """(request_id, url, params) from stored requests whose parameters are an
    ordered list of (name, value) pairs."""
    return extract_requests.select("request_id", F.col("endpoint").alias("url"), "params")
