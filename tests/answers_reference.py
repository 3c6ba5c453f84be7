"""A plain-Python reading of statistics API answers, used to check the Spark
parsing on whole tables.  It walks each line character by character instead
of using regular expressions."""

from __future__ import annotations

import re

REQUIRED = ("表章項目", "事業活動の産業", "地域", "時間軸（年・四半期・月）", "unit", "value")
ROLES = ("item", "industry", "area", "period", "unit", "value")


def split_line(line: str) -> tuple[list[str], bool]:
    """Fields of a CSV line and whether it is well formed."""
    fields: list[str] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return fields, False
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields, True
            if line[j] != ",":
                return fields, False
            i = j + 1
            if i == n:
                fields.append("")
                return fields, True
        else:
            j = line.find(",", i)
            if j < 0:
                fields.append(line[i:])
                return fields, True
            fields.append(line[i:j])
            i = j + 1


def lines_of(body: str) -> list[str]:
    return re.split("\r?\n", body)


def header_of(body: str | None) -> list[str] | None:
    if body is None:
        return None
    h = lines_of(body)[0]
    if h.startswith("﻿"):
        h = h[1:]
    if h.endswith("\r"):
        h = h[:-1]
    return split_line(h)[0]


def header_ok(body: str | None) -> bool:
    h = header_of(body)
    return h is not None and all(x in h for x in REQUIRED)


def data_lines(body: str) -> list[tuple[int, str]]:
    return [(i + 1, l) for i, l in enumerate(lines_of(body)) if i >= 1 and l != ""]


def is_ragged(line: str, width: int) -> bool:
    fields, ok = split_line(line)
    return (not ok) or len(fields) != width


def validate(status, body):
    if status is None:
        return "timeout", None, None
    if status != 200:
        return "status", None, None
    if not header_ok(body):
        return "not_csv", None, None
    width = len(header_of(body))
    d = data_lines(body)
    bad = sum(1 for _, l in d if is_ragged(l, width))
    if not d:
        return "empty", 0, 0
    return ("ragged" if bad else None), len(d), bad


def as_int(text):
    if text is not None and re.fullmatch(r"-?[0-9]+", text):
        v = int(text)
        if -(2 ** 63) <= v < 2 ** 63:
            return v
    return None


def parse(request_id: int, body: str) -> list[tuple]:
    header = header_of(body)
    pos = {name: header.index(name) for name in REQUIRED}
    out = []
    for line_no, line in data_lines(body):
        fields, ok = split_line(line)
        if not ok or len(fields) != len(header):
            continue
        vals = [fields[pos[h]] or None for h in REQUIRED]
        vals[-1] = as_int(vals[-1])
        out.append((request_id, line_no, *vals))
    return out


def latest_by_request(responses: list[dict]) -> dict[int, dict]:
    best: dict[int, dict] = {}
    for r in responses:
        cur = best.get(r["request_id"])
        if cur is None or (r["attempt"], r["response_id"]) > (cur["attempt"], cur["response_id"]):
            best[r["request_id"]] = r
    return best
