"""Recorded API answers that stand in for the live API.

Recordings are stored as one file per set of request parameters in a folder
that all executors share.  The transport finds the file of a request as the
live one finds an address, so fetching, checking and landing run unchanged.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmart.sources.responses import BODIES_AT_ONCE, full_uri
from statmart.sources.stats_api import Transport


def recording_name(params: list[tuple[str, str]]) -> str:
    """File name for a list of (name, value) pairs, in whatever order they are."""
    pairs = sorted(json.dumps(pair) for pair in params)
    return hashlib.sha256("\n".join(pairs).encode()).hexdigest() + ".json"


def store_recordings(recorded: DataFrame, folder: str) -> Transport:
    """Store the latest recording of every parameter set; returns their transport.

    ``recorded`` has ``answer_id, params, recorded_at, status, content_type,
    body``.  A recording without a status was a timeout and fails as one.
    """
    uri = full_uri(recorded.sparkSession, folder)
    latest = Window.partitionBy("params").orderBy(F.desc("recorded_at"), F.desc("answer_id"))
    answers = recorded.withColumn("params", F.array_sort("params")).withColumn("rank", F.row_number().over(latest))
    answers = answers.where(F.col("rank") == 1).select(
        "params", F.to_json(F.struct("status", "content_type", "body")).alias("answer"))

    def write(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        fs, root = pafs.FileSystem.from_uri(uri)
        fs.create_dir(root, recursive=True)
        for batch in batches:
            for start in range(0, batch.num_rows, BODIES_AT_ONCE):
                for row in batch.slice(start, BODIES_AT_ONCE).to_pylist():
                    part = f"{root}/{uuid.uuid4().hex}.part"
                    with fs.open_output_stream(part) as out:
                        out.write(row["answer"].encode())
                    fs.move(part, f"{root}/{recording_name([(p['name'], p['value']) for p in row['params']])}")
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    answers.mapInArrow(write, "files long").agg(F.sum("files")).first()
    return recorded_transport(uri)


def recorded_transport(uri: str) -> Transport:
    """A transport that answers from the recordings stored at ``uri``."""

    def get(url: str, params: list, timeout: float) -> tuple[int, str, bytes] | None:
        import pyarrow.fs as pafs

        fs, root = pafs.FileSystem.from_uri(uri)
        path = f"{root}/{recording_name(params)}"
        if fs.get_file_info(path).type == pafs.FileType.NotFound:
            return None
        with fs.open_input_stream(path) as source:
            answer = json.loads(source.read())
        if "status" not in answer:
            raise TimeoutError
        body = answer.get("body")
        return answer["status"], answer.get("content_type"), None if body is None else body.encode()

    return get
