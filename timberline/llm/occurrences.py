"""Occurrences of hashes, packed so that a shuffle moves a few bytes for each.

A task sorts what it found into buckets by hash and sends one row for each bucket.
Facts about a document are kept once for each run of its occurrences; numbers are
stored plane by plane (all first bytes, then all second bytes), which compresses well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.llm.text import mixed

#: Text behind one bucket, so that a bucket's occurrences fit in a task's memory.
BUCKET_BYTES = 12 << 20


def bucket_count(documents: DataFrame, bytes_each: int = BUCKET_BYTES) -> int:
    """Buckets for all text of ``documents``; the number grows with the table."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(size) // bytes_each + 1


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket by the upper half of the hash, mixed again: hashes may have been chosen for being small."""
    return ((mixed(hashes + np.uint64(1)) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def planes(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def values(data: pa.Buffer, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed(bucket: np.ndarray, row: np.ndarray, facts: dict[str, np.ndarray], found: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket: ``facts`` of the documents (by ``row``) as runs of ``times``, ``found`` one by one."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist()
    columns: dict[str, list] = {name: [] for name in ("bucket", "times", *facts, *found)}
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        at = order[a:b]
        owner = row[at]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        columns["bucket"].append(int(bucket[at[0]]))
        columns["times"].append(planes(np.diff(first, append=len(at)).astype(np.int32)))
        for name, of_row in facts.items():
            columns[name].append(planes(of_row[owner[first]]))
        for name, each in found.items():
            columns[name].append(planes(each[at]))
    return pa.RecordBatch.from_arrays(
        [pa.array(v, pa.int32() if k == "bucket" else pa.binary()) for k, v in columns.items()], list(columns)
    )


def unpacked(rows: pa.Table, facts: dict[str, type], found: dict[str, type]) -> dict[str, np.ndarray]:
    """The occurrences of all rows, with each document's facts repeated."""
    times = [values(x.as_buffer(), np.int32) for x in rows["times"]]
    out = {name: np.concatenate([np.repeat(values(x.as_buffer(), kind), t) for x, t in zip(rows[name], times)]) for name, kind in facts.items()}
    return out | {name: np.concatenate([values(x.as_buffer(), kind) for x in rows[name]]) for name, kind in found.items()}


def merged_spans(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by spans of ``width`` from each start; ``starts`` may repeat and be in any order."""
    starts = np.unique(starts)
    if not len(starts):
        return starts, starts
    gaps = np.flatnonzero(np.diff(starts) > width)
    return starts[np.concatenate([[0], gaps + 1])], starts[np.append(gaps, len(starts) - 1)] + width
