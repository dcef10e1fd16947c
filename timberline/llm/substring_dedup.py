"""Removal of repeated passages: every window of a fixed number of words that occurs more than once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.occurrences import bucket_count, bucket_of, merged_spans, packed, unpacked
from timberline.llm.scratch import Scratch
from timberline.llm.text import read_table, row_slices, span_hashes, utf8, window_hashes, word_spans

PLACES = "key long, place int"


def _windows(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word of every window of ``width`` words that lies in one row."""
    starts, ends, first = word_spans(data, offsets)
    hashes = window_hashes(span_hashes(data, starts, ends), width)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(hashes)]
    place = np.arange(len(hashes)) - first[row]
    inside = place + width <= np.diff(first)[row]
    return hashes[inside], row[inside], place[inside].astype(np.int32)


def _repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash occurs more than once, and whether it is the first of its kind."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    repeated, first = np.zeros(len(hashes), bool), np.ones(len(hashes), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    first[order[1:][same]] = False
    return repeated, first


def repeated_windows(documents: DataFrame, width: int) -> DataFrame:
    """First words of the windows of ``documents`` (key, text) that occur more than once, as rows (key, place).

    Every window is hashed and counted.  A slice of a task's text sends each different
    hash once, however often it occurs there: its own repeats are known already, and go
    to any bucket, those of rows with the same key once.  So no bucket grows with the
    copies of one passage or row.
    """
    buckets = bucket_count(documents)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, offsets = utf8(batch["text"])
            keys = batch["key"].to_numpy()
            for a, b in row_slices(offsets, 4 << 20):
                hashes, row, place = _windows(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], width)
                repeated, first = _repeated(hashes)
                facts = {"key": keys[a:b]}
                yield packed(bucket_of(hashes[first], buckets), row[first], facts, {"hash": hashes[first], "place": place[first]})
                one_of_each = np.zeros(b - a, bool)
                one_of_each[np.unique(keys[a:b], return_index=True)[1]] = True
                repeated &= one_of_each[row]
                turn += 1
                known = np.repeat(bucket_of(np.array([turn], np.uint64), buckets), repeated.sum())
                yield packed(known, row[repeated], facts, {"hash": np.zeros(len(known), np.uint64), "place": place[repeated]})

    def count(rows: pa.Table) -> pa.Table:
        found = unpacked(rows, {"key": np.int64}, {"hash": np.uint64, "place": np.int32})
        repeated = _repeated(found["hash"])[0] | (found["hash"] == 0)  # hash 0 marks what its task knew to be repeated
        return pa.table({"key": found["key"][repeated], "place": found["place"][repeated]})

    schema = "bucket int, times binary, key binary, hash binary, place binary"
    return documents.select("key", "text").mapInArrow(scatter, schema).groupBy("bucket").applyInArrow(count, PLACES)


def remove_repeated_passages(documents: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Remove from ``documents`` (doc_id, text) each word in a window of ``width`` words that also starts elsewhere.

    Returns doc_id, n_words, n_removed, spans (first word and word after the last of each
    maximal removed interval) and kept (the other words, joined by single spaces) for
    every row.  All occurrences go, also the first, and also those in one document; a
    repeated row makes all its windows repeated.  A null text has no words, and a text
    shorter than a window keeps all.  Words are equal if their 64-bit hashes are.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    places = scratch.keep("places", repeated_windows(keyed, width))
    marks = places.groupBy("key").agg(F.collect_set("place").alias("places"))

    def cut(text: pa.Array, places: pa.Array) -> pa.Array:
        words, removed, spans, kept = [], [], [], []
        for t, p in zip(text.cast(pa.binary()).to_pylist(), places):
            parts = (t or b"").split()
            words.append(len(parts))
            first, past = merged_spans(p.values.to_numpy() if p.is_valid else np.zeros(0, np.int32), width)
            removed.append(int((past - first).sum()))
            spans.append([{"first": a, "past": b} for a, b in zip(first.tolist(), past.tolist())])
            for a, b in zip(first[::-1].tolist(), past[::-1].tolist()):
                del parts[a:b]
            kept.append(b" ".join(parts))
        kinds = pa.list_(pa.struct({"first": pa.int32(), "past": pa.int32()}))
        columns = [pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kinds), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "spans", "kept"])

    kinds = "struct<n_words:long,n_removed:long,spans:array<struct<first:int,past:int>>,kept:string>"
    joined = keyed.join(marks, "key", "left")
    return joined.select("doc_id", F.arrow_udf(cut, kinds).asNondeterministic()("text", "places").alias("cut")).select("doc_id", "cut.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur more than once."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"), 35, Scratch(spark, "passages"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
