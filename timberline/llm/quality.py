"""Document quality: gradient-boosted trees over statistics of the whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm import boosting
from timberline.llm.samples import bounded_sample, in_fold
from timberline.llm.text import SPACE, mixed, read_table, row_slices, span_hashes, utf8, word_spans

CODES = np.arange(256)
#: Kinds of bytes whose share of a text is a statistic.
KINDS = [
    SPACE,
    CODES == 10,
    (CODES >= 65) & (CODES <= 90),
    (CODES >= 97) & (CODES <= 122),
    (CODES >= 48) & (CODES <= 57),
    CODES >= 128,
    np.isin(CODES, [*b".,;:"]),
    np.isin(CODES, [*b"!?"]),
    np.isin(CODES, [*b"#$%&*+=@^~"]),
    np.isin(CODES, [*b"|<>{}[]\\/_"]),
]
STATISTICS = len(KINDS) + 7


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of statistics for each text: sizes, shares of kinds of bytes, and how much repeats.

    An empty or null text has zeros only.
    """
    data, offsets = utf8(column)
    out = np.zeros((len(offsets) - 1, STATISTICS))
    for a, b in row_slices(offsets, 1 << 20):
        _fill(out[a:b], data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
    return out


def _fill(out: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    size = np.diff(offsets)
    some = np.maximum(size, 1)
    for k, kind in enumerate(KINDS):
        total = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        out[:, k] = (total[offsets[1:]] - total[offsets[:-1]]) / some
    starts, ends, first = word_spans(data, offsets)
    words = np.diff(first)
    row = np.repeat(np.arange(len(words)), words)
    lengths = (ends - starts).astype(float)
    at = len(KINDS)
    out[:, at] = np.log1p(size)
    out[:, at + 1] = np.log1p(words)
    mean = np.bincount(row, lengths, len(words)) / np.maximum(words, 1)
    out[:, at + 2] = mean
    out[:, at + 3] = np.sqrt(np.bincount(row, (lengths - mean[row]) ** 2, len(words)) / np.maximum(words, 1))
    out[:, at + 4] = _distinct(span_hashes(data, starts, ends), row, words)
    line_breaks = np.flatnonzero(data == 10)
    cuts = np.unique(np.concatenate([offsets[:-1][size > 0], line_breaks + 1, offsets[-1:]]))
    line_row = np.searchsorted(offsets, cuts[:-1], "right") - 1
    lines = np.bincount(line_row, minlength=len(words))
    out[:, at + 5] = _distinct(span_hashes(data, cuts[:-1], cuts[1:]), line_row, lines)
    out[:, at + 6] = words / np.maximum(lines, 1)


def _distinct(hashes: np.ndarray, row: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Share of distinct values among each row's hashes; 0 for a row that has none."""
    keys = np.sort((mixed(hashes) & np.uint64(0xFFFFFFFFFF)) | (row.astype(np.uint64) << np.uint64(40)))
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    rows = (keys[new] >> np.uint64(40)).astype(np.int64)
    return np.bincount(rows, minlength=len(count)) / np.maximum(count, 1)


def train_quality_model(documents: DataFrame, labels: DataFrame, most_rows: int = 40_000) -> boosting.Trees:
    """Fit trees to ``labels`` (doc_id, quality 0 or 1) of ``documents`` (doc_id, text).

    At most about ``most_rows`` labelled documents are read, chosen by a hash of
    doc_id.  Null labels are ignored; a document labelled more than once counts as
    good if at least half of its labels say so.  Without labels every score is 0.5.
    """
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        (F.avg("quality") >= 0.5).cast("double").alias("label")
    )
    chosen = bounded_sample(labels, "doc_id", most_rows)
    statistics = F.arrow_udf(_statistics_column, "array<double>")
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("label", statistics("text").alias("statistics")).toArrow()
    )
    y = rows["label"].to_numpy()
    x = rows["statistics"].combine_chunks()
    x = np.asarray(pa.concat_arrays(x.chunks) if isinstance(x, pa.ChunkedArray) else x).tolist()
    x = np.array(x, float).reshape(len(y), STATISTICS)
    order = np.lexsort([*x.T, y])  # the model does not depend on the order in which rows arrive
    return boosting.fit(x[order], y[order])


def _statistics_column(text: pa.Array) -> pa.Array:
    values = text_statistics(text)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, STATISTICS, dtype=np.int32)), values.ravel())


def quality_score(text: Column, model: boosting.Trees) -> Column:
    """Probability that a text is good, from the whole text; null and empty texts get one too."""

    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.predict(text_statistics(column)))

    return F.arrow_udf(score, "double")(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the labels of the held-out third."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = train_quality_model(documents, read_table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
