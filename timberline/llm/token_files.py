"""Token files: all documents' token ids, compressed, in the order of their doc_ids.

A token file is a Parquet file whose rows are blocks.  Each block holds whole documents
and can be read alone:

*   ``part``, ``begin``: number of the file, and the ids in it before the block;
*   ``doc_ids``, ``sizes``: the block's documents and how many ids each has;
*   ``ids``: the ids themselves, by ``id_coding``, with a checksum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timberline.llm.id_coding import LANES, decode_ids, encode_ids
from timberline.llm.packing import VOCABULARY, WordIds
from timberline.llm.scratch import Scratch
from timberline.llm.text import read_table, row_slices, tokenizer_file, utf8

#: A block ends with the document that brings it to so many ids.
BLOCK = 512 * LANES


@lru_cache(maxsize=1)
def _word_ids(vocabulary: bytes) -> WordIds:
    return WordIds(vocabulary)


def write_token_files(documents: DataFrame, path: str, vocabulary: bytes, end_id: int = 1) -> None:
    """Write the token ids of ``documents`` (doc_id, text) to new token files in folder ``path``.

    Documents are written in ascending doc_id order, null ids first and equal ids in the
    order of their texts' hashes.  Each ends with ``end_id``; a null or empty text has that
    id alone.  Other columns are ignored.  An empty table gives files without blocks.

    Ranges of doc_ids go to tasks of their own, each of which sorts and writes one file.  A
    task holds about one block in memory, or one document if that is longer.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _word_ids(vocabulary), np.array([end_id], "<u4").tobytes()
        part, begin, names, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal begin, names, texts, held
            sizes = np.fromiter(map(len, texts), np.int64, len(texts)) // 4
            coded = encode_ids(np.frombuffer(b"".join(texts), "<u4"))
            columns = [pa.array([part], pa.int32()), pa.array([begin]), _one_list(pa.concat_arrays(names)), _one_list(pa.array(sizes)), pa.array([coded], pa.binary())]
            begin, names, texts, held = begin + int(sizes.sum()), [], [], 0
            return pa.RecordBatch.from_arrays(columns, ["part", "begin", "doc_ids", "sizes", "ids"])

        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in row_slices(offsets, 1 << 20):
                for i, j in zip(offsets[a:b].tolist(), offsets[a + 1 : b + 1].tolist()):
                    texts.append(b"".join([*map(words.__getitem__, data[i:j].tobytes().split()), end]))
                    held += len(texts[-1])
                names.append(batch["doc_id"].slice(a, b - a))
                if held >= 4 * BLOCK:
                    yield block()
        if texts:
            yield block()

    tie = F.xxhash64("text").alias("tie")
    ordered = documents.select("doc_id", "text", tie).repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    schema = f"part int, begin long, doc_ids array<{kind}>, sizes array<long>, ids binary"
    ordered.select("doc_id", "text").mapInArrow(encode, schema).write.option("compression", "none").parquet(path)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files in folder ``path``: doc_id, start and ids (little-endian, 32 bits each).

    ``start`` counts the ids of all documents before this one, over all files.  A damaged
    block fails with an error.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    ids = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    files = blocks.groupBy("part").agg(F.sum(ids).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file, as many as the writing job had tasks.
    bases = files.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))
    placed = blocks.join(F.broadcast(bases), "part").select((F.col("base") + F.col("begin")).alias("start"), "doc_ids", "sizes", "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, sizes = (batch[c].slice(row, 1).flatten() for c in ("doc_ids", "sizes"))
                sizes = sizes.to_numpy()
                data, cuts = decode_ids(batch["ids"][row].as_buffer()), np.concatenate([[0], np.cumsum(sizes)])
                start = batch["start"][row].as_py() + cuts[:-1]
                texts = pa.Array.from_buffers(pa.large_binary(), len(names), [None, pa.py_buffer(4 * cuts), pa.py_buffer(data)])
                for a, b in row_slices(cuts, 1 << 20):
                    columns = [names.slice(a, b - a), pa.array(start[a:b]), texts.slice(a, b - a).cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    return placed.mapInArrow(decode, f"doc_id {kind}, start long, ids binary")


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the documents' token ids to token files, then read from them where each document lies, with a checksum of its ids."""
    folder = f"{Scratch(spark, 'token-files').folder}/ids"
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file(VOCABULARY, tokenizers))
    found = read_token_files(spark, folder)
    size = (F.octet_length("ids") / 4).cast("long")
    return found.select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
