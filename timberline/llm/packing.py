"""Packing: all documents' tokens in one long stream, cut into training sequences of equal length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from timberline.llm.scratch import Scratch
from timberline.llm.text import read_table, row_slices, tokenizer_file, utf8

VOCABULARY = "word_bpe_49k.json"


#: Latin and Cyrillic letters, with or without other ASCII marks behind them (but no apostrophe).
SPELLED = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿА-яЁё]+)([!-&(-/:-@\[-`{-~]*)")
#: The vocabulary writes a byte as the character of that number, or, if that can't be printed, as one from 256 on.
HIDDEN = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordIds(dict):
    """Token ids (little-endian, 32 bits each) of strings without ASCII white space, each encoded once.

    The vocabulary ignores case and ends a token at white space and between letters and
    punctuation, so a text's ids are those of its parts.  Small letters alone are one part
    and go straight to the vocabulary's merges.  The store is emptied when it holds
    ``most`` strings.
    """

    def __init__(self, vocabulary: bytes, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer, self.most = Tokenizer.from_buffer(vocabulary), most
        self.merges = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        text = word.decode()
        spelled = SPELLED.fullmatch(text)
        if not spelled:
            ids = self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif (small := spelled[1].lower()) == text:
            ids = self._packed([token.id for token in self.merges.tokenize(word.decode("latin-1").translate(HIDDEN))])
        else:
            ids = self[small.encode()] + (self[spelled[2].encode()] if spelled[2] else b"")
        if len(word) < 100:
            self[word] = ids
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _word_ids(vocabulary: bytes) -> WordIds:
    return WordIds(vocabulary)


def pack_documents(
    documents: DataFrame, vocabulary: bytes, length: int = 4096, end_id: int = 2, scratch: Scratch | None = None
) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of ``length`` tokens; one row for each piece.

    Columns: doc_id, start (the document's tokens before the piece), length, ids (binary,
    little-endian 32-bit), doc_tokens, sequence_id and offset (place in the sequence).
    Every document ends with ``end_id``; a null or empty text has that token alone.  Only
    the last sequence can be short.  Repeated doc_ids are packed as separate documents.
    An empty table gives no rows.

    The first pass tokenises and adds up each task's tokens; the sums of the tasks
    before it (one number a task) tell the second where its documents lie in the stream.
    """
    scratch = scratch or Scratch(documents.sparkSession, "packing")
    key = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}"

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before, end = _word_ids(vocabulary), TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in row_slices(offsets, 1 << 21):
                ids = [
                    b"".join([*map(words.__getitem__, data[i:j].tobytes().split()), end])
                    for i, j in zip(offsets[a:b].tolist(), offsets[a + 1 : b + 1].tolist())
                ]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                begin = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(ids, pa.binary()), pa.array(np.full(b - a, part, np.int32)), pa.array(begin)],
                    ["doc_id", "ids", "part", "begin"],
                )

    schema = f"{key}, ids binary, part int, begin long"
    stream = scratch.keep("tokens", documents.select("doc_id", "text").mapInArrow(tokenise, schema), codec="zstd")
    totals = stream.groupBy("part").agg(F.max(F.expr("begin + length(ids) div 4")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = stream.join(F.broadcast(bases), "part").select("doc_id", "ids", (F.col("base") + F.col("begin")).alias("place"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["ids"])
            for a, b in row_slices(offsets, 1 << 22):
                yield _pieces(batch["doc_id"].slice(a, b - a), data, offsets[a : b + 1], batch["place"].to_numpy()[a:b], length)

    return placed.mapInArrow(
        cut, f"{key}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def _pieces(doc_id: pa.Array, data: np.ndarray, offsets: np.ndarray, place: np.ndarray, length: int) -> pa.RecordBatch:
    """Cut each document where its place in the stream passes a multiple of ``length``."""
    tokens = np.diff(offsets) // 4
    count = (place + tokens - 1) // length - place // length + 1
    row = np.repeat(np.arange(len(count)), count)
    sequence = place[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    first = np.maximum(sequence * length, place[row])
    sizes = np.minimum((sequence + 1) * length, place[row] + tokens[row]) - first
    cuts = np.concatenate([[0], np.cumsum(sizes * 4)]).astype(np.int32)
    ids = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts), pa.py_buffer(data[offsets[0] : offsets[-1]])])
    columns = [doc_id.take(pa.array(row)), pa.array(first - place[row]), pa.array(sizes), ids, pa.array(tokens[row]), pa.array(sequence), pa.array(first - sequence * length)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY, tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
