"""Near-duplicate groups by SimHash, found with Golay-code fuzzy keys.

Every 23-bit word lies within three bits of exactly one word of the binary Golay
code.  The codewords nearest to a word and to its 23 one-bit neighbours number six at
most, and any two words that differ in two bits or fewer share one of them.  Those
codewords' indices are the keys under which fingerprints meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.components import connected_components
from timberline.llm.linking import link_batches
from timberline.llm.scratch import Scratch
from timberline.llm.text import read_table

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101
SEED = 42
MOST_BITS = 3


def simhash(text: Column, words: int = 3) -> Column:
    """64-bit SimHash (as a signed long) of the whole text.

    ASCII letters are lower-cased.  Each run of ``words`` words, joined by spaces, counts
    once for each time it occurs; a shorter text is one such run; a null text or one
    without words has fingerprint 0.  A bit is set if more than half of the runs' XXH64
    values (seed 42) have it.
    """

    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([_simhash(t.as_buffer(), words) if t.is_valid else 0 for t in column.cast(pa.large_binary())], pa.int64())

    return F.arrow_udf(fingerprints, "long").asNondeterministic()(text)


def _simhash(text: pa.Buffer, words: int, block: int = 1 << 16) -> int:
    parts = text.to_pybytes().lower().split()
    if not parts:
        return 0
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[words - 1 :] or ends.tolist()[-1:]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), block):
        bits = np.unpackbits(hashes[i : i + block].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


@lru_cache(maxsize=1)
def golay_index() -> np.ndarray:
    """For each 23-bit word, the index of the codeword within three bits."""
    index = np.arange(4096)
    rest = index << 11
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - 11), 0)
    codewords = index << 11 | rest
    bits = 1 << np.arange(23)
    table = np.empty(1 << 23, np.uint16)
    table[codewords] = index
    for a in range(23):
        table[codewords ^ bits[a]] = index
        for b in range(a):
            table[codewords ^ bits[a] ^ bits[b]] = index
            for c in range(b):
                table[codewords ^ bits[a] ^ bits[b] ^ bits[c]] = index
    return table


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (position of the fingerprint, key) such that any two within three bits share a key.

    One of the four 16-bit blocks must be free of errors.  The other 48 bits form two
    segments of 24, one of which has one error at most, so that its fuzzy keys meet (the
    24th bit is left out).  A key names the block, its bits, the segment and a codeword.
    """
    table, flips = golay_index(), np.concatenate([[0], 1 << np.arange(23)]).astype(np.uint64)
    rows, keys = [], []
    for block in range(4):
        turned = fingerprints << np.uint64(16 * block) | fingerprints >> np.uint64(64 - 16 * block) if block else fingerprints
        exact = (turned >> np.uint64(48)).astype(np.int64)
        for segment in range(2):
            word = turned >> np.uint64(24 * segment) & np.uint64((1 << 23) - 1)
            near = np.sort(table[word[:, None] ^ flips], axis=1)
            new = np.ones(near.shape, bool)
            new[:, 1:] = near[:, 1:] != near[:, :-1]
            row, column = np.nonzero(new)
            rows.append(row)
            keys.append(((block * 2 + segment) << 28) | exact[row] << 12 | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def near_duplicate_groups(
    documents: DataFrame, scratch: Scratch, words: int = 3, most_bits: int = MOST_BITS, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose fingerprints differ in ``most_bits`` bits or fewer.

    Returns doc_id, fingerprint (long), component_id and root for every row, and the
    ``carried`` columns as they were: component_id is the smallest doc_id that can be
    reached over such links (null if none has one), root the smallest fingerprint, which
    tells groups apart whatever their ids.  Equal fingerprints are one node, so the
    number of copies of a text does not matter.  Texts without words share fingerprint
    0 and are linked like any other.  ``most_bits`` can be 3 at most.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"fuzzy keys find differences of up to {MOST_BITS} bits")
    marked = scratch.keep("fingerprints", documents.select("doc_id", *carried, simhash(F.col("text"), words).alias("fingerprint")))
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for i in range(0, len(values), 5000):
                row, key = fuzzy_keys(values[i : i + 5000])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[i + row].view(np.int64))], ["key", "value"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return link_batches(batches, lambda v: v.to_numpy(), lambda a, b: np.bitwise_count((a ^ b).view(np.uint64)) <= most_bits)

    keyed = nodes.select("fingerprint").mapInArrow(spread, "key long, value long")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")
    groups = connected_components(links, scratch)
    labelled = nodes.join(groups, nodes.fingerprint == groups.a, "left").select("fingerprint", "first_id", F.coalesce("b", "fingerprint").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = labelled.join(smallest, "root").select("fingerprint", "component_id", "root")
    return marked.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id", "root", *carried)


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), Scratch(spark, "simhash"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
