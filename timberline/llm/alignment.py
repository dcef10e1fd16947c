"""Alignment of two tokenizers' tokens, and how often their ids are linked in the whole corpus.

Both tokenizers cut a text into stretches of bytes.  All tokens of both are sorted by
their starts, and the greatest end so far is carried along: where a token starts at
that end, both tokenizers have a border, and a new group begins.  Within a group, every
pair of tokens that overlap is found; those that also end together are linked.

Neither tokenizer joins what stands before and after the first space behind a word, so
texts are cut there into units.  Each different unit is encoded and aligned once for a
block of documents, and a document is the row of its units.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from timberline.llm.scratch import Scratch
from timberline.llm.text import read_table, row_slices, tokenizer_file, utf8

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A block ends with the document that brings it to so many units.
BLOCK = 250_000
BORDER = re.compile(r"(?<!\s) ")
#: How a byte-level vocabulary cuts a text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Byte-level vocabularies write a byte as the character of that number, or, if that can't be printed, as one from 256 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTES = {chr(b): b for b in range(256) if b not in HIDDEN} | {chr(256 + i): b for i, b in enumerate(HIDDEN)}


class Numbers(dict):
    """Numbers keys from 0 on in the order in which they first appear."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class TokenPair:
    """Both tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        model = json.loads(byte_model)["model"]
        ranks = {bytes(map(BYTES.__getitem__, t)): i for t, i in model["vocab"].items() if all(c in BYTES for c in t)}
        merged = (m if isinstance(m, str) else " ".join(m) for m in model["merges"])
        if any(model["vocab"][m.replace(" ", "")] != 256 + i for i, m in enumerate(merged)):
            raise ValueError("a byte-level vocabulary with ids in the order of its merges is needed")
        ranks = {t: i for t, i in ranks.items() if i < 256 + len(model["merges"])}
        self.first = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=piece_model)
        self.first_bytes = sorted(ranks, key=ranks.__getitem__)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self.widths = [np.fromiter(map(len, t), np.int64, len(t)) for t in (self.first_bytes, self.second_bytes)]
        self.space = [self.second.piece_to_id("▁")]

    def encode(self, units: list[str], at_once: int = 200) -> Iterator[tuple[list[int], list[int], np.ndarray, np.ndarray]]:
        """Both tokenizers' ids for runs of units with a space in front of each, and how many ids each unit has.

        White space behind a unit would run into the next one, so such units need ``at_once`` = 1.
        A unit has none if its tokens' bytes are not its own; such units are found by halving.
        """
        for i in range(0, len(units), at_once):
            part = units[i : i + at_once]
            text = " " + " ".join(part)
            first, second = self.first.encode_ordinary(text), self.second.encode(text[1:]) if len(text) > 1 else self.space
            whole = text.encode()
            if b"".join(map(self.first_bytes.__getitem__, first)) == whole == b"".join(map(self.second_bytes.__getitem__, second)):
                past = np.cumsum([len(u.encode()) + 1 for u in part])
                sizes = [np.diff(np.searchsorted(np.cumsum(w[x]), past, "right"), prepend=0) for w, x in zip(self.widths, (first, second))]
                yield first, second, *sizes
            elif len(part) > 1:
                yield from self.encode(part, -(-len(part) // 2))
            else:
                yield [], [], np.zeros(1, np.int64), np.zeros(1, np.int64)


@lru_cache(maxsize=1)
def _token_pair(byte_model: bytes, piece_model: bytes) -> TokenPair:
    return TokenPair(byte_model, piece_model)


def group_tokens(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Number of each stretch's group: stretches that overlap, directly or over others, share one."""
    order = np.lexsort((end, start))
    furthest = np.maximum.accumulate(end[order])
    opens = np.ones(len(order), bool)
    opens[1:] = start[order][1:] >= furthest[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    return group


def overlaps(end_a: np.ndarray, end_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B token that share bytes, where each side's tokens follow on one another."""
    start_a, start_b = np.concatenate([[0], end_a[:-1]]), np.concatenate([[0], end_b[:-1]])
    low = np.maximum(np.searchsorted(end_b, start_a, "right"), np.searchsorted(group_b, group_a, "left"))
    high = np.minimum(np.searchsorted(start_b, end_a, "left"), np.searchsorted(group_b, group_a, "right"))
    count = high - low
    a = np.repeat(np.arange(len(end_a)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + low[a]


def _align_units(pair: TokenPair, units: list[str]) -> dict[str, np.ndarray | list[str]]:
    """For each unit its tokens, groups and links; the links' pairs of ids are numbered."""
    blank = np.fromiter((not u or u[-1].isspace() for u in units), bool, len(units))
    order = np.argsort(blank, kind="stable")
    ends = int(len(units) - blank.sum())
    found = [*pair.encode([units[i] for i in order[:ends]]), *pair.encode([units[i] for i in order[ends:]], 1)]
    first, second = (np.fromiter(chain.from_iterable(f[side] for f in found), np.int64) for side in (0, 1))
    size_a, size_b = (np.concatenate([f[side] for f in found]) for side in (2, 3))
    end_a, end_b = np.cumsum(pair.widths[0][first]), np.cumsum(pair.widths[1][second])
    start = np.concatenate([end_a - pair.widths[0][first], end_b - pair.widths[1][second]])
    group = group_tokens(start, np.concatenate([end_a, end_b]))
    group_a, group_b = group[: len(first)], group[len(first) :]
    a, b = overlaps(end_a, end_b, group_a, group_b)
    linked = end_a[a] == end_b[b]
    a, b = a[linked], b[linked]
    keys, number = np.unique(first[a] << 32 | second[b], return_inverse=True)
    unit = np.repeat(np.arange(len(units)), size_a)
    opens = np.diff(group_a, prepend=-1) > 0
    # Write all ids in order, A's before B's in each group, each with the sign that follows it.
    token = np.concatenate([first, second])[rows := np.lexsort((np.arange(len(group)) >= len(first), group))]
    owner = np.concatenate([unit, np.repeat(np.arange(len(units)), size_b)])[rows]
    side, group = rows >= len(first), group[rows]
    sign = np.full(len(rows), 3)
    sign[:-1] = np.where(group[1:] == group[:-1], np.where(side[1:] == side[:-1], 0, 1), np.where(owner[1:] == owner[:-1], 2, 3))
    written, spelling = np.unique(token << 2 | sign, return_inverse=True)
    spelt = [f"{i >> 2}{',|;'[i & 3 : (i & 3) + 1]}" for i in written.tolist()]
    signs, cuts = [spelt[i] for i in spelling.tolist()], np.concatenate([[0], np.cumsum(size_a + size_b)]).tolist()
    texts = ["".join(signs[i:j]) for i, j in zip(cuts, cuts[1:])]
    back = np.argsort(order)
    links = np.bincount(unit[a], minlength=len(units))
    link_rows = np.argsort(order[unit[a]], kind="stable")
    return {
        "tokens_a": size_a[back], "tokens_b": size_b[back], "groups": np.bincount(unit[opens], minlength=len(units))[back],
        "texts": [texts[i] for i in back.tolist()], "links": links[back], "link_pair": number[link_rows], "pairs": keys,
    }


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; the runs follow one another and have these sizes."""
    total = np.concatenate([[0], np.cumsum(values)])
    past = np.cumsum(sizes)
    return total[past] - total[past - sizes]


ARRAYS = ("sizes", "units", "tokens_a", "tokens_b", "groups", "links", "link_pair")


def align_tokens(documents: DataFrame, byte_model: bytes, piece_model: bytes, scratch: Scratch) -> DataFrame:
    """Align the tokens that two tokenizers give each of ``documents`` (doc_id, text).

    A is a byte-level BPE vocabulary, used on the text with a space in front; B is a
    SentencePiece BPE model that puts that space there itself.  Columns: doc_id; n_a and n_b
    (tokens); n_groups and groups (text ``a1,a2|b1;a3|b2,b3``: ids of each group in order);
    n_links; count_sum (over the document's links, how many links of all documents join the
    same two ids); and n_best (links whose pair is linked most often of all with that B id).

    A null or empty text, or one whose tokens don't stand for exactly its bytes, has no
    tokens: all numbers are 0 and ``groups`` is empty.  Repeated doc_ids stay separate rows;
    other columns are ignored.  A task holds a block of documents, or one if it is longer.

    Each block lists its different pairs once.  They are counted over all blocks, and every
    block gets back the counts of its own pairs, so no table of all pairs is ever in memory.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, names, sizes, units, numbers, count = _token_pair(byte_model, piece_model), [], [], [], Numbers(), 0

        def block() -> pa.RecordBatch:
            nonlocal names, sizes, units, numbers, count
            found = _align_units(pair, list(numbers)) | {"sizes": np.array(sizes), "units": np.array(units, np.int64)}
            spoilt = (found["tokens_a"] == 0)[found["units"]]
            used = np.repeat(_sums(spoilt, found["sizes"]) == 0, found["sizes"])
            found["sizes"] = _sums(used, found["sizes"])
            found["units"] = found["units"][used]
            uses = np.repeat(np.bincount(found["units"], minlength=len(numbers)), found["links"])
            times = np.bincount(found["link_pair"], uses, len(found["pairs"])).astype(np.int64)
            pairs = pa.StructArray.from_arrays([pa.array(found["pairs"] >> 32), pa.array(found["pairs"] & 0xFFFFFFFF), pa.array(times)], ["a", "b", "times"])
            columns = [pa.array([TaskContext.get().partitionId() << 32 | count]), _one_list(pa.concat_arrays(names)), _one_list(pairs)]
            columns += [pa.array([_squeezed("\n".join(found["texts"]).encode())]), *(pa.array([_squeezed(_planes(found[c]))]) for c in ARRAYS)]
            names, sizes, units, numbers, count = [], [], [], Numbers(), count + 1
            return pa.RecordBatch.from_arrays(columns, ["block", "doc_ids", "pairs", "texts", *ARRAYS])

        for batch in batches:
            _, offsets = utf8(batch["text"])
            for a, b in row_slices(offsets, 1 << 20):
                for text in batch["text"].slice(a, b - a).to_pylist():
                    parts = BORDER.split(" " + text)[1:] if text else []
                    sizes.append(len(parts))
                    units += map(numbers.__getitem__, parts)
                names.append(batch["doc_id"].slice(a, b - a))
                if len(units) >= BLOCK:
                    yield block()
        if names:
            yield block()

    schema = f"block long, doc_ids array<{kind}>, pairs array<struct<a: long, b: long, times: long>>, texts binary"
    schema += "".join(f", {c} binary" for c in ARRAYS)
    stored = scratch.keep("blocks", documents.select("doc_id", "text").mapInArrow(blocks, schema))
    pairs = stored.select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("times").alias("n"))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = counts.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))
    own = pairs.join(counts, ["a", "b"]).groupBy("block").agg(F.collect_list(F.struct("place", "n", "best")).alias("counts"))
    whole = stored.drop("pairs").join(own, "block", "left").drop("block")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from _document_rows(batch.slice(row, 1))

    return whole.mapInArrow(
        finish,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
    )


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers as all their lowest bytes, then all the next ones and so on, which compresses better."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _squeezed(data: bytes) -> bytes:
    """``data`` compressed, behind its size: blocks are stored once and shuffled once."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unsqueezed(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _document_rows(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Results of a block's documents, from its units and the corpus counts of its pairs."""
    names, counts = (block[c].flatten() for c in ("doc_ids", "counts"))
    table = {c: _numbers(_unsqueezed(block[c][0].as_py())) for c in ARRAYS}
    texts = _unsqueezed(block["texts"][0].as_py()).decode().split("\n")
    place, n, best = (x.to_numpy(zero_copy_only=False) for x in counts.flatten()) if len(counts) else (np.zeros(0, np.int64),) * 3
    total, top = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
    total[place], top[place] = n, best
    of_unit = [table["tokens_a"], table["tokens_b"], table["groups"], table["links"]]
    of_unit += [_sums(x[table["link_pair"]], table["links"]) for x in (top, total)]
    sizes, units = table["sizes"], table["units"]
    numbers = [_sums(x[units], sizes) for x in of_unit]
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in row_slices(cuts, 1 << 16):
        groups = [";".join(map(texts.__getitem__, units[i:j].tolist())) for i, j in zip(cuts[a:b].tolist(), cuts[a + 1 : b + 1].tolist())]
        columns = [names.slice(a, b - a), *[pa.array(x[a:b]) for x in numbers], pa.array(groups, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def document_alignments(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level and the piece vocabulary's tokens of each document align, with a digest of the groups."""
    models = (tokenizer_file(name, tokenizers) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY))
    found = align_tokens(read_table(spark, data_dir, "documents"), *models, Scratch(spark, "alignment"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
