"""Removal of byte strings that an earlier document already holds, by suffix sorting.

Sorting every suffix of a corpus needs many times its size.  Here only suffixes that
can matter are sorted, one bucket at a time:

1.  In every 50 bytes, the 20-byte string with the smallest hash is the anchor.  Equal
    passages have equal anchors, so a passage can only repeat where an anchor does.
2.  An anchor whose surroundings (all 50-byte strings around it) are the same in a
    smaller doc_id is removed with them, without sorting.
3.  The other repeated anchors, mostly at the edges of shared passages, are dealt into
    buckets by their bytes, with their surroundings.  Each bucket's suffixes are sorted
    by their first 13 bytes; longer ties are resolved by the ranks of a difference-cover
    sample, worked out once for the bucket.  Equal strings end up side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.occurrences import bucket_count, bucket_of, packed, unpacked
from timberline.llm.scratch import Scratch
from timberline.llm.text import BYTE_VALUE, mixed, powers, prefix_hashes, read_table, row_slices, utf8

WIDTH = 50
GRAM = 20
LEFT = WIDTH - GRAM
AROUND = LEFT + WIDTH
#: Surroundings that one bucket sorts at a time.
BUCKET_ROWS = 20_000

#: Any two numbers can be moved by the same amount below PERIOD so that both leave a remainder in COVER.
PERIOD = 13
COVER = np.array([0, 1, 3, 9])
SHIFTS = np.array([
    [next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER) for b in range(PERIOD)]
    for a in range(PERIOD)
])


def anchors(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of all rows: row, place (of the anchor's first byte in its row), and hashes of the
    anchor (gram) and its surroundings (around)."""
    sizes = np.diff(offsets)
    begin, end = np.repeat(offsets[:-1], sizes), np.repeat(offsets[1:], sizes)
    none = np.zeros(0, np.int64)
    if len(data) < WIDTH:
        return {"row": none, "place": none.astype(np.int32), "gram": none.astype(np.uint64), "around": none.astype(np.uint64)}
    total, inverse = prefix_hashes(BYTE_VALUE[data]), powers(len(data) + 1)[1]
    grams = mixed((total[GRAM:] - total[:-GRAM]) * inverse[: len(data) - GRAM + 1])
    bits = np.uint64(len(data).bit_length())
    lowest = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)  # the leftmost wins a tie
    span = 1
    while span * 2 <= LEFT + 1:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    rest = LEFT + 1 - span
    lowest = np.minimum(lowest[: len(lowest) - rest], lowest[rest:])
    starts = np.arange(len(lowest))
    chosen = np.zeros(len(data), bool)
    chosen[(lowest[starts + WIDTH <= end[: len(lowest)]] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = True
    at = np.flatnonzero(chosen)
    a, b = np.maximum(begin[at], at - LEFT), np.minimum(end[at], at + WIDTH)
    around = mixed((total[b] - total[a]) * inverse[a] + ((at - a) * 64 + b - at).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return {"row": np.searchsorted(offsets, at, "right") - 1, "place": (at - begin[at]).astype(np.int32), "gram": grams[at], "around": around}


def in_smaller_document(kinds: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether something of the same kind is in a document with a smaller id."""
    order = np.lexsort((doc, kinds))
    first = np.flatnonzero(np.concatenate([[True], np.diff(kinds[order]) != 0])) if len(kinds) else np.zeros(0, np.int64)
    least = np.repeat(doc[order][first], np.diff(first, append=len(kinds)))
    found = np.empty(len(kinds), bool)
    found[order] = doc[order] > least
    return found


def _places(keys: np.ndarray, places: np.ndarray, kind: str) -> pa.Table:
    """Columns key, places (32-bit numbers as binary) and kind, one row for each run of a document."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    cuts = (np.append(first, len(keys)) * 4).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(places, np.int32))])
    return pa.table({"key": pa.array(keys[first]), "places": data, "kind": pa.array([kind] * len(first), pa.string())})


def repeated_anchors(documents: DataFrame) -> DataFrame:
    """Anchors of ``documents`` (key, doc_id, text) that matter, as rows (key, places, kind).

    Kind ``whole``: all around it is in a smaller doc_id.  Kind ``open``: the anchor is in
    other documents too, but with other surroundings.
    """
    buckets = bucket_count(documents)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            keys, docs = batch["key"].to_numpy(), batch["doc_id"].to_numpy()
            for a, b in row_slices(offsets, 1 << 20):
                found = anchors(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                row, facts = found.pop("row"), {"key": keys[a:b], "doc": docs[a:b]}
                known = in_smaller_document(found["around"], docs[a:b][row])  # other copies in this slice need not travel
                target = np.where(known, keys[a] % buckets, bucket_of(found["gram"], buckets)).astype(np.int32)
                found["gram"][known] = 0
                yield packed(target, row, facts, found)

    def compare(rows: pa.Table) -> pa.Table:
        found = unpacked(rows, {"key": np.int64, "doc": np.int64}, {"gram": np.uint64, "around": np.uint64, "place": np.int32})
        whole = (found["gram"] == 0) | in_smaller_document(found["around"], found["doc"])
        rest = {k: v[~whole] for k, v in found.items()}
        other = in_smaller_document(rest["gram"], rest["doc"]) | in_smaller_document(rest["gram"], -rest["doc"])
        return pa.concat_tables([
            _places(found["key"][whole], found["place"][whole], "whole"),
            _places(rest["key"][other], rest["place"][other], "open"),
        ])

    schema = "bucket int, times binary, key binary, doc binary, place binary, gram binary, around binary"
    return documents.mapInArrow(scatter, schema).groupBy("bucket").applyInArrow(compare, "key long, places binary, kind string")


def _word(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them."""
    view = np.lib.stride_tricks.sliding_window_view(text, 8)
    return np.ascontiguousarray(view).view(">u8").ravel().astype(np.uint64)


def _dense(*keys: np.ndarray) -> np.ndarray:
    """Rank of each position by several keys, the first one first; equal keys have equal ranks."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def sorted_suffixes(text: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the text from there on, as far as WIDTH bytes tell.

    ``words`` are the text's ``_word`` values; the text must go on for 2 * WIDTH bytes
    after the last start.
    """
    place = np.arange(len(text) - PERIOD)
    sample = place[np.isin(place % PERIOD, COVER)]
    ranks = np.full(len(text) + 4 * WIDTH, -1)
    ranks[sample] = _dense(words[sample], words[sample + PERIOD - 8])
    length = PERIOD
    while length < WIDTH:
        ranks[sample] = _dense(ranks[sample], ranks[sample + length])
        length *= 2
    group = _dense(words[starts], words[starts + PERIOD - 8])
    order = np.argsort(group, kind="stable")
    group = group[order]
    open_ = np.arange(len(order))
    while True:
        # Each group of equal beginnings is split by comparing its members with one of them.
        ids = group[open_]
        first = np.flatnonzero(np.diff(ids, prepend=-1))
        sizes = np.diff(first, append=len(ids))
        tied = np.repeat(sizes > 1, sizes)
        if not tied.any():
            return starts[order]
        pivot = np.repeat(starts[order[open_[first + sizes // 2]]], sizes)[tied] if len(first) else first
        open_, ids = open_[tied], ids[tied]
        own = starts[order[open_]]
        shift = SHIFTS[own % PERIOD, pivot % PERIOD]
        side = np.sign(ranks[own + shift] - ranks[pivot + shift])
        turn = np.lexsort((side, ids))
        order[open_] = order[open_][turn]
        side, ids = side[turn], ids[turn]
        split = np.cumsum(np.concatenate([[0], (np.diff(ids) != 0) | (np.diff(side) != 0)]))
        unequal = side != 0
        open_ = open_[unequal]
        group[open_] = split[unequal]


def shared_starts(around: np.ndarray, low: np.ndarray, high: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and offset of each WIDTH-byte string of ``around`` (AROUND bytes a row) that a smaller doc has too.

    A row's strings start from offset ``low`` to ``high``.
    """
    text = np.concatenate([around.ravel(), np.zeros(3 * WIDTH, np.uint8)])
    offset = np.arange(LEFT + 1)
    row, offset = np.nonzero((offset >= low[:, None]) & (offset <= high[:, None]))
    words = _word(text)
    ranked = sorted_suffixes(text, row * AROUND + offset, words)
    new = np.zeros(len(ranked), bool)
    for step in [*range(0, WIDTH - 8, 8), WIDTH - 8]:
        new[1:] |= np.diff(words[ranked + step]) != 0
    repeated = in_smaller_document(np.cumsum(new), doc[ranked // AROUND])
    return np.divmod(ranked[repeated], AROUND)


def edge_starts(documents: DataFrame, open_anchors: DataFrame) -> DataFrame:
    """Starts of repeated strings around open anchors, as rows (key, places, kind ``start``)."""
    count = open_anchors.agg(F.sum(F.octet_length("places"))).first()[0] or 0
    buckets = int(count) // 4 // BUCKET_ROWS + 1
    anchored = documents.join(open_anchors.groupBy("key").agg(F.collect_list("places").alias("places")), "key")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for i, places in enumerate(batch["places"].to_pylist()):
                text = data[offsets[i] : offsets[i + 1]]
                at = np.unique(np.frombuffer(b"".join(places), np.int32)).astype(np.int64)
                for j in range(0, len(at), BUCKET_ROWS):
                    part = at[j : j + BUCKET_ROWS]
                    around = text[np.clip(part[:, None] + np.arange(-LEFT, WIDTH), 0, len(text) - 1)]
                    gram = mixed((BYTE_VALUE[around[:, LEFT : LEFT + GRAM]] * powers(GRAM)[0][:GRAM]).sum(axis=1, dtype=np.uint64))
                    cuts = pa.py_buffer((np.arange(len(part) + 1) * AROUND).astype(np.int32))
                    same = np.zeros(len(part), np.int32)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(bucket_of(gram, buckets)), batch["key"].take(pa.array(same + i)), batch["doc_id"].take(pa.array(same + i)),
                        pa.array(part.astype(np.int32)), pa.array(np.maximum(0, LEFT - part).astype(np.int32)),
                        pa.array(np.minimum(LEFT, len(text) - part - GRAM).astype(np.int32)),
                        pa.Array.from_buffers(pa.binary(), len(part), [None, cuts, pa.py_buffer(np.ascontiguousarray(around))]),
                    ], ["bucket", "key", "doc", "place", "low", "high", "around"])

    def sort(rows: pa.Table) -> pa.Table:
        data, _ = utf8(rows["around"])
        columns = {name: rows[name].to_numpy() for name in ("key", "doc", "place", "low", "high")}
        row, offset = shared_starts(data.reshape(-1, AROUND), columns["low"], columns["high"], columns["doc"])
        order = np.argsort(row, kind="stable")
        row, offset = row[order], offset[order]
        return _places(columns["key"][row], columns["place"][row] - LEFT + offset, "start")

    schema = "bucket int, key long, doc long, place int, low int, high int, around binary"
    return anchored.select("key", "doc_id", "text", "places").mapInArrow(surroundings, schema).groupBy("bucket").applyInArrow(
        sort, "key long, places binary, kind string"
    )


def _spans(whole: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal removed runs of a text of ``size`` bytes."""
    first = np.concatenate([np.maximum(whole.astype(np.int64) - LEFT, 0), starts])
    past = np.concatenate([np.minimum(whole.astype(np.int64) + WIDTH, size), starts + WIDTH])
    order = np.argsort(first)
    first, past = first[order], np.maximum.accumulate(past[order]) if len(past) else past
    gaps = np.flatnonzero(first[1:] > past[:-1]) if len(first) else first
    return (first[np.concatenate([[0], gaps + 1])], past[np.append(gaps, len(past) - 1)]) if len(first) else (first, past)


def cut_earlier_strings(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """Cut from ``documents`` (doc_id, text) each byte of a 50-byte string that also starts in a smaller doc_id.

    Returns for every row ``document``, a struct of all its columns as they were, and ``cut``
    with n_bytes, n_removed, n_spans (maximal removed runs) and kept (the other bytes; a
    cut can lie inside a character).  Texts count as UTF-8; a null text is empty, and one
    under 50 bytes keeps all.  Rows with the same doc_id do not cut each other; a null
    doc_id counts as the largest.
    """
    last = F.lit((1 << 63) - 1)
    key = F.xxhash64("doc_id", "text").alias("key")
    # Copies of a row do not cut each other, and are cut alike: one stands for all.  The rows left are
    # stored, as every use would shuffle the texts again.
    source = documents.select(key, F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), "text").dropDuplicates(["key"])
    source = scratch.keep("rows", source, codec="zstd")
    found = scratch.keep("anchors", repeated_anchors(source))
    edges = scratch.keep("edges", edge_starts(source, found.where("kind = 'open'")))
    marks = found.where("kind = 'whole'").union(edges).groupBy("key").agg(
        F.collect_list(F.when(F.col("kind") == "whole", F.col("places"))).alias("whole"),
        F.collect_list(F.when(F.col("kind") == "start", F.col("places"))).alias("starts"),
    )

    def cut(text: pa.Array, whole: pa.Array, starts: pa.Array) -> pa.Array:
        sizes, removed, spans, kept = [], [], [], []
        for t, w, s in zip(text.cast(pa.binary()).to_pylist(), whole.to_pylist(), starts.to_pylist()):
            t = t or b""
            first, past = _spans(*(np.frombuffer(b"".join(x or []), np.int32) for x in (w, s)), len(t))
            sizes.append(len(t))
            removed.append(int((past - first).sum()))
            spans.append(len(first))
            kept.append(b"".join(t[a:b] for a, b in zip([0, *past.tolist()], [*first.tolist(), len(t)])))
        columns = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
        return pa.StructArray.from_arrays([*columns, pa.array(kept, pa.binary())], ["n_bytes", "n_removed", "n_spans", "kept"])

    kinds = "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>"
    joined = documents.select(F.struct(*documents.columns).alias("document"), key).join(marks, "key", "left")
    return joined.select("document", F.arrow_udf(cut, kinds).asNondeterministic()("document.text", "whole", "starts").alias("cut"))


def documents_without_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings that a document with a smaller id has."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = cut_earlier_strings(documents, Scratch(spark, "strings")).select("document.doc_id", "cut.*")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
