"""Fingerprints that tell how far apart two texts are in edits, not only whether they are equal.

A pointer walks over a text's characters.  At each step it writes down the character
under it and then stays or moves on, as a random table says for that step and that
character.  All texts share the table, so two walks that an edit has parted soon meet
again, and the number of places where two records differ follows the edit distance.
A fingerprint samples places of the record.  Texts of similar length share most of
these places; they are dealt into bands, and fingerprints that agree on all of one band
are compared in full.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.components import connected_components
from timberline.llm.linking import link_batches
from timberline.llm.scratch import Scratch
from timberline.llm.text import mixed, read_table

SAMPLES = 128
#: Bands for each level of length, and the samples that each band has at least.
BANDS = 10
BAND_SAMPLES = 6
#: Steps from which on a walk belongs to each level.  Texts two levels apart are hardly ever near.
LEVELS = [math.ceil(1.25**n) for n in range(10, 160)]
#: Random kinds of characters; the last kind stands for the end of a text, where the pointer stays.
KINDS = 64
BLOCK = 512


def walk_steps(characters: int) -> int:
    """Steps that take a pointer, which moves on every other one, to the end of a text but for one text in 10,000."""
    return 2 * characters + 6 * math.isqrt(characters) + 6 if characters else 0


@lru_cache(maxsize=64)
def _candidates(level: int) -> tuple[np.ndarray, np.ndarray]:
    """Steps below 2**level that may be samples, by priority, with their priorities."""
    steps, found = 1 << level, []
    for a in range(0, steps, 1 << 20):
        part = np.arange(a, min(a + (1 << 20), steps), dtype=np.uint64)
        priority = mixed(part + np.uint64(1))
        few = priority < np.uint64(min(2**64 - 1, 2**64 * 6 * SAMPLES // steps))
        found.append(np.stack([priority[few], part[few]]))
    priority, step = np.concatenate(found, axis=1)
    order = np.argsort(priority)
    return step[order].astype(np.int64), priority[order]


@lru_cache(maxsize=20_000)
def sampled_steps(steps: int) -> np.ndarray:
    """The SAMPLES steps below ``steps`` with the smallest priorities (all, if there are fewer), in order.

    Walks of similar length are sampled at mostly the same steps.
    """
    if steps <= SAMPLES:
        return np.arange(steps)
    found = _candidates((steps - 1).bit_length())[0]
    return np.sort(found[found < steps][:SAMPLES])


@lru_cache(maxsize=1)
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, its kind and the number below 16 that stands for it in a record."""
    spread = mixed(np.arange(1, 0x110001, dtype=np.uint64))
    return (spread % np.uint64(KINDS - 1)).astype(np.uint8), (spread >> np.uint64(40) & np.uint64(15)).astype(np.uint8)


def walk_samples(texts: list[str]) -> list[np.ndarray]:
    """For each text, a number below 16 for what the walk wrote down at each sampled step.

    All walks of a call go on side by side, the longest first.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-sizes, kind="stable")
    codes = np.frombuffer("\0".join(texts[i] for i in order).encode("utf-32-le", "surrogatepass") + b"\0\0\0\0", np.uint32)
    kinds, symbols = character_tables()[0][codes], character_tables()[1]
    at = np.cumsum(sizes[order] + 1) - sizes[order] - 1
    kinds[at + sizes[order]] = KINDS - 1
    steps = np.array([walk_steps(n) for n in sizes[order].tolist()], np.int64)
    wanted = [sampled_steps(n) for n in steps.tolist()]
    when = np.concatenate([*wanted, np.zeros(0, np.int64)]).astype(np.int64)
    who = np.repeat(np.arange(len(texts)), [len(w) for w in wanted])
    by_time = np.argsort(when, kind="stable")
    times, out = when[by_time], np.empty(len(when), np.uint8)
    for first in range(0, int(steps.max(initial=0)), BLOCK):
        active = int(np.searchsorted(-steps, -first))
        moves = mixed(np.arange(first, first + BLOCK, dtype=np.uint64) + np.uint64(1 << 50))
        table = (moves[:, None] >> np.arange(KINDS, dtype=np.uint64) & np.uint64(1)).astype(np.int64)
        table[:, -1] = 0
        trace = np.empty((BLOCK + 1, active), np.int64)
        trace[0] = at[:active]
        for now, row, following in zip(trace, table, trace[1:]):
            np.add(now, row.take(kinds.take(now)), out=following)
        at[:active] = trace[BLOCK]
        a, b = np.searchsorted(times, [first, first + BLOCK])
        due = by_time[a:b]
        out[due] = symbols[codes[trace[when[due] - first, who[due]]]]
    ends = np.cumsum([0, *map(len, wanted)])
    samples: list[np.ndarray] = [out[:0]] * len(texts)
    for i, place in enumerate(order.tolist()):
        samples[place] = out[ends[i] : ends[i + 1]]
    return samples


def fingerprint_text(characters: int, samples: np.ndarray) -> str:
    """The text's length in hexadecimal, a colon, and a digit for each sample."""
    return f"{characters:x}:" + "".join(map("0123456789abcdef".__getitem__, samples.tolist()))


def likeness(a: str, b: str) -> float:
    """Share of samples on which two fingerprints agree, from 0 to 1; 1 for two empty texts, 0 if one is empty."""
    (n, own), (m, other) = a.split(":"), b.split(":")
    if n == m:
        return sum(x == y for x, y in zip(own, other)) / len(own) if own else 1.0
    first, second = sampled_steps(walk_steps(int(n, 16))), sampled_steps(walk_steps(int(m, 16)))
    _, i, j = np.intersect1d(first, second, assume_unique=True, return_indices=True)
    return sum(own[x] == other[y] for x, y in zip(i.tolist(), j.tolist())) / max(len(own), len(other))


def fingerprints(texts: list[str], characters: int = 8_000_000) -> list[str]:
    """Fingerprint of each text, worked out for about ``characters`` characters at a time."""
    out: list[str] = []
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) <= characters):
            size += len(texts[stop])
            stop += 1
        out += [fingerprint_text(len(t), s) for t, s in zip(texts[start:stop], walk_samples(texts[start:stop]))]
        start = stop
    return out


def edit_fingerprint(text: Column) -> Column:
    """Fingerprint of every whole text; equal texts have equal ones, and null counts as empty (``0:``)."""
    return F.arrow_udf(lambda column: pa.array(fingerprints([t or "" for t in column.to_pylist()])), "string").asNondeterministic()(text)


@lru_cache(maxsize=512)
def _level_bands(level: int) -> tuple[np.ndarray, np.ndarray]:
    """Steps below the level's first that all walks of this level and the next one sample, and the band of each."""
    steps = sampled_steps(LEVELS[level + 2] - 1)
    steps = steps[steps < LEVELS[level]].astype(np.uint64)
    steps = steps[np.argsort(mixed(steps + np.uint64(3 << 41)))]
    return steps, np.arange(len(steps)) % min(BANDS, max(1, len(steps) // BAND_SAMPLES))


@lru_cache(maxsize=20_000)
def _banded(steps: int) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The walk's own level and the one below: number, steps in bands, their bands and their places among the samples."""
    own, sampled = bisect_right(LEVELS, steps) - 1, sampled_steps(steps)
    return [(n, *_level_bands(n), np.searchsorted(sampled, _level_bands(n)[0].astype(np.int64))) for n in (own, own - 1)]


def _band_keys(fingerprint: str) -> np.ndarray:
    """A key for each band of two levels: a hash of the band and what its samples hold; none for an empty text."""
    size, digits = fingerprint.split(":")
    if not digits:
        return np.zeros(0, np.int64)
    held, out = np.frombuffer(digits.encode(), np.uint8).astype(np.uint64), []
    for level, steps, band, places in _banded(walk_steps(int(size, 16))):
        keys = np.arange(level * BANDS, level * BANDS + band.max() + 1).astype(np.uint64)
        np.add.at(keys, band, mixed(steps * np.uint64(256) + held[places] + np.uint64(7 << 44)))
        out.append(mixed(keys) >> np.uint64(1))
    return np.concatenate(out).astype(np.int64)


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, id), sorted by key, whose key another row has too."""

    def shared(rows: pa.RecordBatch) -> pa.RecordBatch:
        same = np.diff(rows["key"].to_numpy()) == 0
        return rows.filter(pa.array(np.append(same, False) | np.append(False, same))) if len(rows) else rows

    held = None
    for batch in filter(len, batches):
        held = batch if held is None else pa.concat_batches([held, batch])
        keys = held["key"].to_numpy()
        whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
        yield shared(held.slice(0, whole))
        held = held.slice(whole)
    if held is not None:
        yield shared(held)


def near_edit_groups(marked: DataFrame, least: float, scratch: Scratch) -> DataFrame:
    """Group fingerprints of ``marked`` (fingerprint) that agree on a share of at least ``least`` samples.

    Returns each different fingerprint with its group, the smallest fingerprint that can be
    reached over such links.  Two fingerprints are compared if they agree on all samples of
    one band of a level that both belong to.  That found all of 2,051 links at a likeness of
    0.9 and more between texts and what insertions, deletions and replacements made of them.
    """
    nodes = marked.select("fingerprint", F.xxhash64("fingerprint").alias("id")).distinct()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_band_keys(f) for f in batch["fingerprint"].to_pylist()]
            ids = np.repeat(batch["id"].to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])), pa.array(ids)], ["key", "id"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return np.fromiter((likeness(x, y) >= least for x, y in zip(a, b)), bool, len(a))

        return link_batches(batches, lambda v: np.array(v.to_pylist(), object), near)

    keyed = nodes.mapInArrow(spread, "key long, id long").repartition("key").sortWithinPartitions("key")
    met = keyed.mapInArrow(_shared_keys, "key long, id long").join(nodes, "id").select("key", F.col("fingerprint").alias("value"))
    links = met.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a string, b string")
    groups = connected_components(links, scratch)
    nodes = nodes.select("fingerprint")
    return nodes.join(groups, nodes.fingerprint == groups.a, "left").select("fingerprint", F.coalesce("b", "fingerprint").alias("group"))


LAST = (1 << 63) - 1


def with_following_text(documents: DataFrame, rows_each: int = 2000, most: int = 4096) -> DataFrame:
    """Rows (range, place, doc_id, text), sorted so that the next document by doc_id comes next.

    Documents are dealt into ranges of doc_id, of about ``rows_each`` rows until there are
    ``most`` ranges; a range is streamed, so any size will do.  The first row of a range
    is repeated after the end of the one before, and the very first one at the end of all,
    with place 1.  Rows with the same doc_id follow each other by text; a null doc_id
    counts as the largest.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("order"))
    ranges = min(documents.count() // rows_each + 1, most)
    found = rows.approxQuantile("order", [i / ranges for i in range(ranges)], 0.2 / ranges)
    cuts = np.unique(np.array(found, np.int64))
    number = F.arrow_udf(lambda ids: pa.array(np.searchsorted(cuts, ids.to_numpy(), "right").astype(np.int32)), "int")
    first = {r["range"]: r["first"] for r in rows.select("order", number("order").alias("range")).groupBy("range").agg(F.min("order").alias("first")).collect()}
    ordered = sorted(first)
    previous = {first[r]: ordered[i - 1] for i, r in enumerate(ordered)}

    def places(ids: pa.Array) -> pa.Array:
        own = np.searchsorted(cuts, ids.to_numpy(), "right").tolist()
        return pa.array(
            [[{"range": r, "place": 0}, *([{"range": previous[i], "place": 1}] if i in previous else [])] for r, i in zip(own, ids.to_pylist())],
            pa.list_(pa.struct({"range": pa.int32(), "place": pa.int32()})),
        )

    at = F.explode(F.arrow_udf(places, "array<struct<range:int,place:int>>")("order"))
    dealt = rows.select("doc_id", "text", "order", at.alias("at")).select("at.range", "at.place", "doc_id", "text", "order")
    return dealt.repartition(max(len(ordered), 1), "range").sortWithinPartitions("range", "place", "order", "text").drop("order")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each of ``documents`` (doc_id, text) and what it becomes when its second half is replaced.

    The last half of the characters gives way to the first as many of the next document
    (or to all, if it has fewer); after the last document comes the first.  Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next (likeness to the edited text and to the next document).
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in batches:
            for i in range(0, len(batch), 2000):
                part = batch.slice(i, 2000)
                part = part if held is None else pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
                yield _compared(part)
                held = part.slice(len(part) - 1)  # its successor is still to come

    schema = (
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return with_following_text(documents).mapInArrow(compare, schema)


def _compared(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Results for the rows that have their successor behind them; repeated rows only serve as successors."""
    texts, own = rows["text"].to_pylist(), [i for i, p in enumerate(rows["place"].to_pylist()[:-1]) if p == 0]
    edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in own]
    marks = fingerprints(texts + edited) if own else []
    changed = marks[len(texts) :]
    return pa.RecordBatch.from_arrays([
        rows["doc_id"].take(pa.array(own, pa.int32())),
        pa.array([len(texts[i]) for i in own], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        pa.array([marks[i] for i in own], pa.string()),
        pa.array(changed, pa.string()),
        pa.array([likeness(marks[i], c) for i, c in zip(own, changed)], pa.float64()),
        pa.array([likeness(marks[i], marks[i + 1]) for i in own], pa.float64()),
    ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def document_edit_fingerprints(spark: SparkSession, data_dir: str, least: float = 0.9) -> DataFrame:
    """Fingerprints of every document and of its edited text, their likeness, and the group of near texts it is in."""
    scratch = Scratch(spark, "edits")
    compared = scratch.keep("compared", compare_with_edits(read_table(spark, data_dir, "documents")))
    groups = near_edit_groups(compared, least, scratch)
    smallest = compared.join(groups, "fingerprint").groupBy("group").agg(F.min("doc_id").alias("group_id"))
    return compared.join(groups, "fingerprint").join(smallest, "group").drop("group")
