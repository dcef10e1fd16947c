"""Runs: stretches of words that repeat with a period, found in tiles of every scale.

A stretch of words with period q is one in which words q apart are the same.  Periods are
searched in octaves, from a power of two up to the next.  For each octave a text is cut
into tiles that overlap by several periods, so that every run reaches over at least one
tile's anchor with two of its periods in view.  Z-functions from the anchor, onwards and
backwards, give how far each period holds.  What tiles find are fragments of runs; those
of one text and period are brought together and joined where they overlap or touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timberline.llm.scratch import Scratch
from timberline.llm.text import mixed, row_slices, span_hashes, utf8, word_spans

#: Shorter stretches are no runs.
LEAST = 12
#: Periods below this are looked at one by one.
SMALL = 32
#: Texts of more words are dealt out as tiles of about so many.
SPAN = 1 << 16


def z_function(values: list[int]) -> list[int]:
    """For each place, how many values from there on equal those at the beginning (0 for the first place)."""
    size = len(values)
    out, left, right, first = [0] * size, 0, 0, values[0] if size else 0
    for i in range(1, size):
        k = 0
        if i < right:
            k = out[i - left]
            if k < right - i:
                out[i] = k
                continue
            k = right - i
        elif values[i] != first:
            continue
        while i + k < size and values[k] == values[i + k]:
            k += 1
        out[i], left, right = k, i, i + k
    return out


def _around_anchor(words: np.ndarray, anchor: int, low: int, high: int, octave: int) -> list[tuple[int, int, int]]:
    """Fragments (period, start, end) of runs over ``anchor`` with periods of one octave.

    ``low`` and ``high`` bound the text; ``end`` is where words stop to equal those a period later.
    """
    before = words[max(low, anchor - 2 * octave) : anchor].tolist()
    after = words[anchor : min(high, anchor + 4 * octave)].tolist()
    most = min(2 * octave, len(after))
    onward = np.array(z_function(after)[:most])
    reversed_before, seen = before[::-1], (before + after[: most - 1])[::-1]
    z = z_function([*reversed_before, None, *seen])[len(before) + 1 :]
    back = np.zeros(most, np.int64)
    # The word before a period's end lies in the reversed text that many places before the anchor.
    back[1:] = z[: most - 1][::-1]
    period = np.arange(most)
    holds = (onward + back >= period) & (period > 0)
    for q in range(1, most):  # a period that only repeats a shorter one is not the smallest
        if holds[q]:
            longer = period[2 * q :: q]
            holds[longer] &= (longer + onward[longer] > q + onward[q]) | (back[longer] > back[q])
    return [(q, anchor - int(back[q]), anchor + int(onward[q])) for q in range(octave, most) if holds[q]]


def _small_periods(words: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Fragments with periods below ``SMALL``, over many texts at a time (``owner``: each word's text)."""
    runs = np.zeros(0, np.int64)
    for q in range(1, min(SMALL, len(words))):
        same = np.zeros(len(words) - q + 2, np.int8)
        same[1:-1] = (words[:-q] == words[q:]) & (owner[:-q] == owner[q:])
        edges = np.diff(same)
        start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long = end - start >= max(LEAST - q, q)
        start, end = start[long], end[long]
        new = ~np.isin(start << 32 | end + q, runs)
        start, end = start[new], end[new]
        runs = np.concatenate([runs, start << 32 | end + q])
        if len(start):
            yield q, start, end


def _anchors(words: np.ndarray, octave: int) -> np.ndarray:
    """Anchors with a period of the octave that holds at four checks in a row around them.

    A period holds in a run for at least one octave of words, and so at four checks a
    quarter of that apart, one of which is an anchor.
    """
    step, short = octave // 4, words.astype(np.uint32)
    checks = (len(short) - octave - 1) // step + 1
    if checks < 4:
        return np.zeros(0, np.int64)
    ahead = np.concatenate([short[octave:], np.zeros(octave, np.uint32)])
    ahead = np.lib.stride_tricks.sliding_window_view(ahead, octave)[::step][:checks]
    found = []
    for a in range(0, checks - 3, rows := max(4, (1 << 18) // octave)):
        b = min(a + rows + 3, checks)
        same = short[a * step : b * step : step][: b - a, None] == ahead[a:b]
        found.append(a + np.flatnonzero((same[:-3] & same[1:-2] & same[2:-1] & same[3:]).any(1)))
    return np.unique((np.concatenate(found) + 3) // 4) * octave


def find_fragments(words: np.ndarray, cuts: np.ndarray, octaves: list[int] | None = None) -> np.ndarray:
    """Fragments of the runs in some texts: rows of text number, period, start and end.

    ``words`` holds a hash of each word and ``cuts`` where texts start, with the end.
    ``octaves`` limits the search to some octaves (1 stands for all small periods).
    """
    sizes = np.diff(cuts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found = [np.zeros((0, 4), np.int64)]
    if octaves is None or 1 in octaves:
        for q, start, end in _small_periods(words, owner):
            text = owner[start]
            found.append(np.stack([text, np.full(len(text), q), start - cuts[text], end - cuts[text]], 1))
    octave = SMALL
    while len(longer := np.flatnonzero(sizes >= 2 * octave)):
        if octaves is None or octave in octaves:
            here = np.repeat(sizes >= 2 * octave, sizes)
            own, part = owner[here], words[here]
            start = np.concatenate([[0], np.cumsum(sizes[longer])])
            place = np.searchsorted(longer, own)
            salted = mixed(part + own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # texts must not match each other
            for anchor in _anchors(salted, octave).tolist():
                if anchor < len(part):
                    low, high = start[place[anchor]], start[place[anchor] + 1]
                    rows = _around_anchor(part, anchor, low, high, octave)
                    found.append(np.array([(own[anchor], q, a - low, b - low) for q, a, b in rows], np.int64).reshape(-1, 4))
        octave *= 2
    return np.concatenate(found)


FRAGMENT = "struct<period: long, start: long, end: long>"


def collapse_runs(documents: DataFrame, scratch: Scratch, span: int = SPAN) -> DataFrame:
    """Find all runs of words in ``documents`` (doc_id, text), and keep one period of each.

    A run is a stretch with a smallest period, at least ``LEAST`` words and two periods long,
    that can't be extended.  Columns: doc_id; n_words; runs, an array of start (number of the
    first word, from 0), period and length, in that order; and kept, the words that are not in
    any run behind its first period, joined by single spaces.  A null or empty text has no words.
    Repeated doc_ids stay separate rows; other columns are ignored.

    Texts are searched where they are read.  Those of more than ``span`` words are dealt out as
    tiles, with the words around them; a task holds a tile, which is longer than eight periods of its octave.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in row_slices(offsets, 1 << 20):
                own, borders = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                starts, ends, cuts = word_spans(own, borders)
                sizes = np.diff(cuts)
                here = sizes <= span
                fragments = find_fragments(span_hashes(own, starts, ends)[np.repeat(here, sizes)], np.concatenate([[0], np.cumsum(sizes * here)]))
                columns = [pa.array(row + np.arange(b - a)), batch["doc_id"].slice(a, b - a), pa.array(_joined(own, starts, ends, cuts), pa.binary()), pa.array(sizes), _fragment_lists(fragments, b - a)]
                row += b - a
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "words", "n_words", "fragments"])

    schema = f"row long, doc_id {kind}, words binary, n_words long, fragments array<{FRAGMENT}>"
    texts = scratch.keep("texts", documents.select("doc_id", "text").mapInArrow(search, schema), codec="lz4")
    long = texts.where(F.col("n_words") > span).select("row", "words")
    tiles = long.mapInArrow(lambda batches: _tiles(batches, span), "row long, octave long, first long, size long, words binary")
    dealt = tiles.repartition("row", "octave", "first").mapInArrow(_search_tiles, "row long, period long, start long, end long")
    fragments = texts.select("row", F.explode("fragments").alias("f")).select("row", "f.*").unionByName(dealt)

    # Join fragments of one text and period that overlap or touch: each such stretch starts beyond all ends before it.
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    past = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start") > past).cast("int"), F.lit(1))
    stretches = fragments.distinct().withColumn("opens", opens).withColumn("number", F.sum("opens").over(order))
    runs = stretches.groupBy("row", "period", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    run = F.struct("start", "period", (F.col("end") - F.col("start") + F.col("period")).alias("length"))
    by_text = runs.groupBy("row").agg(F.sort_array(F.collect_list(run)).alias("runs"))

    searched = (F.size("fragments") > 0) | (F.col("n_words") > span)
    rows = texts.select("row", "doc_id", "n_words", "words", searched.alias("searched"))
    found = rows.where("searched").join(by_text, "row", "left")
    kept = found.mapInArrow(_collapse, f"doc_id {kind}, n_words long, runs array<struct<start: long, period: long, length: long>>, kept string")
    none = F.array().cast(kept.schema["runs"].dataType).alias("runs")
    return kept.unionByName(rows.where("not searched").select("doc_id", "n_words", none, F.col("words").cast("string").alias("kept")))


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """Each text's words with one space between them."""
    rows = zip(cuts.tolist(), cuts[1:].tolist())
    return [b" ".join(data[starts[i] : ends[j - 1]].tobytes().split()) if j > i else b"" for i, j in rows]


def _fragment_lists(fragments: np.ndarray, texts: int) -> pa.Array:
    fragments = fragments[np.argsort(fragments[:, 0], kind="stable")]
    cuts = np.searchsorted(fragments[:, 0], np.arange(texts + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(fragments[:, c]) for c in (1, 2, 3)], ["period", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(cuts), values)


def _tiles(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Cut long texts into tiles for each octave: hashes of the words of some anchors, and of those around them."""
    for batch in batches:
        for i in range(batch.num_rows):
            data, borders = utf8(batch["words"].slice(i, 1))
            starts, ends, _ = word_spans(data, borders)
            words, octave = span_hashes(data, starts, ends), 1
            while octave == 1 or 2 * octave <= len(words):
                own = max(span, 2 * octave)
                margin = max(4 * octave, 4 * SMALL)
                for at in range(0, len(words), own):
                    first = max(0, at - margin)
                    part = words[first : at + own + margin]
                    columns = [batch["row"].slice(i, 1), pa.array([octave]), pa.array([first]), pa.array([len(part)]), pa.array([part.tobytes()], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["row", "octave", "first", "size", "words"])
                octave = SMALL if octave == 1 else 2 * octave


def _search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, octave, first, size, words in zip(*(batch[c] for c in ("row", "octave", "first", "size", "words"))):
            found = find_fragments(np.frombuffer(words.as_buffer(), np.uint64), np.array([0, size.as_py()]), [octave.as_py()])
            columns = [pa.array(np.full(len(found), row.as_py())), pa.array(found[:, 1]), *(pa.array(found[:, c] + first.as_py()) for c in (2, 3))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "period", "start", "end"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of each run behind its first period."""
    for batch in batches:
        for i in range(batch.num_rows):
            words, runs = batch["words"][i].as_py().split(), batch["runs"][i].as_py() or []
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            kept = b" ".join(w for w, gone in zip(words, np.cumsum(change).tolist()) if not gone)
            columns = [batch["doc_id"].slice(i, 1), batch["n_words"].slice(i, 1), pa.array([runs], batch["runs"].type), pa.array([kept.decode()])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "kept"])
