"""Language identification by cross-parsing: how few phrases of a language does a text need?

For each language, a suffix automaton of sample text finds the longest match from
any point.  A text is parsed from left to right into phrases, each the longest
string seen in the sample plus the character that ended it.  Text in the same
language needs the fewest phrases.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.samples import BUCKETS, in_fold
from timberline.llm.text import read_table, row_slices, utf8

UNKNOWN = "und"
#: Characters are parsed in stretches of this length, all stretches of a batch at the same time.
STRETCH = 256


@dataclass(frozen=True)
class LanguageModel:
    """One automaton for each language, all in one table of next states."""

    languages: list[str]
    letters: np.ndarray
    classes: int
    following: np.ndarray
    roots: np.ndarray
    bits: np.ndarray


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``; state 0 is the root."""
    edges: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in symbols:
        new, at = len(edges), last
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in edges[at]:
            edges[at][c] = new
            at = link[at]
        if at >= 0:
            to = edges[at][c]
            if length[at] + 1 != length[to]:
                split = len(edges)
                edges.append(dict(edges[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = split
                while at >= 0 and edges[at].get(c) == to:
                    edges[at][c] = split
                    at = link[at]
                to = split
            link[new] = to
        last = new
    return edges


def train_language_model(labelled: DataFrame, characters: int = 30_000, most_letters: int = 60) -> LanguageModel:
    """Build the automata from ``labelled`` (text, lang).

    Each language gives up to ``characters`` of sample text, from its different texts with
    the smallest hashes.  A text gives its beginning: an eighth of the sample at most, or
    an equal share of it if the language has fewer than eight texts.  So every language
    with a text that is not empty is learnt.  The ``most_letters`` most frequent letters
    keep their identity; the others share two classes with the non-letters.
    """
    drawn = F.pmod(F.xxhash64(F.lit("language"), F.col("text")), F.lit(BUCKETS)).alias("drawn")
    labelled = labelled.where("text <> '' and lang is not null").select("lang", "text", drawn)
    share = max(500, characters // 8)
    different = labelled.groupBy("lang", "drawn").agg(F.max(F.least(F.length("text"), F.lit(share))).alias("size"))
    by_bits = different.groupBy("lang", F.length(F.bin("drawn")).alias("bits")).agg(F.sum("size").alias("size")).collect()
    if not by_bits:
        return LanguageModel([], np.zeros(0, np.int32), 3, np.zeros(3, np.int32), np.zeros(0, np.int32), np.zeros(0))
    # Hashes of one more bit are twice as many: the fewest bits that fill a sample leave little to collect.
    held, below = dict.fromkeys(sorted({r["lang"] for r in by_bits}), 0), {}
    for r in sorted(by_bits, key=lambda r: r["bits"]):
        if held[r["lang"]] < characters:
            held[r["lang"]] += r["size"]
            below[r["lang"]] = 1 << r["bits"]
    limit = F.create_map(*[F.lit(x) for pair in below.items() for x in pair])
    rows = (
        labelled.where(F.col("drawn") < limit[F.col("lang")])
        .select("lang", F.substring("text", 1, characters).alias("text"), "drawn").distinct()
        .orderBy("lang", "drawn", "text").toArrow()
    )
    texts = Counter(rows["lang"].to_pylist())
    samples: dict[str, list[str]] = {lang: [] for lang in held}
    for lang, text in zip(rows["lang"].to_pylist(), pc.utf8_lower(rows["text"]).to_pylist()):
        room = characters - sum(map(len, samples[lang]))
        if room > 0:
            samples[lang].append(text[: min(room, max(share, characters // texts[lang]))])
    codes = np.frombuffer("".join(t for v in samples.values() for t in v).encode("utf-32-le"), np.uint32)
    found, counts = np.unique(codes, return_counts=True)
    keep = sorted((-n, c) for n, c in zip(counts.tolist(), found.tolist()) if chr(c).isalpha())[:most_letters]
    letters = np.array(sorted(c for _, c in keep), np.uint32)
    classes = len(letters) + 3
    tables, roots, states = [], [], 0
    for texts in samples.values():
        symbols = [s for t in texts for s in [*classify(np.frombuffer(t.encode("utf-32-le"), np.uint32), letters).tolist(), 0]]
        edges = suffix_automaton(symbols)
        table = np.zeros((len(edges), classes), np.int32)
        for state, out in enumerate(edges):
            for c, to in out.items():
                table[state, c] = to
        table[:, 0] = 0  # class 0 ends a text and matches nothing
        tables.append((table + states).astype(np.int32))
        roots.append(states)
        states += len(edges)
    bits = np.log2([sum(map(len, v)) + 2 for v in samples.values()])
    following = np.concatenate(tables).ravel() * np.int32(classes)
    return LanguageModel(list(samples), letters, classes, following, np.array(roots, np.int32) * np.int32(classes), bits)


def classify(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Character classes: 1 for ASCII non-letters, 2 for other unknown characters, 3 and up for known letters."""
    at = np.minimum(np.searchsorted(letters, codes), len(letters) - 1) if len(letters) else np.zeros(len(codes), int)
    known = letters[at] == codes if len(letters) else np.zeros(len(codes), bool)
    return np.where(known, at + 3, np.where(codes < 128, 1, 2)).astype(np.int32)


def phrase_counts(codes: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases that each text needs in each language; ``offsets`` are in characters."""
    sizes = np.diff(offsets)
    stretches = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), stretches)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    begin = offsets[owner] + order * STRETCH
    used = np.minimum(offsets[owner + 1] - begin, STRETCH)
    grid = np.zeros((len(owner), STRETCH), np.int32)
    grid[np.arange(STRETCH) < used[:, None]] = classify(codes, model.letters)
    roots = model.roots[:, None]
    state = np.repeat(roots, len(owner), axis=1)
    phrases = np.zeros(state.shape, np.int32)
    for column in np.ascontiguousarray(grid.T):
        state = model.following.take(state + column, mode="clip")
        phrases += state == roots
    phrases -= (STRETCH - used).astype(np.int32)  # what follows a text's end is no phrase
    return np.stack([np.bincount(owner, p, len(sizes)) for p in phrases], axis=1)


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for every whole text.

    The language with the fewest phrases, weighted by the bits that name a place in
    its sample, wins; ties go to the first in alphabetical order.  The score runs from
    0 to 1: one minus the winner's share of the runner-up's cost, or 1 for a lone
    language.  A null text, one without any letter, and any text when the model knows
    no language, is ``und`` with score 0.
    """

    def detect(column: pa.Array) -> pa.Array:
        has_letter = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        lowered = pc.utf8_lower(column)
        data, offsets = utf8(lowered)
        best, score = np.zeros(len(column), int), np.zeros(len(column))
        if not model.languages:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(column), pa.string()), pa.array(score)], ["lang", "score"])
        heads = np.concatenate([[0], np.cumsum(pc.fill_null(pc.utf8_length(lowered), 0).to_numpy(zero_copy_only=False))])
        for a, b in row_slices(offsets, 1 << 20):
            codes = np.frombuffer(data[offsets[a] : offsets[b]].tobytes().decode().encode("utf-32-le"), np.uint32)
            cost = phrase_counts(codes, heads[a : b + 1] - heads[a], model) * model.bits
            best[a:b] = cost.argmin(axis=1)
            ranked = np.sort(cost, axis=1)
            score[a:b] = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if cost.shape[1] > 1 else 1.0
        names = np.where(has_letter, np.array(model.languages, object)[best], UNKNOWN)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(has_letter, score, 0.0))], ["lang", "score"])

    return F.arrow_udf(detect, "struct<lang:string,score:double>").asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the three quarters that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = train_language_model(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), detect_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
