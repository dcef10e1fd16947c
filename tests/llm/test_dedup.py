"""Deduplication operators against brute force on small, odd rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import xxhash

import corpus_pipeline
from timberline.llm import simhash_dedup, substring_dedup, suffix_dedup
from timberline.llm.components import connected_components
from timberline.llm.scratch import Scratch


def covered(size: int, starts: list[int], width: int) -> np.ndarray:
    out = np.zeros(size, bool)
    for i in starts:
        out[i : i + width] = True
    return out


def test_repeated_passages_equal_brute_force(spark, documents, odd_texts):
    split = [(t or "").encode().split() for _, t in odd_texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    want = []
    for (i, _), w in zip(odd_texts, split):
        gone = covered(len(w), [k for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1], 35)
        want.append((str(i), len(w), int(gone.sum()), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    found = substring_dedup.remove_repeated_passages(documents, 35, Scratch(spark, "t")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == sorted(want)
    assert all(sum(s.past - s.first for s in r.spans) == r.n_removed for r in found)


def test_copies_of_a_row_share_their_repeated_windows(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = spark.createDataFrame([(7, text)] * 200 + [(8, "other words")], "key long, text string").coalesce(1)
    found = substring_dedup.repeated_windows(rows, 35).collect()
    assert sorted((r.key, r.place) for r in found) == [(7, k) for k in range(16)]


def test_earlier_strings_equal_brute_force(spark, documents, odd_texts):
    last = 1 << 63
    first: dict[bytes, int] = {}
    for i, t in odd_texts:
        t = (t or "").encode()
        for k in range(len(t) - 49):
            first[t[k : k + 50]] = min(first.get(t[k : k + 50], last), last - 1 if i is None else i)
    want = []
    for i, t in odd_texts:
        t, own = (t or "").encode(), last - 1 if i is None else i
        gone = covered(len(t), [k for k in range(len(t) - 49) if first[t[k : k + 50]] < own], 50)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want.append((str(i), len(t), int(gone.sum()), runs, bytes(b for b, g in zip(t, gone) if not g)))
    found = suffix_dedup.cut_earlier_strings(documents, Scratch(spark, "t"))
    assert found.select("document.*").columns == documents.columns
    found = found.select("document.doc_id", "cut.*").collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(want)


def test_copies_of_a_row_share_their_anchors(spark):
    text, sizes = " ".join(f"w{k}" for k in range(200)), []
    for copies in (1, 100):
        scratch = Scratch(spark, "t")
        rows = spark.createDataFrame([(1, text + " end")] + [(2, text)] * copies, "doc_id long, text string")
        assert suffix_dedup.cut_earlier_strings(rows, scratch).where("length(cut.kept) = 0").count() == copies
        sizes.append(sum(len(r.places) for r in spark.read.parquet(f"{scratch.folder}/anchors").collect()) // 4)
    assert sizes[0] == sizes[1]


def test_suffixes_with_long_ties_are_sorted():
    text = np.concatenate([np.tile(np.frombuffer(b"abcab", np.uint8), 60), np.frombuffer(b"zzz", np.uint8), np.zeros(150, np.uint8)])
    starts = np.arange(303)
    found = suffix_dedup.sorted_suffixes(text, starts, suffix_dedup._word(text))
    strings = [text[i : i + 50].tobytes() for i in found]
    assert sorted(found.tolist()) == starts.tolist() and strings == sorted(strings)


def test_simhash_groups_equal_brute_force(spark, documents, odd_texts):
    def simhash(text):
        w = (text or "").encode().lower().split()
        runs = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [simhash(t) for _, t in odd_texts]
    group = list(range(len(marks)))
    for _ in marks:
        group = [min(group[j] for j, m in enumerate(marks) if (m ^ own).bit_count() <= 3) for own in marks]
    least = {g: min(i for (i, _), h in zip(odd_texts, group) if h == g and i is not None) for g in group}
    want = sorted((str(i), m, least[g]) for (i, _), m, g in zip(odd_texts, marks, group))
    found = simhash_dedup.near_duplicate_groups(documents, Scratch(spark, "t")).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in found) == want


def test_one_row_of_each_near_duplicate_group_stays(spark):
    # Invented texts; ids are missing or stand for several texts.
    a, b, c, d = (" ".join(f"{name}{k * k}" for k in range(80)) for name in "abcd")
    rows = [(None, a), (None, a), (None, b), (5, c), (5, d), (5, d), (7, d), (None, c), (2, b)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, mark string")
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in found.collect()) == sorted([("None", a), ("2", b), ("5", c), ("5", d)])


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "слова", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_fuzzy_keys_meet_at_three_bits():
    draw = np.random.default_rng(5)
    own = draw.integers(0, 2**63, 500, dtype=np.uint64)
    other = own.copy()
    for i in range(len(own)):
        for bit in draw.choice(64, 3, replace=False):
            other[i] ^= np.uint64(1 << int(bit))
    a, b = (set(zip(*(x.tolist() for x in simhash_dedup.fuzzy_keys(v)))) for v in (own, other))
    assert {row for row, _ in a & b} == set(range(500))


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "t")).collect()
    assert {r.a: r.b for r in found} == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), Scratch(spark, "t")).count() == 0


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    assert substring_dedup.remove_repeated_passages(none, 35, Scratch(spark, "t")).count() == 0
    assert suffix_dedup.cut_earlier_strings(none, Scratch(spark, "t")).count() == 0
    assert simhash_dedup.near_duplicate_groups(none, Scratch(spark, "t")).count() == 0
