"""Trained models on held-out rows, tokenisers against their libraries, packing, fingerprints and search."""

from __future__ import annotations

import os
import random

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from timberline.llm import boosting, edit_fingerprints, language_id, nearest, packing, quality, sentencepiece_codec, url_filter
from timberline.llm.scratch import Scratch
from timberline.llm.text import tokenizer_file


def test_held_out_quality(spark, sf_dir):
    labels = spark.read.parquet(f"{os.path.dirname(sf_dir)}/sf0.01/labels.parquet")
    found = quality.document_quality(spark, f"{os.path.dirname(sf_dir)}/sf0.01").where("held_out").join(labels, "doc_id")
    assert found.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_held_out_languages(spark, sf_dir):
    known = spark.read.parquet(f"{os.path.dirname(sf_dir)}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, f"{os.path.dirname(sf_dir)}/sf0.01").where("held_out").join(known, "doc_id")
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_models_on_odd_and_unlabelled_rows(spark, documents):
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    model = quality.train_quality_model(documents, labels)
    assert {r[0] for r in documents.select(quality.quality_score(F.col("text"), model)).collect()} == {0.5}
    model = language_id.train_language_model(documents.withColumn("lang", F.lit(None).cast("string")))
    assert {r[0] for r in documents.select(language_id.detect_language(F.col("text"), model)["lang"]).collect()} == {"und"}
    model = language_id.train_language_model(documents.withColumn("lang", F.lit("xx")))
    found = documents.select("text", language_id.detect_language(F.col("text"), model)["lang"].alias("lang")).collect()
    assert all((r.lang == "xx") == any(c.isalpha() for c in r.text or "") for r in found)


def test_every_labelled_language_is_learnt(spark):
    # Invented languages: a few very long texts each, or many short ones beside one that is copied often.
    rows = [(f"long-{n}", f"{chr(97 + n)}{k} " * 20_000) for n in range(12) for k in range(3)]
    rows += [(f"short-{n}", f"{chr(97 + n)}{k} word") for n in range(12) for k in range(5)]
    rows += [(f"short-{n}", f"{chr(97 + n)} copied " * 50) for n in range(12) for _ in range(500)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "lang string, text string"), characters=1000)
    assert model.languages == sorted({lang for lang, _ in rows})


def test_trees_learn_a_rule():
    x = np.random.default_rng(1).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    assert ((boosting.fit(x[:1500], y[:1500]).predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95


def test_url_rules_and_model(spark):
    urls = [
        None, "", "no scheme/en/", "http://A.Example.COM/en/1?x=/fr/", "https://www.example.com/en/", "http://x.net/es/1", "http://net/fr/",
        "http://xnet/fr/", "http://example.com", "http://a.org/de/1#top", "http://a.org/de/1#top",
    ]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filter.filter_urls(rows).collect()}
    assert [found[i].rule for i in range(11)] == [
        None, None, None, "example.com/en/", "www.example.com/en/", "net/es/", "net/fr/", None, None, None, None]
    assert (found[3].host, found[3].path, found[3].verdict) == ("a.example.com", "/en/1", "block")
    assert found[8].path == "" and found[0].host == "" and {r.verdict for r in found.values()} <= {"allow", "block"}


def test_pieces_equal_the_library(spark, documents):
    model = tokenizer_file(sentencepiece_codec.VOCABULARY)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = documents.select("text", sentencepiece_codec.encode_pieces(F.col("text"), model).alias("ids"))
    for r in ids.withColumn("back", sentencepiece_codec.decode_pieces(F.col("ids"), model)).collect():
        want = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.back == library.decode(want)


def test_packing_keeps_every_token_in_order(spark, documents, odd_texts):
    vocabulary = tokenizer_file(packing.VOCABULARY)
    library = Tokenizer.from_buffer(vocabulary)
    pieces = packing.pack_documents(documents.repartition(3), vocabulary, length=256).orderBy("sequence_id", "offset").collect()
    ends: dict[int, int] = {}
    texts: dict[tuple, list] = {}
    for p in pieces:
        assert p.offset == ends.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        ends[p.sequence_id] = p.offset + p.length
        if p.start == 0:
            texts.setdefault(p.doc_id, []).append([])
        texts[p.doc_id][-1] += np.frombuffer(p.ids, "<u4").tolist()
    assert all(n == 256 for s, n in ends.items() if s < max(ends)) and sorted(ends) == list(range(len(ends)))
    want: dict[tuple, list] = {}
    for i, t in odd_texts:
        want.setdefault(i, []).append([*library.encode(t or "", add_special_tokens=False).ids, 2])
    assert {k: sorted(v) for k, v in texts.items()} == {k: sorted(v) for k, v in want.items()}
    assert packing.pack_documents(documents.limit(0), vocabulary).count() == 0


def test_token_ids_of_parts_are_those_of_the_whole_text():
    vocabulary, draw = tokenizer_file(packing.VOCABULARY), random.Random(5)
    library, ids = Tokenizer.from_buffer(vocabulary), packing.WordIds(vocabulary, most=500)
    for _ in range(5000):
        # Made-up strings of letters, marks, digits and characters that normalising or lower-casing changes.
        text = "".join(draw.choices("abzAZéÉßÿ×÷яЯё'’.,-_*$<|>^`[{@!019 \u0308\u0301\u0344İσςΣ\xa0\xad中\x85\t\n", k=draw.randint(0, 9)))
        text += draw.choice(["", "", "", "'s", "DON'T", "<|endoftext|>"])
        want = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert b"".join(map(ids.__getitem__, text.encode().split())) == want, text


def test_fingerprints_follow_edits(spark, documents, odd_texts):
    text = odd_texts[0][1]
    near, far = text[:-200] + "X" + text[-200:], text[::-1]
    a, b, c = edit_fingerprints.fingerprints([text, near, far])
    assert edit_fingerprints.likeness(a, b) > 0.7 > 0.4 > edit_fingerprints.likeness(a, c)
    found = edit_fingerprints.compare_with_edits(documents).collect()
    order = sorted(odd_texts, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    after = {str(i): (t or "", order[(k + 1) % len(order)][1] or "") for k, (i, t) in enumerate(order)}
    assert len(found) == len(order)
    for r in found:
        own, following = after[str(r.doc_id)]
        half = len(own) // 2
        if r.doc_id != 3:
            edited = own[: len(own) - half] + following[:half]
            assert (r.n_chars, r.edited_fingerprint) == (len(own), edit_fingerprints.fingerprints([edited])[0])
    marked = spark.createDataFrame([(x,) for x in (a, a, c)], "fingerprint string")
    assert edit_fingerprints.near_edit_groups(marked, 0.9, Scratch(spark, "t")).count() == 2


def test_near_texts_of_other_lengths_are_grouped(spark):
    # Invented words; texts are grown at the end, cut in the middle, or get an insertion.
    draw, pairs = random.Random(8), []
    for n in range(480):
        text = " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(1, 8))) for _ in range(60 + n // 2))
        size, half = len(text) * draw.randint(3, 7) // 100, len(text) // 2
        new = "".join(draw.choices("etaoin shrdlu", k=size))
        pairs.append((text, [text + new, text[:half] + text[half + size :], text[:half] + new + text[half:]][n % 3]))
    marks = [edit_fingerprints.fingerprints(list(pair)) for pair in pairs]
    near = [(a, b) for a, b in marks if edit_fingerprints.likeness(a, b) >= 0.9]
    marked = spark.createDataFrame([(x,) for pair in near for x in pair], "fingerprint string")
    group = {r.fingerprint: r.group for r in edit_fingerprints.near_edit_groups(marked, 0.9, Scratch(spark, "t")).collect()}
    assert len(near) > 50 and sum(group[a] == group[b] for a, b in near) >= 0.99 * len(near)


def test_neighbours_equal_brute_force_with_odd_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(300)] + [(300 + i, [1.0] * 8) for i in range(40)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (0, rows[0][1]), (904, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), 5, Scratch(spark, "t")).collect()
    vectors = np.array([v for _, v in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 340, 50):
        likeness = (vectors @ vectors[q]).round(12)
        want = [i for i in np.lexsort((np.arange(340), -likeness)).tolist() if i != q][:5]
        got = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q]
        assert len(got) == 5
        hits += len(set(want) & set(got))
    assert hits >= 0.9 * 35 and {r.query_id for r in found} == set(range(0, 340, 50))


def test_queries_for_every_shard_are_not_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 20)
    rows = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    found = nearest.nearest_neighbours(rows, rows.where("vec_id % 50 = 0"), 5, Scratch(spark, "t"))
    assert len(found.collect()) == 20
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
