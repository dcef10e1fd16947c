"""Token files: round trips of the coder and of whole tables."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from timberline.llm import id_coding, token_files
from timberline.llm.scratch import Scratch
from timberline.llm.text import tokenizer_file


@pytest.mark.parametrize("count", [0, 1, 2, 3, 5, 255, 700, 30_000])
def test_ids_survive_the_coder(count):
    draw = np.random.default_rng(count)
    for ids in (draw.integers(0, 49_408, count), draw.zipf(1.3, count) % 5000, np.zeros(count, np.int64), np.arange(count) % 7 + 2**23):
        assert id_coding.decode_ids(id_coding.encode_ids(ids)).tolist() == ids.tolist()


def test_learned_ids_take_less_room():
    draw = np.random.default_rng(3)
    ids = np.minimum(draw.geometric(0.02, 300_000), 5000)
    share = np.bincount(ids) / len(ids)
    entropy = -(share[share > 0] * np.log2(share[share > 0])).sum()
    assert 8 * len(id_coding.encode_ids(ids)) / len(ids) < 1.1 * entropy
    follows = np.tile(draw.integers(0, 40_000, 1000), 300)  # each id tells the next
    assert 8 * len(id_coding.encode_ids(follows)) / len(follows) < 0.4 * np.log2(1000)


def test_damaged_blocks_fail():
    block = bytearray(id_coding.encode_ids(np.arange(5000) % 97))
    block[-1500] ^= 1
    with pytest.raises(ValueError):
        id_coding.decode_ids(bytes(block))
    with pytest.raises(ValueError):
        id_coding.decode_ids(b"none" + bytes(block[4:]))


def test_token_files_equal_the_tokenizer(spark, documents, odd_texts, monkeypatch):
    vocabulary = tokenizer_file(token_files.VOCABULARY)
    tokenizer = Tokenizer.from_buffer(vocabulary)
    want = {}
    for i, t in odd_texts:
        want.setdefault(i, []).append(tokenizer.encode(t or "", add_special_tokens=False).ids + [1])
    folder = Scratch(spark, "t").folder
    token_files.write_token_files(documents, folder, vocabulary)
    found = token_files.read_token_files(spark, folder).collect()
    before = 0
    for row in sorted(found, key=lambda r: r.start):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        want[row.doc_id].remove(ids)
        assert row.start == before
        before += len(ids)
    assert not any(want.values())
    order = [r.doc_id for r in sorted(found, key=lambda r: r.start)]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))


def test_the_query_reports_what_the_files_hold(spark, tmp_path, documents, odd_texts):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_buffer(tokenizer_file(token_files.VOCABULARY))
    want = []
    for i, t in odd_texts:
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((str(i), len(ids), zlib.crc32(ids.tobytes())))
    found = token_files.token_file_round_trip(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found) == sorted(want)
    spark.createDataFrame([], documents.schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert token_files.token_file_round_trip(spark, f"{tmp_path}/none").count() == 0
