"""Token alignment against a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from timberline.llm import alignment

ODD = ["a  b ", "  a", "x\n y\n\n z", " ", "\n", "a▁b", "1 <|endoftext|> 2", "<s> </s>", "\x1c a\x85 b　 c", "中文 字 é́ 🙂🙂", "don't  we'll\tgo"]


def cut(ids: dict[int, int], borders: list[int]) -> list[list[int]]:
    """Ids by the border that they lie before."""
    out, rest = [], iter(ids.items())
    for border in borders:
        out.append([])
        for end, i in rest:
            out[-1].append(i)
            if end == border:
                break
    return out


def aligned(texts: list[str | None]) -> list[tuple]:
    """Results by the definition, one token at a time."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/{alignment.BYTE_VOCABULARY}")
    first.encode_special_tokens, spell = True, decoders.ByteLevel()
    second = SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_VOCABULARY}")

    def surface(i: int) -> bytes:
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    chars = {c: b for b, c in ((b, next(c for c in alignment.BYTES if alignment.BYTES[c] == b)) for b in range(256))}
    assert all(spell.decode([c]) == chr(b) for c, b in chars.items() if b < 128)
    documents, counts = [], Counter()
    for text in texts:
        sides, whole = [], (" " + (text or "")).encode()
        if text:
            a = [(i, bytes(chars[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, surface(i)) for i in second.encode(text)]
            sides = [a, b] if b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole else []
        ends = [dict(zip(np.cumsum([len(t) for _, t in s]).tolist(), [i for i, _ in s])) for s in sides]
        both = sorted(set(ends[0]) & set(ends[1])) if ends else []
        groups = ["|".join(",".join(map(str, side)) for side in sides) for sides in zip(*(cut(s, both) for s in ends))]
        links = [(ends[0][e], ends[1][e]) for e in both]
        counts.update(links)
        documents.append((sum(map(len, sides[:1])), sum(map(len, sides[1:])), groups, links))
    best = {b: max(n for (_, c), n in counts.items() if c == b) for _, b in counts}
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else "")
        for n_a, n_b, groups, links in documents
    ]


def test_alignments_equal_the_definition(spark, tmp_path, documents, odd_texts, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 300)
    texts = [t for _, t in odd_texts] + ODD
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    documents.unionByName(more, allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")
    found = alignment.document_alignments(spark, str(tmp_path))
    names = [i for i, _ in odd_texts] + [100 + i for i in range(len(ODD))]
    want = sorted((str(i), *row) for i, row in zip(names, aligned(texts)))
    assert sorted((str(r.doc_id), *r[1:]) for r in found.collect()) == want


def test_no_documents(spark, tmp_path, documents):
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_alignments(spark, str(tmp_path)).count() == 0


def test_groups_of_stretches():
    start, end = np.array([0, 2, 5, 6, 0, 3, 6]), np.array([2, 5, 6, 9, 3, 6, 9])
    assert alignment.group_tokens(start, end).tolist() == [0, 0, 0, 1, 0, 0, 1]
