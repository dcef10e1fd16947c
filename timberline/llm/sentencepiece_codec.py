"""Exact SentencePiece BPE encoding by backtracking, and decoding.

Merging pairs in order of score gives one result, in which any two neighbours, merged
again on their own, stay as they are.  So the encoder walks from left to right: it
takes the longest piece that is compatible with the one before, and goes back when
nothing fits.  Positions from which no way led on are remembered as bits and never
tried again, which keeps the work linear.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from timberline.llm.text import by_slices, read_table, tokenizer_file

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
NORMAL, CONTROL, BYTE = 1, 3, 6
NEVER = 1 << 40
#: No piece goes beyond a word with the spaces before it, nor from a letter to a stop after it.
WORDS = re.compile(" *[^ \n]+| +|\n")
STOPS = ".,;:!?"


class PackedIds(dict):
    """Id of each piece as four bytes; a character without a piece has the ids of its UTF-8 bytes."""

    def __init__(self, pieces: dict[str, int], single_bytes: dict[int, int]):
        super().__init__((piece, struct.pack("<I", i)) for piece, i in pieces.items())
        self.single_bytes = single_bytes

    def __missing__(self, character: str) -> bytes:
        return b"".join(struct.pack("<I", self.single_bytes[b]) for b in character.encode())


class Pairs(dict):
    """Whether one piece may follow another, worked out once for each pair; the store is emptied at ``most`` pairs."""

    def __init__(self, codec: PieceCodec, most: int = 150_000):
        self.codec, self.most = codec, most

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= self.most:
            self.clear()
        left, right = pair
        self[pair] = fits = self.codec.can_follow(left, right)
        return fits


class PieceCodec(dict):
    """Encodes and decodes with a BPE model that has byte pieces and does not normalise its input.

    As a dict it keeps the ids of up to ``most`` strings that are encoded on their own:
    words with the spaces before them, and line breaks.
    """

    def __init__(self, model: bytes, most: int = 300_000):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        normalizer = spec.normalizer_spec
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("a BPE model with byte fallback is needed")
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not normalizer.add_dummy_prefix:
            raise ValueError("a model that leaves its input as it is, but for a space in front, is needed")
        self.most = most
        normal = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        scores = sorted({spec.pieces[i].score for i in normal.values()}, reverse=True)
        by_score = {score: rank for rank, score in enumerate(scores)}
        self.ranks = {piece: by_score[spec.pieces[i].score] for piece, i in normal.items()}
        single = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.packed = PackedIds(normal, single)
        self.edges: dict[str, tuple[list, list] | None] = {}
        self.fits = Pairs(self)
        self.begin, self.end = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        values = {i: bytes([b]) for b, i in single.items()}
        self.surfaces = [
            b"" if p.type == CONTROL else values.get(i) or p.piece.replace(SPACE, " ").encode() for i, p in enumerate(spec.pieces)
        ]
        if any(len(WORDS.findall(p.replace(SPACE, " "))) > 1 or any(a.isalpha() and b in STOPS for a, b in zip(p, p[1:])) for p in normal):
            raise ValueError("pieces must not go beyond a word or a line, nor from a letter to a stop")
        # Matches that end at a place in the reversed text are the pieces that start there.
        self.automaton = ahocorasick.Automaton()
        for piece in normal:
            self.automaton.add_word(piece[::-1], piece)
        self.automaton.make_automaton()

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """How plain BPE builds a piece: what stood at its left and right end, and the rank of the merge that ended that.

        None if merging its characters does not give the piece, which can then never appear.
        """
        if piece not in self.edges:
            parts, left, right = list(piece), [], []
            while len(parts) > 1:
                ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                rank = min(ranks)
                if rank == NEVER:
                    break
                at = ranks.index(rank)
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.edges[piece] = ([*left, (piece, NEVER)], [*right, (piece, NEVER)]) if len(parts) == 1 else None
        return self.edges[piece]

    def can_follow(self, left: str, right: str) -> bool:
        """Would merging both pieces' characters together give the two pieces again?  Nothing stands before the first.

        The merges of each are replayed side by side.  At any time one string stands on
        either side of the border; they join if that merge ranks before the next one of
        either side.  The same merge twice is done on the left first.
        """
        if not left or not self._edges(right):
            return bool(self._edges(right))
        before, after = self._edges(left)[1], self._edges(right)[0]
        i = j = 0
        while True:
            (a, a_end), (b, b_end) = before[i], after[j]
            rank = self.ranks.get(a + b, NEVER)
            if rank < a_end and rank <= b_end and rank != NEVER:
                return False
            if a_end == b_end == NEVER:
                return True
            i, j = (i + 1, j) if a_end <= b_end else (i, j + 1)

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text by backtracking; characters without a piece stand alone."""
        starts: list[list[str]] = [[] for _ in text]
        last = len(text) - 1
        for end, piece in self.automaton.iter(text[::-1]):  # the longest match at each end comes first
            starts[last - end].append(piece)
        chosen: list[tuple[str, int]] = []
        previous, at, choice, failed = "", 0, 0, 0
        while at <= last:
            found = starts[at]
            if not found or len(found[-1]) > 1:
                found.append(text[at])
            for k in range(choice, len(found)):
                piece = found[k]
                end = at + len(piece)
                if not failed >> end & 1 and self.fits[previous, piece]:
                    chosen.append((piece, k))
                    previous, at, choice = piece, end, 0
                    break
            else:
                failed |= 1 << at
                piece, k = chosen.pop()
                previous, at, choice = chosen[-1][0] if chosen else "", at - len(piece), k + 1
        return [piece for piece, _ in chosen]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        letters = word.rstrip(STOPS)
        if letters[-1:].isalpha() and len(letters) < len(word):
            ids = self[letters] + self[word[len(letters) :]]
        else:
            ids = b"".join(map(self.packed.__getitem__, self.pieces(word.replace(" ", SPACE))))
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers, with those for begin and end."""
        words = WORDS.findall(" " + text.replace(SPACE, " ")) if text else []
        ends = np.array([self.begin, self.end], "<u4").tobytes()
        return b"".join([ends[:4], *map(self.__getitem__, words), ends[4:]])

    def decode(self, ids: bytes) -> str:
        """Text of the ids; a byte that is part of no character becomes U+FFFD."""
        text = b"".join(map(self.surfaces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(text: Column, model: bytes) -> Column:
    """Ids of every whole text as binary (little-endian, 32 bits each); a null text is encoded like an empty one."""

    def encode(column: pa.Array) -> pa.Array:
        codec = _codec(model)
        return by_slices(column, lambda texts: [codec.encode(t or "") for t in texts], pa.binary())

    return F.arrow_udf(encode, "binary").asNondeterministic()(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Text of ids as ``encode_pieces`` returns them; null stays null."""

    def decode(column: pa.Array) -> pa.Array:
        codec = _codec(model)
        return by_slices(column, lambda found: [None if x is None else codec.decode(x) for x in found], pa.string())

    return F.arrow_udf(decode, "string").asNondeterministic()(ids)


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text that they decode to."""
    model = tokenizer_file(VOCABULARY, tokenizers)
    encoded = read_table(spark, data_dir, "documents").select("doc_id", encode_pieces(F.col("text"), model).alias("ids"))
    decoded = encoded.withColumn("decoded", decode_pieces(F.col("ids"), model))
    return decoded.select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
