"""SentencePiece encoding and decoding that works each shared beginning of words out once.

A text becomes marked words: blanks turn into the mark the vocabulary uses, and no piece
reaches from one word into the next. The distinct marked words of a batch, sorted, are the
leaves of a trie in depth-first order. Going from one word to the next, the Viterbi forward
states of their common beginning stay; only the rest of the word is worked out.

For a merge vocabulary the state of a beginning is the last piece of its best segmentation.
A piece can follow another only if merging the two together would leave them apart, and
exactly one piece that ends at a position can follow the state before it. The ids therefore
equal those of merging by score, which is what models with such a vocabulary were trained on.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from sys import getsizeof

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mercalake.llm.documents import read_documents

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Texts are encoded together up to this size, so memory never holds the words of more.
CHARS_AT_ONCE = 2_000_000
#: Bytes of encoded words that a Python worker remembers for later texts.
REMEMBERED_BYTES = 40_000_000
REMEMBERED_PAIRS = 400_000
_WORDS = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")


class Vocabulary:
    """Pieces with ids and merge scores, and one id per byte for characters without a piece."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        if any(re.search(f"[^{MARK}]{MARK}|\n", piece) for piece in pieces):
            raise ValueError("the vocabulary has pieces that reach over words or lines")
        self.pieces, self.byte_ids = pieces, byte_ids
        self.scores = {piece: score for piece, (_, score) in pieces.items()}
        self.longest = max(map(len, pieces), default=1)
        self.bytes_of = {i: piece.encode() for piece, (i, _) in pieces.items()}
        self.bytes_of |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        self.ids_of = lru_cache(maxsize=100_000)(self._ids)
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {"": b""}
        self.known_bytes = 0

    def __reduce__(self) -> tuple:
        return _restore, (self.pieces, self.byte_ids)

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a SentencePiece model that merges pairs and falls back to bytes."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        return cls({model.id_to_piece(i): (i, model.get_score(i)) for i in plain}, [i for i in ids if model.is_byte(i)])

    def merge(self, text: str) -> list[str]:
        """Join the neighbours that make the best-scored piece, the leftmost on a tie, until none are left."""
        none = -math.inf
        score = lambda left, right: self.scores.get(left + right, none)
        parts = list(text)
        scores = [score(a, b) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1], parts[at])
            if at < len(scores):
                scores[at] = score(parts[at], parts[at + 1])
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are; ``left`` is empty at a word's start."""
        if len(self.apart) > REMEMBERED_PAIRS:
            self.apart.clear()
        found = self.apart[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return found

    def _ids(self, piece: str) -> bytes:
        ids = [self.pieces[piece][0]] if piece in self.pieces else [self.byte_ids[b] for b in piece.encode()]
        return np.array(ids, np.int32).tobytes()

    def learn(self, words: Iterable[str]) -> None:
        """Encode words in sorted order, keeping the states of the beginning shared with the word before.

        ``last[n]`` is the last piece of the first ``n`` characters.
        """
        pieces, longest, apart, ids_of = self.pieces, self.longest, self.apart, self.ids_of
        last, before = [""], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    piece = word[start:end]
                    if piece in pieces:
                        found = apart.get((last[start], piece))
                        if self.stay_apart(last[start], piece) if found is None else found:
                            break
                else:
                    piece = word[end - 1]
                last.append(piece)
            path, end = [], len(word)
            while end:
                path.append(ids_of(last[end]))
                end -= len(last[end])
            self.known[word] = ids = b"".join(reversed(path))
            self.known_bytes += getsizeof(word) + getsizeof(ids)
            before = word

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null and empty ones."""
        split = [_WORDS.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        self.learn({word for words in split for word in words}.difference(self.known))
        ids = [np.frombuffer(b"".join([self.known[word] for word in words]), np.int32) for words in split]
        if self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes = {"": b""}, 0
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids; undecodable bytes become replacement characters."""
        return b"".join([self.bytes_of[i] for i in ids]).decode(errors="replace").replace(MARK, " ")[1:]


_IN_USE: list[Vocabulary] = []


def _restore(pieces: dict[str, tuple[int, float]], byte_ids: list[int]) -> Vocabulary:
    """In a Python worker that has used the same vocabulary before, go on with what it remembers."""
    if not _IN_USE or _IN_USE[0].pieces != pieces or _IN_USE[0].byte_ids != byte_ids:
        _IN_USE[:] = [Vocabulary(pieces, byte_ids)]
    return _IN_USE[0]


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of piece ids; null for null."""

    @F.pandas_udf(StringType())
    def decoded(rows: pd.Series) -> pd.Series:
        return pd.Series([None if row is None else vocabulary.decode(row.tolist()) for row in rows], dtype=object)

    return decoded(ids)


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """One row per document: id, piece ids, their number, and whether decoding gives back the text.

    The model is by default the one in the folder that ``TOKENIZER_DIR`` names. Null texts
    have no pieces and count as given back; a text that itself holds the word mark comes
    back with blanks in its place.
    """
    vocabulary = Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            portion = np.cumsum([len(t or "") for t in texts]) // CHARS_AT_ONCE
            edges = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]
            for start, end in pairwise(edges):
                ids = vocabulary.encode(texts[start:end])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                same = [vocabulary.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts[start:end], strict=True)]
                values = np.concatenate([np.zeros(0, np.int32), *ids])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.ListArray.from_arrays(ends, values),
                     pa.array(np.diff(ends)), pa.array(same, pa.bool_())],
                    ["doc_id", "piece_ids", "n_pieces", "restored"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece_ids array<int>, n_pieces int, restored boolean"
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids."""
    return encode_texts(read_documents(spark, data_dir))
