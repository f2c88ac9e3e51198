import os
import random
from sys import getsizeof

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mercalake.llm import sentencepiece_text
from mercalake.llm.sentencepiece_text import MODEL_FILE, Vocabulary, decode_ids, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(MODEL)


def odd_texts():
    rng = random.Random(4)
    parts = ["the", "ing", "qu", "é", "ß", " ", "  ", "\n", "😀", "1", "00", "Th", "on", "...", "tion", "\t", "’s", "中文", "(", "\x00", "aaaa"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(3000)] + [" ", "   ", "\n\n", "a" * 5000, " lead", "end "]


def test_ids_equal_those_of_merging_by_score(vocabulary):
    texts = odd_texts()
    expected = SentencePieceProcessor(model_file=MODEL).encode(texts, num_threads=1)
    for text, ours, theirs in zip(texts, vocabulary.encode(texts), expected, strict=True):
        assert ours.tolist() == theirs, text
        assert vocabulary.decode(theirs) == text


def test_what_is_remembered_is_bounded_by_size(vocabulary, monkeypatch):
    monkeypatch.setattr(sentencepiece_text, "REMEMBERED_BYTES", 2_000_000)
    rng = random.Random(8)
    for _ in range(40):  # lines without blanks, each a word of its own
        texts = ["".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(500)) for _ in range(25)]
        assert all(vocabulary.decode(ids) == text for ids, text in zip(vocabulary.encode(texts), texts, strict=True))
        assert vocabulary.known_bytes <= 2_000_000
        held = sum(getsizeof(word) + getsizeof(ids) for word, ids in vocabulary.known.items() if word)
        assert held == vocabulary.known_bytes


def test_documents_come_back(spark):
    rows = [(1, "Un été, two  words\n", 1), (2, None, 2), (2, "", 3), (None, "x", 4), (None, "x", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int")
    out = encode_texts(docs, MODEL).collect()
    assert len(out) == 5 and all(r.restored for r in out)
    assert sorted(r.n_pieces for r in out if r.doc_id == 2) == [0, 0]
    vocabulary = Vocabulary.load(MODEL)
    texts = encode_texts(docs, MODEL).select(decode_ids(F.col("piece_ids"), vocabulary).alias("text")).collect()
    assert sorted(r.text for r in texts) == ["", "", "Un été, two  words\n", "x", "x"]
    assert encode_texts(docs.limit(0), MODEL).collect() == []
