import os
import re
from collections import Counter
from math import isclose, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercalake.llm import language_model
from mercalake.llm.language_model import BloomCounts, document_likelihoods, levels_of, mix, score_texts, tokenize


def plain_tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_tokens_equal_a_plain_split():
    texts = ["The the\tÉTÉ\n", None, "", " a\x1fb a\x1fb  ", "x", "  x", "The"]
    hashes, sizes = tokenize(texts)
    expected = [t for text in texts for t in plain_tokens(text)]
    assert sizes.tolist() == [len(plain_tokens(t)) for t in texts] and len(hashes) == len(expected)
    assert len(set(hashes.tolist())) == len(set(expected)) == len(set(zip(hashes.tolist(), expected, strict=True)))


def test_the_filter_gives_levels_back():
    keys, others = mix(np.arange(1, 20_001, dtype=np.uint64)), mix(np.arange(10**6, 10**6 + 20_000, dtype=np.uint64))
    levels = levels_of(np.random.default_rng(3).zipf(1.6, len(keys)).clip(max=10**6), 1, 1.5)
    words = BloomCounts.segment(keys, levels)
    found = BloomCounts(words, np.array([0]), np.array([len(words)]))
    assert (found.levels(keys) >= levels).all() and (found.levels(keys) == levels).mean() > 0.96
    assert (found.levels(others) > 0).mean() < 0.03


@pytest.mark.parametrize("share", [2.0**-24, 0.004])
def test_plain_scores_and_probabilities(spark, monkeypatch, share):
    # Texts are worked on in portions of this share of the usual size: one by one, or a few together.
    monkeypatch.setattr(language_model, "CHUNK_CHARS", max(1, int(language_model.CHUNK_CHARS * share)))
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.5, size).clip(max=300)) for size in rng.integers(0, 60, 300)]
    rows = [(i, t, i % 4 > 0) for i, t in enumerate(texts)] + [(None, None, True), (7, texts[7], False), (7, "Brand NEW", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)
    out = score_texts(docs, F.col("learn")).collect()
    counts = Counter(t for _, text, learn in rows if learn for t in plain_tokens(text))
    total, types = sum(counts.values()), len(counts)
    expected = Counter()
    for doc_id, text, _ in rows:
        tokens = plain_tokens(text)
        base = sum(log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in tokens)
        expected[doc_id, len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in out) == expected
    assert all(r.score <= 0 for r in out)
    assert isclose(sum(r.score for r in out), sum(r.base_score for r in out), rel_tol=0.25)


def test_held_out_texts_are_likelier_than_by_word_counts(spark):
    rows = document_likelihoods(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("held_out").collect()
    assert len(rows) > 100 and sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_a_rare_word_counts_in_a_large_corpus_too(spark):
    common = spark.range(20).select("id", F.expr("repeat('a ', 500000)").alias("text"))
    docs = common.union(spark.createDataFrame([(100, "a rare a"), (101, "q rare q"), (102, "q other q")], "id long, text string"))
    out = score_texts(docs.withColumnRenamed("id", "doc_id"), F.col("doc_id") <= 100).where("doc_id > 100")
    score = {r.doc_id: r.score for r in out.collect()}
    assert score[101] - score[102] == pytest.approx(log10(1.5 / 0.5), abs=0.05)


def test_partitions_that_start_with_the_same_text_stay_apart(spark):
    parts = [spark.createDataFrame([(0, "same start"), (n, f"own words {n}")], "doc_id long, text string").coalesce(1) for n in (1, 2, 3)]
    docs = parts[0].union(parts[1]).union(parts[2])
    out = sorted((r.doc_id, r.n_tokens, r.n_known) for r in score_texts(docs, F.lit(True)).collect())
    assert out == [(0, 3, 3)] * 3 + [(1, 4, 4), (2, 4, 4), (3, 4, 4)]


def test_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {r.n_known for r in score_texts(docs, F.lit(False)).collect()} == {0}
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
