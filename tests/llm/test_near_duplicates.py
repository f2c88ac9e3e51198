import random
import re

import pandas as pd

from mercalake.llm.near_duplicates import SIMILARITY, _count_links, document_classes, keep_one_of_each_class, shingles, stop_depth


def plain_set(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def corpus():
    """Random texts, each with edited copies of growing distance."""
    rng, texts = random.Random(11), []
    for _ in range(25):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(30, 300))]
        for edits in range(rng.randrange(1, 8)):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts += [" ".join(copy)] * rng.choice([1, 1, 2])
    return texts + ["", None, "?", "?", "two words", "Two, words", "two other"]


def expected(texts):
    sets = [plain_set(t) for t in texts]
    alike = lambda a, b: a and b and len(a & b) >= SIMILARITY * len(a | b)
    classes, links = list(range(len(texts))), []
    for i, a in enumerate(sets):
        near = [j for j, b in enumerate(sets) if i != j and alike(a, b)]
        links.append(len({texts[j] for j in near if texts[j] != texts[i]}))
        for j in near:
            low, high = sorted((classes[i], classes[j]))
            classes = [low if c == high else c for c in classes]
    return classes, links


def test_classes_and_links_equal_a_plain_join(spark, scratch):
    texts = corpus()
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6).write.parquet(f"{scratch}/documents.parquet")
    out = {r.doc_id: r for r in document_classes(spark, scratch).collect()}
    classes, links = expected(texts)
    assert [out[i].class_id for i in range(len(texts))] == classes
    assert [out[i].n_links for i in range(len(texts))] == links


def test_alike_texts_among_thousands_of_half_alike_ones(spark, scratch):
    """All share a long passage and are alike at 0.75; the first 200 come in pairs just above the limit."""
    passage = " ".join(f"p{i}" for i in range(300))
    own = lambda name, count: " ".join(f"{name}x{i}" for i in range(count))
    rows = [(i, f"{passage} {own(f'pair{i // 2}', 17)} {own(i, 33)}") for i in range(200)]
    rows += [(i, f"{passage} {own(i, 50)}") for i in range(200, 2500)]
    assert 0.8 < len(plain_set(rows[0][1]) & plain_set(rows[1][1])) / len(plain_set(rows[0][1]) | plain_set(rows[1][1])) < 0.84
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    out = {r.doc_id: (r.class_id, r.n_links) for r in document_classes(spark, scratch).collect()}
    assert out == {i: (i - i % 2, 1) if i < 200 else (i, 0) for i in range(2500)}


def test_links_across_blocks():
    texts = [" ".join(f"w{i}" for i in range(40 + n)) for n in range(12)]
    sets = [shingles(t).tobytes() for t in texts]
    whole = _count_links(pd.DataFrame({"text_id": range(12), "shingles": sets, "side": 0}))
    parts = [
        _count_links(pd.DataFrame({"text_id": range(7), "shingles": sets[:7], "side": 0})),
        _count_links(pd.DataFrame({"text_id": range(7, 12), "shingles": sets[7:], "side": 0})),
        _count_links(pd.DataFrame({"text_id": range(12), "shingles": sets, "side": [1] * 7 + [2] * 5})),
    ]
    assert pd.concat(parts).groupby("text_id")["n_links"].sum().tolist() == whole["n_links"].tolist()


def test_one_document_of_each_class_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [
        (4, long, "a"), (4, long, "a"), (9, long + " more", "b"), (None, long, "c"), (5, None, "d"), (6, "", "e"),
        (7, "alone in here", None), (None, "no id", None), (None, "no id", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = keep_one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({*rows[:1], *rows[4:]}, key=str)
    assert keep_one_of_each_class(docs.limit(0)).collect() == []


def test_stop_depth_reaches_the_recall():
    assert 1 < stop_depth() <= stop_depth(recall=0.99) and stop_depth(0.95) >= stop_depth(0.8)
