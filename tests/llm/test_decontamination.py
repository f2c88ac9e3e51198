import random
import re

from mercalake.llm.decontamination import drop_contaminated, find_benchmark_words


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        width = min(window, len(item))
        for start in range(len(item) - width + 1) if item else ():
            for at in range(len(doc) - width + 1):
                if doc[at : at + width] == item[start : start + width]:
                    hit.update(range(at, at + width))
                    found.add(item_id)
    return len(doc), len(hit), sorted(found, key=str)


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(2)
    pool = ["the", "THE", "a", "B2", "über", "x", "ÉTÉ"]
    items = [(i, " ".join(rng.choices(pool, k=rng.choice([1, 3, 5, 9])))) for i in range(5, 12)]
    items += [(12, ""), (13, None), (None, "only once here"), (5, "a second five a b2 x")]
    docs = [(i, ", ".join(rng.choices(pool, k=rng.randrange(0, 40))), "w") for i in range(120)]
    docs += [(7, "Only once, here", None), (None, "the only once here!", None), (500, None, None), (501, "", None)]
    docs += [(502, " the " * 3000, None)] * 2
    frame = spark.createDataFrame(docs, "doc_id long, text string, word string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = find_benchmark_words(frame, benchmark, window=4).collect()
    assert len(out) == len(docs)
    for row in out:
        assert (row.n_words, row.n_hit, sorted(row["items"], key=str)) == expected(row.doc.text, items, 4), row.doc.text[:80]


def test_only_contaminated_documents_go(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(1, passage, 1), (2, "clean text", 2), (3, passage + " other" * 500, 3), (None, None, None)],
        "doc_id long, text string, n_hit int",
    )
    benchmark = spark.createDataFrame([(1, "so " + passage)], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 3, None]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_long_texts_of_one_word_stay_small(spark):
    docs = spark.createDataFrame([(1, "the " * 500_000), (2, "the " * 12 + "end")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "the " * 20), ("b", "the end")], "item_id string, text string")
    out = {r.doc.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in find_benchmark_words(docs, benchmark).collect()}
    assert out == {1: (500_000, 500_000, ["a"]), 2: (13, 2, ["b"])}
