import hashlib
import random
from collections import Counter

import numpy as np

from mercalake.llm.repeated_passages import COVER, LENGTH, PERIOD, hash_windows, pack, passages_removed, unpack


def expected(text, seen):
    data, hit = (text or "").encode(), set()
    for at in range(len(data) - LENGTH + 1):
        if seen[data[at : at + LENGTH]] > 1:
            hit.update(range(at, at + LENGTH))
    kept = bytes(b for at, b in enumerate(data) if at not in hit)
    return len(data), len(hit), sum(at - 1 not in hit for at in hit), hashlib.sha256(kept).hexdigest()


def corpus():
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [noise(n) for n in (300, 345, 400, 420, 900, 2000)]
    texts = []
    for _ in range(60):
        parts = [noise(rng.randrange(0, 500))]
        for _ in range(rng.randrange(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randrange(0, len(passage) // 3)
            parts += [passage[cut:], noise(rng.randrange(0, 700))]
        texts.append("".join(parts))
    texts += [texts[3], texts[3], texts[4] + "!", "short", "short", None, "", "x" * 399, "y" * 400, "z" * 401, "ab" * 1500]
    return texts


def test_removed_bytes_equal_a_plain_search(spark, scratch):
    texts = corpus()
    encoded = [(t or "").encode() for t in texts]
    seen = Counter(d[at : at + LENGTH] for d in encoded for at in range(len(d) - LENGTH + 1))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    out = {r.doc_id: tuple(r)[1:] for r in passages_removed(spark, scratch).collect()}
    assert len(out) == len(texts)
    for doc_id, text in enumerate(texts):
        assert out[doc_id] == expected(text, seen), doc_id


def test_the_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_window_hashes_depend_on_the_window_alone():
    data = np.frombuffer(b"abcabcabcabcx", np.uint8)
    for width in (1, 2, 3, 5, 13):
        hashes = hash_windows(data, width)
        windows = [data[i : i + width].tobytes() for i in range(len(data) - width + 1)]
        assert len(hashes) == len(windows) and len(set(hashes.tolist())) == len(set(windows))
    assert len(hash_windows(data, 14)) == 0


def test_packed_places_come_back():
    places = np.array([0, 1, 5, 70_000, 2**31])
    assert unpack(pack(places)).tolist() == places.tolist() and len(unpack(pack(places[:0]))) == 0


def test_an_empty_table_stays_empty(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert passages_removed(spark, scratch).collect() == []
