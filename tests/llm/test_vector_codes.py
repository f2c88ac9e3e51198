import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercalake.llm.vector_codes import compress, compressed_embeddings, search_all, search_near, squared_distances
from mercalake.llm.vectors import whole_vectors


def plain_codes(x, parts, entries, rounds):
    """Every part compared with every entry in every round."""
    pieces = np.stack(np.split(x, parts, axis=1), axis=1)
    books = pieces[:entries].copy()

    def nearest():
        return ((pieces[:, None] - books[None]) ** 2).sum(axis=3).argmin(axis=1)

    for _ in range(rounds):
        own = nearest()
        for part in range(parts):
            for entry in range(len(books)):
                members = pieces[own[:, part] == entry, part]
                if len(members):
                    books[entry, part] = members.sum(axis=0) // len(members)
    own = nearest()
    errors = ((pieces - np.take_along_axis(books, own[:, :, None], axis=0)) ** 2).sum(axis=(1, 2))
    return own, errors, books.transpose(1, 0, 2)


@given(seed=st.integers(0, 10**6), size=st.integers(1, 6), step=st.integers(0, 4), scale=st.sampled_from([3, 50, 2**40]))
@settings(max_examples=60, deadline=None)
def test_bounds_never_miss_a_nearer_entry(seed, size, step, scale):
    rng = np.random.default_rng(seed)
    x, book = rng.integers(-scale, scale, (60, 3)), rng.integers(-scale, scale, (9, 3))
    found = search_all(x, book, 6).keep(size)
    for _ in range(3):
        last, book = book, book + rng.integers(-step, step + 1, book.shape)
        moved = np.sqrt(squared_distances(book, last).astype(float)) * (1 + 1e-12)
        found, _ = search_near(x, book, found, moved)
        found = found.keep(size)
        squares = squared_distances(x[:, None], book[None])
        assert found.own.tolist() == [min(range(9), key=lambda e, row=row: (row[e], e)) for row in squares]


@pytest.mark.parametrize("rounds", [0, 1, 5])
def test_codes_equal_a_full_search(spark, rounds):
    rng = np.random.default_rng(rounds)
    x = rng.integers(-9, 9, (400, 8))
    table = spark.createDataFrame([((i, "own"), row.tolist()) for i, row in enumerate(x)], "row struct<vec_id long, own string>, x array<long>")
    codes, books = compress(table.repartition(5), parts=4, entries=16, rounds=rounds)
    own, errors, plain_books = plain_codes(x, 4, 16, rounds)
    found = {r["row"]["vec_id"]: (r["own"], r["error"]) for r in codes.collect()}
    assert found == {i: (own[i].tolist(), errors[i]) for i in range(len(x))}
    assert books.tolist() == plain_books.tolist()


def test_embeddings_against_a_full_search(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").toPandas()
    x = np.floor(np.stack(stored["embedding"]).astype(float) * 256).astype(int)
    own, errors, books = plain_codes(x, 16, 64, 2)
    by_label = defaultdict(int)
    for label, error in zip(stored["label"], errors, strict=True):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = [
        (vec_id, "".join(f"{e:02x}" for e in code), error, by_label[label], digest)
        for vec_id, label, code, error in zip(stored["vec_id"], stored["label"], own, errors, strict=True)
    ]
    assert [tuple(r) for r in compressed_embeddings(spark, folder).orderBy("vec_id").collect()] == expected


def test_odd_rows(spark):
    rows = [(None, [1e30, 0.0, 0.0], None), (3, [0.5, 1.0, 2.0], "a"), (3, [0.5, 1.0, 2.0], "a"), (4, None, "a"), (5, [None, 1.0, 1.0], "b")]
    table = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, error string"))
    vectors = table.select(F.struct("vec_id", "error").alias("row"), "x")
    codes, books = compress(vectors, parts=2, entries=4)
    found = sorted((r["row"]["vec_id"] or 0, r["own"], r["error"]) for r in codes.collect())
    assert found == [(0, [2, 2], 0), (3, [0, 0], 0), (3, [0, 0], 0)] and books.shape == (2, 3, 2)
    codes, books = compress(vectors.limit(0))
    assert codes.collect() == [] and books.size == 0
