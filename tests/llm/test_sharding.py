from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mercalake.llm.sharding import permute, shard_rows


@given(total=st.integers(1, 3000), seed=st.integers(0, 2**31))
@settings(max_examples=60, deadline=None)
def test_permutation_is_complete_and_can_be_inverted(total, seed):
    numbers = np.arange(total)
    placed = permute(numbers, total, seed)
    assert sorted(placed) == numbers.tolist()
    assert permute(placed, total, seed, back=True).tolist() == numbers.tolist()


def test_a_shuffle_of_large_ranges_leaves_no_order():
    placed = permute(np.arange(20_000), 20_000, 3)
    assert abs(np.corrcoef(np.arange(20_000), placed)[0, 1]) < 0.03


@pytest.mark.parametrize("partitions", [1, 7])
def test_shards_are_even_gapless_and_independent_of_partitions(spark, partitions):
    values = [(i, f"t{i % 9}", None) for i in range(95)] + [(None, None, 1)] * 6
    rows = spark.createDataFrame(values, "doc_id long, text string, shard int")
    out = [tuple(r) for r in shard_rows(rows.repartition(partitions), shards=4).collect()]
    again = [tuple(r) for r in shard_rows(rows.repartition(3), shards=4).collect()]
    assert Counter(out) == Counter(again)
    assert Counter(r[:2] for r in out) == Counter(v[:2] for v in values)
    sizes = Counter(r[2] for r in out)
    assert set(sizes) == set(range(4)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r[3] for r in out if r[2] == shard) == list(range(size))


def test_an_empty_table_stays_empty(spark):
    assert shard_rows(spark.createDataFrame([], "doc_id long")).collect() == []
