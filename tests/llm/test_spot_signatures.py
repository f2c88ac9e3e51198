import hashlib

from hypothesis import given
from hypothesis import strategies as st

from mercalake.llm.spot_signatures import compare_with_edit, length_partition, likeness, signatures, with_next_text

small_sets = st.frozensets(st.integers(0, 60), max_size=50)


@given(small_sets, small_sets, st.sampled_from([0.05, 0.3, 0.8]))
def test_pruned_likeness_loses_nothing_above_the_least(a, b, least):
    plain = len(a & b) / len(a | b) if a | b else 1.0
    assert likeness(a, b, least) == (plain if plain >= least else 0.0)
    if a and b and plain >= least:
        assert abs(length_partition(len(a), least) - length_partition(len(b), least)) <= 1


def test_signatures_follow_anchors():
    assert signatures("The red fox") == signatures("the RED, fox!") != signatures("the fox red")
    assert len(signatures("the red fox is in a hole")) == 4
    assert signatures("") == signatures(None) == signatures("?!") == frozenset()
    assert len(signatures("WHBLE!! ERED!!")) == 2


def test_edits_take_the_next_lower_id(spark):
    rows = [(i, f"the text number {i} é" * (i % 7)) for i in range(60)] + [(100, None), (200, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = {r.doc_id: r for r in compare_with_edit(with_next_text(docs)).collect()}
    order = sorted(rows, reverse=True)
    assert len(out) == len(rows)
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert out[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert out[doc_id].n_chars == len(text)
        assert out[doc_id].near_next == likeness(signatures(text), signatures(after))


def test_odd_tables(spark):
    one = spark.createDataFrame([(1, "a word", 5)], "doc_id long, text string, key int")
    assert [r.next_text for r in with_next_text(one).collect()] == ["a word"]
    assert with_next_text(one.limit(0)).collect() == []
    repeated = spark.createDataFrame([(None, "b"), (None, "a"), (3, "c"), (3, "c")], "doc_id long, text string")
    assert sorted(r.next_text for r in with_next_text(repeated).collect()) == ["a", "b", "c", "c"]
