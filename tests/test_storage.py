import os

import pytest

from mercalake.storage import VersionedTable

SCHEMA = "month INT, value INT"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_commit_of_one_part_shares_the_folders_of_the_others(spark, scratch):
    table = VersionedTable(spark, scratch, "facts", "month")
    assert table.version() == 0 and table.current(SCHEMA) is None
    table.commit(spark.createDataFrame([(1, 10), (2, 20), (2, 21), (None, 5)], SCHEMA))
    first = table.homes()
    written = table.commit(spark.createDataFrame([(2, 22), (3, 30)], SCHEMA), [2, 3])
    second = table.homes()
    assert rows(written) == [(2, 22), (3, 30)]
    assert second["1"] == first["1"] and second["2"] != first["2"] and second["3"][1] == 1
    assert sorted(map(str, table.current(SCHEMA).collect())) == [
        "Row(month=1, value=10)", "Row(month=2, value=22)", "Row(month=3, value=30)", "Row(month=None, value=5)",
    ]
    assert table.superseded(1) == [first["2"][0]]


def test_parts_can_vanish_and_tables_can_be_empty(spark, scratch):
    table = VersionedTable(spark, scratch, "facts", "month")
    nothing = spark.createDataFrame([], SCHEMA)
    table.commit(nothing)
    assert rows(table.current(SCHEMA)) == [] and table.version() == 1
    table.commit(spark.createDataFrame([(1, 10), (2, 20)], SCHEMA))
    table.commit(nothing, [2])
    assert rows(table.current(SCHEMA)) == [(1, 10)]


def test_a_stopped_commit_leaves_the_last_state(spark, scratch):
    table = VersionedTable(spark, scratch, "facts")
    table.commit(spark.createDataFrame([(1, 10)], SCHEMA))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.commit(spark.range(4).selectExpr("CAST(id AS INT) AS month", "CAST(1 / (id - 3) AS INT) AS value"))
    assert len(os.listdir(f"{scratch}/facts")) == 3  # the state, its manifest and the leftovers
    assert rows(table.current(SCHEMA)) == [(1, 10)] and table.version() == 1
