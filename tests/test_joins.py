import contextlib
import io

import pytest

from mercalake.operators.joins import join_small


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("limit, broadcast", [("10m", True), ("100b", False)])
def test_the_written_size_decides_about_a_broadcast(spark, limit, broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        big = spark.range(1000).selectExpr("id % 5 AS k", "id")
        joined = join_small(big, spark.range(5).selectExpr("id AS k", "id * 10 AS v"), ["k"])
        assert ("BroadcastHashJoin" in plan(joined)) == broadcast
        assert sorted(r.v for r in joined.collect()) == sorted(i % 5 * 10 for i in range(1000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
