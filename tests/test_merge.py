from pyspark.sql import functions as F

from mercalake.operators import merge
from mercalake.sources.tables import SCHEMAS

OBS = SCHEMAS["warehouse_obs"]
BATCH = "indicator_id INT, date_key INT, vehicle_type_id INT, value DOUBLE"


def target(spark):
    return spark.createDataFrame(
        [
            (10, 1, 20240101, 2, 1.0, True),
            (11, 1, 20240201, 2, 2.0, False),
            (12, 1, 20240201, 2, 2.5, False),  # a repeated key
            (40, 3, 20240101, 2, None, True),
        ],
        OBS,
    )


def batch(spark):
    return spark.createDataFrame(
        [(1, 20240201, 2, None), (3, 20240101, 2, 7.0), (2, 20240101, 2, 5.0), (2, 20240201, 2, 6.0), (1, 20240301, 2, 3.0)],
        BATCH,
    )


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_updates_in_place_and_appends_new_keys(spark):
    out = merge.upsert_observations(target(spark), batch(spark))
    got = rows(out)
    old = [r for r in got if r[0] <= 40]
    assert old == [(10, 1, 20240101, 2, 1.0, True), (11, 1, 20240201, 2, None, False),
                   (12, 1, 20240201, 2, None, False), (40, 3, 20240101, 2, 7.0, True)]
    new = [r for r in got if r[0] > 40]
    assert sorted(r[0] for r in new) == [41, 42, 43]
    assert sorted(r[1:] for r in new) == [(1, 20240301, 2, 3.0, False), (2, 20240101, 2, 5.0, False),
                                          (2, 20240201, 2, 6.0, False)]


def test_upsert_twice_changes_nothing(spark):
    once = merge.upsert_observations(target(spark), batch(spark))
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = merge.upsert_observations(once, batch(spark))
    assert rows(once) == rows(twice)


def test_new_ids_do_not_depend_on_partitioning(spark):
    many = spark.createDataFrame([(i % 39 + 1, 20200101 + i, 2, float(i)) for i in range(300)], BATCH)
    a = merge.new_observation_keys(target(spark), many.repartition(1))
    b = merge.new_observation_keys(target(spark), many.repartition(7, "value"))
    assert rows(a) == rows(b)
    ids = sorted(r.value_id for r in a.collect())
    assert ids == list(range(41, 41 + len(ids)))


def test_insert_missing_keeps_stored_rows(spark):
    out = merge.insert_missing_observations(target(spark), batch(spark))
    got = rows(out)
    assert [r for r in got if r[0] <= 40] == rows(target(spark))
    again = merge.insert_missing_observations(spark.createDataFrame(out.collect(), out.schema), batch(spark))
    assert rows(again) == got


def test_upsert_registrations_replaces_counts(spark):
    regs = spark.createDataFrame(
        [(20240101, 0, 7, 5, True), (20240102, 0, 7, 6, False), (20230101, 1, 7, 9, False)], SCHEMAS["warehouse_regs"]
    )
    facts = spark.createDataFrame(
        [(20240101, 0, 7, 2), (20240101, 0, 7, 1), (20240103, 1, 99, 4)], "date_key INT, fuel_id INT, market_id INT, value BIGINT"
    )
    out = merge.upsert_registrations(regs, merge.sum_per_key(facts))
    assert rows(out) == [(20230101, 1, 7, 9, False), (20240101, 0, 7, 3, True), (20240102, 0, 7, 6, False),
                         (20240103, 1, 99, 4, False)]
    assert rows(merge.upsert_registrations(out, merge.sum_per_key(facts))) == rows(out)


def test_corrections_latest_wins(spark):
    fixes = spark.createDataFrame(
        [(11, 9.0, "2026-01-01"), (11, 8.0, "2026-02-01"), (99, 1.0, "2026-01-01")],
        "value_id BIGINT, value DOUBLE, corrected_at STRING",
    ).withColumn("corrected_at", F.to_timestamp("corrected_at"))
    out = {r.value_id: r.value for r in merge.apply_corrections(target(spark), fixes).collect()}
    assert out == {10: 1.0, 11: 8.0, 12: 2.5, 40: None}


def test_ids_and_counts_do_not_depend_on_shuffle_partitions(spark):
    from mercalake.plans import registry
    from tests.conftest import data_dir
    from tests.helpers import as_bag

    many = spark.createDataFrame([(i % 39 + 1, 20200101 + i, 2, float(i)) for i in range(500)], BATCH)
    results = []
    for parts in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            ids = rows(merge.new_observation_keys(target(spark), many))
            counts = as_bag(registry.daily_counts(spark, data_dir("sf0.001")).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        results.append((ids, counts))
    assert results[0] == results[1]


def test_a_small_batch_never_shuffles_the_stored_fact(spark, scratch):
    fact = spark.range(200_000).selectExpr(
        "id AS value_id", "CAST(id % 39 AS INT) AS indicator_id", "CAST(20000000 + id AS INT) AS date_key",
        "2 AS vehicle_type_id", "1D AS value", "false AS is_latest",
    )
    fact.write.parquet(f"{scratch}/fact")
    batch(spark).write.parquet(f"{scratch}/batch")
    stored, few = spark.read.parquet(f"{scratch}/fact"), spark.read.parquet(f"{scratch}/batch")
    known = merge.stored_keys(stored, few)
    merged = merge.upsert_observations(stored, few)
    for df in (known, merged):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert merged.count() == 200_000 + 5
