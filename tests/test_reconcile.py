from mercalake.operators.analytics import reconcile_counts


def test_groups_without_any_value_are_absent(spark):
    schema = "date_key INT, fuel_id INT, market_id INT, value BIGINT"
    stored = spark.createDataFrame(
        [(20240105, 1, 7, None), (20240106, 1, 7, None), (20240105, 2, 7, None), (20240105, 3, 7, 5), (20240106, 3, 7, None)], schema
    )
    fresh = spark.createDataFrame([(20240107, 2, 7, 4), (20240107, 3, 7, 5)], schema)
    rows = [tuple(r) for r in reconcile_counts(fresh, stored, "2023-01", "2026-09").collect()]
    assert rows == [("2024-01", 2, 7, None, 4, 4)]
