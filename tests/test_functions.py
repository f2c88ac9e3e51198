from pyspark.sql import functions as F

from mercalake.functions import periods, text


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_period_key_forms(spark):
    values = ["2024", "2024-Q1", "2024-q4", "2024-07", "2024-M07", "2024-Q5", "2024-13", "2024-06-12", "24-01", None]
    assert one_col(spark, values, periods.period_key) == [
        20240101, 20240101, 20241001, 20240701, 20240701, None, None, None, None, None,
    ]


def test_day_key_rejects_impossible_days(spark):
    assert one_col(spark, ["2024-06-12", "2024-02-30", "2024-02-29", "2024-6-1"], periods.day_key) == [
        20240612, None, 20240229, None,
    ]


def test_quarter_end_key(spark):
    assert one_col(spark, ["2024-Q1", "2024-Q4", "2024-Q5"], periods.quarter_end_key) == [20240301, 20241201, None]


def test_key_date_validates_calendar(spark):
    got = one_col(spark, [20240229, 20230229, 2024131, 99999999], periods.key_date, "int")
    assert [None if d is None else d.isoformat() for d in got] == ["2024-02-29", None, None, None]


def test_to_number_reads_only_dot_decimals(spark):
    assert one_col(spark, [" 1.5 ", "1,5", "NaN", "..", "", "-2", ".5", "1e3"], text.to_number) == [
        1.5, None, None, None, None, -2.0, 0.5, None,
    ]


def test_round_even_on_scaled_binary_value(spark):
    values = [1.015, 2.675, 1.005, 0.125, 2.5e-3]
    # Python's round() is half-to-even on the same scaled double.
    expected = [round(v * 100) / 100 for v in values]
    assert expected[0] == 1.01
    got = one_col(spark, values + [float("nan"), None], lambda c: text.round_even(c, 2), "double")
    assert got == expected + [None, None]


def test_latin1_only_deletes_wide_characters(spark):
    # Made-up labels with characters above U+00FF.
    assert one_col(spark, ["∆ Fatturato", "a€è∆z", "plain", None, "😀x"], text.latin1_only) == [
        " Fatturato", "aèz", "plain", None, "x",
    ]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP '2025-03-01 02:00:00 UTC' AS ts")
        assert df.select(periods.utc_date("ts")).first()[0].isoformat() == "2025-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
