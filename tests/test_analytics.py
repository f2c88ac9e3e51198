import datetime as dt
from statistics import correlation

from pytest import approx

from mercalake.operators.analytics import leading_indicators


def test_a_statistic_that_never_changes_has_no_correlation(spark):
    months = [(year, month) for year in range(2020, 2024) for month in range(1, 13)]
    moving, counts = [100 + i * i % 17 for i in range(48)], [50 + i * 7 % 13 for i in range(48)]
    landed = dt.datetime(2026, 1, 1)
    obs = spark.createDataFrame(
        [("F", key, f"{y}-{m:02d}", str(v), landed) for key, values in (("flat", [5] * 48), ("moving", moving)) for (y, m), v in zip(months, values, strict=True)],
        "dataflow string, series_key string, time_period string, obs_value string, landed_at timestamp",
    )
    regs = spark.createDataFrame([(y * 10000 + m * 100 + 1, n) for (y, m), n in zip(months, counts, strict=True)], "date_key int, value long")
    found = {(r.series_key, r.lag): (r.n, r.correlation) for r in leading_indicators(obs, regs).collect()}
    change = lambda values: [b / a - 1 for a, b in zip(values, values[12:], strict=False)]
    assert len(found) == 26
    for lag in range(13):
        n = 36 - lag
        assert found["flat", lag] == (n, None)
        assert found["moving", lag] == (n, approx(correlation(change(moving)[:n], change(counts)[lag:])))
