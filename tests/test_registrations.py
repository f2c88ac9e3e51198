import datetime as dt

from mercalake.operators import registrations as ops
from mercalake.sources.tables import SCHEMAS

D = dt.date
REG = "register STRING, " + SCHEMAS["light_regs"]
T = dt.datetime(2026, 10, 2)


def tables(spark, regs, cancels=()):
    approvals = spark.createDataFrame(
        [("A1", "G", "B", "m", "d", None), ("A2", None, "XX", "m", "d", None)], SCHEMAS["approvals"]
    )
    markets = spark.createDataFrame([("01", "AUTOBUS"), ("07", "AUTOVETTURE")], SCHEMAS["markets"])
    fuels = spark.createDataFrame([("B", "BENZINA"), ("G", "DIESEL")], SCHEMAS["fuels"])
    cancel = spark.createDataFrame(list(cancels), SCHEMAS["cancel_reports"])
    return spark.createDataFrame(regs, REG), approvals, markets, fuels, cancel


def counts(spark, regs, cancels=()):
    r, a, m, f, c = tables(spark, regs, cancels)
    rows = ops.count_registrations(r, a, m, f, c, D(2023, 1, 1), D(2026, 10, 1)).collect()
    return sorted((x.register, x.market_name, x.fuel_name, x.reg_date, x.n, x.date_key) for x in rows)


def light(reg_id, plate="P", code="A1", market="07", new=1, cancelled=0, day=D(2024, 5, 6), logbook=None):
    return ("light", reg_id, plate, code, market, new, cancelled, day, logbook, T)


def heavy(reg_id, market="01", day=D(2024, 5, 6), logbook=D(2024, 5, 7), cancelled=0):
    return ("heavy", reg_id, "H", "A1", market, 1, cancelled, day, logbook, T)


def test_copies_count_once_and_rules_apply(spark):
    regs = [
        light(1), light(1),  # a repeated delivery
        light(2, plate=""),  # an empty plate still counts
        light(3, plate=None),
        light(4, new=0),
        light(5, cancelled=None),
        light(6, cancelled=1),
        light(7, cancelled=1),  # cancelled but listed: reinstated
        light(8, code="ZZ"),
        light(9, code=None),
    ]
    got = counts(spark, regs, cancels=[(7, "light", T), (7, "light", T), (6, "heavy", T)])
    assert got == [("light", "AUTOVETTURE", "BENZINA", D(2024, 5, 6), 3, 20240506)]


def test_window_bounds_and_heavy_rules(spark):
    regs = [
        light(1, day=D(2023, 1, 1)),
        light(2, day=D(2026, 10, 1)),  # first day of the report month: outside
        light(3, day=D(2022, 12, 31)),
        heavy(10),
        heavy(11, market="07"),  # market not reported for heavy vehicles
        heavy(12, logbook=D(2022, 12, 30), day=D(2023, 2, 1)),  # windowed on the logbook date
        heavy(13, logbook=D(2023, 1, 2), day=D(2022, 12, 30)),
    ]
    got = counts(spark, regs)
    assert got == [
        ("heavy", "AUTOBUS", "DIESEL", D(2022, 12, 30), 1, 20221230),
        ("heavy", "AUTOBUS", "DIESEL", D(2024, 5, 6), 1, 20240506),
        ("light", "AUTOVETTURE", "BENZINA", D(2023, 1, 1), 1, 20230101),
    ]


def test_unknown_fuel_and_market_labels(spark):
    regs = [light(1, code="A2", market="7"), light(2, code="A2", market=None)]
    got = counts(spark, regs)
    assert got == [("light", None, "ND", D(2024, 5, 6), 2, 20240506)]


def test_rejects_give_first_failed_rule(spark):
    r, a, m, f, c = tables(
        spark,
        [light(1, new=None, plate=None), light(2, plate=None, code="ZZ"), light(3, code="ZZ", cancelled=None),
         light(4, cancelled=1), heavy(5, market=None), light(6), light(7, day=D(2020, 1, 1), new=0)],
    )
    got = sorted(tuple(x) for x in ops.reject_reasons(r, a, c, D(2023, 1, 1), D(2026, 10, 1)).collect())
    assert got == [
        ("heavy", 5, "market_excluded"), ("light", 1, "not_new"), ("light", 2, "no_plate"),
        ("light", 3, "no_approval"), ("light", 4, "cancelled"),
    ]


def test_jobs_report_window_and_collapsed_copies(spark):
    from mercalake.plans import registry
    from tests.conftest import data_dir

    counts = registry.registration_counts(spark, data_dir("sf0.001"))
    note = counts.schema["reg_date"].metadata
    assert note["window_start"] == "2023-01-01" and note["window_end_exclusive"] == "2026-10-01"
    table = registry.load_registry_extract(spark, data_dir("sf0.001"))
    meta = table.schema["reg_id"].metadata
    assert meta["rows_delivered"] - meta["copies_collapsed"] == table.count()


def test_more_registrations_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ops, "TASK_ROWS", 10)
    for size in (100, 1000):
        r, a, m, f, c = tables(spark, [light(n) for n in range(size)])
        tasks = ops.tasks_for(r)
        assert tasks == size // 10 + 1
        assert ops.distinct_registrations(r).rdd.getNumPartitions() == tasks
        codes = ops.qualifying(r, c, D(2023, 1, 1), D(2026, 10, 1)).select("approval_code", "reg_date")
        assert ops.counts_per_code(codes, tasks).rdd.getNumPartitions() == tasks
        assert [x.n for x in ops.count_registrations(r, a, m, f, c, D(2023, 1, 1), D(2026, 10, 1)).collect()] == [size]
