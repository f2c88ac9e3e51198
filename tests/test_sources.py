import csv
import datetime as dt
import math

import pandas as pd

from mercalake.operators import series
from mercalake.plans import statistics
from mercalake.sources.csv_bodies import commodity_prices, csv_lines
from tests.conftest import data_dir

SOURCE = data_dir("sf0.001")
STAMP = dt.datetime(2026, 1, 1)


def plain_lines(body):
    """Header and data lines of a CSV text as the standard reader splits them."""
    lines = [line for line in body.replace("\r\n", "\n").split("\n") if line]
    return [next(csv.reader([line])) for line in lines] or [[""]]


def test_lines_split_as_the_standard_reader_does(spark):
    # Made-up lines with every kind of quoting and two broken ones.
    bodies = [
        'A,B,C\n1,"x, y",3\n,,\n"say ""hi""",b,\r\n\n1,2\n1,2,3,4\n1,2,"open', "ONE", "", "A,B\r\n\" a \",\"\"\r\n", 'A\n"""q"""\n',
    ]
    files = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "file_id INT, body STRING")
    out = csv_lines(files).collect()
    expected = [(i, names, f) for i, b in enumerate(bodies) for names, *rest in [plain_lines(b)] for f in rest]
    assert sorted((r.file_id, r.names, r.fields) for r in out) == sorted(expected)
    assert all(r.fits == (len(r.fields) == len(r.names)) for r in out)


def test_sdmx_downloads_load_in_the_landed_shape(spark):
    files = pd.read_parquet(f"{SOURCE}/sdmx_csv.parquet")
    expected = []
    for file in files.itertuples():
        names, *lines = plain_lines(file.body)
        if "DATAFLOW" not in names or "TIME_PERIOD" not in names:
            continue
        for line in lines:
            if len(line) != len(names):
                continue
            row = dict(zip(names, line, strict=True))
            flow = row["DATAFLOW"]
            if ":" in flow and "(" in flow.split(":", 1)[1]:
                flow = flow.split(":", 1)[1].split("(")[0]
            key = ".".join(line[names.index("DATAFLOW") + 1 : names.index("TIME_PERIOD")])
            texts = [row.get(n) or None for n in ("FREQ", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "UNIT_MEAS", "UNIT_MULT", "TITLE")]
            expected.append((flow, key, *texts, file.path, file.landed_at.tz_localize(None).to_pydatetime()))
    table = statistics.sdmx_csv_load(spark, SOURCE)
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(expected, key=repr)
    assert series.macro_series(table).count() > 0 and series.policy_rate_series(table).count() > 0


def test_price_downloads_revise_each_other(spark):
    files = pd.read_parquet(f"{SOURCE}/commodity_csv.parquet").sort_values(["landed_at", "file_id"])
    expected = {}
    for file in files.itertuples():
        names, *lines = plain_lines(file.body)
        names, own = [n.strip().lower() for n in names], {}
        for line in lines:
            if len(line) == len(names):
                row = dict(zip(names, line, strict=True))
                key = tuple(row[n] or None for n in ("indicator.id", "country.id", "unit.id", "frequency.id", "time_period"))
                try:
                    value = float(row["obs_value"])
                except ValueError:
                    value = math.nan
                own.setdefault(key, []).append(value)
        for key, values in own.items():
            known = [v for v in values if not math.isnan(v)]
            expected[key] = max(known) if known else None
    table = statistics.commodity_csv_load(spark, SOURCE)
    assert {tuple(r)[:5]: r.obs_value for r in table.collect()} == expected
    assert series.commodity_series(table).count() > 0


def test_a_newer_missing_price_replaces_an_older_one(spark):
    header = "Frequency.ID, INDICATOR.id ,Country.ID,unit.id,Time_Period,Obs_Value,Indicator\n"
    bodies = [(1, header + "M,P,W,U,2024-M01,1.5,x\nM,P,W,U,2024-M02,2,x"), (2, header + "M,P,W,U,2024-M01,NaN,x\nM,P\n")]
    files = spark.createDataFrame([(i, f"f{i}", STAMP, b) for i, b in bodies], "file_id BIGINT, path STRING, landed_at TIMESTAMP, body STRING")
    prices = {r.time_period: r.obs_value for r in commodity_prices(csv_lines(files)).collect()}
    assert prices == {"2024-M01": None, "2024-M02": 2.0}
