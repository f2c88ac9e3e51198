import datetime as dt

import pandas as pd

from mercalake import codes
from mercalake.plans import publishing, warehouse
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")


def test_bi_wide_view_matches_a_row_by_row_build(spark):
    fact = pd.read_parquet(f"{FOLDER}/warehouse_obs.parquet")
    dims = {i: (sname, codes.SOURCE_DESCRIPTIONS[sid], name, unit, unit == "Percentuale") for i, sid, sname, name, unit in codes.INDICATORS}
    want = []
    for r in fact.itertuples():
        try:
            day = dt.datetime.strptime(str(r.date_key), "%Y%m%d").date()
        except ValueError:
            continue
        if not (dt.date(1990, 1, 1) <= day <= dt.date(2039, 12, 31)) or r.indicator_id not in dims:
            continue
        value = None if pd.isna(r.value) else r.value
        want.append((r.indicator_id, r.date_key, r.vehicle_type_id, value, day.year, day.month, day.day,
                     f"Q{(day.month - 1) // 3 + 1}", day, *dims[r.indicator_id], bool(r.is_latest)))
    got = [tuple(x) for x in warehouse.bi_wide_view(spark, FOLDER).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_latin1_export_of_the_cell_table(spark):
    text = publishing.latin1_export(spark, FOLDER)
    rows = text.collect()
    assert len(rows) == len(pd.read_parquet(f"{FOLDER}/sheet_cells.parquet"))
    assert all(ch <= "ÿ" for r in rows for v in r if v is not None for ch in v)
    assert any(r.text == " Fatturato" for r in rows)
