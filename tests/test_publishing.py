import codecs
import glob

from mercalake.plans import publishing
from mercalake.sources.tables import SCHEMAS
from tests.conftest import data_dir


def test_bootstrap_twice_adds_nothing(spark, scratch):
    folder = data_dir("sf0.001")
    first = dict(publishing.bootstrap_warehouse(spark, folder, scratch).collect())
    second = dict(publishing.bootstrap_warehouse(spark, folder, scratch).collect())
    assert first == second
    assert first["dim_indicator"] == 39 and first["dim_vehicle_type"] == 3 and first["dim_date"] == 18262
    assert first["fact_observation"] == 0 and first["fact_registration"] == 0
    assert spark.table("observation_view").count() == 0


def test_export_star_reports_each_view(spark, scratch):
    status = {r.view_name: (r.written, r.n_rows) for r in publishing.export_star(spark, data_dir("sf0.001"), scratch).collect()}
    assert status["dim_date"] == (True, 18262) and status["dim_indicator"] == (True, 39)
    assert len(status) == 7 and all(w for w, _ in status.values())
    again = {r.view_name: r.written for r in publishing.export_star(spark, data_dir("sf0.001"), scratch).collect()}
    assert not any(again.values())  # folders exist: every view fails on its own and is reported


def test_latin1_export_writes_single_byte_text(spark, scratch):
    # Made-up cells holding characters outside Latin-1.
    cells = spark.createDataFrame(
        [("f", "s", 1, 2, "∆ Fatturato", None), ("f", "s", 1, 3, "a€è∆z", None), ("f", None, 2, 0, "ok", None)],
        SCHEMAS["sheet_cells"],
    )
    text = publishing.as_latin1_text(cells)
    assert [tuple(r) for r in text.orderBy("col_no", "row_no").collect()] == [
        ("f", None, "2", "0", "ok", None), ("f", "s", "1", "2", " Fatturato", None), ("f", "s", "1", "3", "aèz", None),
    ]
    publishing.write_latin1_csv(text, f"{scratch}/out")
    raw = b"".join(open(p, "rb").read() for p in glob.glob(f"{scratch}/out/*.csv"))
    decoded = codecs.decode(raw, "latin-1")
    assert "aèz" in decoded and "file,sheet,row_no,col_no,text,modified_at" in decoded
    assert "f,s,1,2, Fatturato," in decoded
