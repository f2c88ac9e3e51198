import datetime as dt

from mercalake.operators import sheets
from mercalake.sources.tables import SCHEMAS

MOD = dt.datetime(2025, 1, 20, 10, 0, 0)  # report month: December 2024


def cells(spark, rows):
    return spark.createDataFrame([(f, s, r, c, t, m) for f, s, r, c, t, m in rows], SCHEMAS["sheet_cells"])


def cell(file, sheet, row, col, text, mod=MOD):
    return (file, sheet, row, col, text, mod)


def test_rolling_sheet_crosses_the_year_end(spark):
    f, s = "iam/2025-01/r.xlsx", "Auto-Rolling MERCATO"
    months = ["Gennaio", "febbraio", "Marzo", "aprile", "maggio", "giugno", "luglio", "agosto", "settembre",
              "ottobre", " Novembre ", "dicembre"]
    # Months run January..December, so the whole sheet is in the report year 2024.
    rows = [cell(f, s, 35, 3 + i, m) for i, m in enumerate(months)]
    rows += [cell(f, s, 36, 2, "Effetto Volumi"), cell(f, s, 36, 3, "1.5"), cell(f, s, 36, 4, "x")]
    out = {(r.indicator_id, r.date_key): r.value for r in sheets.rolling_effect_series(cells(spark, rows)).collect()}
    assert len(out) == 12
    assert out[(13, 20240101)] == 1.5 and out[(13, 20240201)] is None and out[(13, 20241201)] is None

    shifted = ["marzo", "aprile", "maggio", "giugno", "luglio", "agosto", "settembre", "ottobre", "novembre",
               "dicembre", "gennaio", "febbraio"]
    rows = [cell(f, s, 35, 3 + i, m) for i, m in enumerate(shifted)] + [cell(f, s, 40, 2, "∆ Fatturato")]
    keys = sorted(r.date_key for r in sheets.rolling_effect_series(cells(spark, rows)).collect())
    assert keys[0] == 20230301 and keys[-1] == 20240201


def test_calendar_sheet_drops_missing_cells_and_total_column(spark):
    f, s = "iam/2025-01/r.xlsx", "Truck-Progressivo MERCATO"
    rows = [cell(f, s, 33, 3, "gennaio"), cell(f, s, 33, 4, "febbraio"), cell(f, s, 33, 15, "Progressivo")]
    rows += [cell(f, s, 34, 2, "Effetto Prezzi"), cell(f, s, 34, 3, "2.0"), cell(f, s, 34, 15, "9.9"),
             cell(f, s, 35, 2, "Totale mercato"), cell(f, s, 35, 3, "4.0")]
    got = [tuple(r) for r in sheets.calendar_effect_series(cells(spark, rows)).collect()]
    assert got == [(f, 23, 1, 20240101, 2.0)]
    rejects = [(r.row_no, r.label) for r in sheets.sheet_label_rejects(cells(spark, rows)).collect()]
    assert rejects == [(35, "Totale mercato")]


def test_price_sheet_is_dated_two_months_back(spark):
    f, s = "iam/2025-01/r.xlsx", "Prezzi Medi"
    rows = [cell(f, s, 5, 5, "Delta % Prezzo Medio Puntuale"), cell(f, s, 5, 6, " Delta % Prezzo Medio YTD "),
            cell(f, s, 6, 5, "-0.5"), cell(f, s, 7, 6, "n/d")]
    got = sorted(tuple(r) for r in sheets.price_delta_series(cells(spark, rows)).collect())
    assert got == [(f, 9, 0, 20241101, -0.5), (f, 9, 1, 20241101, None), (f, 10, 0, 20241101, None),
                   (f, 10, 1, 20241101, None)]


def test_statistical_sheets(spark):
    gdp, une, ene = "istat/gdp/a.xlsx", "istat/unemployment/a.xlsx", "istat/energy/a.xlsx"
    rows = [cell(gdp, "Dati", 7, 0, "Tempo"), cell(gdp, "Dati", 7, 1, "2024-Q1"), cell(gdp, "Dati", 7, 2, "2024-Q2"),
            cell(gdp, "Dati", 9, 0, "Prodotto interno lordo ai prezzi di mercato"), cell(gdp, "Dati", 9, 1, "1"),
            cell(gdp, "Dati", 10, 0, " Prodotto interno lordo ai prezzi di mercato "), cell(gdp, "Dati", 10, 1, "5.5"),
            cell(gdp, "Dati", 10, 2, "..")]
    rows += [cell(une, "Dati", 7, 0, "Tempo"), cell(une, "Dati", 7, 2, "2024-01"), cell(une, "Dati", 7, 3, "2024-02"),
             cell(une, "Dati", 8, 0, "Totale"), cell(une, "Dati", 8, 1, "15-24 anni"), cell(une, "Dati", 8, 2, "20"),
             cell(une, "Dati", 9, 0, "Totale "), cell(une, "Dati", 9, 1, "15-74 anni"), cell(une, "Dati", 9, 2, "6.1")]
    rows += [cell(ene, "Dati", 6, 0, "Tempo"), cell(ene, "Dati", 6, 1, "2024-01"), cell(ene, "Dati", 6, 2, "2024-02"),
             cell(ene, "Dati", 7, 0, "[FUELS_5DG] carburanti"), cell(ene, "Dati", 7, 1, "101"), cell(ene, "Dati", 7, 2, "99")]
    c = cells(spark, rows)
    assert [tuple(r) for r in sheets.wide_quarterly_series(c).collect()] == [(gdp, 1, 20240301, 2, 5.5)]
    assert sorted(tuple(r) for r in sheets.wide_unemployment_series(c).collect()) == [
        (une, 3, 20240101, 2, 6.1), (une, 3, 20240201, 2, None)]
    assert [tuple(r) for r in sheets.wide_energy_series(c).collect()] == [(ene, 8, 20240101, 2, 101.0)]


def test_headers_name_blank_columns_and_newest_file(spark):
    old = dt.datetime(2024, 1, 1)
    rows = [cell("freight/a.xlsx", "Foglio1", 1, 0, "idData"), cell("freight/a.xlsx", "Foglio1", 1, 2, "TotaleIndiceWCI"),
            cell("freight/a.xlsx", "Foglio1", 2, 0, "20240105"), cell("freight/a.xlsx", "Foglio1", 2, 2, "1200.5"),
            cell("freight/a.xlsx", "Foglio1", 3, 0, "20240230"),
            cell("freight/b.xlsx", "Foglio1", 1, 0, "idData", old)]
    c = cells(spark, rows)
    heads = sorted((r.file, r.col_no, r.header) for r in sheets.sheet_headers(c).collect())
    assert heads == [("freight/a.xlsx", 0, "idData"), ("freight/a.xlsx", 1, "Unnamed: 1"),
                     ("freight/a.xlsx", 2, "TotaleIndiceWCI"), ("freight/b.xlsx", 0, "idData")]
    newest = [tuple(r) for r in sheets.newest_files(c).collect()]
    assert newest == [("freight", "freight/a.xlsx", MOD, 2)]
    assert [tuple(r) for r in sheets.freight_series(c).collect()] == [("freight/a.xlsx", 35, 20240105, 2, 1200.5)]


def test_statistical_sheets_are_loaded_only_under_their_own_label(spark):
    # Made-up sheets: one as it should be, one whose label changed, one that has it twice.
    def gdp(file, labels):
        heads = [cell(file, "S", 7, 0, "Tempo"), cell(file, "S", 7, 1, "2024-Q1"), cell(file, "S", 7, 2, "2024-Q2")]
        rows = [(row, label) for row, label in enumerate(labels, 10)]
        return heads + [cell(file, "S", r, c, t) for r, label in rows for c, t in ((0, label), (1, "5.5"), (2, ".."))]

    def confidence(file, label):
        return [cell(file, "S", 7, 0, "Tempo"), cell(file, "S", 7, 1, label), cell(file, "S", 8, 0, "2024-01"), cell(file, "S", 8, 1, "99")]

    right, label = "Prodotto interno lordo ai prezzi di mercato", "Clima di fiducia delle imprese (IESI)"
    rows = cells(spark, [
        *gdp("istat/gdp/a.xlsx", ["Altro", f" {right} "]), *gdp("istat/gdp/b.xlsx", [f"{right} (milioni)"]),
        *gdp("istat/gdp/c.xlsx", [right, right]), *gdp("istat/gdp/d.xlsx", ["Altro", "Altro", "Altro", right]),
        *confidence("istat/confidence/a.xlsx", label), *confidence("istat/confidence/b.xlsx", "Clima di fiducia dei consumatori"),
        cell("istat/energy/a.xlsx", "S", 6, 0, "Tempo"), cell("istat/energy/a.xlsx", "S", 7, 0, "[ENRGY_5DG] Beni energetici"),
        cell("istat/other/a.xlsx", "S", 6, 0, "Tempo"), cell("freight/a.xlsx", "S", 1, 0, "idData"),
    ])
    report = sorted(tuple(r) for r in sheets.statistical_sheet_check(rows).collect())
    assert report == [
        ("istat/confidence/a.xlsx", 5, 1, "ok", 1), ("istat/confidence/b.xlsx", 5, 0, "missing", 0),
        ("istat/energy/a.xlsx", 7, 1, "ok", 0), ("istat/energy/a.xlsx", 8, 0, "missing", 0),
        ("istat/gdp/a.xlsx", 1, 1, "ok", 1), ("istat/gdp/b.xlsx", 1, 0, "missing", 0),
        ("istat/gdp/c.xlsx", 1, 2, "repeated", 0), ("istat/gdp/d.xlsx", 1, 0, "missing", 0),
    ]
    loaded = [r for series in sheets.trusted_series(rows, sheets.statistical_labels(rows)) for r in series.collect()]
    assert sorted((r.file, r.indicator_id, r.value) for r in loaded if r.value is not None) == [
        ("istat/confidence/a.xlsx", 5, 99.0), ("istat/gdp/a.xlsx", 1, 5.5),
    ]
