"""Workbook sheets as cell tables: headers, newest files, and melting into indicator values.

Cells arrive one row per non-empty cell (file, sheet, row_no, col_no, text). A sheet is
read by joining its body cells to its header cells on the column and to its row labels
on the row; one plan reads every workbook at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercalake import codes
from mercalake.functions.periods import (
    key_of,
    key_text_date,
    month_number,
    month_start_key,
    plain_month_key,
    quarter_end_key,
    reporting_period,
    utc_date,
    year_key,
)
from mercalake.functions.text import strip, to_number
from mercalake.operators.merge import last_write_wins
from mercalake.storage import publish

SHEET = ["file", "sheet"]
CELL = ["file", "sheet", "row_no", "col_no"]
VT = codes.NOT_APPLICABLE_VEHICLE


def header_row() -> Column:
    """Header row of each known sheet; NULL for sheets the warehouse does not read."""
    sheet, file = F.col("sheet"), F.col("file")
    expr = F.when(sheet == codes.PRICE_SHEET, F.lit(codes.PRICE_SHEET_HEADER_ROW))
    for kind, (row, _) in codes.MARKET_SHEET_KINDS.items():
        expr = expr.when(sheet.endswith(f"{kind} MERCATO"), F.lit(row))
    expr = expr.when(file.startswith("freight/"), F.lit(codes.FREIGHT_HEADER_ROW))
    for feed, row in codes.STAT_SHEET_FEEDS.items():
        expr = expr.when(file.startswith(feed + "/"), F.lit(row))
    return expr


def sheet_headers(cells: DataFrame) -> DataFrame:
    """Every column of each known sheet's header row, blank headers named ``Unnamed: i``."""
    heads = cells.withColumn("header_row", header_row()).where(F.col("row_no") == F.col("header_row"))
    width = heads.groupBy(*SHEET, "header_row").agg(F.max("col_no").alias("_last"))
    grid = width.select(*SHEET, "header_row", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("col_no"))
    named = heads.select(*SHEET, "col_no", F.col("text").alias("_text"))
    return grid.join(named, [*SHEET, "col_no"], "left").select(
        *SHEET,
        "header_row",
        "col_no",
        F.coalesce("_text", F.concat(F.lit("Unnamed: "), F.col("col_no").cast("string"))).alias("header"),
    )


def feed_of(file: Column) -> Column:
    """Feed folder: first segment, or the first two for statistical downloads."""
    parts = F.split(file, "/")
    return F.when(F.get(parts, 0) == "istat", F.concat_ws("/", F.get(parts, 0), F.get(parts, 1))).otherwise(
        F.get(parts, 0)
    )


def newest_files(cells: DataFrame) -> DataFrame:
    """Per feed the most recently modified file (ties: greatest path) and the feed's file count."""
    files = cells.select(feed_of(F.col("file")).alias("feed"), "file", "modified_at").distinct()
    return files.groupBy("feed").agg(
        F.max(F.struct("modified_at", "file")).alias("_newest"), F.count_distinct("file").alias("n_files")
    ).select("feed", F.col("_newest.file").alias("file"), F.col("_newest.modified_at").alias("modified_at"), "n_files")


def only_newest(cells: DataFrame) -> DataFrame:
    """Cells of the newest file of each feed (one small row per feed is broadcast)."""
    return cells.join(newest_files(cells).select("file"), "file", "left_semi")


def _value_cells(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL, to_number("text").alias("value"))


def _melt(cells: DataFrame, rows: DataFrame, columns: DataFrame, keep_missing: bool) -> DataFrame:
    """Values at (labelled row x period column) positions of each sheet.

    ``rows``: (file, sheet, row_no, ...); ``columns``: (file, sheet, col_no, ...). Absent
    cells give NULL when ``keep_missing``, else no row. The period columns (one row per
    header cell) are broadcast when their size is within bounds, so a sheet with many
    labelled rows does not concentrate the grid join in one task.
    """
    grid = rows.join(columns, SHEET)
    return grid.join(_value_cells(cells), CELL, "left" if keep_missing else "inner").where(
        F.lit(keep_missing) | F.col("value").isNotNull()
    )


def _cells_under(cells: DataFrame, folder: str) -> DataFrame:
    return cells.where(F.col("file").startswith(folder))


def _header_cells(cells: DataFrame, row: int) -> DataFrame:
    return cells.where(F.col("row_no") == row).select(*SHEET, "col_no", strip("text").alias("header"))


def _label_cells(cells: DataFrame, after_row: int, col: int = 0) -> DataFrame:
    return cells.where((F.col("row_no") > after_row) & (F.col("col_no") == col)).select(
        *SHEET, "row_no", strip("text").alias("label")
    )


def freight_series(cells: DataFrame) -> DataFrame:
    """Weekly freight index sheets: five index columns keyed by the sheet's own dates."""
    c = _cells_under(cells, "freight/")
    heads = _header_cells(c, codes.FREIGHT_HEADER_ROW)
    date_cols = heads.where(F.col("header") == codes.FREIGHT_DATE_HEADER).select(*SHEET, F.col("col_no").alias("_date_col"))
    ids = F.create_map(*[x for i, h in enumerate(codes.FREIGHT_COLUMNS) for x in (F.lit(h), F.lit(codes.FIRST_FREIGHT_INDICATOR + i))])
    measures = heads.select(*SHEET, "col_no", F.try_element_at(ids, F.col("header")).alias("indicator_id")).where(
        F.col("indicator_id").isNotNull()
    )
    dated = (
        c.where(F.col("row_no") > codes.FREIGHT_HEADER_ROW)
        .join(date_cols, SHEET)
        .where(F.col("col_no") == F.col("_date_col"))
        .select(*SHEET, "row_no", key_text_date(strip("text")).alias("_day"))
        .where(F.col("_day").isNotNull())
        .select(*SHEET, "row_no", (F.year("_day") * 10000 + F.month("_day") * 100 + F.dayofmonth("_day")).alias("date_key"))
    )
    melted = _melt(c, dated, measures, keep_missing=True)
    out = melted.select("file", F.col("indicator_id").cast("int"), F.col("date_key").cast("int"), F.lit(VT).alias("vehicle_type_id"), "value", "row_no")
    return last_write_wins(out, ["file", "indicator_id", "date_key"], ["row_no"]).drop("row_no")


def price_delta_series(cells: DataFrame) -> DataFrame:
    """Average-price sheet: three price-change measures for cars (row 6) and trucks (row 7).

    Dated on the first day of the month two months before the file's modification month.
    """
    c = _cells_under(cells, "iam/").where(F.col("sheet") == codes.PRICE_SHEET)
    ids = F.create_map(*[x for h, i in codes.PRICE_DELTA_MEASURES.items() for x in (F.lit(h), F.lit(i))])
    heads = c.where(F.col("row_no") == codes.PRICE_SHEET_HEADER_ROW).select(
        *SHEET, "col_no", "modified_at", F.try_element_at(ids, strip("text")).alias("indicator_id")
    ).where(F.col("indicator_id").isNotNull())
    first = codes.PRICE_SHEET_HEADER_ROW + 1
    vehicle_rows = F.array(*[F.struct(F.lit(first + vt).alias("row_no"), F.lit(vt).alias("vehicle_type_id")) for vt in (0, 1)])
    grid = heads.select("*", F.explode(vehicle_rows).alias("_r")).select(
        *SHEET, "col_no", "indicator_id", "modified_at", "_r.row_no", "_r.vehicle_type_id"
    )
    vals = grid.join(_value_cells(c), CELL, "left")
    return vals.select(
        "file",
        F.col("indicator_id").cast("int"),
        F.col("vehicle_type_id").cast("int"),
        month_start_key(utc_date("modified_at"), 2).alias("date_key"),
        "value",
    )


def _market_sheets(cells: DataFrame, kinds: list[str]) -> DataFrame:
    """Cells of the market sheets of the given kinds, tagged with kind, vehicle type and header row."""
    names = [f"{v}-{k} MERCATO" for v in codes.MARKET_SHEET_VEHICLES for k in kinds]
    c = cells.where(F.col("sheet").isin(*names))
    vehicle = F.when(F.col("sheet").startswith("Auto-"), F.lit(0)).otherwise(F.lit(1))
    kind = F.regexp_extract("sheet", r"^[A-Za-z]+-([A-Za-z]+) MERCATO$", 1)
    head = F.lit(None).cast("int")
    first_id = F.lit(None).cast("int")
    for k, (row, first) in codes.MARKET_SHEET_KINDS.items():
        head = F.when(kind == k, F.lit(row)).otherwise(head)
        first_id = F.when(kind == k, F.lit(first)).otherwise(first_id)
    return c.withColumns({"vehicle_type_id": vehicle, "header_row": head, "first_id": first_id})


def _effect_rows(sheets: DataFrame) -> DataFrame:
    """Body rows with a known effect label, with their indicator id."""
    order = F.create_map(*[x for i, label in enumerate(codes.EFFECT_LABELS) for x in (F.lit(label), F.lit(i))])
    return (
        sheets.where((F.col("row_no") > F.col("header_row")) & (F.col("col_no") == 2))
        .select(*SHEET, "row_no", "vehicle_type_id", (F.col("first_id") + F.try_element_at(order, F.col("text"))).alias("indicator_id"))
        .where(F.col("indicator_id").isNotNull())
    )


def _month_columns(sheets: DataFrame) -> DataFrame:
    """Header columns 3 to 14 that name a month, with the report year from the file date."""
    report = reporting_period(utc_date("modified_at"), 1)
    return (
        sheets.where((F.col("row_no") == F.col("header_row")) & F.col("col_no").between(3, 14))
        .select(*SHEET, "col_no", month_number("text").alias("month"), F.year(report).alias("report_year"))
        .where(F.col("month").isNotNull())
    )


def rolling_effect_series(cells: DataFrame) -> DataFrame:
    """Rolling twelve-month sheets: columns left of January belong to the year before."""
    sheets = _market_sheets(cells, ["Rolling"])
    months = _month_columns(sheets)
    january = months.where(F.col("month") == 1).groupBy(*SHEET).agg(F.min("col_no").alias("_jan"))
    dated = months.join(january, SHEET).withColumn(
        "date_key",
        key_of(F.col("report_year") - F.when(F.col("col_no") < F.col("_jan"), 1).otherwise(0), F.col("month")),
    )
    melted = _melt(cells, _effect_rows(sheets), dated.select(*SHEET, "col_no", "date_key"), keep_missing=True)
    out = melted.select("file", F.col("indicator_id").cast("int"), F.col("vehicle_type_id").cast("int"), "date_key", "value", "row_no", "col_no")
    return last_write_wins(out, ["file", "indicator_id", "vehicle_type_id", "date_key"], ["row_no", "col_no"]).drop(
        "row_no", "col_no"
    )


def calendar_effect_series(cells: DataFrame) -> DataFrame:
    """Single-month and year-to-date sheets: four effects per reported month of the report year."""
    sheets = _market_sheets(cells, ["Puntuale", "Progressivo"])
    months = _month_columns(sheets).withColumn("date_key", key_of(F.col("report_year"), F.col("month")))
    melted = _melt(cells, _effect_rows(sheets), months.select(*SHEET, "col_no", "date_key"), keep_missing=False)
    out = melted.select("file", F.col("indicator_id").cast("int"), F.col("vehicle_type_id").cast("int"), "date_key", "value", "row_no", "col_no")
    return last_write_wins(out, ["file", "indicator_id", "vehicle_type_id", "date_key"], ["row_no", "col_no"]).drop(
        "row_no", "col_no"
    )


def sheet_label_rejects(cells: DataFrame) -> DataFrame:
    """Market-sheet body rows whose column-2 label is not a known effect."""
    sheets = _market_sheets(cells, list(codes.MARKET_SHEET_KINDS))
    return sheets.where(
        (F.col("row_no") > F.col("header_row")) & (F.col("col_no") == 2) & ~F.col("text").isin(*codes.EFFECT_LABELS)
    ).select(*SHEET, "row_no", F.col("text").alias("label"), F.lit("unknown_label").alias("reason"))


def _stat_output(melted: DataFrame, keys: list[str]) -> DataFrame:
    out = melted.select(
        "file", F.col("indicator_id").cast("int"), F.col("date_key").cast("int"), F.lit(VT).alias("vehicle_type_id"), "value", "row_no", "col_no"
    )
    return last_write_wins(out, keys, ["row_no", "col_no"]).drop("row_no", "col_no")


def wide_quarterly_series(cells: DataFrame) -> DataFrame:
    """Quarterly national-accounts sheets: GDP and GDP-growth rows, keyed by each quarter's last month."""
    parts = []
    for folder, indicator_id, label in (
        ("istat/gdp/", 1, codes.GDP_ROW_LABEL),
        ("istat/gdp_growth/", 2, codes.GDP_GROWTH_ROW_LABEL),
    ):
        c = _cells_under(cells, folder)
        head = codes.STAT_SHEET_FEEDS[folder.rstrip("/")]
        cols = _header_cells(c, head).select(*SHEET, "col_no", quarter_end_key("header").alias("date_key")).where(
            (F.col("col_no") > 0) & F.col("date_key").isNotNull()
        )
        rows = (
            _label_cells(c, head)
            .where(~F.col("row_no").isin(*codes.QUARTERLY_SKIPPED_ROWS) & (F.col("label") == label))
            .select(*SHEET, "row_no", F.lit(indicator_id).alias("indicator_id"))
        )
        parts.append(_melt(c, rows, cols, keep_missing=False))
    return _stat_output(parts[0].unionByName(parts[1]), ["file", "indicator_id", "date_key"])


def wide_unemployment_series(cells: DataFrame) -> DataFrame:
    """Monthly unemployment sheets: the total rate for ages 15 to 74."""
    c = _cells_under(cells, "istat/unemployment/")
    head = codes.STAT_SHEET_FEEDS["istat/unemployment"]
    cols = _header_cells(c, head).select(*SHEET, "col_no", plain_month_key("header").alias("date_key")).where(
        (F.col("col_no") > 1) & F.col("date_key").isNotNull()
    )
    total, band = codes.UNEMPLOYMENT_ROW
    first = _label_cells(c, head, 0).where(F.col("label") == total)
    second = _label_cells(c, head, 1).where(F.col("label") == band)
    rows = first.join(second.select(*SHEET, "row_no"), [*SHEET, "row_no"]).select(*SHEET, "row_no", F.lit(3).alias("indicator_id"))
    return _stat_output(_melt(c, rows, cols, keep_missing=True), ["file", "date_key"])


def long_confidence_series(cells: DataFrame) -> DataFrame:
    """Business-confidence sheets, one month per row: column 0 the month, column 1 the value."""
    c = _cells_under(cells, "istat/confidence/")
    head = codes.STAT_SHEET_FEEDS["istat/confidence"]
    rows = (
        _label_cells(c, head)
        .select(*SHEET, "row_no", plain_month_key("label").alias("date_key"), F.lit(5).alias("indicator_id"))
        .where(F.col("date_key").isNotNull())
    )
    melted = rows.withColumn("col_no", F.lit(1)).join(_value_cells(c), CELL, "left")
    return _stat_output(melted, ["file", "date_key"])


def wide_energy_series(cells: DataFrame) -> DataFrame:
    """Consumer-price sheets: energy goods (7) and transport fuels (8) rows; last header column ignored."""
    c = _cells_under(cells, "istat/energy/")
    head = codes.STAT_SHEET_FEEDS["istat/energy"]
    heads = _header_cells(c, head)
    last = heads.groupBy(*SHEET).agg(F.max("col_no").alias("_last"))
    cols = (
        heads.join(last, SHEET)
        .where((F.col("col_no") > 0) & (F.col("col_no") < F.col("_last")))
        .select(*SHEET, "col_no", plain_month_key("header").alias("date_key"))
        .where(F.col("date_key").isNotNull())
    )
    indicator = F.lit(None).cast("int")
    for prefix, iid in codes.ENERGY_ROW_PREFIXES.items():
        indicator = F.when(F.col("label").startswith(prefix), F.lit(iid)).otherwise(indicator)
    rows = _label_cells(c, head).select(*SHEET, "row_no", indicator.alias("indicator_id")).where(F.col("indicator_id").isNotNull())
    return _stat_output(_melt(c, rows, cols, keep_missing=True), ["file", "indicator_id", "date_key"])


def wide_yearly_series(cells: DataFrame) -> DataFrame:
    """Annual price-index sheets: the general index row as the inflation series."""
    c = _cells_under(cells, "istat/inflation/")
    head = codes.STAT_SHEET_FEEDS["istat/inflation"]
    cols = _header_cells(c, head).select(*SHEET, "col_no", year_key("header").alias("date_key")).where(
        (F.col("col_no") > 0) & F.col("date_key").isNotNull()
    )
    rows = _label_cells(c, head).where(F.col("label") == codes.INFLATION_ROW_LABEL).select(
        *SHEET, "row_no", F.lit(4).alias("indicator_id")
    )
    return _stat_output(_melt(c, rows, cols, keep_missing=True), ["file", "date_key"])


STAT_SERIES = (wide_quarterly_series, wide_unemployment_series, long_confidence_series, wide_energy_series, wide_yearly_series)


def _expected_labels() -> Column:
    """The indicators of a statistical sheet's folder; empty for other files."""
    feed = feed_of(F.col("file"))
    found = F.array().cast("array<int>")
    for name, indicators in codes.STAT_SHEET_INDICATORS.items():
        found = F.when(feed == name, F.array(*map(F.lit, indicators))).otherwise(found)
    return found


def _labelled_indicator() -> Column:
    """The indicator whose label stands in a row with the texts ``first`` and ``second``, NULL for other rows."""
    feed, first, second = feed_of(F.col("file")), F.col("first"), F.col("second")
    below = F.col("row_no") > F.col("header_row")
    counted = below & ~F.col("row_no").isin(*codes.QUARTERLY_SKIPPED_ROWS)
    total, band = codes.UNEMPLOYMENT_ROW
    found = (
        F.when((feed == "istat/gdp") & counted & (first == codes.GDP_ROW_LABEL), 1)
        .when((feed == "istat/gdp_growth") & counted & (first == codes.GDP_GROWTH_ROW_LABEL), 2)
        .when((feed == "istat/unemployment") & below & (first == total) & (second == band), 3)
        .when((feed == "istat/inflation") & below & (first == codes.INFLATION_ROW_LABEL), 4)
        .when((feed == "istat/confidence") & (F.col("row_no") == F.col("header_row")) & (second == codes.CONFIDENCE_LABEL), 5)
    )
    for prefix, indicator in codes.ENERGY_ROW_PREFIXES.items():
        found = found.when((feed == "istat/energy") & below & first.startswith(prefix), indicator)
    return found


def statistical_labels(cells: DataFrame) -> DataFrame:
    """Per statistical sheet file and indicator: how often the indicator's label stands where it belongs.

    ``status`` is ``ok`` for once, else ``missing`` or ``repeated``: the values under such a label
    can't be told apart from those of another series.
    """
    c = _cells_under(cells, "istat/")
    text = lambda col: F.max(F.when(F.col("col_no") == col, strip("text")))
    rows = c.where("col_no < 2").groupBy(*SHEET, "row_no").agg(text(0).alias("first"), text(1).alias("second"))
    found = rows.withColumn("header_row", header_row()).select("file", _labelled_indicator().alias("indicator_id"))
    counts = found.where("indicator_id IS NOT NULL").groupBy("file", "indicator_id").agg(F.count(F.lit(1)).alias("n_labels"))
    expected = c.select("file").distinct().select("file", F.explode(_expected_labels()).alias("indicator_id"))
    n = F.coalesce("n_labels", F.lit(0))
    return expected.join(counts, ["file", "indicator_id"], "left").select(
        "file", "indicator_id", n.cast("bigint").alias("n_labels"),
        F.when(n == 0, "missing").when(n == 1, "ok").otherwise("repeated").alias("status"),
    )


def trusted_series(cells: DataFrame, labels: DataFrame) -> list[DataFrame]:
    """The values of each statistical series, without files whose label is missing or repeated."""
    ok = labels.where("status = 'ok'").select("file", "indicator_id")
    return [series(cells).join(ok, ["file", "indicator_id"], "left_semi") for series in STAT_SERIES]


def statistical_sheet_check(cells: DataFrame) -> DataFrame:
    """The label report with the number of values that each file gives to the load."""
    labels = publish(statistical_labels(cells), "staging/sheet_labels")
    values = reduce(DataFrame.unionByName, trusted_series(cells, labels))
    loaded = values.groupBy("file", "indicator_id").agg(F.count("value").alias("n_values"))
    return labels.join(loaded, ["file", "indicator_id"], "left").select(
        "file", "indicator_id", "n_labels", "status", F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values")
    )
