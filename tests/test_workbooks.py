import os
import zipfile

from mercalake.sources.workbooks import scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path: str) -> None:
    """A small workbook laid out the way spreadsheet programs save it: shared strings,
    numbers as plain values, an empty cell, and a sheet part named by relationship."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            f'<sheet name="Dati" sheetId="1" r:id="rId7"/><sheet name="Note" sheetId="2" r:id="rId8"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId7" Target="worksheets/data.xml" Type="{REL}/worksheet"/>'
            f'<Relationship Id="rId8" Target="/xl/worksheets/notes.xml" Type="{REL}/worksheet"/></Relationships>',
        )
        z.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{MAIN}"><si><t>Tempo</t></si><si><r><t>2024-</t></r><r><t>Q1</t></r></si>'
            f"<si><t xml:space=\"preserve\"> Totale </t></si></sst>",
        )
        z.writestr(
            "xl/worksheets/data.xml",
            f'<worksheet xmlns="{MAIN}"><sheetData>'
            '<row r="8"><c r="A8" t="s"><v>0</v></c><c r="AB8" t="s"><v>1</v></c></row>'
            '<row r="9"><c r="A9" t="s"><v>2</v></c><c r="AB9"><v>1.25</v></c><c r="AC9"/></row>'
            "</sheetData></worksheet>",
        )
        z.writestr(
            "xl/worksheets/notes.xml",
            f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="B1" t="inlineStr"><is><t>nota</t></is></c></row>'
            "</sheetData></worksheet>",
        )


def test_shared_strings_numbers_and_paths(spark, scratch):
    os.makedirs(f"{scratch}/istat/gdp")
    write_workbook(f"{scratch}/istat/gdp/download.xlsx")
    rows = sorted(
        (r.file, r.sheet, r.row_no, r.col_no, r.text) for r in scan_workbooks(spark, scratch).collect()
    )
    assert rows == [
        ("istat/gdp/download.xlsx", "Dati", 7, 0, "Tempo"),
        ("istat/gdp/download.xlsx", "Dati", 7, 27, "2024-Q1"),
        ("istat/gdp/download.xlsx", "Dati", 8, 0, " Totale "),
        ("istat/gdp/download.xlsx", "Dati", 8, 27, "1.25"),
        ("istat/gdp/download.xlsx", "Note", 0, 1, "nota"),
    ]
