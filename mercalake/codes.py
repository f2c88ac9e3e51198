"""Code lists shared by the feeds and the warehouse dimensions.

These are fixed business codes: they name the published indicators, the series each
statistical feed is requested with, and the labels found in the market-report sheets.
"""

from __future__ import annotations

# Indicator dimension, in id order: (indicator_id, source_id, source_name, indicator_name, unit).
# Sources: 0 market reports, 1 national statistics, 2 central bank, 3 commodity prices, 4 freight.
INDICATORS: list[tuple[int, int, str, str, str]] = [
    (1, 1, "Istat", "PIL", "Miliardi"),
    (2, 1, "Istat", "CrescitaPIL", "Percentuale"),
    (3, 1, "Istat", "Disoccupazione", "Percentuale"),
    (4, 1, "Istat", "Inflazione", "Percentuale"),
    (5, 1, "Istat", "FiduciaImprese", "Indice"),
    (6, 2, "Bce", "TassiDiInteresse", "Percentuale"),
    (7, 1, "Istat", "PrezzoBeniEnergetici", "Percentuale"),
    (8, 1, "Istat", "PrezzoCarburanteTrasporti", "Percentuale"),
    (9, 0, "IAM", "DeltaPrezzoMedioPuntuale", "Percentuale"),
    (10, 0, "IAM", "DeltaPrezzoMedioYtd", "Percentuale"),
    (11, 0, "IAM", "DeltaPrezzoMedioRolling", "Percentuale"),
    (12, 0, "IAM", "DeltaFatturatoRolling", "Percentuale"),
    (13, 0, "IAM", "EffettoVolumiRolling", "Percentuale"),
    (14, 0, "IAM", "EffettoMixCPRolling", "Percentuale"),
    (15, 0, "IAM", "EffettoPrezziRolling", "Percentuale"),
    (16, 0, "IAM", "DeltaFatturatoPuntuale", "Percentuale"),
    (17, 0, "IAM", "EffettoVolumiPuntuale", "Percentuale"),
    (18, 0, "IAM", "EffettoMixCPPuntuale", "Percentuale"),
    (19, 0, "IAM", "EffettoPrezziPuntuale", "Percentuale"),
    (20, 0, "IAM", "DeltaFatturatoProgressivo", "Percentuale"),
    (21, 0, "IAM", "EffettoVolumiProgressivo", "Percentuale"),
    (22, 0, "IAM", "EffettoMixCPProgressivo", "Percentuale"),
    (23, 0, "IAM", "EffettoPrezziProgressivo", "Percentuale"),
    (24, 3, "IMF", "PrezzoOro", "Miliardi"),
    (25, 3, "IMF", "PrezzoRame", "Miliardi"),
    (26, 3, "IMF", "PrezzoArgento", "Miliardi"),
    (27, 3, "IMF", "PrezzoGasolio", "Miliardi"),
    (28, 3, "IMF", "PrezzoPetrolio", "Miliardi"),
    (29, 3, "IMF", "PrezzoAlluminio", "Miliardi"),
    (30, 3, "IMF", "PrezzoGasNaturale", "Miliardi"),
    (31, 3, "IMF", "PrezzoFerroGrezzo", "Miliardi"),
    (32, 3, "IMF", "PrezzoLitio", "Miliardi"),
    (33, 3, "IMF", "PrezzoCobalto", "Miliardi"),
    (34, 3, "IMF", "PrezzoTerreRare", "Miliardi"),
    (35, 4, "Drewry", "TotaleIndiceWCI", "Dollari"),
    (36, 4, "Drewry", "RotterdamIndiceWCI", "Dollari"),
    (37, 4, "Drewry", "LosAngelesIndiceWCI", "Dollari"),
    (38, 4, "Drewry", "GenovaIndiceWCI", "Dollari"),
    (39, 4, "Drewry", "NewYorkIndiceWCI", "Dollari"),
]

# Our own description of each source, published with the indicator dimension.
SOURCE_DESCRIPTIONS: dict[int, str] = {
    0: "Monthly market-report workbooks",
    1: "National statistics office",
    2: "European Central Bank",
    3: "International commodity price statistics",
    4: "Weekly container freight index",
}

PERCENT_UNIT = "Percentuale"

# Vehicle-type dimension: (id, name).
VEHICLE_TYPES: list[tuple[int, str]] = [(0, "Autovetture"), (1, "Autocarri"), (2, "Non applicabile")]
NOT_APPLICABLE_VEHICLE = 2

# Unknown members of the registration dimensions.
UNKNOWN_ID = 99
UNKNOWN_FUEL_CODE = "ND"
UNKNOWN_FUEL_NAME = "NON DEFINITO"
UNKNOWN_MARKET_NAME = "SCONOSCIUTO"

# Heavy registrations are reported only for these market codes (buses, lorries, heavy trailers).
HEAVY_MARKET_CODES: list[str] = ["01", "02", "04"]

# National-accounts dataflows whose series keys end in the edition that published them.
EDITION_FLOWS = ("163_156_DF_DCCN_SQCQ_3", "163_156_DF_DCCN_SQCQ_2")

# National statistics series: (indicator_id, dataflow, series key; an empty slot matches anything).
MACRO_SERIES: list[tuple[int, str, str]] = [
    (1, "163_156_DF_DCCN_SQCQ_3", "Q.IT..L_2020.N."),
    (2, "163_156_DF_DCCN_SQCQ_2", "Q.IT.B1GQ_B_W2_S1.GO1.Y."),
    (3, "151_874_DF_DCCV_TAXDISOCCUMENS1_1", "...N.9.Y15-74."),
    (4, "167_742", "A.IT..4.00"),
    (5, "6_64_DF_DCSC_IESI_2", "...."),
    (7, "168_760_DF_DCSP_IPCA1B2015_2", "...4.ENRGY_5DG"),
    (8, "168_760_DF_DCSP_IPCA1B2015_2", "...4.FUELS_5DG"),
]

# Central bank main refinancing rate: (indicator_id, dataflow, exact series key).
POLICY_RATE_SERIES: tuple[int, str, str] = (6, "FM", "B.U2.EUR.4F.KR.MRR_FR.LEV")

# Commodity price codes for indicators 24 to 34, in id order.
COMMODITY_CODES: list[str] = [
    "PGOLD", "PCOPP", "PSILVER", "PGASO", "POILAPSP", "PALUM",
    "PNGAS", "PIORECR", "PLITH", "PCOBA", "PREODOM",
]
FIRST_COMMODITY_INDICATOR = 24

# Freight workbook columns for indicators 35 to 39, in id order, and the date column.
FREIGHT_DATE_HEADER = "idData"
FREIGHT_COLUMNS: list[str] = [
    "TotaleIndiceWCI", "RotterdamIndiceWCI", "LosAngelesIndiceWCI", "GenovaIndiceWCI", "NewYorkIndiceWCI",
]
FIRST_FREIGHT_INDICATOR = 35

# Average-price sheet measures: header text -> indicator id.
PRICE_DELTA_MEASURES: dict[str, int] = {
    "Delta % Prezzo Medio Puntuale": 9,
    "Delta % Prezzo Medio YTD": 10,
    "Delta % Prezzo Medio Rolling": 11,
}

# Effect labels of the market sheets, in block order (first to fourth id of a block).
EFFECT_LABELS: list[str] = ["∆ Fatturato", "Effetto Volumi", "Effetto Mix CP", "Effetto Prezzi"]

# Market sheets: kind -> (header row, first indicator id of the block).
MARKET_SHEET_KINDS: dict[str, tuple[int, int]] = {
    "Rolling": (35, 12),
    "Puntuale": (34, 16),
    "Progressivo": (33, 20),
}
# Sheet name prefix -> vehicle type id.
MARKET_SHEET_VEHICLES: dict[str, int] = {"Auto": 0, "Truck": 1}

# Italian month names, January to December.
ITALIAN_MONTHS: list[str] = [
    "gennaio", "febbraio", "marzo", "aprile", "maggio", "giugno",
    "luglio", "agosto", "settembre", "ottobre", "novembre", "dicembre",
]

# Statistical sheets: feed folder -> header row.
STAT_SHEET_FEEDS: dict[str, int] = {
    "istat/gdp": 7,
    "istat/gdp_growth": 7,
    "istat/unemployment": 7,
    "istat/confidence": 7,
    "istat/energy": 6,
    "istat/inflation": 6,
}
#: The indicators that each of those folders gives.
STAT_SHEET_INDICATORS: dict[str, tuple[int, ...]] = {
    "istat/gdp": (1,), "istat/gdp_growth": (2,), "istat/unemployment": (3,), "istat/inflation": (4,),
    "istat/confidence": (5,), "istat/energy": (7, 8),
}
PRICE_SHEET = "Prezzi Medi"
PRICE_SHEET_HEADER_ROW = 5
FREIGHT_HEADER_ROW = 1

# Row labels the statistical sheets are read by.
GDP_ROW_LABEL = "Prodotto interno lordo ai prezzi di mercato"
GDP_GROWTH_ROW_LABEL = "Spesa per consumi finali nazionali"
UNEMPLOYMENT_ROW = ("Totale", "15-74 anni")
ENERGY_ROW_PREFIXES: dict[str, int] = {"[ENRGY_5DG]": 7, "[FUELS_5DG]": 8}
CONFIDENCE_LABEL = "Clima di fiducia delle imprese (IESI)"
INFLATION_ROW_LABEL = "[00] Indice generale"
QUARTERLY_SKIPPED_ROWS: list[int] = [8, 9, 13]

# Bounds of the calendar dimension.
CALENDAR_START = "1990-01-01"
CALENDAR_END = "2039-12-31"
# Registration facts keep only date keys after this one.
DATE_KEY_FLOOR = 19900101
