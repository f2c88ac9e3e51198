"""mercalake: a Spark-native warehouse for economic and vehicle-market data.

The package reads registry extracts, landed statistical observations, workbook cells
and metadata documents, turns them into keyed indicator values, merges them into a
two-fact star schema with stable ids and latest-period flags, and exports the views.

Layout:
    functions/   Column expressions (period keys, text cleaning, numbers, dates)
    sources/     Readers with declared schemas (registry, SDMX, sheets, catalogs, workbooks)
    operators/   DataFrame -> DataFrame building blocks (joins, merges, flags, checks)
    plans/       Whole jobs: one function per published result, taking (spark, data_dir)
    streaming/   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
