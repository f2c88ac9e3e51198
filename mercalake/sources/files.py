"""The reader for a registry kept in a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """A registry table from a relational database, read in parallel range slices.

    With ``partition_column`` and bounds, each of ``num_partitions`` tasks reads one
    slice; Spark pushes column pruning and simple filters into each slice's query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", num_partitions)
        )
    return reader.load()
