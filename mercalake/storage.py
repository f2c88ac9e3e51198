"""Where jobs write: a shared folder taken from the session, and fresh locations in it.

Every job that produces a new table state writes it to a location of its own and
never over the one it reads; readers then pick up the written files, which also cuts
the lineage so that lost executors only recompute from the written table.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

ROOT_CONF = "mercalake.root"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    Order of preference: an explicit ``mercalake.root`` setting, the cluster's
    ``spark.checkpoint.dir``, then the SQL warehouse folder, which on a cluster must not be
    a local one.
    """
    for key in (ROOT_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + ("" if key == ROOT_CONF else "/mercalake")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/mercalake"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return warehouse + "/mercalake"


def new_location(spark: SparkSession, name: str) -> str:
    """A location nobody has written yet, under the shared root."""
    return f"{shared_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back from it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet to a new ``path`` and return its number of rows, counted by the write."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
    return seen.get["n"]


def file_glob(path: str) -> str:
    """Turn a path into a glob that matches it, so a single landed file can feed a stream."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def publish(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's result as a typed table in a fresh location and return it read back."""
    import logging

    path = new_location(df.sparkSession, name)
    out = write_parquet(df, path, partition_by)
    logging.getLogger("mercalake").info("wrote %s to %s", name, path)
    return out


def publish_split(df: DataFrame, flag: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once, parted by a boolean column, and return the rows where it holds and the others.

    For tables with a quarantine: the input is worked through one time for both.
    """
    path = new_location(df.sparkSession, name)
    parted = df.withColumn("_part", F.when(F.col(flag), "kept").otherwise("quarantined")).drop(flag)
    parted.write.mode("errorifexists").partitionBy("_part").parquet(path)
    back = df.sparkSession.read.schema(parted.schema).parquet(path)
    return tuple(back.where(F.col("_part") == part).drop("_part") for part in ("kept", "quarantined"))


MANIFEST_SCHEMA = "version INT, part STRING, path STRING, n_rows BIGINT"
NULL_PART = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """A table whose states are kept side by side and share the folders of what didn't change.

    A table may be cut into parts, such as months, by an SQL expression over its columns. A
    commit writes the parts it is given to a new folder; a small manifest then names, for
    every part, the folder that holds it in this state. So no writer ever touches a folder that
    readers use, a run that changes one part writes one part, and a commit that was stopped
    leaves the last state as it was.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, part: str | None = None):
        self.spark = spark
        self.name = name
        self.part = part
        self.base = f"{root.rstrip('/')}/{name}"
        self.manifest = f"{self.base}/_manifest"

    def _entries(self) -> list:
        from pyspark.errors import AnalysisException

        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest).collect()
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def version(self) -> int:
        """The number of the current state, 0 before the first."""
        return max((e["version"] for e in self._entries()), default=0)

    def homes(self) -> dict[str | None, tuple[str, int]]:
        """Folder and number of rows of each part in the current state."""
        entries = self._entries()
        last = max((e["version"] for e in entries), default=0)
        return {e["part"]: (e["path"], e["n_rows"]) for e in entries if e["version"] == last}

    def current(self, schema) -> DataFrame | None:
        paths = [path for path, _ in self.homes().values()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else None

    def commit(self, df: DataFrame, parts: Collection | None = None) -> DataFrame:
        """Write ``df`` and make it the current state; returns what was written.

        With ``parts``, ``df`` replaces only those, and the others stay where they are. Without
        any to replace, the current state stays as it is.
        """
        version, homes = self.version() + 1, self.homes()
        path = f"{self.base}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        if self.part is None:
            fresh = {None: (path, write_counted(df, path))}
        else:
            # One small row per part comes back: which there are, and how many rows each has.
            df.withColumn("part", F.expr(self.part).cast("string")).write.mode("errorifexists").partitionBy("part").parquet(path)
            written = self.spark.read.schema("part STRING").parquet(path).groupBy("part").count().collect()
            counts = {r["part"] or NULL_PART: r["count"] for r in written}
            fresh = {part: (f"{path}/part={part}", n) for part, n in counts.items()}
        kept = {} if parts is None else {p: home for p, home in homes.items() if p is not None and p not in set(map(str, parts))}
        state = kept | fresh or {None: (path, 0)}
        rows = [(version, part, *home) for part, home in state.items()]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest)
        return self.spark.read.schema(df.schema).parquet(*[home for home, _ in fresh.values()] or [path])

    def superseded(self, keep: int = 2) -> list[str]:
        """Folders that none of the last ``keep`` states uses, for the clean-up job of whoever runs the warehouse.

        Nothing is removed here: an older state may still be read by a running query.
        """
        entries = self._entries()
        kept = sorted({e["version"] for e in entries})[-keep:]
        in_use = {e["path"] for e in entries if e["version"] in kept}
        return sorted({e["path"] for e in entries} - in_use)
