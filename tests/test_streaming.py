"""Streams fed in several batches end with the rows of the batch jobs; restarts change nothing."""

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercalake.operators import merge, series
from mercalake.operators.registrations import count_registrations, qualifying, reporting_window
from mercalake.plans.registry import REPORT_AS_OF
from mercalake.sources.registry import read_registers
from mercalake.sources.tables import read_table, table_path
from mercalake.streaming import observations, registrations, sdmx_landing
from mercalake.streaming.batches import batch_path, read_batches, run_available
from tests.conftest import data_dir
from tests.helpers import as_bag

SOURCE = data_dir("sf0.001")


def land_in_parts(name: str, order_by: str, folder: str, parts: int, repeat_first: bool = False) -> None:
    """Split a table into files by ``order_by`` (equal values stay together), oldest first."""
    table = pq.read_table(table_path(SOURCE, name)).sort_by(order_by)
    keys = table.column(order_by).to_pylist()
    os.makedirs(folder, exist_ok=True)
    cuts = [0]
    for i in range(1, parts):
        cut = len(keys) * i // parts
        while 0 < cut < len(keys) and keys[cut] == keys[cut - 1]:
            cut += 1
        cuts.append(cut)
    cuts.append(len(keys))
    stamp = time.time() - 1000
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(a, b - a), path)
        os.utime(path, (stamp + i, stamp + i))
    if repeat_first:
        path = f"{folder}/part-{parts:03d}.parquet"
        pq.write_table(table.slice(0, max(1, len(keys) // 10)), path)
        os.utime(path, (stamp + parts, stamp + parts))


def deliver(staging: str, landing: str, first: int | None = None) -> None:
    """Copy landed files (oldest first) from ``staging`` into ``landing``, keeping their times."""
    os.makedirs(landing, exist_ok=True)
    names = sorted(os.listdir(staging))
    for name in names[:first] if first is not None else names:
        if not os.path.exists(f"{landing}/{name}"):
            shutil.copy2(f"{staging}/{name}", f"{landing}/{name}")


def test_landing_stream_equals_batch_load(spark, scratch):
    land_in_parts("sdmx_obs", "landed_at", f"{scratch}/staging", 4, repeat_first=True)
    table, quarantine, ckpt = f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ckpt"
    deliver(f"{scratch}/staging", f"{scratch}/landing", first=2)
    run_available(sdmx_landing.start_landing_stream(spark, f"{scratch}/landing", table, quarantine, ckpt, 1))
    deliver(f"{scratch}/staging", f"{scratch}/landing")
    run_available(sdmx_landing.start_landing_stream(spark, f"{scratch}/landing", table, quarantine, ckpt, 1))
    got = sdmx_landing.observation_table(spark, table)
    typed = series.type_observations(read_table(spark, SOURCE, "sdmx_obs").distinct())
    expected = typed.where("date_key IS NOT NULL").select(*series.LOADED_COLUMNS)
    assert as_bag(got.collect()) == as_bag(expected.collect())
    run_available(sdmx_landing.start_landing_stream(spark, f"{scratch}/landing", table, quarantine, ckpt, 1))
    assert as_bag(sdmx_landing.observation_table(spark, table).collect()) == as_bag(expected.collect())


def test_a_large_batch_is_read_by_several_tasks(spark, scratch):
    rows = spark.range(0, 1000, 1, 4)
    for _ in range(2):  # a repeated attempt counts once
        rows.write.parquet(batch_path(scratch, 0))
        time.sleep(0.01)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read = read_batches(spark, scratch, "id BIGINT").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert len(read) > 1 and sum(r["count"] for r in read) == 1000


def test_registration_stream_counts_late_rows_once(spark, scratch):
    land_in_parts("light_regs", "extracted_at", f"{scratch}/light_staging", 3, repeat_first=True)
    land_in_parts("heavy_regs", "extracted_at", f"{scratch}/heavy_staging", 2, repeat_first=True)
    statics = {n: read_table(spark, SOURCE, n) for n in ("approvals", "markets", "fuels", "cancel_reports")}
    root = f"{scratch}/counts"
    deliver(f"{scratch}/light_staging", f"{scratch}/light", first=2)
    deliver(f"{scratch}/heavy_staging", f"{scratch}/heavy", first=1)
    run_available(registrations.start_counting(spark, f"{scratch}/light", f"{scratch}/heavy", statics, root, REPORT_AS_OF, 1))
    deliver(f"{scratch}/light_staging", f"{scratch}/light")
    deliver(f"{scratch}/heavy_staging", f"{scratch}/heavy")
    run_available(registrations.start_counting(spark, f"{scratch}/light", f"{scratch}/heavy", statics, root, REPORT_AS_OF, 1))
    got = registrations.current_counts(spark, root)
    start, end = reporting_window(REPORT_AS_OF)
    expected = count_registrations(
        read_registers(spark, SOURCE), statics["approvals"], statics["markets"], statics["fuels"],
        statics["cancel_reports"], start, end,
    )
    assert as_bag(got.select(*expected.columns).collect()) == as_bag(expected.collect())
    run_available(registrations.start_counting(spark, f"{scratch}/light", f"{scratch}/heavy", statics, root, REPORT_AS_OF, 1))
    assert as_bag(registrations.current_counts(spark, root).select(*expected.columns).collect()) == as_bag(expected.collect())


def test_replayed_batches_change_nothing(spark, scratch):
    regs = read_registers(spark, SOURCE)
    statics = {n: read_table(spark, SOURCE, n) for n in ("approvals", "markets", "fuels", "cancel_reports")}
    fresh = qualifying(regs, statics["cancel_reports"], *reporting_window(REPORT_AS_OF))
    root = f"{scratch}/counts"
    registrations.count_batch(fresh, 0, statics, root)
    once = as_bag(registrations.current_counts(spark, root).collect())
    registrations.count_batch(fresh, 0, statics, root)
    assert as_bag(registrations.current_counts(spark, root).collect()) == once

    obs = read_table(spark, SOURCE, "sdmx_obs")
    table, quarantine = f"{scratch}/table", f"{scratch}/quarantine"
    sdmx_landing.ingest_batch(obs, 0, table, quarantine)
    first = as_bag(sdmx_landing.observation_table(spark, table).collect())
    sdmx_landing.ingest_batch(obs, 0, table, quarantine)
    assert as_bag(sdmx_landing.observation_table(spark, table).collect()) == first

    state_root = f"{scratch}/state"
    observations.prepare_initial(spark, read_table(spark, SOURCE, "warehouse_obs"), state_root)
    observations.refresh_batch(spark, obs, 0, state_root)
    after = as_bag(observations.latest_state(spark, state_root).collect())
    observations.refresh_batch(spark, obs, 0, state_root)
    assert as_bag(observations.latest_state(spark, state_root).collect()) == after


def test_a_later_delivery_of_every_row_changes_nothing(spark, scratch):
    statics = {n: read_table(spark, SOURCE, n) for n in ("approvals", "markets", "fuels", "cancel_reports")}
    results = []
    for copies in (1, 2):
        for name in ("light_regs", "heavy_regs", "sdmx_obs"):
            os.makedirs(f"{scratch}/{name}", exist_ok=True)
            shutil.copy2(table_path(SOURCE, name), f"{scratch}/{name}/copy-{copies}.parquet")
        run_available(registrations.start_counting(spark, f"{scratch}/light_regs", f"{scratch}/heavy_regs", statics, f"{scratch}/counts"))
        run_available(sdmx_landing.start_landing_stream(
            spark, f"{scratch}/sdmx_obs", f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/ckpt"
        ))
        results.append((
            as_bag(registrations.current_counts(spark, f"{scratch}/counts").collect()),
            as_bag(sdmx_landing.observation_table(spark, f"{scratch}/table").collect()),
        ))
    assert results[0] == results[1]


def test_a_stopped_first_write_is_done_again(spark, scratch):
    root, initial = f"{scratch}/state", read_table(spark, SOURCE, "warehouse_obs")
    os.makedirs(f"{root}/initial/v000001-stopped/_temporary/0")  # what a killed write leaves behind
    observations.prepare_initial(spark, initial, root)
    assert observations.latest_state(spark, root).count() == initial.count() > 0
    observations.prepare_initial(spark, initial.limit(0), root)
    assert observations.latest_state(spark, root).count() == initial.count()


def test_a_lost_manifest_stops_the_stream(spark, scratch):
    root = f"{scratch}/state"
    observations.prepare_initial(spark, read_table(spark, SOURCE, "warehouse_obs"), root)
    with pytest.raises(FileNotFoundError, match="batch 4"):
        observations.refresh_batch(spark, read_table(spark, SOURCE, "sdmx_obs"), 5, root)


def test_a_batch_reads_no_more_files_as_history_grows(spark, scratch):
    root, read = f"{scratch}/state", []
    observations.prepare_initial(spark, read_table(spark, SOURCE, "warehouse_obs"), root)
    obs = read_table(spark, SOURCE, "sdmx_obs").persist()
    touched = [tuple(r) for r in series.statistics_batch(obs).select(*observations.SERIES).distinct().collect()]
    for batch_id in range(10):
        homes, _ = observations.manifest_after(spark, root, batch_id - 1)
        read.append(len(observations.series_rows(spark, root, homes, touched).inputFiles()))
        observations.refresh_batch(spark, obs, batch_id, root)
    assert max(read[1:]) <= max(read[:2])
