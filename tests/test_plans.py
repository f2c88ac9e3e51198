"""Physical plans keep the work in the JVM and avoid single-task windows over facts."""

import contextlib
import io
import re

from mercalake.plans import registry, warehouse
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_stays_in_the_jvm_and_scans_pruned_columns(spark):
    text = plan_text(registry.daily_counts(spark, FOLDER))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SortAggregate" not in text
    assert "PushedFilters: [IsNotNull(reg_date)" in text or "GreaterThanOrEqual(reg_date" in text


def test_latest_flags_use_no_window_over_the_fact(spark):
    for df in (
        warehouse.flag_latest_per_series(spark, FOLDER),
        warehouse.flag_latest_month(spark, FOLDER),
        warehouse.flag_latest_registration_day(spark, FOLDER),
    ):
        text = plan_text(df)
        assert "Window" not in text
        assert "SortMergeJoin" not in text


def test_registry_is_shuffled_once_by_registration_key(spark):
    text = plan_text(registry.daily_counts(spark, FOLDER))
    shuffles = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    # Dealt over a number of tasks that follows the size of the registry, not the session's fixed number.
    dealt = [re.findall(r"(\w+)#", line) for line in shuffles if "REPARTITION_BY_NUM" in line]
    # Registrations meet the approvals only after the count per approval, market and day.
    assert dealt == [["register", "reg_id"], ["register", "approval_code", "market_code", "reg_date"], ["approval_code"]]
    assert not any("REPARTITION_BY_COL" in line for line in shuffles)
    assert sum("approval_code" in line for line in shuffles) == 2
