"""Physical plans: no Python evaluation anywhere, and changes are applied without
shuffling the table they change."""

from __future__ import annotations

import contextlib
import io

import pytest

from registrar.operators.changes import apply_changes
from registrar.plans import jobs
from registrar.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = ["course_catalog", "scores_visible", "ingest_changes", "change_outcomes",
        "scores_update", "students_delete_cascade", "request_authorization", "session_activity",
        "grades_reads_served", "dangling_references", "feed_lateness", "notify_score_added",
        "failed_logins_daily", "active_principals_daily_approx"]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonUDF"):
        assert node not in text


def test_updates_stream_the_table_through_a_broadcast_join(spark, data_dir):
    scores, changes = (read_table(spark, f"{data_dir}/sf0.01", n) for n in ("scores", "changes"))
    text = plan_text(apply_changes(scores, changes, "scores", ("update",)).table)
    tree = text.split("== Physical Plan ==")[1].strip().split("\n\n")[0].splitlines()
    scan = next(i for i, ln in enumerate(tree) if "Scan parquet" in ln)
    # Every operator above the scores scan is an ancestor of it (it is the first leaf),
    # and none of them is an exchange: the table is never shuffled.
    assert any("BroadcastHashJoin" in ln for ln in tree[:scan])
    assert not any("Exchange" in ln for ln in tree[:scan]), "\n".join(tree)
