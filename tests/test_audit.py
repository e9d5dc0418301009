"""Tests for the audit trail and failure cause clustering, using synthetic error messages."""

from __future__ import annotations

import pytest

from tallyhaul.audit import causes, events, queries
from tallyhaul.audit.names import EXTRACT_SHIPMENTS, EXTRACT_TIERS, LOAD_ANALYTICS
from tallyhaul.audit.trail import AuditTrail
from tallyhaul.sources.tables import read_tables
from tests.awkward import frame
from tests.compare import assert_rows, check_all_cases, run_sql
from tests.example import NOON

FAILURES_SCHEMA = (
    "stage_run_id bigint, run_id string, error_message string, failed_at timestamp_ntz"
)


@pytest.fixture
def trail(spark, tmp_path) -> AuditTrail:
    return AuditTrail(spark, str(tmp_path / "events"))


def test_in_progress_stage_is_recorded_as_running(trail):
    assert_rows(trail.job_runs(), [])
    with trail.stage("007", "job", EXTRACT_TIERS):
        attempts = trail.stage_runs().select("run_id", "status", "finished_at")
        assert_rows(attempts, [("007", "running", None)])


def test_run_stays_failed_until_failed_stage_succeeds(trail):
    def run_stage_and_get_status(stage: str) -> tuple:
        with trail.stage("run", "job", stage):
            pass
        return tuple(trail.job_runs("run").select("status", "error_message").first())

    with pytest.raises(KeyboardInterrupt), trail.stage("run", "job", EXTRACT_TIERS):
        raise KeyboardInterrupt
    assert run_stage_and_get_status(EXTRACT_SHIPMENTS) == (
        "failed",
        "KeyboardInterrupt",
    )
    assert trail.finished_stages("run") == {EXTRACT_SHIPMENTS}
    assert run_stage_and_get_status(EXTRACT_TIERS) == ("running", None)
    assert run_stage_and_get_status(LOAD_ANALYTICS) == ("success", None)


@pytest.mark.parametrize(
    ("table", "apply"),
    [("stage_runs", events.apply_to_attempts), ("job_runs", events.apply_to_runs)],
)
def test_applying_events_is_idempotent(spark, awkward_dir, table, apply):
    target_df, events_df = read_tables(spark, awkward_dir, table, "stage_events")
    updated_df = apply(target_df, events_df)
    assert_rows(apply(updated_df, events_df), updated_df.collect())


def test_clustering_recovers_known_error_templates(spark):
    hostnames = "ash birch cedar elm fir oak".split()
    messages_by_template = {
        "disk <*> is full": [f"disk vol-{n}  is full" for n in range(4)],
        "tier <*> is unknown": ["tier 'Iron' is unknown", 'tier "Old Tin" is unknown'],
        "host <*> went away": [f"host {hostname} went away" for hostname in hostnames],
        "crash | in step <*>": [f"crash\n in step 1\n in step {n}" for n in range(3)],
        "read failed": ["read failed"],
        "write failed": ["write failed"],
        causes.NO_MESSAGE: [None, "", " \n"],
    }
    messages = [message for group in messages_by_template.values() for message in group]
    failures = frame(
        spark,
        [(n, "run", text, NOON) for n, text in enumerate(messages)],
        FAILURES_SCHEMA,
    )
    clusters = causes.cluster_failure_causes(failures).select(
        "template", "failure_count"
    )
    assert_rows(
        clusters,
        [(template, len(group)) for template, group in messages_by_template.items()],
    )


def test_every_failed_attempt_has_exactly_one_cause(cases):
    def check(spark, data_dir):
        sql = """SELECT count(*) FROM stage_runs FULL JOIN (
                     SELECT stage_run_id, arg_max(status, event_id) AS ending FROM stage_events
                     WHERE status IN ('success', 'failed') GROUP BY ALL) USING (stage_run_id)
                 WHERE ifnull(ending, status) = 'failed'"""
        clusters = queries.failure_cause_clusters(spark, data_dir).collect()
        assert [(sum(row.failure_count for row in clusters),)] == run_sql(
            sql, data_dir
        )[1]

    check_all_cases(cases, check)
