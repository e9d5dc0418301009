"""Record stage attempts in an append-only event log.

A stage writes one small event when it starts and one when it ends. Events are stored separately
from the stage's output, so they survive a stage failure, and concurrent stages never write to the
same file. The attempt and run tables are aggregated from the events at read time.
"""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when
from pyspark.sql.types import StructType

from tallyhaul import schemas
from tallyhaul.audit.names import FAILED, LOAD_ANALYTICS, RUNNING, SUCCESS
from tallyhaul.functions.periods import utc_now
from tallyhaul.operators.dedup import keep_last
from tallyhaul.storage.files import Folder, folder_name
from tallyhaul.storage.snapshot import create_empty_df

logger = logging.getLogger(__name__)


@dataclass
class StageCounts:
    """Row and retry counts reported by a stage. Read and rejected counts stay null until set."""

    rows_read: int | None = None
    rows_written: int = 0
    rows_rejected: int | None = None
    retry_count: int = 0


def get_latest_attempts(stage_runs: DataFrame) -> DataFrame:
    """Return the latest attempt for each run and stage."""
    return keep_last(stage_runs, ["run_id", "stage_name"], "stage_run_id")


class AuditTrail:
    """A stage event log stored under one folder, with a subfolder per run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._last_id = 0
        self._id_lock = threading.Lock()

    @contextmanager
    def stage(
        self, run_id: str, job_name: str, stage_name: str
    ) -> Iterator[StageCounts]:
        """Record an attempt's start and end events, yielding counts for the caller to populate."""
        attempt = {
            "stage_run_id": self._next_id(),
            "run_id": run_id,
            "job_name": job_name,
            "stage_name": stage_name,
        }
        counts = StageCounts()
        self._append(**attempt, status=RUNNING, retry_count=0)
        try:
            yield counts
        except BaseException as error:
            message = str(error) or type(error).__name__
            self._append(
                **attempt, **asdict(counts), status=FAILED, error_message=message
            )
            raise
        self._append(**attempt, **asdict(counts), status=SUCCESS)

    def events(self, run_id: str | None = None) -> DataFrame:
        """Read the events for one run, or for all runs if ``run_id`` is None."""
        folder = (
            Folder(self.spark, self.path)
            if run_id is None
            else self._run_folder(run_id)
        )
        schema = StructType.fromDDL(schemas.STAGE_EVENTS)
        if not folder.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.json(folder.path, schema, recursiveFileLookup=True)

    def stage_runs(self, run_id: str | None = None) -> DataFrame:
        """Return one row per attempt, with the status and counts from its latest event."""
        outcome = struct(
            "status", *schemas.ROW_COUNT_FIELDS, "retry_count", "error_message"
        )
        is_start = col("status") == RUNNING
        return (
            self.events(run_id)
            .groupBy("stage_run_id", "run_id", "job_name", "stage_name")
            .agg(
                F.min(when(is_start, col("event_at"))).alias("started_at"),
                F.max(when(~is_start, col("event_at"))).alias("finished_at"),
                max_by(outcome, "event_id").alias("outcome"),
            )
            .select("*", "outcome.*")
            .drop("outcome")
        )

    def job_runs(self, run_id: str | None = None) -> DataFrame:
        """Return one row per run, with its status derived from its stage attempts.

        A run is failed if the latest attempt of any stage failed, so a concurrent stage cannot
        mask the failure. Otherwise, it succeeds once its latest attempt has published the report.
        """
        attempts = self.stage_runs(run_id)
        failed_attempt_id = when(col("status") == FAILED, col("stage_run_id"))
        is_published = (col("stage_name") == LOAD_ANALYTICS) & (
            col("status") == SUCCESS
        )
        status = (
            when(count(failed_attempt_id) > 0, FAILED)
            .when(max_by(is_published, "stage_run_id"), SUCCESS)
            .otherwise(RUNNING)
        )
        run_starts = attempts.groupBy("run_id").agg(
            max_by("job_name", "stage_run_id").alias("job_name"),
            F.min("started_at").alias("started_at"),
        )
        run_outcomes = (
            get_latest_attempts(attempts)
            .groupBy("run_id")
            .agg(
                when(status != RUNNING, F.max("finished_at")).alias("finished_at"),
                status.alias("status"),
                max_by("error_message", failed_attempt_id).alias("error_message"),
            )
        )
        return run_starts.join(run_outcomes, "run_id")

    def finished_stages(self, run_id: str) -> set[str]:
        """Return the names of the run's stages whose latest attempt succeeded."""
        if not self._run_folder(run_id).exists():
            return set()
        last_events = keep_last(self.events(run_id), ["stage_name"], "event_id")
        return {
            row.stage_name
            for row in last_events.filter(col("status") == SUCCESS).collect()
        }

    def _append(self, **event: Any) -> None:
        event.update(event_id=self._next_id(), event_at=utc_now().isoformat())
        line = json.dumps(event)
        folder = self._run_folder(event["run_id"])
        folder.add_text(f"{event['event_id']}-{event['stage_name']}.json", line)
        logger.info("%s", line)

    def _run_folder(self, run_id: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{folder_name('run', run_id)}")

    def _next_id(self) -> int:
        """Generate an id from epoch microseconds, so ids keep increasing across restarts."""
        with self._id_lock:
            self._last_id = max(self._last_id + 1, time.time_ns() // 1000)
            return self._last_id
