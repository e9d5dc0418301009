"""Match start and end events across batches and detect missing end events.

The current time is the latest event time in the stream, never the wall clock, so a backfill gives
the same result as live processing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, min_by, when

from tallyhaul.audit.events import is_end_event, is_start_event
from tallyhaul.audit.names import FAILED
from tallyhaul.functions.periods import timestamp_literal
from tallyhaul.functions.text import equals_ignore_case
from tallyhaul.operators.dedup import keep_last
from tallyhaul.operators.ordering import PrecedingLastValue, add_running_aggregates
from tallyhaul.operators.skew import HotKeys
from tallyhaul.shipping.shipments import get_valid_shipments
from tallyhaul.storage.bucketed import BucketedTable
from tallyhaul.storage.folded import MergeOnReadTable
from tallyhaul.storage.scratch import cached
from tallyhaul.storage.snapshot import Draft, Snapshot, Version
from tallyhaul.streaming.job import StreamJob, commit_batch

_SHIPMENT_KEY = ["shipment_id"]
_STATUS_EVENTS_SCHEMA = "shipment_id string, is_delivery boolean, seen_at timestamp_ntz"
_DELIVERY_TIMES_SCHEMA = "shipment_id string, in_transit_at timestamp_ntz, delivered_at timestamp_ntz, batch_id bigint"
_STAGE_STATUS_SCHEMA = (
    "stage_run_id bigint, alert string, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "failed boolean"
)


class DeliveryTimes(StreamJob):
    """Match each shipment's first in-transit event to its first delivery within ``timeout``.

    All delivery events are retained, because an earlier in-transit event may arrive late and shift
    the matching window.
    """

    def __init__(
        self, spark: SparkSession, root: str, timeout: timedelta = timedelta(days=14)
    ) -> None:
        super().__init__(spark, root)
        self.allowed = timeout
        self.sightings = BucketedTable(
            spark,
            f"{root}/sightings",
            _STATUS_EVENTS_SCHEMA,
            _deduplicate_status_events,
            "shipment_id",
        )
        self.journeys = MergeOnReadTable(
            spark,
            f"{root}/journeys",
            _DELIVERY_TIMES_SCHEMA,
            _get_latest_delivery_times,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_valid_shipments(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute delivery times for shipments with new in-transit or delivery events."""
        observation = Observation()
        max_loaded_at = F.max("loaded_at").alias("latest")
        status_events = (
            batch_df.observe(observation, max_loaded_at)
            .withColumn("is_delivery", equals_ignore_case("status", "delivered"))
            .withColumn("seen_at", col("loaded_at"))
            .filter(col("is_delivery") | equals_ignore_case("status", "in_transit"))
        )
        draft = commit_batch(self.sightings, status_events, batch_id)
        # Spark prunes empty stages from the plan, which also discards their observed metrics.
        metric_values = (
            observation.get if draft.row_count else batch_df.agg(max_loaded_at).first()
        )
        max_event_time = _advance_event_clock(
            self.journeys.version(batch_id), metric_values["latest"]
        )
        delivery_times = self._paired(draft, batch_id).withColumn(
            "batch_id", lit(batch_id)
        )
        commit_batch(self.journeys, delivery_times, batch_id, clock=max_event_time)

    def result(self) -> DataFrame:
        version = self.journeys.version()
        outcome = (
            when(col("delivered_at").isNotNull(), "delivered")
            .when(
                timestamp_literal(version.notes.get("clock")) > self._deadline(),
                "overdue",
            )
            .otherwise("open")
        )
        return (
            self.journeys.read(version.number)
            .drop("batch_id")
            .withColumn("outcome", outcome)
        )

    def _paired(self, draft: Draft, batch_id: int) -> DataFrame:
        """Match events for a batch's shipments. A delivery must follow an in-transit event."""
        keys = draft.rows.select("shipment_id")
        previous_events = self.sightings.read_buckets(
            keys, batch_id, draft.metrics["key_count"]
        )
        combined_events = previous_events.unionByName(draft.rows)
        hot_keys = HotKeys.find(combined_events, _SHIPMENT_KEY)
        status_events = hot_keys.join(combined_events, keys.distinct(), "left_semi")
        is_delivery = col("is_delivery")
        seen_at = col("seen_at")
        departure_time = when(~is_delivery, seen_at)
        delivery_time = when(is_delivery & isnotnull("departed_at"), seen_at)
        aggregates = {"departed_at": PrecedingLastValue(departure_time)}
        is_on_time = col("delivered_at") <= self._deadline()
        return (
            add_running_aggregates(
                status_events,
                _SHIPMENT_KEY,
                ["seen_at", "is_delivery"],
                aggregates,
                hot_keys,
            )
            .groupBy("shipment_id")
            .agg(
                F.min(departure_time).alias("in_transit_at"),
                F.min(delivery_time).alias("delivered_at"),
            )
            .dropna(subset="in_transit_at")
            .withColumn("delivered_at", when(is_on_time, col("delivered_at")))
        )

    def _deadline(self) -> Column:
        return col("in_transit_at") + lit(self.allowed)


class StageMonitor(StreamJob):
    """Alert on stage attempts that failed, exceeded ``timeout``, or lack a start or end event.

    Spark's state store keeps each attempt's first start and last end event. The output table holds
    only attempts that have an alert or are still open. State is split into ``state_stores``
    partitions, defaulting to the session's shuffle partitions; the count is fixed on the first run.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        timeout: timedelta = timedelta(minutes=30),
        state_stores: int | None = None,
    ) -> None:
        super().__init__(spark, root)
        self.allowed = timeout
        self.state_stores = state_stores
        self.watched = Snapshot(spark, f"{root}/alerts", _STAGE_STATUS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        start_id, end_id = (
            when(cond, col("event_id")) for cond in (is_start_event(), is_end_event())
        )
        return stream.groupBy("stage_run_id").agg(
            min_by("event_at", start_id).alias("started_at"),
            max_by("event_at", end_id).alias("finished_at"),
            max_by(col("status") == FAILED, end_id).alias("failed"),
            F.max("event_at").alias("last_heard_at"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Re-evaluate attempts that have new events, were still open, or already had an alert."""
        with cached(batch_df):
            batch_max_time = batch_df.agg(F.max("last_heard_at")).first()[0]
            max_event_time = _advance_event_clock(
                self.watched.version(batch_id), batch_max_time
            )
            tracked_attempts = (
                self.watched.read(batch_id)
                .join(batch_df, "stage_run_id", "left_anti")
                .unionByName(batch_df, allowMissingColumns=True)
                .dropna("all", subset=["started_at", "finished_at"])
                .withColumn("alert", self._alert(timestamp_literal(max_event_time)))
                .filter(isnull("finished_at") | isnotnull("alert"))
            )
            commit_batch(self.watched, tracked_attempts, batch_id, clock=max_event_time)

    def result(self) -> DataFrame:
        return self.watched.read().dropna(subset="alert").drop("failed")

    def _alert(self, max_event_time: Column) -> Column:
        deadline = col("started_at") + lit(self.allowed)
        return (
            when(isnull("started_at"), "no_start")
            .when(col("failed"), "failed")
            .when(col("finished_at") > deadline, "slow")
            .when(isnull("finished_at") & (max_event_time > deadline), "no_end")
        )


def _advance_event_clock(
    version: Version, batch_max_time: datetime | None
) -> str | None:
    """Return the later of the version's ``clock`` note and ``batch_max_time`` as an ISO string."""
    times = version.notes.get("clock"), batch_max_time and batch_max_time.isoformat(
        timespec="microseconds"
    )
    return max(filter(None, times), default=None)


def _deduplicate_status_events(sightings: DataFrame) -> DataFrame:
    """Keep each shipment's earliest in-transit event and all its distinct delivery events."""
    delivery_time = when(col("is_delivery"), col("seen_at")).alias("delivery_time")
    return (
        sightings.groupBy("shipment_id", "is_delivery", delivery_time)
        .agg(F.min("seen_at").alias("seen_at"))
        .drop("delivery_time")
    )


def _get_latest_delivery_times(journeys: DataFrame) -> DataFrame:
    return keep_last(journeys, _SHIPMENT_KEY, "batch_id")
