"""Reference DuckDB SQL that the tests use to verify the results of the ledger analyses."""

from tallyhaul.shipping.expected_sql import (
    SHIPMENT_COLUMNS,
    classified_shipments_sql,
    classified_tiers_sql,
    enriched,
    deduped_shipments_sql,
    valid_tiers_sql,
)


def _latest_load_sql(ledger: str) -> str:
    return (
        f"FROM {ledger} QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY run_id)"
    )


def _runs_sql(ledger: str) -> str:
    return f"""
        SELECT run_id, run_time, row_number() OVER runs AS run_no,
               lead(run_id) OVER runs AS next_id, lead(run_time) OVER runs AS next_time,
               lag(run_time) OVER runs AS previous_time
        FROM (SELECT run_id, max(loaded_at) AS run_time FROM {ledger} GROUP BY run_id)
        WINDOW runs AS (ORDER BY run_time, run_id)
    """


_SNAPSHOTS = deduped_shipments_sql(
    _latest_load_sql("shipment_ledger"), "run_id, shipment_id"
)
_HISTORIES = valid_tiers_sql(_latest_load_sql("tier_ledger"), "run_id, customer_id")

LATEST_RUN_ROWS = f"""
    SELECT run_id, load_order, {SHIPMENT_COLUMNS}, loaded_at FROM shipment_ledger
    WHERE run_id IN (SELECT run_id FROM ({_runs_sql("shipment_ledger")}) WHERE next_id IS NULL)
"""

LEDGER_RUN_ACCOUNTING = f"""
    WITH loaded AS (
        SELECT run_id, max(loaded_at) AS loaded_at, count(DISTINCT loaded_at) AS loads,
               count(*) AS ledger_rows
        FROM shipment_ledger GROUP BY run_id
    ), judged AS (
        SELECT run_id, count(*) AS rows_read, count(rejection_reason_code) AS rows_rejected
        FROM ({classified_shipments_sql(_latest_load_sql("shipment_ledger"))}) GROUP BY run_id
    ), kept AS (
        SELECT run_id, count(*) AS n, sum(shipping_cost) AS spend FROM ({_SNAPSHOTS}) GROUP BY ALL
    )
    SELECT * EXCLUDE (n, spend), rows_read - rows_rejected - ifnull(n, 0) AS rows_superseded,
           ifnull(n, 0) AS rows_written, ifnull(spend, 0) AS total_spend
    FROM loaded JOIN judged USING (run_id) LEFT JOIN kept USING (run_id)
"""

LEDGER_RUN_DIFF = f"""
    WITH runs AS ({_runs_sql("shipment_ledger")}), new AS ({_SNAPSHOTS}),
         old AS (SELECT next_id AS run_id, {SHIPMENT_COLUMNS} FROM new JOIN runs USING (run_id))
    SELECT run_id, shipment_id,
           CASE WHEN old.shipment_id IS NULL THEN 'added'
                WHEN new.shipment_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           old.shipping_cost AS old_cost, new.shipping_cost AS new_cost,
           old.status AS old_status, new.status AS new_status
    FROM old FULL JOIN new USING (run_id, shipment_id)
    WHERE run_id IN (SELECT next_id FROM runs)
      AND (old.customer_id, old.shipping_cost, old.shipment_date, old.status)
          IS DISTINCT FROM (new.customer_id, new.shipping_cost, new.shipment_date, new.status)
"""

TIER_LEDGER_DIFF = f"""
    WITH runs AS ({_runs_sql("tier_ledger")}), new AS ({_HISTORIES}),
         old AS (SELECT new.* REPLACE (next_id AS run_id) FROM new JOIN runs USING (run_id))
    SELECT run_id, customer_id, tier_updated_date,
           CASE WHEN old.tier IS NULL THEN 'added' WHEN new.tier IS NULL THEN 'removed'
                WHEN old.tier <> new.tier THEN 'tier_changed' ELSE 'renamed' END AS change_type,
           old.tier AS old_tier, new.tier AS new_tier,
           tier_updated_date < previous_time::DATE AS backdated
    FROM old FULL JOIN new USING (run_id, customer_id, tier_updated_date) JOIN runs USING (run_id)
    WHERE run_no > 1
      AND (old.tier, old.customer_name) IS DISTINCT FROM (new.tier, new.customer_name)
"""

_SAME_RUN_AND_CUSTOMER = "s.run_id = h.run_id AND s.customer_id = h.customer_id"

REPLAY_RUN_REPORTS = f"""
    SELECT run_id, tier, year_month, sum(shipping_cost) AS total_shipping_spend,
           count(*) AS shipment_count, tier_gate_passed
    FROM ({enriched(_SNAPSHOTS, _HISTORIES, _SAME_RUN_AND_CUSTOMER)})
    JOIN (SELECT run_id, count(rejection_reason_code) = 0 AS tier_gate_passed
          FROM ({classified_tiers_sql(_latest_load_sql("tier_ledger"), "run_id, customer_id")})
          GROUP BY run_id) USING (run_id)
    GROUP BY ALL
"""

REPORT_CHANGE_CAUSES = f"""
    WITH steps AS (
        SELECT run_id, lag(run_id) OVER (ORDER BY run_no) AS previous_id
        FROM ({_runs_sql("shipment_ledger")}) SEMI JOIN tier_ledger USING (run_id)
    ), new AS ({enriched(_SNAPSHOTS, _HISTORIES, _SAME_RUN_AND_CUSTOMER)}), old AS (
        SELECT new.* REPLACE (steps.run_id AS run_id)
        FROM new JOIN steps ON new.run_id = previous_id
    ), pairs AS (
        SELECT run_id, old.tier AS old_tier, old.year_month AS old_month,
               old.shipping_cost AS old_cost, new.tier, new.year_month, new.shipping_cost,
               CASE WHEN old.tier IS NULL THEN 'added' WHEN new.tier IS NULL THEN 'removed'
                    WHEN old.tier = new.tier AND old.year_month = new.year_month
                        THEN if(old.shipping_cost <> new.shipping_cost, 'repriced', NULL)
                    WHEN old.customer_id = new.customer_id AND old.shipment_date = new.shipment_date
                        THEN 'retiered'
                    ELSE 'moved' END AS cause
        FROM old FULL JOIN new USING (run_id, shipment_id)
    ), bookings (run_id, tier, year_month, cause, spend, shipments) AS (
        SELECT run_id, old_tier, old_month, cause, -old_cost, -1 FROM pairs
        UNION ALL SELECT run_id, tier, year_month, cause, shipping_cost, 1 FROM pairs
    )
    SELECT run_id, tier, year_month, cause, sum(spend) AS spend_change,
           sum(shipments)::BIGINT AS count_change
    FROM bookings JOIN steps USING (run_id)
    WHERE tier IS NOT NULL AND cause IS NOT NULL AND previous_id IS NOT NULL GROUP BY ALL
"""

COMPACT_LEDGER_VERSIONS = f"""
    SELECT {SHIPMENT_COLUMNS},
           row_number() OVER (PARTITION BY shipment_id ORDER BY min(run_no)) AS version_no,
           min(run_time) AS valid_from, last(next_time ORDER BY run_no) AS valid_to,
           count(*) AS run_count
    FROM (SELECT *, run_no - row_number() OVER (PARTITION BY {SHIPMENT_COLUMNS} ORDER BY run_no)
                    AS island
          FROM ({_SNAPSHOTS}) JOIN ({_runs_sql("shipment_ledger")}) USING (run_id))
    GROUP BY {SHIPMENT_COLUMNS}, island
"""

LEDGER_RUNS_BY_STATUS = """
    SELECT ifnull(job_runs.status, 'unaudited') AS run_status, count(DISTINCT run_id) AS run_count,
           count(DISTINCT (run_id, loaded_at)) AS load_count, count(*) AS row_count
    FROM shipment_ledger LEFT JOIN job_runs USING (run_id) GROUP BY ALL
"""
