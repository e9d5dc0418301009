"""DuckDB SQL that states what the audit queries return. The tests compare the two."""

APPLY_STAGE_EVENTS = """
    WITH attempts AS (
        FROM stage_runs
        UNION ALL BY NAME
        (SELECT DISTINCT ON (stage_run_id) stage_run_id, run_id, stage_name, status,
                event_at AS started_at, ifnull(retry_count, 0) AS retry_count
         FROM stage_events ANTI JOIN stage_runs USING (stage_run_id)
         WHERE status = 'running' ORDER BY event_id)
    ), ends AS (
        SELECT DISTINCT ON (stage_run_id) * FROM stage_events
        WHERE status IN ('success', 'failed') ORDER BY event_id DESC
    )
    SELECT stage_run_id, a.run_id, a.stage_name, a.started_at, e.event_at AS finished_at, e.status,
           e.rows_read, e.rows_written, e.rows_rejected, a.retry_count,
           if(e.status = 'failed', e.error_message, NULL) AS error_message
    FROM attempts a JOIN ends e USING (stage_run_id)
    UNION ALL BY NAME
    FROM attempts ANTI JOIN ends USING (stage_run_id)
"""

UPSERT_RUN_STATUS = """
    WITH starts AS (
        SELECT run_id, arg_max(job_name, event_id) AS job_name,
               arg_min(event_at, event_id) AS started_at, max(event_id) AS event_id
        FROM stage_events WHERE status = 'running' GROUP BY run_id
    ), opened AS (
        SELECT run_id, s.job_name, ifnull(r.started_at, s.started_at) AS started_at,
               'running' AS status, event_id
        FROM starts s LEFT JOIN job_runs r USING (run_id)
        UNION ALL BY NAME
        FROM job_runs ANTI JOIN starts USING (run_id)
    ), closings AS (
        SELECT DISTINCT ON (run_id) * FROM stage_events
        WHERE status = 'failed' OR (status = 'success' AND stage_name = 'load_analytics')
        ORDER BY event_id DESC
    )
    SELECT o.run_id, o.job_name, o.started_at, ifnull(c.event_at, o.finished_at) AS finished_at,
           ifnull(c.status, o.status) AS status,
           CASE WHEN c.status IS NULL THEN o.error_message
                WHEN c.status = 'failed' THEN c.error_message END AS error_message
    FROM opened o LEFT JOIN closings c
      ON o.run_id = c.run_id AND (o.event_id IS NULL OR c.event_id > o.event_id)
"""

_LATEST_ATTEMPTS = """
    SELECT *, count(*) OVER stage AS attempts, sum(retry_count) OVER stage::BIGINT AS total_retries
    FROM stage_runs WINDOW stage AS (PARTITION BY run_id, stage_name)
    QUALIFY stage_run_id = max(stage_run_id) OVER stage
"""

RUN_AUDIT = f"""
    SELECT run_id, stage_name, job_name, r.status AS run_status, attempts, total_retries,
           s.status AS stage_status, rows_read, rows_written, rows_rejected, s.error_message
    FROM ({_LATEST_ATTEMPTS}) s JOIN job_runs r USING (run_id) ORDER BY run_id, stage_name
"""

STAGE_RELIABILITY = """
    SELECT * EXCLUDE (durations), failed_attempts / attempts AS failure_rate,
           durations[(len(durations) + 1) // 2] AS median_seconds,
           durations[(len(durations) * 95 + 99) // 100] AS p95_seconds
    FROM (SELECT job_name, stage_name, count(*) AS attempts,
                 count(*) FILTER (s.status = 'failed') AS failed_attempts,
                 count(*) FILTER (s.status = 'running') AS open_attempts,
                 sum(retry_count)::BIGINT AS total_retries,
                 list_sort(list(date_diff('microsecond', s.started_at, s.finished_at) / 1e6)
                     FILTER (s.status = 'success' AND s.finished_at >= s.started_at)) AS durations
          FROM stage_runs s JOIN job_runs USING (run_id) GROUP BY ALL)
"""

VOLUME_DROP_GATE = """
    SELECT *,
           ifnull(previous_rows > 0 AND 2 * rows_written::HUGEINT <= previous_rows, false) AS halt
    FROM (SELECT run_id, job_name, rows_written, lag(run_id) OVER job AS previous_run_id,
                 lag(rows_written) OVER job AS previous_rows
          FROM job_runs JOIN (
              SELECT run_id, arg_max(rows_written, stage_run_id) AS rows_written FROM stage_runs
              WHERE stage_name = 'extract_shipments' AND status = 'success'
                AND rows_written IS NOT NULL
              GROUP BY run_id) USING (run_id)
          WINDOW job AS (PARTITION BY job_name ORDER BY started_at, run_id))
"""

RUN_CONSISTENCY_CHECK = f"""
    WITH latest AS ({_LATEST_ATTEMPTS}), findings (run_id, finding) AS (
        SELECT run_id, 'masked_failure' FROM latest JOIN job_runs r USING (run_id)
        WHERE latest.status = 'failed' AND r.status <> 'failed'
        UNION
        SELECT run_id, 'stuck' FROM job_runs WHERE status = 'running'
           AND started_at + INTERVAL 24 HOURS < (SELECT max(started_at) FROM job_runs)
        UNION
        SELECT run_id, 'missing_stage'
        FROM (SELECT run_id, unnest(['extract_shipments', 'extract_customer_tiers',
                                     'transform_data', 'load_analytics']) AS stage_name
              FROM job_runs WHERE status = 'success')
        ANTI JOIN latest USING (run_id, stage_name)
        UNION
        SELECT run_id, 'early_start' FROM latest a JOIN latest b USING (run_id)
        WHERE b.started_at < a.finished_at AND (a.stage_name, b.stage_name) IN (
            ('extract_shipments', 'transform_data'), ('extract_customer_tiers', 'transform_data'),
            ('transform_data', 'load_analytics'))
        UNION
        SELECT run_id, 'count_mismatch'
        FROM (SELECT run_id, unnest(CASE stage_name
                  WHEN 'extract_shipments' THEN [rows_written]
                  WHEN 'transform_data' THEN [rows_read, rows_written]
                  WHEN 'load_analytics' THEN [rows_read] END) AS n
              FROM latest WHERE status = 'success')
        GROUP BY run_id HAVING count(DISTINCT n) > 1
    )
    SELECT run_id, finding, job_name FROM findings JOIN job_runs USING (run_id)
"""

FAILURE_STREAKS = """
    WITH followed AS (
        SELECT *, first_value(if(status = 'success', run_id, NULL) IGNORE NULLS) OVER (
                      PARTITION BY job_name ORDER BY started_at, run_id
                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovery_id
        FROM job_runs
    ), streaks AS (
        SELECT DISTINCT ON (job_name, recovery_id) *,
               count(*) OVER (PARTITION BY job_name, recovery_id) AS failed_runs
        FROM followed WHERE status = 'failed' ORDER BY started_at, run_id
    )
    SELECT s.run_id AS first_run_id, s.job_name, s.started_at, s.error_message AS first_error,
           failed_runs, r.finished_at AS recovered_at,
           date_diff('microsecond', s.started_at, r.finished_at) / 1e6 AS outage_seconds
    FROM streaks s LEFT JOIN job_runs r ON r.run_id = s.recovery_id
"""
