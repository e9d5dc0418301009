"""DuckDB reference SQL that the tests compare with the results of the data quality queries."""

from tallyhaul.shipping.expected_sql import (
    CLASSIFY_TIERS,
    SHIPMENT_COLUMNS,
    SPEND_BY_TIER_MONTH,
    TIER_FILE_GATE,
    VALID_TIER_HISTORY,
    parse_amount_sql,
    classified_shipments_sql,
    day,
    enriched,
    deduped_shipments_sql,
    report,
    valid_shipments_sql,
)
from tallyhaul.sources.expected_sql import ACCEPTED_ELEMENTS

FEED_OUTCOMES_BY_DAY = f"""
    SELECT *, record_count / sum(record_count) OVER (PARTITION BY load_date) AS share
    FROM (SELECT record.loaded_at::DATE AS load_date,
                 coalesce(record.rejection_reason_code,
                          if(kept.load_order IS NULL, 'superseded', 'kept')) AS outcome,
                 count(*) AS record_count
          FROM ({classified_shipments_sql()}) record
          LEFT JOIN ({deduped_shipments_sql()}) kept USING (load_order) GROUP BY ALL)
"""

CONFLICTING_DUPLICATES = f"""
    SELECT shipment_id, count(*) AS copies,
           count(DISTINCT (customer_id, shipping_cost, shipment_date, status)) AS versions,
           concat_ws(',', if(count(DISTINCT customer_id) > 1, 'customer_id', NULL),
                          if(count(DISTINCT shipping_cost) > 1, 'shipping_cost', NULL),
                          if(count(DISTINCT shipment_date) > 1, 'shipment_date', NULL),
                          if(count(DISTINCT [status]) > 1, 'status', NULL)) AS differing_fields,
           arg_min(shipping_cost, load_order) AS first_cost,
           arg_max(shipping_cost, load_order) AS last_cost
    FROM ({valid_shipments_sql()}) GROUP BY shipment_id HAVING count(*) > 1
"""

CANCELLED_STILL_COUNTED = f"""
    SELECT shipment_id, kept.customer_id, kept.shipping_cost, kept.shipment_date,
           kept.load_order AS kept_load_order, min(later.load_order) AS cancelled_load_order
    FROM ({deduped_shipments_sql()}) kept JOIN ({classified_shipments_sql()}) later USING (shipment_id)
    WHERE later.rejection_reason_code = 'CANCELLED_SHIPMENT' AND later.load_order > kept.load_order
    GROUP BY ALL
"""

REJECTION_RECOVERY = f"""
    WITH valid AS ({valid_shipments_sql()}), fates AS (
        SELECT bad.rejection_reason_code,
               date_diff('microsecond', bad.loaded_at, repair.loaded_at) / 3.6e9 AS hours,
               ifnull(bad.shipment_id IN (SELECT shipment_id FROM valid), false) AS ever_valid
        FROM ({classified_shipments_sql()}) bad ASOF LEFT JOIN valid repair
          ON bad.shipment_id = repair.shipment_id AND bad.load_order < repair.load_order
        WHERE bad.rejection_reason_code IS NOT NULL
    )
    SELECT rejection_reason_code, count(*) AS rejected, count(hours) AS repaired,
           count(*) FILTER (hours IS NULL AND ever_valid) AS covered,
           count(*) FILTER (NOT ever_valid) AS lost,
           avg(if(hours < 0, 0, hours)) AS mean_repair_hours
    FROM fates GROUP BY ALL
"""

LATE_ARRIVALS = f"""
    SELECT left(shipment_date::VARCHAR, 7) AS year_month, count(*) AS shipment_count,
           count(*) FILTER (late) AS late_count, sum(if(late, shipping_cost, 0)) AS late_spend,
           max(lag) AS max_lag_days,
           list_sort(list(lag))[(count(*) * 95 + 99) // 100] AS p95_lag_days
    FROM (SELECT *, loaded_at::DATE - shipment_date AS lag,
                 loaded_at::DATE > last_day(shipment_date) AS late
          FROM ({deduped_shipments_sql()}))
    GROUP BY year_month
"""

COLUMN_PROFILE = f"""
    SELECT strftime(loaded_at, '%Y-%m') AS year_month, column_name, count(*) AS row_count,
           count(*) - count(text) AS null_count,
           count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count,
           count(*) FILTER (regexp_matches(text, '[^ ]') AND (text LIKE ' %' OR text LIKE '% '))
               AS padded_count,
           count(DISTINCT text) AS distinct_count, max(length(text)) AS max_length
    FROM shipment_feed UNPIVOT INCLUDE NULLS (text FOR column_name IN ({SHIPMENT_COLUMNS}))
    GROUP BY ALL
"""

BAD_VALUE_PATTERNS = f"""
    SELECT column_name,
           regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS pattern,
           count(*) AS record_count, count(DISTINCT text) AS distinct_values,
           arg_min(text, load_order) AS example
    FROM (SELECT load_order, column_name, trim(raw, ' ') AS text
          FROM shipment_feed UNPIVOT (raw FOR column_name IN (shipping_cost, shipment_date)))
    WHERE text <> ''
      AND if(column_name = 'shipping_cost', {parse_amount_sql("text")} IS NULL, {day("text")} IS NULL)
    GROUP BY ALL
"""

FEED_SCHEMA_DRIFT = f"""
    WITH members AS (
        SELECT *, unnest(json_keys(element)) AS field_name,
               unnest(json_type(element, '$.*')) AS kind
        FROM ({ACCEPTED_ELEMENTS}) WHERE json_type(element) = 'OBJECT'
    ), counted AS (
        SELECT strftime(requested_at, '%Y-%m') AS year_month, field_name,
               CASE WHEN kind = 'VARCHAR' THEN 'string'
                    WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                    ELSE lower(kind) END AS json_type,
               count(*) AS record_count, min(page_no) AS first_page_no
        FROM members GROUP BY ALL
    )
    SELECT *, field_name || ' ' || json_type IN ('shipment_id string', 'customer_id string',
              'shipping_cost number', 'shipment_date string', 'status string') AS expected
    FROM counted
"""

CONSTRAINT_CHECKS = f"""
    WITH counted AS (
        SELECT 'shipments' AS table_name, count(*) AS rows_checked,
               count(*) - count(shipment_id || customer_id || shipping_cost || shipment_date)
                   AS not_null,
               count(shipment_id) - count(DISTINCT shipment_id) AS "unique",
               count(*) FILTER (shipping_cost < 0) AS cost_not_negative,
               count(*) FILTER (status ILIKE 'cancelled') AS not_cancelled,
               count(*) FILTER (greatest(length(shipment_id), length(customer_id), length(status))
                                > 50) AS width
        FROM ({classified_shipments_sql()})
        UNION ALL BY NAME
        SELECT 'tiers' AS table_name, count(*) AS rows_checked,
               count(*) - count(customer_id || tier || tier_updated_date) AS not_null,
               count(customer_id || tier_updated_date)
                   - count(DISTINCT md5(customer_id) || tier_updated_date) AS "unique",
               count(*) FILTER (tier NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum'))
                   AS tier_allowed,
               count(*) FILTER (length(customer_name) > 200 OR greatest(
                   length(customer_id), length(tier), length(tier_updated_date)) > 50) AS width
        FROM ({CLASSIFY_TIERS})
    )
    SELECT table_name, check_name, rows_checked, violations, violations = 0 AS passed
    FROM counted UNPIVOT (violations FOR check_name IN (
        not_null, "unique", cost_not_negative, not_cancelled, tier_allowed, width))
"""


def _orphan_counts_sql(child: str, key: str, parent: str) -> str:
    return f"""SELECT '{child}' AS child_table, (SELECT count(*) FROM {child}) AS child_rows,
                      count(*) AS orphan_rows, count(DISTINCT {key}) AS orphan_keys,
                      count(*) = 0 AS passed
               FROM {child} ANTI JOIN {parent} USING ({key})"""


REFERENCE_CHECKS = f"""
    {_orphan_counts_sql("stage_runs", "run_id", "job_runs")} UNION ALL
    {_orphan_counts_sql("shipment_ledger", "run_id", "job_runs")} UNION ALL
    {_orphan_counts_sql("tier_ledger", "run_id", "job_runs")} UNION ALL
    {_orphan_counts_sql("stage_events", "stage_run_id", "stage_runs")} UNION ALL
    {_orphan_counts_sql("staged_shipments", "customer_id", "staged_tiers")}
"""

RECONCILE_SPEND = f"""
    WITH feed AS (SELECT count(*) AS n, count(rejection_reason_code) AS rejected
                  FROM ({classified_shipments_sql()})),
         clean AS (SELECT count(*) AS n, ifnull(sum(shipping_cost), 0) AS total
                   FROM ({deduped_shipments_sql()})),
         report AS (SELECT count(*) AS n, count(DISTINCT tier) AS tiers
                    FROM ({SPEND_BY_TIER_MONTH}))
    SELECT feed.n AS feed_rows, rejected AS rejected_rows,
           feed.n - rejected - clean.n AS superseded_rows, clean.n AS clean_rows,
           clean.n AS enriched_rows, report.n AS report_rows, clean.n AS reported_shipments,
           total AS detail_total, total AS report_total, tiers AS distinct_tiers, true AS ok
    FROM feed POSITIONAL JOIN clean POSITIONAL JOIN report
"""

UNKNOWN_TIER_CUSTOMERS = """
    SELECT customer_id, if(first_tier_date IS NULL, 'not_listed', 'before_first_tier') AS cause,
           first_tier_date, count(*) AS shipment_count, sum(shipping_cost) AS total_spend,
           min(shipment_date) AS first_shipment_date, max(shipment_date) AS last_shipment_date
    FROM (SELECT *, (SELECT min(tier_updated_date) FROM staged_tiers
                     WHERE customer_id = s.customer_id) AS first_tier_date
          FROM staged_shipments s ANTI JOIN staged_tiers h
            ON s.customer_id = h.customer_id AND h.tier_updated_date <= s.shipment_date)
    GROUP BY ALL
"""


def _normalize_id_sql(column: str) -> str:
    return rf"""translate(regexp_replace({column}, '[ \t]', '', 'g'),
                          'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"""


_NORMALIZED_ID = _normalize_id_sql("customer_id")

ORPHAN_ID_SUGGESTIONS = f"""
    WITH listed AS (SELECT DISTINCT customer_id AS id, {_NORMALIZED_ID} AS b FROM staged_tiers),
    orphans AS (
        SELECT customer_id, {_NORMALIZED_ID} AS a, count(*) AS shipment_count
        FROM staged_shipments ANTI JOIN staged_tiers USING (customer_id) GROUP BY customer_id
    ), near AS (
        SELECT customer_id, id, (a <> b)::INT AS distance
        FROM orphans JOIN listed ON levenshtein(a, b) <= if(strlen(a || b) = length(a || b), 1, 4)
        WHERE list_bool_or([
            left(a, i) = left(b, i) AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:]
                                         OR a[i + 2:] = b[i + 1:])
            FOR i IN range(length(a) + 1)])
    )
    SELECT customer_id, count(id) AS candidate_count,
           first(id ORDER BY distance, id) AS suggested_id, min(distance) AS distance,
           shipment_count
    FROM orphans LEFT JOIN near USING (customer_id) GROUP BY customer_id, shipment_count
"""

LINKED_CUSTOMER_ACCOUNTS = f"""
    WITH RECURSIVE claims AS (SELECT DISTINCT shipment_id, customer_id FROM ({valid_shipments_sql()})),
    links AS (
        SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
        FROM claims a JOIN claims b USING (shipment_id)
    ), reached (origin, customer_id) AS (
        SELECT here, here FROM links GROUP BY here HAVING here = min(there)
        UNION
        SELECT origin, there FROM reached JOIN links ON here = customer_id
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
"""

COST_OUTLIERS = """
    WITH centred AS (
        SELECT *, quantile_disc(shipping_cost, 0.5) OVER (PARTITION BY customer_id) AS median_cost
        FROM staged_shipments QUALIFY count(*) OVER (PARTITION BY customer_id) >= 10
    )
    SELECT shipment_id, customer_id, shipping_cost, median_cost,
           quantile_disc(abs(shipping_cost - median_cost), 0.5) OVER (PARTITION BY customer_id)
               AS median_deviation
    FROM centred
    QUALIFY median_deviation > 0 AND abs(shipping_cost - median_cost) > 10 * median_deviation
"""

OVERSTATED_SPEND = report(enriched(CANCELLED_STILL_COUNTED, VALID_TIER_HISTORY))

DUPLICATE_TIER_KEYS = f"""
    WITH records AS ({CLASSIFY_TIERS})
    SELECT customer_id, tier_updated_date::DATE AS tier_updated_date, count(*) + 1 AS copies,
           kept.source_row_number AS first_row, max(again.source_row_number) AS last_row,
           kept.tier AS kept_tier, bool_or(again.tier <> kept.tier) AS tiers_conflict
    FROM records kept JOIN records again USING (customer_id, tier_updated_date)
    WHERE kept.rejection_reason_code IS NULL
      AND again.rejection_reason_code = 'DUPLICATE_HISTORY_KEY'
    GROUP BY ALL
"""

REFUSED_FILE_FOLLOWUPS = f"""
    WITH files AS (SELECT * FROM tier_files JOIN ({TIER_FILE_GATE}) USING (file_id))
    SELECT bad.file_id, bad.file_name, bad.outcome, bad.first_error, good.file_id AS mended_file_id,
           (epoch_us(good.delivered_at) - epoch_us(bad.delivered_at)) / 3.6e9 AS hours_to_mend
    FROM (FROM files WHERE outcome <> 'accepted') bad
    ASOF LEFT JOIN (FROM files WHERE outcome = 'accepted') good
      ON bad.file_name = good.file_name AND bad.file_id < good.file_id
"""

LOOKALIKE_SHIPMENT_IDS = f"""
    SELECT comparable_id, count(*) AS copies,
           max(shipment_id) FILTER (place = 1) AS latest_shipment_id,
           sum(shipping_cost) AS counted_spend,
           sum(shipping_cost) FILTER (place > 1) AS excess_spend
    FROM (SELECT *, {_normalize_id_sql("shipment_id")} AS comparable_id,
                 row_number() OVER (PARTITION BY comparable_id ORDER BY load_order DESC) AS place
          FROM ({deduped_shipments_sql()}))
    GROUP BY comparable_id HAVING copies > 1
"""

IMPLAUSIBLE_SHIPMENT_DATES = f"""
    SELECT shipment_id, customer_id, shipping_cost, shipment_date, loaded_at,
           if(shipment_date > loaded_at, 'far_future', 'far_past') AS problem
    FROM ({deduped_shipments_sql()})
    WHERE shipment_date NOT BETWEEN loaded_at::DATE - INTERVAL 5 YEARS AND loaded_at::DATE + 31
"""

SPEND_AS_KNOWN = f"""
    WITH valid AS (
        SELECT *, left(shipment_date::VARCHAR, 7) AS year_month,
               left(loaded_at::VARCHAR, 7) AS arrived
        FROM ({valid_shipments_sql()})
    ), months AS (
        SELECT left(unnest(generate_series(date_trunc('month', min(loaded_at)), max(loaded_at),
                                           INTERVAL 1 MONTH))::VARCHAR, 7) AS known_by
        FROM shipment_feed
    ), contenders AS (
        SELECT *, load_order = max(load_order) OVER (PARTITION BY known_by, shipment_id) AS leads
        FROM valid JOIN months ON arrived <= known_by
    ), reports AS (
        SELECT year_month, known_by, sum(if(leads, shipping_cost, 0)) AS total_spend,
               count(*) FILTER (leads) AS shipment_count
        FROM contenders GROUP BY ALL
    )
    SELECT year_month, known_by, total_spend - lag(total_spend, 1, 0) OVER series AS spend_change,
           total_spend, shipment_count
    FROM reports WINDOW series AS (PARTITION BY year_month ORDER BY known_by)
    QUALIFY max(shipment_count) OVER series > 0
"""
