"""DuckDB SQL that states the business rules. The tests compare the queries with it."""

from tallyhaul.sources.expected_sql import PARSE_TIER_FILES, trim_to_null_sql


def parse_amount_sql(text: str) -> str:
    """SQL for a strictly parsed cost."""
    return rf"""CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9][0-9]?)?')
                     THEN try_cast({text} AS DECIMAL(10, 2)) END"""


def day(text: str) -> str:
    """SQL for a strictly parsed date."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]')
                     AND {text} >= '0001' THEN try_cast({text} AS DATE) END"""


def classified_shipments_sql(records: str = "FROM shipment_feed") -> str:
    """SQL for cleaned shipment records with their rejection code."""
    return f"""
        SELECT *, CASE WHEN shipment_id IS NULL THEN 'MISSING_SHIPMENT_ID'
                       WHEN shipment_date IS NULL THEN 'INVALID_SHIPMENT_DATE'
                       WHEN shipping_cost IS NULL THEN 'INVALID_SHIPPING_COST'
                       WHEN shipping_cost < 0 THEN 'NEGATIVE_SHIPPING_COST'
                       WHEN customer_id IS NULL THEN 'MISSING_CUSTOMER_ID'
                       WHEN status ILIKE 'cancelled' THEN 'CANCELLED_SHIPMENT'
                  END AS rejection_reason_code
        FROM (SELECT * REPLACE (nullif(trim(shipment_id, ' '), '') AS shipment_id,
                                nullif(trim(customer_id, ' '), '') AS customer_id,
                                {parse_amount_sql("trim(shipping_cost, ' ')")} AS shipping_cost,
                                {day("trim(shipment_date, ' ')")} AS shipment_date,
                                nullif(trim(status, ' '), '') AS status)
              FROM ({records}))
    """


def valid_shipments_sql(records: str = "FROM shipment_feed") -> str:
    """SQL for the valid shipment records, repeats included."""
    return f"SELECT * FROM ({classified_shipments_sql(records)}) WHERE rejection_reason_code IS NULL"


def deduped_shipments_sql(
    records: str = "FROM shipment_feed", key: str = "shipment_id"
) -> str:
    """SQL for the last valid record of each key."""
    return f"""SELECT * FROM ({valid_shipments_sql(records)})
               QUALIFY load_order = max(load_order) OVER (PARTITION BY {key})"""


def classified_tiers_sql(
    records: str = "FROM tier_feed", owner: str = "customer_id"
) -> str:
    """SQL for trimmed tier records with code and message. ``owner`` and the date are the key."""
    return f"""
        WITH trimmed AS (
            SELECT * REPLACE ({trim_to_null_sql("customer_id")} AS customer_id,
                              {trim_to_null_sql("customer_name")} AS customer_name,
                              {trim_to_null_sql("tier")} AS tier,
                              {trim_to_null_sql("tier_updated_date")} AS tier_updated_date)
            FROM ({records})
        ), faults AS (
            SELECT *, CASE
                WHEN customer_id IS NULL THEN ['MISSING_CUSTOMER_ID', 'missing customer_id']
                WHEN tier IS NULL OR tier NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum')
                    THEN ['INVALID_TIER', concat('invalid tier value ''', tier, '''')]
                WHEN tier_updated_date IS NULL
                    THEN ['MISSING_TIER_UPDATED_DATE', 'missing tier_updated_date']
                WHEN {day("tier_updated_date")} IS NULL
                    THEN ['INVALID_TIER_UPDATED_DATE',
                          concat('invalid tier_updated_date ''', tier_updated_date, '''')]
                END AS fault
            FROM trimmed
        ), verdicts AS (
            SELECT *, CASE
                WHEN fault IS NOT NULL
                    THEN [fault[1], concat('Row ', source_row_number, ': ', fault[2])]
                WHEN source_row_number > min(source_row_number) FILTER (fault IS NULL)
                                         OVER (PARTITION BY {owner}, tier_updated_date)
                    THEN ['DUPLICATE_HISTORY_KEY',
                          concat('Duplicate same-day history rows for customer_id ''',
                                 customer_id, ''' on ', tier_updated_date)]
                END AS verdict
            FROM faults
        )
        SELECT * EXCLUDE (fault, verdict),
               verdict[1] AS rejection_reason_code, verdict[2] AS error_message
        FROM verdicts
    """


def valid_tiers_sql(records: str = "FROM tier_feed", owner: str = "customer_id") -> str:
    """SQL for the typed tier records that are not rejected."""
    return f"""SELECT {owner}, customer_name, tier, tier_updated_date::DATE AS tier_updated_date
               FROM ({classified_tiers_sql(records, owner)}) WHERE rejection_reason_code IS NULL"""


def enriched(
    shipments: str = "FROM staged_shipments",
    history: str = "FROM staged_tiers",
    same_owner: str = "s.customer_id = h.customer_id",
) -> str:
    """SQL for shipments with their name, tier and month."""
    return f"""
        SELECT s.*, ifnull(h.customer_name, 'Unknown') AS customer_name,
               ifnull(h.tier, 'Unknown') AS tier, left(s.shipment_date::VARCHAR, 7) AS year_month
        FROM ({shipments}) s ASOF LEFT JOIN ({history}) h
          ON {same_owner} AND s.shipment_date >= h.tier_updated_date
    """


def report(enriched_shipments: str) -> str:
    """SQL for the spend per tier and month."""
    return f"""SELECT tier, year_month, sum(shipping_cost)::DECIMAL(12, 2) AS total_shipping_spend,
                      count(*) AS shipment_count
               FROM ({enriched_shipments}) GROUP BY ALL"""


SHIPMENT_COLUMNS = "shipment_id, customer_id, shipping_cost, shipment_date, status"

CLASSIFY_SHIPMENTS = f"""
    SELECT load_order, {SHIPMENT_COLUMNS}, rejection_reason_code FROM ({classified_shipments_sql()})
"""

DEDUP_SHIPMENTS = f"SELECT {SHIPMENT_COLUMNS} FROM ({deduped_shipments_sql()})"

CLASSIFY_TIERS = classified_tiers_sql()

TIER_REJECTION_REPORT = (
    f"SELECT * FROM ({CLASSIFY_TIERS}) WHERE rejection_reason_code IS NOT NULL"
)

VALID_TIER_HISTORY = valid_tiers_sql()

SPEND_BY_TIER_MONTH = report(enriched(DEDUP_SHIPMENTS, VALID_TIER_HISTORY))

SHIPMENT_REJECTION_REPORT = f"""
    SELECT load_order, {SHIPMENT_COLUMNS}, rejection_reason_code,
           'REJECTED: ' || shipment_id || CASE rejection_reason_code
               WHEN 'NEGATIVE_SHIPPING_COST'
                   THEN ': negative shipping_cost (' || shipping_cost || ')'
               WHEN 'MISSING_CUSTOMER_ID' THEN ': missing customer_id'
               WHEN 'CANCELLED_SHIPMENT' THEN ': cancelled shipment excluded'
           END AS description
    FROM shipment_feed
    JOIN (SELECT load_order, rejection_reason_code FROM ({CLASSIFY_SHIPMENTS})) USING (load_order)
    WHERE rejection_reason_code IS NOT NULL ORDER BY load_order
"""

CLASSIFIED_FILE_RECORDS = classified_tiers_sql(PARSE_TIER_FILES, "file_id, customer_id")

TIER_FILE_GATE = f"""
    SELECT file_id, outcome, rows_read, rows_rejected,
           if(outcome = 'accepted', rows_read, 0) AS rows_written, first_error
    FROM (
        SELECT file_id, count(source_row_number) AS rows_read,
               count(rejection_reason_code) AS rows_rejected,
               arg_min(error_message, source_row_number) AS first_error,
               CASE WHEN count(source_row_number) = 0 THEN 'empty'
                    WHEN bool_or(length(customer_name) > 200 OR length(customer_id) > 50
                                 OR length(tier) > 50 OR length(tier_updated_date) > 50)
                        THEN 'too_long'
                    WHEN count(rejection_reason_code) > 0 THEN 'rejected'
                    ELSE 'accepted' END AS outcome
        FROM tier_files LEFT JOIN ({CLASSIFIED_FILE_RECORDS}) USING (file_id) GROUP BY file_id)
"""
