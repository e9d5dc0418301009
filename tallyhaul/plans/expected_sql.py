"""DuckDB reference SQL for the expected output of the write jobs when all checks pass."""

from tallyhaul.shipping.expected_sql import (
    DEDUP_SHIPMENTS,
    SHIPMENT_COLUMNS,
    TIER_FILE_GATE,
    VALID_TIER_HISTORY,
    classified_shipments_sql,
    enriched,
    deduped_shipments_sql,
    report,
    valid_shipments_sql,
)
from tallyhaul.sources.expected_sql import (
    ACCEPTED_ELEMENTS,
    FETCH_WITH_RETRIES,
    PARSE_FEED_PAGES,
    PARSE_TIER_FILES,
)

INGEST_SHIPMENTS = (
    f"SELECT {SHIPMENT_COLUMNS} FROM ({deduped_shipments_sql(PARSE_FEED_PAGES)})"
)

_DEDUPED_TIER_RECORDS = f"""
    SELECT records.* REPLACE (tier_updated_date::DATE AS tier_updated_date)
    FROM ({PARSE_TIER_FILES}) records JOIN ({TIER_FILE_GATE}) USING (file_id)
    WHERE outcome = 'accepted'
    QUALIFY file_id = max(file_id) OVER (PARTITION BY customer_id, records.tier_updated_date)
"""

INGEST_TIERS = (
    f"SELECT * EXCLUDE (file_id, source_row_number) FROM ({_DEDUPED_TIER_RECORDS})"
)

FULL_REFRESH = report(enriched(INGEST_SHIPMENTS, INGEST_TIERS))

_NUMBERED_RECORDS = f"""
    SELECT *, row_number() OVER (ORDER BY page_no, position) AS load_order
    FROM ({ACCEPTED_ELEMENTS}) JOIN ({FETCH_WITH_RETRIES}) USING (page_no)
"""

SPEND_LINEAGE = f"""
    SELECT shipment_id, shipping_cost, ifnull(tier, 'Unknown') AS tier,
           left(shipment_date::VARCHAR, 7) AS year_month, page_no, accepted_attempt AS attempt,
           position AS element_no, superseded_copies, tier_updated_date, file_id, source_row_number
    FROM (SELECT *, count(*) OVER copies - 1 AS superseded_copies
          FROM ({valid_shipments_sql(_NUMBERED_RECORDS)}) WINDOW copies AS (PARTITION BY shipment_id)
          QUALIFY load_order = max(load_order) OVER copies) s
    ASOF LEFT JOIN ({_DEDUPED_TIER_RECORDS}) h
      ON s.customer_id = h.customer_id AND shipment_date >= tier_updated_date
"""

REFRESH_COUNTS = f"""
    WITH clean AS (SELECT count(*) AS shipments FROM ({INGEST_SHIPMENTS}))
    SELECT 'extract_shipments' AS stage_name, 'success' AS status, count(*) AS rows_read,
           (FROM clean) AS rows_written, count(rejection_reason_code) AS rows_rejected,
           (SELECT sum(retry_count) FROM ({FETCH_WITH_RETRIES})) AS retry_count
    FROM ({classified_shipments_sql(PARSE_FEED_PAGES)})
    UNION ALL
    SELECT 'extract_customer_tiers', 'success', sum(rows_read),
           (SELECT count(*) FROM ({INGEST_TIERS})), sum(rows_rejected), 0
    FROM ({TIER_FILE_GATE})
    UNION ALL
    SELECT 'transform_data', 'success', shipments, shipments, 0, 0 FROM clean
    UNION ALL
    SELECT 'load_analytics', 'success', (FROM clean), count(*), 0, 0 FROM ({FULL_REFRESH})
"""

ENRICH_SHIPMENTS = f"SELECT {SHIPMENT_COLUMNS}, customer_name, tier FROM ({enriched()})"

PUBLISH_SPEND = f"{report(enriched())} ORDER BY year_month, tier"

UPSERT_SHIPMENTS = f"""
    WITH target AS (SELECT {SHIPMENT_COLUMNS} FROM staged_shipments),
         news AS ({DEDUP_SHIPMENTS} EXCEPT FROM target)
    SELECT *, if(shipment_id IN (SELECT shipment_id FROM target), 'updated', 'inserted') AS action
    FROM news
    UNION ALL
    SELECT *, 'unchanged' FROM target ANTI JOIN news USING (shipment_id)
"""

MERGE_TIER_HISTORY = f"""
    WITH news AS ({VALID_TIER_HISTORY} EXCEPT
                  SELECT customer_id, customer_name, tier, tier_updated_date FROM staged_tiers),
    merged AS (
        SELECT news.*, if(old.tier IS NULL, 'inserted', 'updated') AS action
        FROM news LEFT JOIN staged_tiers old USING (customer_id, tier_updated_date)
        UNION ALL BY NAME
        SELECT *, 'unchanged' AS action
        FROM staged_tiers ANTI JOIN news USING (customer_id, tier_updated_date)
    )
    SELECT customer_id, tier_updated_date AS effective_from,
           (SELECT min(later.tier_updated_date) FROM merged later
            WHERE later.customer_id = merged.customer_id
              AND later.tier_updated_date > merged.tier_updated_date) AS effective_to,
           customer_name, tier, action
    FROM merged
"""

_MERGED_HISTORY = (
    f"SELECT *, effective_from AS tier_updated_date FROM ({MERGE_TIER_HISTORY})"
)

MERGE_REFRESH = report(enriched(UPSERT_SHIPMENTS, _MERGED_HISTORY))

_REPAIRED_FEED = """
    SELECT * REPLACE (replace(shipment_date, '/', '-') AS shipment_date,
                      replace(shipping_cost, ',', '.') AS shipping_cost)
    FROM shipment_feed
"""

REPROCESS_REJECTIONS = f"""
    WITH valid AS ({valid_shipments_sql()})
    SELECT {SHIPMENT_COLUMNS}, load_order,
           if(shipment_id IN (SELECT shipment_id FROM valid), 'replaced', 'inserted') AS action
    FROM ({deduped_shipments_sql(_REPAIRED_FEED)}) ANTI JOIN valid USING (load_order)
"""

_MERGED_REPORT = report(enriched(UPSERT_SHIPMENTS))

REPORT_SNAPSHOT_DIFF = f"""
    SELECT 3 AS version, tier, year_month,
           CASE WHEN old.tier IS NULL THEN 'added' WHEN new.tier IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           old.total_shipping_spend AS old_spend, new.total_shipping_spend AS new_spend,
           old.shipment_count AS old_count, new.shipment_count AS new_count
    FROM ({PUBLISH_SPEND}) old FULL JOIN ({_MERGED_REPORT}) new USING (tier, year_month)
    WHERE old_spend IS DISTINCT FROM new_spend OR old_count IS DISTINCT FROM new_count
"""

INCREMENTAL_SPEND_REFRESH = f"""
    WITH changed AS (SELECT * FROM ({UPSERT_SHIPMENTS}) WHERE action <> 'unchanged'),
    touched AS (
        SELECT shipment_date FROM changed UNION
        SELECT shipment_date FROM staged_shipments SEMI JOIN changed USING (shipment_id)
    )
    SELECT *, year_month IN (SELECT left(shipment_date::VARCHAR, 7) FROM touched) AS recomputed
    FROM ({_MERGED_REPORT})
"""

MONTH_PARTITIONED_RELOAD = f"""
    SELECT left(shipment_date::VARCHAR, 7) AS year_month, count(*) AS shipment_count,
           sum(shipping_cost) AS total_spend, min(shipment_id) AS first_shipment_id,
           max(shipment_id) AS last_shipment_id
    FROM ({DEDUP_SHIPMENTS}) GROUP BY ALL
"""
