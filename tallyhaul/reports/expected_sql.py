"""DuckDB SQL that states what the tier and spend analyses return. The tests compare the two."""

from tallyhaul.shipping.expected_sql import VALID_TIER_HISTORY, enriched


def _month_series_sql(table: str, day: str) -> str:
    return f"""SELECT unnest(generate_series(date_trunc('month', min({day})), max({day}),
                                             INTERVAL 1 MONTH))::DATE AS month FROM {table}"""


TIER_INTERVALS = """
    SELECT h.customer_id, h.customer_name, h.tier, h.tier_updated_date AS effective_from,
           later.tier_updated_date AS effective_to
    FROM staged_tiers h ASOF LEFT JOIN staged_tiers later
      ON h.customer_id = later.customer_id AND h.tier_updated_date < later.tier_updated_date
"""

TIER_SPELLS = """
    SELECT customer_id, min(tier_updated_date) AS spell_start, spell_end, tier,
           spell_end - min(tier_updated_date) AS days, count(*) AS versions
    FROM (SELECT *, (SELECT min(tier_updated_date) FROM staged_tiers
                     WHERE customer_id = h.customer_id AND tier <> h.tier
                       AND tier_updated_date > h.tier_updated_date) AS spell_end
          FROM staged_tiers h)
    GROUP BY customer_id, tier, spell_end
"""

_TIER_CHANGES = """
    SELECT h.customer_id, h.tier_updated_date AS change_date, earlier.tier AS from_tier,
           h.tier AS to_tier
    FROM staged_tiers h ASOF JOIN staged_tiers earlier
      ON h.customer_id = earlier.customer_id AND h.tier_updated_date > earlier.tier_updated_date
    WHERE h.tier <> earlier.tier
"""

TIER_TRANSITIONS = f"""
    SELECT left(change_date::VARCHAR, 7) AS year_month, from_tier, to_tier,
           CASE list_position(ladder, to_tier) > list_position(ladder, from_tier)
               WHEN true THEN 'upgrade' WHEN false THEN 'downgrade' END AS direction,
           count(*) AS transition_count, count(DISTINCT customer_id) AS customer_count
    FROM (SELECT *, ['Bronze', 'Silver', 'Gold', 'Platinum'] AS ladder FROM ({_TIER_CHANGES}))
    GROUP BY ALL
"""

MONTH_END_TIERS = f"""
    SELECT month, customer_id, arg_max(tier, tier_updated_date) AS tier
    FROM ({_month_series_sql("staged_tiers", "tier_updated_date")})
    JOIN staged_tiers ON tier_updated_date <= last_day(month) GROUP BY ALL
"""

TIER_HEADCOUNT_BY_MONTH = f"""
    SELECT left(month::VARCHAR, 7) AS year_month, tier, count(*) AS customer_count,
           count(shipped.customer_id) AS shipping_customers
    FROM ({MONTH_END_TIERS}) LEFT JOIN (
        SELECT DISTINCT customer_id, date_trunc('month', shipment_date)::DATE AS month
        FROM staged_shipments) shipped USING (customer_id, month)
    GROUP BY ALL
"""

TIER_CHANGE_IMPACT = f"""
    SELECT change.*, count(*) FILTER (shipment_date < change_date) AS shipments_before,
           sum(if(shipment_date < change_date, shipping_cost, 0)) AS spend_before,
           count(*) FILTER (shipment_date >= change_date) AS shipments_after,
           sum(if(shipment_date >= change_date, shipping_cost, 0)) AS spend_after
    FROM ({_TIER_CHANGES}) change LEFT JOIN staged_shipments s
      ON s.customer_id = change.customer_id AND shipment_date - change_date BETWEEN -90 AND 89
    GROUP BY ALL
"""

BACKDATED_TIER_RESTATEMENT = f"""
    SELECT shipment_id, old.customer_id, old.shipment_date, old.shipping_cost,
           old.tier AS old_tier, new.tier AS new_tier
    FROM ({enriched()}) old JOIN ({enriched(history=VALID_TIER_HISTORY)}) new USING (shipment_id)
    WHERE old.tier <> new.tier
"""

CURRENT_VS_HISTORICAL_TIER = f"""
    SELECT year_month, tier AS historical_tier, ifnull(latest, 'Unknown') AS current_tier,
           count(*) AS shipment_count, sum(shipping_cost) AS total_spend
    FROM ({enriched()}) LEFT JOIN (
        SELECT customer_id, arg_max(tier, tier_updated_date) AS latest
        FROM staged_tiers GROUP BY ALL) USING (customer_id)
    GROUP BY ALL
"""

TOP_CUSTOMERS = f"""
    SELECT tier, year_month,
           row_number() OVER (cell ORDER BY total_spend DESC, customer_id) AS spend_rank,
           customer_id, total_spend, shipment_count,
           total_spend / nullif(sum(total_spend) OVER cell, 0) AS share
    FROM (SELECT tier, year_month, customer_id, sum(shipping_cost) AS total_spend,
                 count(*) AS shipment_count
          FROM ({enriched()}) GROUP BY ALL)
    WINDOW cell AS (PARTITION BY tier, year_month) QUALIFY spend_rank <= 10
"""

SPEND_ROLLUP = f"""
    SELECT coalesce(year_month, quarter, year, 'all') AS period, ifnull(held, '(all)') AS tier,
           sum(shipping_cost) AS total_spend, count(*) AS shipment_count,
           count(DISTINCT customer_id) AS customer_count
    FROM (SELECT *, tier AS held, left(year_month, 4) AS year,
                 left(year_month, 4) || '-Q' || quarter(shipment_date) AS quarter
          FROM ({enriched()}))
    GROUP BY ROLLUP (year, quarter, year_month), ROLLUP (held) HAVING count(*) > 0
"""

SPEND_TREND = f"""
    WITH detail AS ({enriched()}), grid AS (
        SELECT unnest((SELECT list(DISTINCT tier) FROM detail)) AS tier,
               left(month::VARCHAR, 7) AS year_month
        FROM ({_month_series_sql("staged_shipments", "shipment_date")})
    )
    SELECT *, total_spend - lag(total_spend) OVER series AS monthly_change,
           lag(total_spend, 12) OVER series AS prior_year_spend,
           sum(total_spend) OVER (PARTITION BY tier, left(year_month, 4) ORDER BY year_month)
               AS year_to_date
    FROM (SELECT tier, year_month, ifnull(sum(shipping_cost), 0) AS total_spend
          FROM grid LEFT JOIN detail USING (tier, year_month) GROUP BY ALL)
    WINDOW series AS (PARTITION BY tier ORDER BY year_month)
"""

SPEND_BRIDGE = f"""
    WITH new AS (
        SELECT customer_id, tier, date_trunc('month', shipment_date)::DATE AS month,
               sum(shipping_cost) AS now
        FROM ({enriched()}) GROUP BY ALL
    ), old AS (
        SELECT customer_id, tier, (month + INTERVAL 1 MONTH)::DATE AS month, now AS was FROM new
    ), pairs AS (
        SELECT *, count(was) OVER customer > 0 AS shipped, count(now) OVER customer > 0 AS ships
        FROM new FULL JOIN old USING (customer_id, tier, month)
        WHERE month > (SELECT min(month) FROM new) AND month <= (SELECT max(month) FROM new)
        WINDOW customer AS (PARTITION BY customer_id, month)
    )
    SELECT tier, left(month::VARCHAR, 7) AS year_month, ifnull(sum(was), 0) AS previous_spend,
           ifnull(sum(now - was), 0) AS retained_change,
           ifnull(sum(now) FILTER (was IS NULL AND shipped), 0) AS moved_in,
           ifnull(sum(now) FILTER (NOT shipped), 0) AS started,
           ifnull(sum(was) FILTER (now IS NULL AND ships), 0) AS moved_out,
           ifnull(sum(was) FILTER (NOT ships), 0) AS stopped, ifnull(sum(now), 0) AS total_spend
    FROM pairs GROUP BY ALL
"""

TRAILING_CUSTOMER_SPEND = f"""
    SELECT day.*, sum(s.shipping_cost) AS trailing_spend, count(*) AS trailing_count
    FROM (SELECT customer_id, shipment_date, tier, sum(shipping_cost) AS day_spend
          FROM ({enriched()}) GROUP BY ALL) day
    JOIN staged_shipments s
      ON s.customer_id = day.customer_id AND day.shipment_date - s.shipment_date BETWEEN 0 AND 89
    GROUP BY ALL
"""
