"""DuckDB reference SQL for testing the only model with an exact expected result."""

from tallyhaul.reports.expected_sql import MONTH_END_TIERS

TIER_MIX_PROJECTION = f"""
    WITH RECURSIVE held AS ({MONTH_END_TIERS}), observed AS (
        SELECT a.tier AS origin, b.tier AS target,
               count(*) / sum(count(*)) OVER (PARTITION BY a.tier) AS rate
        FROM held a JOIN held b
          ON a.customer_id = b.customer_id AND b.month = (a.month + INTERVAL 1 MONTH)::DATE
        GROUP BY a.tier, b.tier
    ), rates AS (
        FROM observed
        UNION ALL
        SELECT DISTINCT tier, tier, if(tier IN (SELECT origin FROM observed), 0, 1) FROM held
    ), projection (months_ahead, tier, expected_customers) AS (
        SELECT 0, tier, (count(*) FILTER (month = (SELECT max(month) FROM held)))::DOUBLE
        FROM held GROUP BY tier
        UNION ALL
        SELECT months_ahead + 1, target, sum(expected_customers * rate)
        FROM projection JOIN rates ON origin = tier WHERE months_ahead < 24
        GROUP BY months_ahead, target
    )
    FROM projection
"""
