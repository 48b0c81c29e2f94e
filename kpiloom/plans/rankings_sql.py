"""DuckDB reference queries for the ranking jobs."""

from kpiloom.plans.shared_sql import (
    BREACH_RATE,
    CONTRIBUTOR_LABEL,
    CONTRIBUTOR_LIST,
    DOMAINS,
    INCIDENTS,
    SIGNED_MONEY_DISPLAY,
    rankings,
    union,
)

_HEADLINE = f"if(rank = 1, 'Lowest Profit Subcategory: ' || {CONTRIBUTOR_LABEL}, NULL) AS headline"

BEST_SELLING_MARKETS = f"""
SELECT rank, member AS market, value, display
FROM {rankings("retail")} WHERE diagnostic = 'top_sales_market'
"""

LEAST_PROFITABLE_SUB_CATEGORIES = f"""
SELECT rank, member AS sub_category, value, display
FROM {rankings("retail")} WHERE diagnostic = 'bottom_profit_subcategory'
"""

LOSS_HEADLINE = f"""
SELECT member AS sub_category, value, display, {_HEADLINE}
FROM {rankings("retail")} WHERE diagnostic = 'bottom_profit_subcategory' AND rank = 1
"""

LOSS_HEADLINES_BY_TERRITORY = f"""
SELECT country, state, rank, member AS sub_category, value, display, {_HEADLINE}
FROM {rankings("retail", "country", "state")} WHERE diagnostic = 'bottom_profit_subcategory'
"""

TOP_COST_SITES_BY_STATE = f"""
SELECT state_ut,
    (row_number() OVER (PARTITION BY state_ut ORDER BY value DESC NULLS LAST, site_id))::INT
        AS rank,
    site_id, value, {SIGNED_MONEY_DISPLAY} AS display
FROM (
    SELECT state_ut, site_id, sum(estimated_total_incident_cost)::DOUBLE AS value
    FROM {INCIDENTS} GROUP BY ALL
) QUALIFY rank <= 3
"""

BREACH_DIAGNOSTICS = f"SELECT * FROM {rankings('telecom')}"

MONTHLY_BREACH_DIAGNOSTICS = f"""
SELECT year_month, diagnostic, rank, member AS category, value, display
FROM {rankings("telecom", "year_month")}
"""

RETAIL_DIAGNOSTICS = f"SELECT * FROM {rankings('retail')}"

RETAIL_DIAGNOSTICS_BY_SEGMENT = (
    f"SELECT * EXCLUDE (dimension) FROM {rankings('retail', 'segment')}"
)

CONTRIBUTOR_DISPLAYS = union(
    f"SELECT '{domain}' AS domain, diagnostic, rank, member, display FROM {rankings(domain)}"
    for domain in DOMAINS
)

CONTRIBUTOR_TABLE = union(
    f"""SELECT '{domain}' AS domain, '{name}' AS diagnostic, '{dimension}' AS dimension,
        {CONTRIBUTOR_LIST} AS contributors
    FROM {rankings(domain)} r WHERE r.diagnostic = '{name}'"""
    for domain, (_, _, definitions) in DOMAINS.items()
    for name, (dimension, *_) in definitions.items()
)

VENDOR_RANK_MOVEMENT = f"""
WITH league AS (
    SELECT *, (row_number() OVER (
        PARTITION BY state_ut, month_start ORDER BY sla_breach_rate DESC, vendor NULLS LAST
    ))::INT AS rank
    FROM (
        SELECT state_ut, date_trunc('month', date)::DATE AS month_start, vendor,
            {BREACH_RATE} AS sla_breach_rate
        FROM {INCIDENTS} GROUP BY ALL
    )
)
SELECT c.*, p.rank AS previous_rank, p.rank - c.rank AS movement
FROM league c LEFT JOIN league p ON p.state_ut IS NOT DISTINCT FROM c.state_ut
    AND p.vendor IS NOT DISTINCT FROM c.vendor AND p.month_start = c.month_start - INTERVAL 1 MONTH
"""
