"""DuckDB reference queries for the brief, scorecard and fact sheet jobs."""

from kpiloom.plans.comparisons_sql import NETWORK_BREACH_COMPARISON
from kpiloom.plans.findings_sql import NETWORK_BREACH_FINDING, RANKED_RETAIL_FINDINGS
from kpiloom.plans.shared_sql import (
    CONTRIBUTOR_LIST,
    DOMAINS,
    HEADLINE,
    INCIDENTS,
    LATEST_INCIDENT_DAY,
    ORDER_LINES,
    RETAIL_RANKINGS,
    SCORECARD,
    TELECOM_RANKINGS,
    findings,
    rankings,
    union,
)

_TELECOM_PERIOD = f"""
    (SELECT min(date) FROM {INCIDENTS}) AS start_date, {LATEST_INCIDENT_DAY} AS end_date"""

_FACT_BLOCK_EXPR = """if(value IS NULL, 'Unavailable: No data available for this KPI.', concat_ws('\n',
    'Metric: ' || metric, 'Value: ' || display, 'Status: ' || status,
    'Business Meaning: ' || coalesce(business_meaning, 'None'),
    'Interpretation: ' || coalesce(interpretation, 'None'),
    'Headline: ' || coalesce(headline, 'None'), 'Diagnostics: ' || coalesce(lists, 'None'),
    'Comparison:', coalesce(comparison_text, 'None')))"""


def _contributor_lists_sql(ranking_names) -> str:
    return " || '; ' || ".join(
        f"coalesce({CONTRIBUTOR_LIST} FILTER (diagnostic = '{name}'), 'None')"
        for name in ranking_names
    )


TELECOM_EXECUTIVE_BRIEF = f"""
SELECT position, metric, f.value, f.status, {_TELECOM_PERIOD},
    change_pct, direction, top_state, top_vendor, top_fault
FROM {findings("telecom")} f LEFT JOIN ({NETWORK_BREACH_FINDING}) ON metric = 'sla_breach_rate'
"""

RETAIL_EXECUTIVE_BRIEF = f"""
SELECT position, metric, f.value, display, f.status,
    (SELECT min(order_day) FROM {ORDER_LINES}) AS start_date,
    (SELECT max(order_day) FROM {ORDER_LINES}) AS end_date, headline
FROM {findings("retail")} f LEFT JOIN ({RANKED_RETAIL_FINDINGS}) USING (metric)
"""

DOMAIN_SCORECARDS = union(
    f"SELECT '{domain}' AS domain, {SCORECARD} AS scorecard FROM {findings(domain)}"
    for domain in DOMAINS
)

STATE_SCORECARDS = f"""
SELECT state_ut, {SCORECARD} AS scorecard FROM {findings("telecom", "state_ut")} GROUP BY state_ut
"""

TELECOM_FACT_BLOCKS = f"""
SELECT position, metric, {_TELECOM_PERIOD}, {_FACT_BLOCK_EXPR} AS facts
FROM {findings("telecom")} LEFT JOIN (
    SELECT NULL AS headline, {_contributor_lists_sql(TELECOM_RANKINGS)} AS lists,
        (SELECT comparison_text FROM ({NETWORK_BREACH_COMPARISON})) AS comparison_text
    FROM {rankings("telecom")}
) ON metric = 'sla_breach_rate'
"""

RETAIL_FACT_SHEETS = f"""
SELECT segment, metric, {_FACT_BLOCK_EXPR} AS facts FROM (
    SELECT f.*, lists, if(metric = 'sales', worst, NULL) AS headline, NULL AS comparison_text
    FROM {findings("retail", "segment")} f JOIN (
        SELECT segment, {HEADLINE} AS worst, {_contributor_lists_sql(RETAIL_RANKINGS)} AS lists
        FROM {rankings("retail", "segment")} GROUP BY segment
    ) r ON r.segment IS NOT DISTINCT FROM f.segment
) WHERE metric IN ('sales', 'profit', 'shipping_cost')
"""
