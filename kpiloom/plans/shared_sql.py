"""Shared DuckDB SQL fragments used to define each job's expected result.

They are written out in full rather than derived from the models, so that the tests compare two
independent definitions.
"""

INCIDENTS = """(
    SELECT *,
        coalesce(sla_breach = 'Yes', false)::INT AS sla_breach_flag,
        coalesce(repeat_fault = 'Yes', false)::INT AS repeat_fault_flag,
        coalesce(escalation = 'Yes', false)::INT AS escalation_flag,
        coalesce(dispatch_required = 'Yes', false)::INT AS dispatch_required_flag
    FROM fact_incident
    JOIN dim_date USING (date_id)
    JOIN dim_site USING (site_id)
    JOIN dim_vendortechnology USING (vendortech_id)
)"""

LATEST_INCIDENT_DAY = f"(SELECT max(date) FROM {INCIDENTS})"

LATEST_INCIDENT_VERSIONS = """(
    SELECT * FROM fact_incident
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY loaded_at DESC) = 1
)"""

ORDER_LINES = """(
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            AND order_date NOT LIKE '%-0000'
        THEN try_strptime(order_date, '%d-%m-%Y')::DATE END AS order_day
    FROM sales_flat
)"""

HAS_INVALID_FLAG = """(
    sla_breach IN ('Yes', 'No') AND repeat_fault IN ('Yes', 'No')
    AND escalation IN ('Yes', 'No') AND dispatch_required IN ('Yes', 'No')
) IS NOT TRUE"""

TELECOM_DIMENSIONS = (
    "state_ut city zone vendor technology severity fault_category resolution_type"
).split()
RETAIL_DIMENSIONS = (
    "market region country state segment category sub_category ship_mode order_priority"
).split()

TELECOM_KPIS = {
    "incident_count": "count(incident_id)",
    "sla_breach_rate": "sum(sla_breach_flag)::DOUBLE / count(incident_id)",
    "avg_resolution_time": "sum(resolution_minutes)::DOUBLE / count(resolution_minutes)",
    "total_cost": "sum(estimated_total_incident_cost)::DOUBLE",
    "dispatch_cost": "sum(dispatch_cost)::DOUBLE",
    "customers_impacted": "sum(customers_impacted)::BIGINT",
    "cost_per_incident": "sum(estimated_total_incident_cost)::DOUBLE / count(incident_id)",
}

RETAIL_KPIS = {
    "sales": "sum(sales)::DOUBLE",
    "profit": "sum(profit)::DOUBLE",
    "profit_margin": "sum(profit)::DOUBLE / nullif(sum(sales)::DOUBLE, 0)",
    "average_order_value": "sum(sales)::DOUBLE / nullif(count(order_id), 0)",
    "orders": "count(*)",
    "quantity": "sum(quantity)::BIGINT",
    "avg_shipping_days": "sum(time_for_shipping)::DOUBLE / count(time_for_shipping)",
    "shipping_cost": "sum(shipping_cost)::DOUBLE",
}

BREACH_RATE = TELECOM_KPIS["sla_breach_rate"]
TELECOM_KPI_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in TELECOM_KPIS.items()
)
RETAIL_KPI_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in RETAIL_KPIS.items()
)

UNROUNDED_CHANGE = (
    "((current_value - previous_value) / nullif(previous_value, 0) * 100)"
)
CHANGE_COLUMNS = f"""
    printf('%.2f', {UNROUNDED_CHANGE})::DOUBLE AS change_pct,
    CASE WHEN abs({UNROUNDED_CHANGE}) < 1 THEN 'Stable'
        WHEN {UNROUNDED_CHANGE} > 0 THEN 'Increase'
        WHEN {UNROUNDED_CHANGE} < 0 THEN 'Decrease' END AS direction"""

DISPLAY_VALUE = """CASE
    WHEN metric IN ('incident_count', 'customers_impacted', 'orders', 'quantity')
        THEN format('{:,}', value::BIGINT)
    WHEN metric IN ('sla_breach_rate', 'profit_margin') THEN format('{:.2f}%', value * 100)
    WHEN metric = 'avg_resolution_time' THEN format('{:.2f} minutes', value)
    WHEN metric = 'avg_shipping_days' THEN format('{:.2f} days', value)
    ELSE format('₹{:,.2f}', value) END"""

METRIC_LABEL = """MAP {
    'incident_count': 'Total Incidents',
    'sla_breach_rate': 'SLA Breach Rate %',
    'avg_resolution_time': 'Average Resolution Time (minutes)',
    'total_cost': 'Total Cost-to-Serve',
    'dispatch_cost': 'Total Dispatch Cost',
    'customers_impacted': 'Customers Impacted',
    'cost_per_incident': 'Cost per Incident',
    'sales': 'Total Sales',
    'profit': 'Total Profit',
    'profit_margin': 'Profit Margin %',
    'average_order_value': 'Average Order Value',
    'orders': 'Total Orders',
    'quantity': 'Units Sold',
    'avg_shipping_days': 'Average Shipping Time (days)',
    'shipping_cost': 'Total Shipping Cost'
}[metric]"""

SCORECARD = f"""concat_ws('\n',
    '## Executive KPI Scorecard\n\n| KPI | Value | Status |\n|---|---:|---|',
    string_agg('| ' || {METRIC_LABEL} || ' | ' || display || ' | ' || status || ' |', '\n'
        ORDER BY position))"""

PERCENT_DISPLAY = "format('{:.2f}%', value * 100)"
SIGNED_MONEY_DISPLAY = "if(value < 0, '-', '') || format('₹{:,.2f}', abs(value))"

# Standard rankings: name -> (dimension, value expression, sort order, display expression).
TELECOM_RANKINGS = {
    "top_state": ("state_ut", BREACH_RATE, "DESC", PERCENT_DISPLAY),
    "top_vendor": ("vendor", BREACH_RATE, "DESC", PERCENT_DISPLAY),
    "top_fault": ("fault_category", BREACH_RATE, "DESC", PERCENT_DISPLAY),
}
RETAIL_RANKINGS = {
    "top_sales_market": ("market", "sum(sales)", "DESC", SIGNED_MONEY_DISPLAY),
    "top_profit_category": ("category", "sum(profit)", "DESC", SIGNED_MONEY_DISPLAY),
    "bottom_profit_subcategory": (
        "sub_category",
        "sum(profit)",
        "ASC",
        SIGNED_MONEY_DISPLAY,
    ),
    "top_shipping_cost_ship_mode": (
        "ship_mode",
        "sum(shipping_cost)",
        "DESC",
        SIGNED_MONEY_DISPLAY,
    ),
}

MEMBER_LIST = "string_agg(coalesce(member, 'None'), ', ' ORDER BY rank)"
CONTRIBUTOR_LABEL = "coalesce(member, 'None') || ' (' || display || ')'"
CONTRIBUTOR_LIST = f"string_agg({CONTRIBUTOR_LABEL}, ', ' ORDER BY rank)"
HEADLINE = f"""any_value('Lowest Profit Subcategory: ' || {CONTRIBUTOR_LABEL})
    FILTER (diagnostic = 'bottom_profit_subcategory' AND rank = 1)"""

DOMAINS = {
    "telecom": (INCIDENTS, TELECOM_KPIS, TELECOM_RANKINGS),
    "retail": (ORDER_LINES, RETAIL_KPIS, RETAIL_RANKINGS),
}


def rate_status_sql(rate: str) -> str:
    return f"""CASE WHEN {rate} <= 0.06::DOUBLE THEN 'Good'
        WHEN {rate} <= 0.10::DOUBLE THEN 'Warning' WHEN {rate} IS NOT NULL THEN 'Critical' END"""


def union(queries) -> str:
    return "(" + " UNION ALL ".join(f"({query})" for query in queries) + ")"


def kpi_rows_sql(domain: str, *group_cols: str, where: str = "true") -> str:
    """Build a long-format KPI subquery with ``group_cols``, position, metric and value."""
    source, kpis, _ = DOMAINS[domain]
    return union(
        f"""SELECT {_keys(group_cols)} {position} AS position, '{name}' AS metric,
            ({expr})::DOUBLE AS value
        FROM {source} WHERE {where} {_grouped(group_cols)}"""
        for position, (name, expr) in enumerate(kpis.items(), start=1)
    )


def findings(domain: str, *group_cols: str) -> str:
    """Extend ``kpi_rows_sql`` with display, status and the descriptions from ``kpi_model``."""
    return f"""(
        SELECT k.*, {DISPLAY_VALUE} AS display,
            CASE WHEN metric = 'sla_breach_rate' THEN {rate_status_sql("value")}
                WHEN value IS NOT NULL THEN 'Descriptive' END AS status,
            business_meaning,
            replace(replace(m.interpretation, '{{value}}', display), '{{status}}', status)
                AS interpretation
        FROM {kpi_rows_sql(domain, *group_cols)} k LEFT JOIN kpi_model m USING (metric)
    )"""


def rankings(domain: str, *group_cols: str) -> str:
    """Build a subquery of the first three members of each standard ranking.

    Its columns are ``group_cols``, diagnostic, dimension, rank, member, value and display.
    """
    source, _, definitions = DOMAINS[domain]
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    return union(
        f"""SELECT {_keys(group_cols)} '{name}' AS diagnostic, '{dimension}' AS dimension,
            (row_number() OVER ({partition_clause} ORDER BY value {sort_order} NULLS LAST, member NULLS LAST))
                ::INT AS rank,
            member, value, {display_expr} AS display
        FROM (
            SELECT {_keys(group_cols)} {dimension} AS member, ({value_expr})::DOUBLE AS value
            FROM {source} GROUP BY ALL
        ) QUALIFY rank <= 3"""
        for name, (
            dimension,
            value_expr,
            sort_order,
            display_expr,
        ) in definitions.items()
    )


def incident_windows_sql(window_days: int, *group_cols: str) -> str:
    """Build a subquery comparing each telecom KPI between the current and previous windows.

    Its columns are ``group_cols``, window_days, metric, both values and the change columns.
    """
    age_days = f"{LATEST_INCIDENT_DAY} - date"
    current_sql = kpi_rows_sql(
        "telecom", *group_cols, where=f"{age_days} < {window_days}"
    )
    previous_sql = kpi_rows_sql(
        "telecom",
        *group_cols,
        where=f"{age_days} BETWEEN {window_days} AND {2 * window_days - 1}",
    )
    return f"""(
        SELECT *, {CHANGE_COLUMNS} FROM (
            SELECT {_keys(group_cols)} {window_days} AS window_days, metric,
                coalesce(max(value) FILTER (is_current), if(metric = 'incident_count', 0, NULL))
                    AS current_value,
                max(value) FILTER (NOT is_current) AS previous_value
            FROM (
                SELECT *, true AS is_current FROM {current_sql}
                UNION ALL SELECT *, false FROM {previous_sql}
            ) GROUP BY {_keys(group_cols)} metric
        )
    )"""


def _keys(group_cols: tuple[str, ...]) -> str:
    return "".join(f"{key}, " for key in group_cols)


def _grouped(group_cols: tuple[str, ...]) -> str:
    return "GROUP BY ALL" if group_cols else ""
