"""The declared schema of each input table."""

SCHEMAS = {
    "fact_incident": """
        incident_id bigint, date_id bigint, site_id bigint, vendortech_id bigint,
        fault_id bigint, fault_name string, fault_category string, network_layer string,
        fault_type string, severity string, resolution_type string,
        resolution_minutes decimal(9,1), sla_target_minutes int, sla_breach string,
        customers_impacted bigint, dispatch_required string, dispatch_cost decimal(12,2),
        estimated_operational_cost decimal(14,2), estimated_service_impact_cost decimal(14,2),
        estimated_total_incident_cost decimal(14,2), repeat_fault string, escalation string,
        loaded_at timestamp_ntz
    """,
    "dim_date": """
        date_id bigint, date date, year int, quarter int, month_number int, month_name string,
        month_short string, year_month string
    """,
    "dim_site": """
        site_id bigint, zone string, state_ut string, circle string, city string,
        site_cluster string, site_type string
    """,
    "dim_vendortechnology": "vendortech_id bigint, vendor string, technology string",
    "sales_flat": """
        order_id string, order_date string, market string, region string, country string,
        state string, segment string, category string, sub_category string, ship_mode string,
        order_priority string, sales decimal(12,2), profit decimal(12,2), quantity int,
        shipping_cost decimal(12,2), discount decimal(4,3), time_for_shipping int
    """,
    "analyst_questions": """
        question_id bigint, session_id bigint, domain string, asked_at timestamp_ntz,
        question string, tagged_metric string
    """,
    "followup_questions": """
        question_id bigint, domain string, asked_at timestamp_ntz, question string
    """,
    "metric_requests": "request_id bigint, domain string, metric_names array<string>",
    "period_requests": """
        request_id bigint, aggregation string, measure_name string, start_date date, end_date date
    """,
    "kpi_model": """
        metric string, domain string, kpi_type string, source_column string, formula string,
        business_meaning string, interpretation string
    """,
    "kpi_thresholds": "metric string, direction string, good double, warning double",
    "approved_figures": """
        figure_id bigint, figure_set string, domain string, metric string, figure_year int,
        expected double, rel_tol double, abs_tol double
    """,
}
