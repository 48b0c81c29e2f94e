"""DuckDB SQL for the expected results of the view and extract jobs."""

from kpiloom.plans.shared_sql import INCIDENTS, LATEST_INCIDENT_DAY, ORDER_LINES

FLAT_INCIDENTS = f"""
SELECT date_id, date, year, quarter, month_number, month_name, month_short, year_month,
    site_id, zone, state_ut, circle, city, site_cluster, site_type,
    vendortech_id, vendor, technology,
    incident_id, fault_id, fault_name, fault_category, network_layer, fault_type, severity,
    resolution_type, resolution_minutes, sla_target_minutes, sla_breach_flag, customers_impacted,
    dispatch_required, dispatch_cost, estimated_operational_cost, estimated_service_impact_cost,
    estimated_total_incident_cost, repeat_fault, escalation
FROM {INCIDENTS}
"""

INCIDENT_FLAT_VIEW = FLAT_INCIDENTS

SALES_FLAT_VIEW = (
    f"SELECT * EXCLUDE (order_day) REPLACE (order_day AS order_date) FROM {ORDER_LINES}"
)

MODEL_EXTRACT = f"""
SELECT incident_id, date, state_ut, city, zone, vendor, technology, severity, fault_category,
    resolution_type, resolution_minutes, customers_impacted, dispatch_cost,
    estimated_total_incident_cost, sla_breach_flag, repeat_fault_flag, escalation_flag
FROM {INCIDENTS}
"""

INCIDENT_LOCATIONS = f"""
SELECT incident_id, date, site_id, state_ut, city, vendor, technology FROM {INCIDENTS}
"""

INCIDENT_FLAGS = """
SELECT incident_id, sla_breach, repeat_fault, escalation, dispatch_required,
    if(sla_breach = 'Yes', 1, 0) AS sla_breach_flag,
    if(repeat_fault = 'Yes', 1, 0) AS repeat_fault_flag,
    if(escalation = 'Yes', 1, 0) AS escalation_flag,
    if(dispatch_required = 'Yes', 1, 0) AS dispatch_required_flag
FROM fact_incident
"""

INCIDENTS_BETWEEN = f"{MODEL_EXTRACT} WHERE year(date) = 2024"

CURRENT_WEEK_BREACHES = f"""
SELECT incident_id, date, site_id, state_ut, vendor, fault_category, severity,
    (resolution_minutes - sla_target_minutes)::DOUBLE AS minutes_over
FROM {INCIDENTS}
WHERE sla_breach = 'Yes' AND date >= {LATEST_INCIDENT_DAY} - 6
"""
