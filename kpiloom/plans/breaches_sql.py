"""DuckDB reference queries for the non-iterative breach analysis jobs."""

from itertools import combinations

from kpiloom.plans.shared_sql import (
    BREACH_RATE,
    INCIDENTS,
    LATEST_INCIDENT_DAY,
    TELECOM_DIMENSIONS,
    union,
)

_SHARES = union(f"""SELECT '{name}' AS dimension, {name} AS category,
        count(*) FILTER (age >= 7) / (SELECT count(*) FROM recent WHERE age >= 7) AS w0,
        count(*) FILTER (age < 7) / (SELECT count(*) FROM recent WHERE age < 7) AS w1,
        avg(sla_breach_flag) FILTER (age >= 7) AS r0, avg(sla_breach_flag) FILTER (age < 7) AS r1
    FROM recent GROUP BY {name}""" for name in ("state_ut", "vendor", "fault_category"))

BREACH_CHANGE_ATTRIBUTION = f"""
WITH recent AS (
    SELECT * FROM (SELECT *, {LATEST_INCIDENT_DAY} - date AS age FROM {INCIDENTS}) WHERE age < 14
)
SELECT dimension, category, w0 AS previous_weight, w1 AS current_weight, r0 AS previous_rate,
    r1 AS current_rate, (w1 - w0) * (coalesce(r0, r1) + coalesce(r1, r0)) / 2 AS mix_effect,
    coalesce(r1 - r0, 0) * (w0 + w1) / 2 AS rate_effect
FROM {_SHARES} WHERE EXISTS (FROM recent WHERE age >= 7)
"""

_SINGLE_DIMENSION_RATES = union(
    f"SELECT '{name}' AS dimension, {name} AS value, {BREACH_RATE} AS rate FROM joined GROUP BY 2"
    for name in TELECOM_DIMENSIONS
)
_DIMENSION_PAIR_RATES = union(
    f"""SELECT '{a}' AS dimension_a, {a} AS value_a, '{b}' AS dimension_b, {b} AS value_b,
        count(*) AS incidents, {BREACH_RATE} AS sla_breach_rate
    FROM joined GROUP BY {a}, {b}"""
    for a, b in combinations(TELECOM_DIMENSIONS, 2)
)

BREACH_HOTSPOTS = f"""
WITH joined AS {INCIDENTS}, singles AS {_SINGLE_DIMENSION_RATES}
SELECT p.*, a.rate AS rate_a, b.rate AS rate_b,
    sla_breach_rate / (SELECT {BREACH_RATE} FROM joined) AS lift
FROM {_DIMENSION_PAIR_RATES} p
JOIN singles a ON a.dimension = dimension_a AND a.value IS NOT DISTINCT FROM value_a
JOIN singles b ON b.dimension = dimension_b AND b.value IS NOT DISTINCT FROM value_b
WHERE incidents >= 30 AND sla_breach_rate > greatest(0.10::DOUBLE, a.rate, b.rate)
"""

ESCALATION_BREACH_ASSOCIATION = f"""
SELECT vendor, severity,
    count(*) FILTER (escalation_flag = 1 AND sla_breach_flag = 1) AS both_count,
    count(*) FILTER (escalation_flag = 1 AND sla_breach_flag = 0) AS escalated_only,
    count(*) FILTER (escalation_flag = 0 AND sla_breach_flag = 1) AS breached_only,
    count(*) FILTER (escalation_flag = 0 AND sla_breach_flag = 0) AS neither_count,
    avg(escalation_flag) AS escalation_rate, avg(sla_breach_flag) AS sla_breach_rate,
    both_count * neither_count / nullif(escalated_only * breached_only, 0) AS odds_ratio
FROM {INCIDENTS} GROUP BY vendor, severity
"""
