"""DuckDB reference queries for the question jobs."""

from kpiloom.plans.shared_sql import DOMAINS, RETAIL_KPIS, TELECOM_KPIS, findings, union

_QUESTIONS = "(SELECT DISTINCT *, lower(question) AS text FROM analyst_questions)"

# Each domain's questions with the first matching routing rule and that rule's KPIs.
ROUTED_TELECOM = f"""(
    SELECT *, CASE
        WHEN regexp_matches(text,
            'service assurance|business performance|summary|management|focus|priority') THEN 1
        WHEN regexp_matches(text, 'incident count|total incident|incidents') THEN 2
        WHEN regexp_matches(text,
            'sla|breach|vendor|tejas|zte|nokia|goa|bihar|uttarakhand|optical network'
            || '|power & environment|access equipment|field engineer|hire|replace') THEN 3
        WHEN contains(text, 'resolution') THEN 4
        WHEN contains(text, 'dispatch') THEN 5
        WHEN contains(text, 'customer') AND contains(text, 'impact') THEN 6
        WHEN contains(text, 'cost per incident') THEN 7
        WHEN regexp_matches(text, 'cost-to-serve|cost to serve|total cost') THEN 8 END AS rule,
        [
            {list(TELECOM_KPIS)}, ['incident_count'], ['sla_breach_rate'], ['avg_resolution_time'],
            ['dispatch_cost'], ['customers_impacted'], ['cost_per_incident'], ['total_cost']
        ][rule] AS metric_names
    FROM {_QUESTIONS} WHERE domain = 'telecom'
)"""

ROUTED_RETAIL = f"""(
    SELECT *, CASE
        WHEN contains(text, 'business performance') THEN 1
        WHEN contains(text, 'profit margin') THEN 2
        WHEN contains(text, 'shipping cost') THEN 3
        WHEN contains(text, 'sales') THEN 4
        WHEN regexp_matches(text, 'tables|subcategory|lose money|loss') THEN 5
        WHEN contains(text, 'profit') THEN 6 END AS rule,
        [
            {list(RETAIL_KPIS)}, ['profit_margin'], ['shipping_cost'], ['sales'], ['profit'],
            ['profit']
        ][rule] AS metric_names
    FROM {_QUESTIONS} WHERE domain = 'retail'
)"""

_ROUTE_COLUMNS = """
    question_id, rule, rule IS NOT NULL AS matched, array_to_string(metric_names, ',') AS metrics"""

TELECOM_QUESTION_ROUTES = f"SELECT {_ROUTE_COLUMNS} FROM {ROUTED_TELECOM}"
RETAIL_QUESTION_ROUTES = f"SELECT {_ROUTE_COLUMNS} FROM {ROUTED_RETAIL}"

TELECOM_ANALYST_ANSWERS = f"""
SELECT question_id, rule, metric, value FROM {ROUTED_TELECOM}
LEFT JOIN {findings("telecom")} ON list_contains(metric_names, metric) AND value IS NOT NULL
"""

RETAIL_ANALYST_ANSWERS = f"""
SELECT question_id, rule, metric, value, display FROM {ROUTED_RETAIL}
LEFT JOIN {findings("retail")} ON list_contains(metric_names, metric) AND value IS NOT NULL
"""

ANALYST_SESSION_OUTCOMES = rf"""
SELECT session_id,
    count(*) FILTER (exits = 0 AND NOT is_blank) AS asked,
    count(*) FILTER (exits = 0 AND is_blank) AS blank,
    greatest(count(*) FILTER (exits > 0) - 1, 0) AS ignored,
    max(exits) > 0 AS ended
FROM (
    SELECT session_id,
        regexp_full_match(coalesce(question, ''), '[\x09-\x0D\x85\p{{Z}}]*') AS is_blank,
        count(*) FILTER (text IN ('exit', 'quit'))
            OVER (PARTITION BY session_id ORDER BY asked_at, question_id) AS exits
    FROM {_QUESTIONS}
) GROUP BY session_id
"""

UNANSWERED_QUESTION_TERMS = f"""
SELECT term, count(*) FILTER (rule IS NULL) AS unrouted, count(rule) AS routed,
    count(DISTINCT session_id) FILTER (rule IS NULL) AS sessions,
    unrouted / count(*) AS unrouted_share
FROM (
    SELECT session_id, rule, unnest(list_distinct(regexp_extract_all(text, '[a-z]+'))) AS term
    FROM {ROUTED_RETAIL}
) GROUP BY term HAVING unrouted > 0
"""

# (domain, dimension, KPI, sort order, keyword pattern) for each ranking, in order of precedence.
_RANKING_TOPICS = [
    ("telecom", "state_ut", "sla_breach_rate", "DESC", "state"),
    ("telecom", "vendor", "sla_breach_rate", "DESC", "vendor"),
    ("telecom", "fault_category", "sla_breach_rate", "DESC", "fault category"),
    (
        "retail",
        "sub_category",
        "profit",
        "ASC",
        "subcategory|sub-category|lose money|loss",
    ),
    ("retail", "category", "profit", "DESC", "category"),
    ("retail", "market", "sales", "DESC", "market"),
    ("retail", "ship_mode", "shipping_cost", "DESC", "ship mode"),
]
_TOPIC_RANKINGS = union(
    f"""SELECT {topic_index} AS topic, '{domain}' AS domain, '{dimension}' AS dimension,
        '{metric}' AS metric, '{keyword_pattern}' AS cues, {dimension} AS member, count(*) AS n,
        {DOMAINS[domain][1][metric]} AS value,
        (row_number() OVER (ORDER BY value {sort_order}, member NULLS LAST))::INT AS rank
    FROM {DOMAINS[domain][0]} GROUP BY {dimension} HAVING value IS NOT NULL"""
    for topic_index, (
        domain,
        dimension,
        metric,
        sort_order,
        keyword_pattern,
    ) in enumerate(_RANKING_TOPICS)
)

CONTRIBUTOR_ANSWERS = rf"""
SELECT source, question_id, domain, dimension, metric, member, rank, value FROM (
    SELECT *, regexp_matches(lower(question), cues) AS cued,
        (regexp_matches(member, '[^\s\v\x85\pZ]') AND contains(lower(question), lower(member)))
            IS TRUE AS named
    FROM (
        SELECT 'analyst_questions' AS source, question_id, domain, question FROM analyst_questions
        UNION SELECT 'followup_questions', question_id, domain, question FROM followup_questions
    ) JOIN {_TOPIC_RANKINGS} USING (domain)
) WHERE cued OR named
QUALIFY row_number() OVER (
    PARTITION BY source, question_id ORDER BY cued DESC, topic, if(named, n, 0) DESC, rank) = 1
"""
