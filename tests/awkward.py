"""Small edge-case input tables with nulls, duplicates, ties, skew and misspellings.

All rows, including the questions and malformed dates, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from kpiloom.model import RETAIL, TELECOM
from tests.support import build_date_dimension, to_date_id, incident

LAST_DAY = date(2024, 11, 20)
YES_NO = ["Yes", "No", "No", "No", "No", "yes", "Yes ", "", None]
METRICS = [*TELECOM.formulas, *RETAIL.formulas]
QUESTIONS = [
    None,
    "",
    " \t",
    "\u00a0\u2003",
    "exit",
    "QUIT",
    "exit ",
    "Give me a SUMMARY",
    "our goal",
    "How is business performance?",
    "incidents that breached",
    "translate this",
    "mean resolution",
    "total cost of dispatch",
    "impact on customers",
    "customer count",
    "cost per incident",
    "cost-to-serve",
    "profit  margin",
    "Profit margin on sales",
    "shipping cost",
    "wholesales",
    "glossary",
    "profit",
    "café hours",
    "请看 İ opening hours 🙂",
    "x" * 9000 + " sales",
]
MALFORMED_DATES = [
    None,
    "",
    "n/a",
    "31-02-2023",
    "00-00-0000",
    "01-01-0000",
    "2024-11-30",
    "1-1-2024",
    "05-11-2024 ",
    "05-11-2024\n",
    "٠٥-١١-٢٠٢٤",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    return {
        # Omit one date from the date dimension in the middle of the busiest weeks.
        "dim_date": [
            row for row in build_date_dimension() if row["date"] != date(2024, 10, 30)
        ],
        "dim_site": _generate_sites(rng),
        "dim_vendortechnology": [
            {
                "vendortech_id": key,
                "vendor": vendor,
                "technology": rng.choice(["4G", "5G", None]),
            }
            for key, vendor in enumerate(
                ["Acme", "ACME", "Øst", "None", "", None, "Idle"], start=1
            )
        ],
        "fact_incident": _generate_incidents(rng),
        "sales_flat": _generate_sales(rng),
        "analyst_questions": _generate_questions(rng),
        "metric_requests": _generate_metric_requests(rng),
        "period_requests": _generate_period_requests(rng),
        "kpi_model": _generate_definitions(rng),
        "kpi_thresholds": _build_thresholds(),
        "approved_figures": _figures(rng),
        "followup_questions": _generate_followups(rng),
    }


def _day(rng: random.Random) -> date:
    return LAST_DAY - timedelta(rng.randrange(rng.choice([15, 70, 500])))


def _generate_sites(rng: random.Random) -> list[dict]:
    rows = [
        {
            "site_id": site_id,
            "zone": rng.choice(["North", "South", None]),
            "state_ut": rng.choice(
                ["Alder", "ALDER", "Alder ", "Ørve/Nord", "", "None", None]
            ),
            "circle": rng.choice(["C1", "C2", None]),
            "city": rng.choice(["Ash", "ash", "D'Or", None]),
            "site_type": rng.choice(["Mast", None]),
        }
        for site_id in [*range(1, 21), 2, 3]
    ]
    return [
        *rows,
        rows[0],
        {"site_id": 21, "zone": "Void", "state_ut": "Void", "circle": "Void"},
    ]


def _generate_incidents(rng: random.Random) -> list[dict]:
    def make_version(incident_id: int, version: int) -> dict:
        day = _day(rng)
        midnight = datetime(day.year, day.month, day.day)
        costs = [rng.choice([0, 10, 10, -10, 0.01, 2500.75, None]) for _ in range(4)]
        return {
            "incident_id": incident_id,
            "date_id": rng.choice([to_date_id(day)] * 20 + [None, -1]),
            "site_id": rng.choice([1] * 10 + [*range(2, 21), None, 999]),
            "vendortech_id": rng.choice([*range(1, 7)] * 3 + [None, 99]),
            "fault_id": rng.choice([1, 1, 2, None]),
            "fault_name": rng.choice(['line one\n"two", three', None]),
            "fault_category": rng.choice(["Power", "power ", "Radio", None]),
            "severity": rng.choice(["S1", "S2", "s2", "S2 ", None]),
            "resolution_type": rng.choice(["Reset", "Swap", None]),
            "resolution_minutes": rng.choice(
                [0, -5, 60, 60.1, 90, 125.5, 99999999.9, None]
            ),
            "sla_target_minutes": rng.choice([60, 120, None]),
            "sla_breach": rng.choice(YES_NO),
            "customers_impacted": rng.choice([0, 7, 1500, -1, None]),
            "dispatch_required": rng.choice(YES_NO),
            "dispatch_cost": costs[0],
            "estimated_operational_cost": costs[1],
            "estimated_service_impact_cost": costs[2],
            "estimated_total_incident_cost": costs[3],
            "repeat_fault": rng.choice(YES_NO),
            "escalation": rng.choice(YES_NO),
            "loaded_at": midnight
            + timedelta(rng.choice([0, 0, 1, 45]), microseconds=version),
        }

    ids = [*range(900), -(2**63), 2**63 - 1]
    rows = [
        make_version(key, version)
        for key in ids
        for version in range(rng.choice([1, 1, 1, 3]))
    ]
    after_last_day = {
        **make_version(1000, 0),
        "date_id": to_date_id(LAST_DAY + timedelta(3)),
        "site_id": 999,
    }
    keys_only = incident(1001, LAST_DAY, site_id=21, loaded_at=datetime(2024, 11, 1))
    rows += [after_last_day, keys_only]
    rows += rng.sample(rows, 60) + [rows[5]] * 40
    rng.shuffle(rows)
    return rows


def _generate_sales(rng: random.Random) -> list[dict]:
    amounts = [0, 10, 10, -10, 0.05, 1234.5, None]
    rows = [
        {
            "order_id": rng.choice(["bulk", "", None] + [f"o{rng.randrange(300)}"] * 3),
            "order_date": rng.choice(
                [f"{_day(rng):%d-%m-%Y}"] * 6 + [rng.choice(MALFORMED_DATES)]
            ),
            "market": rng.choice(["East", "East", "east", "West", None]),
            "region": rng.choice(["R1", "R2", None]),
            "country": rng.choice(["Arn", "Bel", None]),
            "state": rng.choice([*"abcdefghijklmnopqrst", None]),
            "segment": rng.choice(["Home", "Home ", "", None]),
            "category": rng.choice(["Desk", "Tech", None]),
            "sub_category": rng.choice(["Lamps", "Zips", "éclairs", "Tables", None]),
            "ship_mode": rng.choice(["Air", "Sea", None]),
            "order_priority": rng.choice(["High", None]),
            "sales": rng.choice(amounts),
            "profit": rng.choice([*amounts, -1234.5]),
            "quantity": rng.choice([1, -1, 2**31 - 1, None]),
            "shipping_cost": rng.choice(amounts),
            "discount": rng.choice([0, 0.2, 0.201, 0.4, 1, 1.001, -0.1, None]),
            "time_for_shipping": rng.choice([0, 1, 2, 2, 400, -1, None]),
        }
        for _ in range(800)
    ]
    dimension_cols = [
        "market",
        "region",
        "country",
        "state",
        "segment",
        "category",
        "sub_category",
    ]
    zero_sales_row = {
        **dict.fromkeys(dimension_cols, "Free"),
        "order_date": "29-02-2024",
        "sales": 0,
        "profit": -1,
    }
    return [
        *rows,
        *rows[:30],
        dict.fromkeys(dimension_cols, "Void"),
        zero_sales_row,
        {},
    ]


def _generate_questions(rng: random.Random) -> list[dict]:
    rows = [
        {
            "question_id": question_id,
            "session_id": rng.choice([0, rng.randrange(60), rng.randrange(60)]),
            "domain": rng.choice(["telecom", "retail"] * 4 + ["Retail", None]),
            "asked_at": datetime(
                rng.choice([2020, 2024, 2024, 2030]), rng.choice([8, 11]), 15
            ),
            "question": rng.choice(QUESTIONS),
            "tagged_metric": rng.choice(["sales", "other", None]),
        }
        for question_id in range(400)
    ]
    return rows + rng.sample(rows, 40)


def _generate_followups(rng: random.Random) -> list[dict]:
    fragments = [
        "State",
        "vendor",
        "fault category",
        "sub-category",
        "category",
        "market",
        "ship mode",
        "loss",
        "alder ",
        "ØRVE/NORD",
        "acme",
        "øst",
        "none",
        "free",
        "void",
        "🙂",
        "\n",
        *"abcxyz ",
    ]
    rows = [
        {
            "question_id": question_id,
            "domain": rng.choice(["telecom", "retail"] * 4 + ["Retail", None]),
            "asked_at": datetime(2024, 5, 1),
            "question": "".join(rng.choices(fragments, k=rng.randrange(5))) or None,
        }
        for question_id in range(400)
    ]
    return rows + rng.sample(rows, 40)


def _generate_metric_requests(rng: random.Random) -> list[dict]:
    names = [*METRICS, None, "", "Sales", "it's %s"]
    return [
        {
            "request_id": request_id,
            "domain": rng.choice(["telecom", "retail"] * 3 + ["Telecom", None]),
            "metric_names": rng.choice(
                [None, *(rng.choices(names, k=k) for k in (0, 1, 2, 40))]
            ),
        }
        for request_id in range(80)
    ]


def _generate_period_requests(rng: random.Random) -> list[dict]:
    def generate_bound() -> date | None:
        return rng.choice(
            [_day(rng)] * 6 + [LAST_DAY, date(1999, 1, 1), date(2099, 1, 1), None]
        )

    return [
        {
            "request_id": request_id,
            "aggregation": rng.choice(
                ["COUNT", "SUM", "AVG", "MIN", "MAX"] * 2 + ["sum", None]
            ),
            "measure_name": rng.choice(
                [*TELECOM.measures, "sla_breach_flag", "*", "zone", None]
            ),
            "start_date": generate_bound(),
            "end_date": generate_bound(),
        }
        for request_id in range(900)
    ]


def _generate_definitions(rng: random.Random) -> list[dict]:
    columns = [
        "sales",
        "discount",
        "dispatch_cost",
        "escalation_flag",
        "order_id",
        "Sales",
        None,
    ]
    formulas = [
        "profit/sales",
        " order_id  / quantity ",
        "dispatch_cost / incident_id",
        "sales / orders",
        "sales / profit / quantity",
        "sales /",
        "sales\t/ profit",
        "sales",
        None,
    ]
    kpi_types = [
        "count",
        "sum",
        "average",
        "rate",
        "calculated",
        "calculated",
        "SUM",
        None,
    ]
    return [
        {
            "metric": metric,
            "domain": rng.choice(["telecom", "retail", "retail", "payroll"]),
            "kpi_type": rng.choice(kpi_types),
            "source_column": rng.choice(columns),
            "formula": rng.choice(formulas),
            "business_meaning": rng.choice(["100% of $1 \\ {value}", None]),
            "interpretation": rng.choice(
                ["{value} and {value}: {status} {other} %s", "", None]
            ),
        }
        for metric in [*METRICS[1:], *(f"draft_{i}" for i in range(150))]
    ]


def _build_thresholds() -> list[dict]:
    rows = [
        ("sla_breach_rate", "lower_is_better", 0.1, 0.125),
        ("avg_resolution_time", "lower_is_better", 1e7, float("inf")),
        ("total_cost", "lower_is_better", float("nan"), 1.0),
        ("dispatch_cost", None, 1.0, 2.0),
        ("customers_impacted", "lower_is_better", 1.0, None),
        ("backlog", "lower_is_better", 1.0, 2.0),
    ]
    return [dict(zip(["metric", "direction", "good", "warning"], row)) for row in rows]


def _figures(rng: random.Random) -> list[dict]:
    invalid_values = [None, -1.0, float("nan"), float("inf")]
    return [
        {
            "figure_id": figure_id,
            "figure_set": rng.choice(["Plan", "plan", f"set {rng.randrange(200)}"]),
            "domain": rng.choice(["telecom", "retail"] * 3 + ["payroll"]),
            "metric": rng.choice([*METRICS, "Sales"]),
            "figure_year": rng.choice([None, 2023, 2024, 2030]),
            "expected": rng.choice([0.0, 1.0, 1000.0, 1000.0, *invalid_values]),
            "rel_tol": rng.choice([0.0, 0.5, 2.0, 2.0, *invalid_values]),
            "abs_tol": rng.choice([0.0, 1e15, *invalid_values]),
        }
        for figure_id in range(400)
    ]
