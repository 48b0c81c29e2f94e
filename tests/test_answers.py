"""Test that answers address the requested dimension member and flag what the facts cannot support.

All questions in this module are synthetic.
"""

from datetime import datetime

import pytest

from kpiloom.operators import contributors
from kpiloom.operators.questions import NO_MATCH_MESSAGE
from kpiloom.plans.questions import contributor_answers, narrate_analyst_answers
from tests.support import assert_rows, create_df, incident, write_tables

TABLES_LOSS_ANSWER = "Tables has the lowest Profit of any subcategory, at -₹30.00."
BREACH_RATE_ANSWER = "SLA Breach Rate stood at 33.33%, rated Critical. This covers 2023-01-01 to 2023-01-01."
OTHER_PERIOD_NOTICE = (
    "No figure for that period is established; these cover the whole reporting period."
)
EXPECTED_ANSWER_PREFIXES = {
    ("retail", "Where do we lose money?"): TABLES_LOSS_ANSWER,
    ("retail", "Which sub-category makes a loss?"): TABLES_LOSS_ANSWER,
    ("retail", "Why did Tables lose money?"): (
        f"{TABLES_LOSS_ANSWER} No cause is established by the verified facts."
    ),
    ("retail", "What profit did LAMPS make?"): (
        "Lamps is number 2 of 2 for the lowest Profit by subcategory, at ₹50.00."
    ),
    ("retail", "Which market has the best profit margin?"): (
        "Profit Margin stood at 10.00%. This covers 2024-03-02 to 2024-03-02. "
        "The verified facts do not break this down by market."
    ),
    ("telecom", "How is Elm doing?"): (
        "Elm is number 2 of 2 for the highest SLA Breach Rate by state, at 0.00%."
    ),
    ("telecom", "Alder or Elm: which breaches more?"): (
        "Elm is number 2 of 2 for the highest SLA Breach Rate by state, at 0.00%."
    ),
    ("telecom", "Who is at the helm?"): NO_MATCH_MESSAGE,
    ("telecom", "Should we replace the vendor in Elm?"): (
        "Acme has the highest SLA Breach Rate of any vendor, at 33.33%. "
        "No such decision is established by the figures; they only show where to look."
    ),
    ("telecom", "Did slow repairs cause the breaches?"): (
        f"{BREACH_RATE_ANSWER} No cause is established by the verified facts."
    ),
    ("telecom", "Predict next month's breach rate."): (
        f"{BREACH_RATE_ANSWER} No forecast is established; the figures describe the reporting period only."
    ),
    (
        "telecom",
        "What was the breach rate last year?",
    ): f"{BREACH_RATE_ANSWER} {OTHER_PERIOD_NOTICE}",
    ("telecom", "Breaches since 3 May?"): f"{BREACH_RATE_ANSWER} {OTHER_PERIOD_NOTICE}",
}


@pytest.fixture(scope="module")
def asked_dir(spark, tmp_path_factory):
    order_line = {
        "order_date": "02-03-2024",
        "category": "Home",
        "market": "North",
        "sales": 100,
    }
    questions = [
        {
            "question_id": n,
            "asked_at": datetime(2024, 5, 1),
            "domain": domain,
            "question": text,
        }
        for n, (domain, text) in enumerate(EXPECTED_ANSWER_PREFIXES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("asked"),
        dim_site=[
            {"site_id": 1, "state_ut": "Alder"},
            {"site_id": 2, "state_ut": "Elm"},
        ],
        fact_incident=[incident(1, sla_breach="Yes"), *[incident(2, site_id=2)] * 2],
        sales_flat=[
            {**order_line, "sub_category": "Tables", "profit": -30},
            {**order_line, "sub_category": "Lamps", "profit": 50},
        ],
        analyst_questions=questions,
        followup_questions=questions[3:9] * 2,
    )


def test_first_paragraph_answers_the_question(spark, asked_dir):
    answers = narrate_analyst_answers(spark, asked_dir).orderBy("question_id").collect()
    assert [row.answer.split("\n\n")[0] for row in answers] == list(
        EXPECTED_ANSWER_PREFIXES.values()
    )


def test_prefers_dimension_keyword_then_mentioned_member_with_most_rows(
    spark, asked_dir
):
    answers_df = contributor_answers(spark, asked_dir).filter(
        "source = 'followup_questions'"
    )
    assert_rows(
        answers_df.drop("source", "domain"),
        [
            (3, "sub_category", "profit", "Lamps", 2, 50.0),
            (4, "market", "sales", "North", 1, 200.0),
            *(
                (question_id, "state_ut", "sla_breach_rate", "Elm", 2, 0.0)
                for question_id in (5, 6, 7)
            ),
            (8, "vendor", "sla_breach_rate", "Acme", 1, 1 / 3),
        ],
    )


@pytest.mark.parametrize("whole_names", [False, True])
@pytest.mark.parametrize("short_list", [0, contributors.SHORT_LIST])
def test_mention_matching_is_consistent_for_small_and_large_member_lists(
    spark, monkeypatch, short_list, whole_names
):
    monkeypatch.setattr(contributors, "SHORT_LIST", short_list)
    names = ["Elm", "ELM", "C++ (\\E)", "a.b", "Übel 5%", " ", None]
    texts = [
        "at the helm",
        "elms or elm?",
        "is c++ (\\e) a-b",
        "a.b\nübel 5%",
        "éelm",
        "",
        None,
    ]
    word_matches = [(1, "Elm"), (1, "ELM"), (2, names[2]), (3, "a.b"), (3, "Übel 5%")]
    substring_matches = [
        (question_id, name) for question_id in (0, 4) for name in ("Elm", "ELM")
    ]
    questions_df = create_df(
        spark, "question_id int, text string", list(enumerate(texts))
    )
    members_df = create_df(spark, "member string", [(name,) for name in names])
    mentions_df = contributors._find_mentions(
        questions_df, members_df, whole_names
    ).select("question_id", "member")
    assert_rows(
        mentions_df.distinct(),
        word_matches if whole_names else word_matches + substring_matches,
    )
