"""Tests that aggregates pushed down to a database match the results computed from files."""

import re
from datetime import date
from unittest.mock import patch

import pytest

from kpiloom.model import ROWS, TELECOM, Total
from kpiloom.operators.kpis import compute_kpis_wide
from kpiloom.plans import kpis, questions
from kpiloom.sources.database import Database, embedded_database
from kpiloom.sources.pushdown import TEXT_GROUPING_KEYS, DatabaseView
from kpiloom.sources.tables import read_table
from kpiloom.sources.views import FLAT_COLUMNS, read_incident_view
from tests.support import assert_rows, create_df, incident


@pytest.fixture(scope="module")
def flat(spark, awkward_dir):
    """Yield a database whose incident view has the published columns, including a precomputed flag."""
    with embedded_database(spark) as database:
        database.write(
            read_incident_view(spark, awkward_dir).select(FLAT_COLUMNS), TELECOM.view
        )
        yield database


@pytest.fixture
def only_totals():
    """Fail the test if it reads raw rows from a database or writes to one."""
    with patch.multiple(Database, read=None, write=None):
        yield


def test_ungrouped_kpis_are_pushed_down_and_match_file_results(
    spark, flat, awkward_dir, only_totals
):
    result_df = kpis.calculate_kpis(spark, flat.url, TELECOM)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedAggregates: \[COUNT\(\*\), SUM\(", plan)
    assert_rows(result_df, kpis.calculate_kpis(spark, awkward_dir, TELECOM).collect())
    assert not [
        key for key in spark.conf.getAll if key.startswith("spark.sql.catalog.")
    ]


@pytest.mark.parametrize("spellings_known", [True, False])
def test_string_keys_group_by_exact_match_and_sums_do_not_overflow(
    spark, flat, spellings_known
):
    teams = ["a", "a", "a ", "a  ", "A", "", " ", None]
    max_int = 2**31 - 1
    tickets_df = create_df(
        spark,
        "Team string, Fee decimal(3,1), n int",
        [(t, 99.9, max_int) for t in teams],
    )
    flat.write(tickets_df, f"tickets_{spellings_known}")
    view = DatabaseView.open(flat, f"tickets_{spellings_known}")
    formulas = {"tickets": ROWS, "fee": Total("sum", "fee"), "n": Total("sum", "n")}
    with patch.dict(TEXT_GROUPING_KEYS, clear=not spellings_known):
        by_team_df = compute_kpis_wide(view, formulas, ["team"])
    assert_rows(
        by_team_df,
        [("a", 2, 199.8, 2 * max_int), *((t, 1, 99.9, max_int) for t in teams[2:])],
    )
    assert_rows(compute_kpis_wide(view, formulas), [(8, 799.2, 8 * max_int)])
    with pytest.raises(LookupError, match="no table or view absent"):
        DatabaseView.open(flat, "absent")
