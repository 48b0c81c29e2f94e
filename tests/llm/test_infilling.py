"""Test boundary sets against plain lists and fill-in-the-middle against a regex reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from kpiloom.llm import jobs, jobs_sql
from kpiloom.llm.boundaries import (
    CONTAINER_SPAN,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from kpiloom.llm.infilling import (
    Sentinels,
    fill_in_middle,
    restore_original_text,
    find_unit_boundaries,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_matches_duckdb, assert_rows

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S*\s|\S+",
    "character": r"(?s).",
}


def brute_force_infill(doc_id, text, unit, percent):
    text = text or ""
    doc_hash = hashlib.sha256(f"3:{'' if doc_id is None else doc_id}".encode())
    draws = [
        int(doc_hash.hexdigest()[offset : offset + 8], 16) for offset in range(0, 32, 8)
    ]
    units = re.findall(UNIT_PATTERNS[unit], text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    fim_format = "spm" if draws[3] % 100 < 50 else "psm"
    context = (
        f"<S>{suffix}<P>{prefix}" if fim_format == "spm" else f"<P>{prefix}<S>{suffix}"
    )
    return (
        doc_id,
        len(units),
        fim_format,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
        text,
    )


def test_boundary_set_chooses_container_by_density_and_selects_by_rank():
    draws = np.random.default_rng(0).random(CONTAINER_SPAN)
    masks = [
        draws < 0.01,
        draws < 0,
        draws < 0.2,
        np.repeat(draws[:256] < 0.5, 256),
        draws < 1,
    ]
    boundaries = BoundarySet([*masks, np.array([False, True])])
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        ArrayContainer,
    ]
    assert [type(container) for container in boundaries.containers] == expected_types
    members = [*np.flatnonzero(np.concatenate(masks)), 5 * CONTAINER_SPAN + 1]
    assert [boundaries.select(rank) for rank in range(len(boundaries))] == members
    with pytest.raises(IndexError):
        boundaries.select(len(members))


@pytest.mark.parametrize("length", range(CONTAINER_SPAN - 2, CONTAINER_SPAN + 2))
@pytest.mark.parametrize("ending", ["", "\n", "\n\n🙂"])
def test_finds_boundaries_at_container_edges(length, ending):
    text = "é" * length + ending
    boundaries = find_unit_boundaries(text, "line")
    expected = [0, *(line.end() for line in re.finditer(UNIT_PATTERNS["line"], text))]
    assert [boundaries.select(rank) for rank in range(len(boundaries))] == expected


@pytest.mark.parametrize(
    ("unit", "percent"), [("line", 100), ("word", 70), ("character", 100)]
)
def test_examples_match_reference_and_round_trip(spark, unit, percent):
    rng = random.Random(1)
    fragments = ["\n", "\r\n", " ", "a", "é", "🙂", " ", "<", "<P", "S>", "M>", ">"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a\n<M>\nb",
        "x" * 200_000,
        "ab é\n" * 90_000 + "\n" * 70_000,
    ]
    rows = [
        *enumerate(texts, start=-5),
        *[(None, "no\nid\nat all")] * 2,
        (0, "same\nid"),
    ]
    examples_df = fill_in_middle(
        with_conflicting_columns(documents(spark, rows)), unit, percent, seed=3
    )
    expected = [brute_force_infill(*row, unit, percent) for row in rows]
    assert {fim_format for _, _, fim_format, *_ in expected} == {"plain", "psm", "spm"}
    assert_rows(examples_df.withColumn("restored", restore_original_text()), expected)


def test_report_matches_reference_sql_in_one_pass_without_shuffle(spark, sample_dir):
    report_df = jobs.infilling_examples(spark, sample_dir)
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1
    assert_matches_duckdb(report_df, sample_dir, jobs_sql.INFILLING_EXAMPLES)


def test_handles_custom_sentinels_and_empty_input(spark):
    sentinels = Sentinels("[before]", "[after]", "[gap]")
    examples_df = fill_in_middle(
        documents(spark, [(1, "a\n<M>\nb\n")]), sentinels=sentinels
    )
    assert_rows(
        examples_df.select(restore_original_text(sentinels=sentinels)),
        [("a\n<M>\nb\n",)],
    )
    assert "[gap]" in examples_df.first().text
    assert fill_in_middle(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="overlap"):
        Sentinels("|a|", "|b|", "|c|")
