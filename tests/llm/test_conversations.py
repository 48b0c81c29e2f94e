"""Test conversation repair against an exhaustive search. All chat turns are synthetic."""

import random
import tracemalloc
from itertools import product

import pytest

from kpiloom.llm import conversations, jobs
from kpiloom.llm.conversations import ConversationRepair
from kpiloom.llm.workspace import BATCH_BYTES_SETTING
from tests.llm.corpus import stored, with_conflicting_columns
from tests.llm.dialogue import compute_expected_audit, find_min_cost_repair, sort_turns
from tests.support import assert_rows, create_df

ROLES = ["system", "user", "assistant", "tool"]


def table(spark, chats: dict, id_type: str = "long"):
    rows = [(conv_id, *row) for conv_id, turns in chats.items() for row in turns]
    random.Random(0).shuffle(rows)
    schema = f"conv_id {id_type}, turn long, role string, text string"
    return with_conflicting_columns(create_df(spark, schema, rows))


def compute_expected_audits(chats: dict) -> list[tuple]:
    return [(conv_id, *compute_expected_audit(rows)) for conv_id, rows in chats.items()]


def generate_conversation(rng: random.Random, length: int) -> list[tuple]:
    texts = [
        None,
        " \t",
        "Again.",
        *(f"{n}{end}" for n in range(9) for end in ("", "?\n", "!")),
    ]
    turns = [None, *range(length)]
    roles = [*ROLES, *ROLES[1:3], None, "", "User", "admin"]
    return [
        (rng.choice(turns), rng.choice(roles), rng.choice(texts)) for _ in range(length)
    ]


def test_repair_matches_hand_computed_example(spark):
    chat = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hello!"),
        (5, "assistant", " "),
        (6, "user", "And then"),
        (7, "user", "Why?"),
    ]
    repair = ConversationRepair(
        table(spark, {"a": chat, "b": [(3, "user", "Well?")]}, "string")
    )
    expected_turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello!"),
        (2, "assistant", "Why?"),
    ]
    assert_rows(repair.turns(), [("a", *turn) for turn in expected_turns])
    assert_rows(
        repair.reports().drop("sha256"),
        [("a", 2, 1, 1, 1, 3, 9, "KDDKDDR"), ("b", 0, 0, 0, 0, 0, 2, "D")],
    )


def test_short_conversations_get_lexicographically_first_min_cost_repair(spark):
    turn_templates = list(product(ROLES, ["{}.", "{}", ""]))
    sequences = (
        sequence
        for length in (1, 2, 3)
        for sequence in product(turn_templates, repeat=length)
    )
    chats = {
        conv_id: [
            (turn, role, text.format(turn))
            for turn, (role, text) in enumerate(sequence)
        ]
        for conv_id, sequence in enumerate(sequences)
    }
    assert_rows(
        jobs.conversation_audits(table(spark, chats)), compute_expected_audits(chats)
    )


@pytest.mark.parametrize("memory_bytes", [1, 1000, 10**6])
def test_batch_boundaries_and_spills_do_not_affect_results(
    spark, configure, memory_bytes
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            BATCH_BYTES_SETTING: "300",
        }
    )
    rng = random.Random(1)
    chats = {
        2**62 + n: generate_conversation(rng, rng.randint(1, 30)) for n in range(60)
    }
    chats[None] = generate_conversation(rng, 9)
    repair = ConversationRepair(table(spark, chats), memory_bytes)
    assert_rows(
        repair.reports().drop("sha256"),
        [row[:-1] for row in compute_expected_audits(chats)],
    )
    expected = [
        (conv_id, position, *turn)
        for conv_id, rows in chats.items()
        for position, turn in enumerate(find_min_cost_repair(sort_turns(rows))[2])
    ]
    assert_rows(repair.turns(), expected)


def test_sample_audit_matches_reference_with_one_shuffle(spark, sample_dir):
    chats: dict[int, list] = {}
    rows = stored(sample_dir, "conv_id", "turn", "role", "text", table="conversations")
    for conv_id, *row in rows:
        chats.setdefault(conv_id, []).append(row)
    result_df = jobs.conversation_audits(
        jobs.read_corpus(spark, sample_dir, "conversations")
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert_rows(result_df, compute_expected_audits(chats))


def test_handles_long_texts_large_turn_numbers_and_empty_input(spark):
    long_text = "é " * 3_000_000 + "."
    chats = {1: [(None, "user", long_text), (2**62, "ai", "x."), (2**62 + 3, "u", "y")]}
    assert_rows(
        jobs.conversation_audits(table(spark, chats)), compute_expected_audits(chats)
    )
    assert ConversationRepair(table(spark, {})).edits().isEmpty()


def test_large_conversation_is_repaired_with_low_peak_memory():
    roles = ["assistant", *["user", "assistant"] * 10_000]
    rows = (
        conversations._TurnRow(n, role, f"{n:>999}.", None)
        for n, role in enumerate(roles)
    )
    tracemalloc.start()
    edits = conversations._find_min_cost_edits(
        rows, conversations._TransitionTable(), memory_bytes=100_000
    )
    edit_script = "".join(edit for edit, _ in edits)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert edit_script == "D" + "K" * 20_000
    assert peak_bytes < 1000 * len(roles) / 20
