"""Repair the structure of chat transcripts with minimum-cost edits.

A valid conversation is either empty, or an optional system turn followed by pairs of user and
assistant turns. Rows are partitioned by conversation, sorted by turn, and streamed through a dynamic
program over the four states of that grammar. The program carries its state across Arrow batches and
stores two bytes of backpointers per row. Very large conversations spill their rows and backpointers
to disk in blocks, and are backtracked and replayed from there.
"""

import hashlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kpiloom.llm.documents import WHITESPACE, text_or_empty
from kpiloom.llm.spill import BlockSpool
from kpiloom.llm.workspace import limit_arrow_batch_size

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
SENTENCE_TERMINATORS = b".", b"!", b"?"

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# Penalty for retaining a truncated turn.
TRUNCATION_COST = 5

# Grammar states, and the edits needed to complete a conversation from each one.
EMPTY, PROMPTED, ASKED, ANSWERED = STATES = range(4)
CLOSING_EDITS = {EMPTY: "", PROMPTED: 2 * INSERT, ASKED: INSERT, ANSWERED: ""}
# Edit sequences that consume one row, in lexicographic order. No other sequence can be both
# minimum-cost and first in the tie-break.
EDIT_STEPS = DELETE, INSERT + KEEP, INSERT + REROLE, KEEP, REROLE
# Any state can match another's continuation for at most this extra cost, so states that exceed
# the minimum by more can be pruned.
PRUNE_COST_THRESHOLD = 2 * EDIT_COSTS[INSERT] + EDIT_COSTS[DELETE]
BACKPOINTER_BITS = 4

ROW_OVERHEAD_BYTES = 200
MAX_FRAME_BYTES = 2**22
EDIT_SCHEMA = """conv_id string, step long, edit string, cost long, fault string, turn long,
    given_role string, position long, role string, text string"""
REPORT_SCHEMA = """conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long,
    cost long, sha256 binary, audit string"""

# Active (state, cost above the minimum) pairs, ordered lexicographically by edit sequence.
Frontier = tuple[tuple[int, int], ...]


class _TurnRow(NamedTuple):
    turn: int | None
    role: str | None
    text: str
    fault: str | None


class _Edit(NamedTuple):
    step: int
    edit: str
    cost: int
    fault: str | None
    turn: int | None
    given_role: str | None
    position: int | None
    role: str | None
    text: str


class ConversationRepair:
    """Minimum-cost repair of each conversation in a DataFrame of ``conv_id, turn, role, text``.

    A row's fault is the first match among ``blank``, ``duplicate`` (same role and text as an earlier
    row) and ``truncated`` (no sentence terminator at the end). Blank and duplicate rows are always
    deleted. Other rows may be kept, reassigned to the expected role, or deleted, and empty turns may
    be inserted. Cost ties are broken by the lexicographic order of the edit codes.

    Roles are matched on their first letter; a null role matches none. Null text counts as blank.
    Null turns sort first, rows with the same turn sort by role and text, and a repeated row is a
    duplicate. A null ``conv_id`` is treated like any other, and extra columns are ignored. A task
    buffers about ``memory_bytes`` of a conversation of any length; this does not affect the result.
    """

    def __init__(self, turns: DataFrame, memory_bytes: int = 2**24):
        limit_arrow_batch_size(turns.sparkSession)
        self._id_type = turns.select("conv_id").schema[0].dataType
        self._ordered = _sort_and_flag_turns(turns)
        self._memory_bytes = memory_bytes

    def edits(self) -> DataFrame:
        """Return one row per repair ``step``. Deleted rows have null ``position`` and ``role``."""
        return self._stream(iter, EDIT_SCHEMA)

    def turns(self) -> DataFrame:
        """Return the repaired conversations, with turns renumbered from 0."""
        retained_df = self.edits().where(F.col("edit") != DELETE)
        return retained_df.select(
            "conv_id", F.col("position").alias("turn"), "role", "text"
        )

    def reports(self) -> DataFrame:
        """Return each conversation's fault counts, ``cost``, ``audit`` edit codes and ``sha256``.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between
        adjacent turns. The digest covers the repaired turns as ``role:text`` lines and is computed
        incrementally, so a conversation is never collected into a single value.
        """
        return self._stream(_build_report, REPORT_SCHEMA)

    def _stream(
        self, transform: Callable[[Iterator[_Edit]], Iterable], schema: str
    ) -> DataFrame:
        columns = StructType.fromDDL(schema).names
        memory_bytes = self._memory_bytes

        def repair_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            transitions = _TransitionTable()
            output_rows = (
                (conv_id, *row)
                for conv_id, rows in _group_by_conversation(batches)
                for row in transform(
                    _apply_edits(_find_min_cost_edits(rows, transitions, memory_bytes))
                )
            )
            return _to_pandas_batches(output_rows, columns)

        repaired_df = self._ordered.mapInPandas(repair_partition, schema)
        return repaired_df.withColumn("conv_id", F.col("conv_id").cast(self._id_type))


def _sort_and_flag_turns(turns: DataFrame) -> DataFrame:
    """Sort rows and flag their faults. Spark sorts twice, spilling as needed, but shuffles once."""
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(F.col("last") == b"", BLANK)
        .when(F.col("occurrence") > 1, DUPLICATE)
        .when(~F.col("last").isin(*SENTENCE_TERMINATORS), TRUNCATED)
    )
    role = F.make_valid_utf8("role")
    text = F.make_valid_utf8(text_or_empty())
    return (
        turns.select(
            "conv_id",
            F.col("turn").cast("long"),
            role.alias("role"),
            text.alias("text"),
        )
        .withColumn("last", _last_non_whitespace_byte(F.col("text")))
        .repartition("conv_id")
        .withColumn("occurrence", F.row_number().over(dedup_window))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text", "occurrence")
        # Cast to string: pandas converts integer columns with nulls to floats, rounding large values.
        .select(
            F.expr("string(conv_id)"), F.expr("string(turn)"), "role", "text", fault
        )
        .toDF("conv_id", *_TurnRow._fields)
    )


def _last_non_whitespace_byte(text: Column) -> Column:
    """Return the last non-whitespace byte of a text.

    ``rtrim`` indexes every character, so it is applied only to texts that end in whitespace.
    """
    trimmed = F.rtrim(text, F.lit(WHITESPACE.decode()))
    last_byte, last_trimmed_byte = (
        F.substring(column.cast("binary"), -1, 1) for column in (text, trimmed)
    )
    return F.when(
        last_byte.isin([bytes([byte]) for byte in WHITESPACE]), last_trimmed_byte
    ).otherwise(last_byte)


def _group_by_conversation(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[str, Iterator[_TurnRow]]]:
    rows = (
        (conv_id, _TurnRow(turn and int(turn), *rest))
        for batch in batches
        for conv_id, turn, *rest in batch.to_numpy(object, na_value=None).tolist()
    )
    for conv_id, group in groupby(rows, key=itemgetter(0)):
        yield conv_id, map(itemgetter(1), group)


def _next_expected_role(state: int) -> tuple[str, int]:
    """Return the role expected next and the state that follows its turn."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def _next_state(state: int, edits: str, role_initial: str) -> int | None:
    """Return the state after applying ``edits`` to a row, or None if they violate the grammar."""
    for edit in edits.replace(DELETE, ""):
        expected_role, next_state = _next_expected_role(state)
        if edit == KEEP and role_initial != expected_role[0]:
            return PROMPTED if (state, role_initial) == (EMPTY, "s") else None
        state = next_state
    return state


def _edit_cost(edits: str, fault: str | None) -> int:
    retains_truncated = fault == TRUNCATED and edits.endswith((KEEP, REROLE))
    return sum(map(EDIT_COSTS.get, edits)) + TRUNCATION_COST * retains_truncated


def _role_initial(role: str | None) -> str:
    return role[0] if role and role[0] in "sua" else "?"


# For each state, the (previous state, step) pairs that lead to it. Backpointers index these lists.
INCOMING_TRANSITIONS = [
    [
        (prev_state, step)
        for prev_state in STATES
        for step in EDIT_STEPS
        if any(
            _next_state(prev_state, step, role_initial) == state
            for role_initial in "sua"
        )
    ]
    for state in STATES
]


class _TransitionTable(dict):
    """Memoised map from (frontier, role initial, fault) to the next frontier and its backpointers.

    Costs are relative and dominated states are pruned, so there are only a few hundred frontiers.
    """

    def __missing__(
        self, key: tuple[Frontier, str, str | None]
    ) -> tuple[Frontier, int]:
        frontier, role_initial, fault = key
        steps = (DELETE,) if fault in (BLANK, DUPLICATE) else EDIT_STEPS
        best: dict[int, tuple[int, int]] = {}
        for prev_state, prev_cost in frontier:
            for step in steps:
                state, cost = _next_state(
                    prev_state, step, role_initial
                ), prev_cost + _edit_cost(step, fault)
                if state is not None and (state not in best or cost < best[state][0]):
                    # Candidates arrive in lexicographic order; reinsert so the dict keeps that order.
                    best.pop(state, None)
                    best[state] = cost, INCOMING_TRANSITIONS[state].index(
                        (prev_state, step)
                    )
        min_cost = min(cost for cost, _ in best.values())
        relative_costs = {state: cost - min_cost for state, (cost, _) in best.items()}
        next_frontier = tuple(
            (state, cost)
            for state, cost in relative_costs.items()
            if cost <= PRUNE_COST_THRESHOLD
        )
        backpointers = sum(
            index << BACKPOINTER_BITS * state for state, (_, index) in best.items()
        )
        self[key] = next_frontier, backpointers
        return self[key]


def _find_min_cost_edits(
    rows: Iterator[_TurnRow], transitions: _TransitionTable, memory_bytes: int
) -> Iterator[tuple[str, _TurnRow | None]]:
    """Yield the optimal ``(step, row)`` for each row of a conversation, then the closing edits."""
    frontier: Frontier = ((EMPTY, 0),)
    spilled_rows = BlockSpool()
    spilled_backpointers = BlockSpool()
    buffered_rows = []
    backpointers = array("H")
    buffered_bytes = 0
    for row in rows:
        frontier, backpointer = transitions[
            frontier, _role_initial(row.role), row.fault
        ]
        buffered_rows.append(tuple(row))
        backpointers.append(backpointer)
        buffered_bytes += len(row.text) + ROW_OVERHEAD_BYTES
        if buffered_bytes >= memory_bytes:
            spilled_rows.append(buffered_rows)
            spilled_backpointers.append(backpointers)
            buffered_rows = []
            backpointers = array("H")
            buffered_bytes = 0

    final_state, _ = min(
        frontier, key=lambda entry: entry[1] + _edit_cost(CLOSING_EDITS[entry[0]], None)
    )
    buffered_steps, state = _backtrack(backpointers, final_state)
    # The backward pass stores only each block's end state; the forward pass recomputes its steps.
    end_states = bytearray(len(spilled_backpointers))
    for block in reversed(range(len(end_states))):
        end_states[block] = state
        _, state = _backtrack(spilled_backpointers[block], state)
    for block, end_state in enumerate(end_states):
        steps, _ = _backtrack(spilled_backpointers[block], end_state)
        yield from zip(steps, map(_TurnRow._make, spilled_rows[block]))
    yield from zip(buffered_steps, map(_TurnRow._make, buffered_rows))
    yield CLOSING_EDITS[final_state], None


def _backtrack(backpointers: Sequence[int], state: int) -> tuple[list[str], int]:
    """Follow a block's backpointers from its end ``state``, returning its steps and start state."""
    steps = []
    for backpointer in reversed(backpointers):
        state, step = INCOMING_TRANSITIONS[state][
            (backpointer >> BACKPOINTER_BITS * state) % 2**BACKPOINTER_BITS
        ]
        steps.append(step)
    return steps[::-1], state


def _apply_edits(steps: Iterator[tuple[str, _TurnRow | None]]) -> Iterator[_Edit]:
    empty_turn = _TurnRow(None, None, "", None)
    edits = (
        (edit, empty_turn if edit == INSERT else row)
        for step, row in steps
        for edit in step
    )
    state, position = EMPTY, 0
    for index, (edit, row) in enumerate(edits):
        common_fields = (
            index,
            edit,
            _edit_cost(edit, row.fault),
            row.fault,
            row.turn,
            row.role,
        )
        if edit == DELETE:
            yield _Edit(*common_fields, None, None, row.text)
        else:
            yield _Edit(
                *common_fields,
                position,
                row.role if edit == KEEP else _next_expected_role(state)[0],
                row.text,
            )
            state = _next_state(state, edit, _role_initial(row.role))
            position = position + 1


def _build_report(edits: Iterator[_Edit]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    audit = bytearray()
    fault_counts = Counter()
    gaps = illegal = cost = 0
    previous = None
    for edit in edits:
        audit.append(ord(edit.edit))
        cost += edit.cost
        if edit.edit != DELETE:
            line_break = "\n" if edit.position else ""
            digest.update(f"{line_break}{edit.role}:{edit.text}".encode())
        if edit.edit == INSERT:
            continue
        fault_counts[edit.fault] += 1
        if previous:
            role_pair = _role_initial(previous.given_role) + _role_initial(
                edit.given_role
            )
            illegal += role_pair not in ("su", "ua", "au")
            gaps += (
                0 if previous.turn is None else max(edit.turn - previous.turn - 1, 0)
            )
        previous = edit
    yield gaps, *(
        fault_counts[fault] for fault in FAULTS
    ), illegal, cost, digest.digest(), audit.decode()


def _to_pandas_batches(
    rows: Iterator[tuple], columns: list[str]
) -> Iterator[pd.DataFrame]:
    """Batch rows into size-bounded pandas DataFrames, assuming each row's last field is largest."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row[-1]) + ROW_OVERHEAD_BYTES
        if buffered_bytes >= MAX_FRAME_BYTES:
            yield pd.DataFrame(buffered_rows, columns=columns, dtype=object)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pd.DataFrame(buffered_rows, columns=columns, dtype=object)
