"""Reference implementation of the conversation audit, using exhaustive search over edits."""

import hashlib
import re
from collections import Counter
from heapq import heappop, heappush
from itertools import pairwise

VALID_ROLE_SEQUENCE = re.compile(r"(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile(r"s?(ua)*u?")


def find_violations(rows: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def find_min_cost_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cheapest valid repair that consumes all rows, breaking ties by edit script."""
    violations = find_violations(rows)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, edit_script, row_index, turns = heappop(heap)
        role_initials = "".join(role[0] for role, _ in turns)
        if (
            not VALID_ROLE_PREFIX.fullmatch(role_initials)
            or (row_index, role_initials) in visited
        ):
            continue
        visited.add((row_index, role_initials))
        if row_index == len(rows) and VALID_ROLE_SEQUENCE.fullmatch(role_initials):
            return cost, edit_script, turns
        for role in ("user", "assistant"):
            heappush(
                heap, (cost + 5, edit_script + "I", row_index, (*turns, (role, "")))
            )
        if row_index == len(rows):
            continue
        (_, original_role, text), violation = rows[row_index], violations[row_index]
        heappush(heap, (cost + 2, edit_script + "D", row_index + 1, turns))
        if violation in ("blank", "duplicate"):
            continue
        cost += 5 * (violation == "truncated")
        for edit_cost, edit, role in (
            (0, "K", original_role or "?"),
            (1, "R", "user"),
            (1, "R", "assistant"),
        ):
            heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    row_index + 1,
                    (*turns, (role, text)),
                ),
            )


def sort_turns(rows: list[tuple]) -> list[tuple]:
    """Sort ``(turn, role, text)`` rows nulls first, replacing null texts with empty strings."""
    normalized_rows = [(turn, role, text or "") for turn, role, text in rows]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def compute_expected_audit(rows: list[tuple]) -> tuple:
    rows = sort_turns(rows)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    violations = Counter(find_violations(rows))
    role_initials = [(role or "?")[0] for _, role, _ in rows]
    invalid_transitions = sum(
        prev + curr not in ("su", "ua", "au") for prev, curr in pairwise(role_initials)
    )
    cost, edit_script, turns = find_min_cost_repair(rows)
    digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
    counts = violations["blank"], violations["duplicate"], violations["truncated"]
    return gaps, *counts, invalid_transitions, cost, edit_script, digest
