"""Brute-force reference implementation of conversation repair."""

import re
from hashlib import sha256
from itertools import pairwise

from offerlake.llm.repair_tables import EditCosts

WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(WHITE_SPACE)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(
            next((fault for fault, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    rows: list[tuple], costs: EditCosts
) -> tuple[int, str, list[str]]:
    """Try every edit on every row, keeping the lowest-cost candidates for each sequence of role initials."""

    def apply_edit(
        candidates: list[tuple],
        edit: str,
        cost: int,
        role: str | None = None,
        text: str = "",
    ) -> list[tuple]:
        initial, new_turns = (
            ("", []) if role is None else (role[:1] or "?", [f"{role}:{text}"])
        )
        extended = [
            (total + cost, audit + edit, turns + new_turns, roles + initial)
            for total, audit, turns, roles in candidates
        ]
        return [
            candidate
            for candidate in extended
            if re.fullmatch("s?(ua)*u?", candidate[-1])
        ]

    def insert_and_prune(candidates: list[tuple]) -> list[tuple]:
        frontier = candidates
        for _ in range(3):
            frontier = [
                extended
                for role in ("user", "assistant")
                for extended in apply_edit(frontier, "I", costs.insert, role)
            ]
            candidates = candidates + frontier
        best = {}
        for candidate in sorted(candidates):
            best.setdefault((candidate[-1], len(candidate[1])), candidate)
        min_costs = {
            candidate[-1]: candidate[0] for candidate in reversed(best.values())
        }
        return [
            candidate
            for candidate in best.values()
            if candidate[0] == min_costs[candidate[-1]]
        ]

    candidates = insert_and_prune([(0, "", [], "")])
    for (_, role, text), fault in zip(rows, find_faults(rows)):
        successors = apply_edit(candidates, "D", costs.delete)
        penalty = costs.truncated * (fault == "truncated")
        if fault not in ("blank", "duplicate"):
            successors += apply_edit(candidates, "K", penalty, role, text)
            for new_role in ("user", "assistant"):
                successors += apply_edit(
                    candidates, "R", costs.rerole + penalty, new_role, text
                )
        candidates = insert_and_prune(successors)
    return min(
        candidate
        for candidate in candidates
        if re.fullmatch("(s?(ua)+)?", candidate[-1])
    )[:3]


def reference_report(
    conv_id: int | None, rows: list[tuple], costs: EditCosts = EditCosts()
) -> dict:
    """Return the expected repair report for one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    faults = find_faults(rows)
    cost, audit, turns = find_min_cost_repair(rows, costs)
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            first[1][:1] + second[1][:1] not in ("su", "ua", "au")
            for first, second in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256("\n".join(turns).encode()).hexdigest(),
    }
