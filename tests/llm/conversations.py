"""Synthetic chat turns and a reference implementation of minimum-cost conversation repair."""

import hashlib
import random
import re
from itertools import pairwise

ROLES = ["user", "assistant", "user", "assistant", "system", "tool", "agent", "", None]


def make_random_turns(seed, count):
    """Generate (turn, role, text) rows covering all fault types, duplicate and missing turn numbers, and nulls."""
    rng = random.Random(seed)
    texts = [None, "", " \x0b\n", "Yes.", "Yes.", "\xa0", "Really?\r\n", "😀"]
    texts += [f"Line {i}{rng.choice('..!? ')}" for i in range(4 * count + 8)]
    return [
        (rng.choice([None, *range(2 * count)]), rng.choice(ROLES), rng.choice(texts))
        for _ in range(count)
    ]


def diagnose_turns(turns):
    sorted_turns = sorted(
        turns, key=lambda row: [(value is not None, value) for value in row]
    )
    rows = []
    for index, (_, role, text) in enumerate(sorted_turns):
        stripped = (text or "").strip(" \t\n\x0b\x0c\r")
        faults = {
            "blank": not stripped,
            "duplicate": (role, text) in [row[1:] for row in sorted_turns[:index]],
            "truncated": not stripped.endswith((".", "!", "?")),
        }
        rows.append((role or "", text, next(filter(faults.get, faults), None)))
    return rows


def find_min_cost_repair(rows, prune=True):
    """Search all edit scripts and return (cost, edit codes, repaired turns) for the cheapest one.

    With `prune`, keep only the minimum-cost partial scripts for each last role.
    """

    def role_initials(turns):
        return "".join(role[:1] or "?" for role, _ in turns)

    def add_insertions(scripts):
        for _ in range(2):
            extended = [
                (cost + 2, f"{ops}I", (*turns, (role, "")))
                for cost, ops, turns in scripts
                for role in ROLES[:2]
            ]
            scripts = filter_viable([*scripts, *extended])
        return scripts

    def filter_viable(scripts):
        valid = [
            script
            for script in set(scripts)
            if re.fullmatch("s?(ua)*u?", role_initials(script[2]))
        ]
        min_costs = {
            role_initials(turns[-1:]): cost
            for cost, _, turns in sorted(valid, reverse=True)
        }
        return [
            script
            for script in valid
            if not prune or script[0] == min_costs[role_initials(script[2][-1:])]
        ]

    scripts = [(0, "", ())]
    for role, text, fault in rows:
        edits = [(3, "D", ())]
        if fault in (None, "truncated"):
            edits += [
                (bool(fault), "K", ((role, text),)),
                *(
                    (2 + bool(fault), "R", ((new_role, text),))
                    for new_role in ROLES[:2]
                ),
            ]
        candidates = [
            (cost + op_cost, ops + op, turns + added)
            for cost, ops, turns in add_insertions(scripts)
            for op_cost, op, added in edits
        ]
        scripts = filter_viable(candidates)
    return min(
        script
        for script in add_insertions(scripts)
        if re.fullmatch("(s?(ua)+)?", role_initials(script[2]))
    )


def build_expected_report(turns):
    """Return the expected (gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)."""
    rows = diagnose_turns(turns)
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, audit, repaired = find_min_cost_repair(rows, prune=len(rows) > 3)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            sum(row[2] == fault for row in rows)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(
            first[0][:1] + second[0][:1] not in ("su", "ua", "au")
            for first, second in pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
