"""Reference conversation repair using uniform-cost search, with no parser or state merging."""

import hashlib
import heapq
import re
import string
from itertools import pairwise

ROLES = {"u": "user", "a": "assistant"}
WELL_FORMED_PATTERN = "(s?(ua)+)?"
VALID_PREFIX_PATTERN = "s?(ua)*u?"


def detect_faults(turns):
    """Return the fault type for each (role, text) turn, or None if it has no fault."""
    faults = []
    for i, (role, text) in enumerate(turns):
        stripped = text.strip(string.whitespace)
        if not stripped:
            faults.append("blank")
        elif (role, text) in turns[:i]:
            faults.append("duplicate")
        else:
            faults.append(None if stripped[-1] in ".!?" else "truncated")
    return faults


def find_min_cost_repair(
    turns, full_pattern=WELL_FORMED_PATTERN, prefix_pattern=VALID_PREFIX_PATTERN
):
    """Return (cost, audit string, repaired turns) for the minimum-cost repair."""
    faults = detect_faults(turns)
    heap = [(0, "", (), 0)]
    while True:
        cost, audit, repaired, pos = heapq.heappop(heap)
        initials = "".join((role or " ")[0] for role, _ in repaired)
        if not re.fullmatch(prefix_pattern, initials):
            continue
        if pos == len(turns) and re.fullmatch(full_pattern, initials):
            return cost, audit, repaired
        edits = [(3, "I", [(role, "")], 0) for role in ROLES.values()]
        if pos < len(turns):
            edits.append((4, "D", [], 1))
            if faults[pos] in (None, "truncated"):
                penalty = 3 * bool(faults[pos])
                edits.append((penalty, "K", [turns[pos]], 1))
                edits += [
                    (3 + penalty, "R", [(role, turns[pos][1])], 1)
                    for role in ROLES.values()
                ]
        for edit_cost, action, added, step in edits:
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + action, (*repaired, *added), pos + step),
            )


def in_order(rows):
    """Sort one conversation's (turn, role, text) rows by turn and return (role, text) pairs."""
    keyed_rows = sorted(
        (n is not None, n or 0, role or "", text or "") for n, role, text in rows
    )
    return [row[2:] for row in keyed_rows]


def reference_report(rows):
    """Return the expected report row for one conversation, excluding its id."""
    turns = in_order(rows)
    turn_numbers = {row[0] for row in rows} - {None}
    cost, audit, repaired = find_min_cost_repair(turns)
    transitions = [
        "".join(pair) for pair in pairwise((role or " ")[0] for role, _ in turns)
    ]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(detect_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
