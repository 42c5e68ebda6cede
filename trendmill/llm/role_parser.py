"""An error-correcting GLR parser (Tomita, 1985) that repairs role sequences to match a grammar.

All candidate parses advance together on one graph-structured stack: each node is an LR(0) state
with a parent pointer, and stacks share their common nodes. Besides shifting a turn unchanged, the
parser may delete it, reassign its role, or insert a turn before it, each at a cost. Candidates that
reach the same stack top have the same continuations, so only the one with the lowest (cost, audit)
is kept. The audit string is the edit script, with one character per action.
"""

import heapq
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"

# The initial stack node, and a sentinel for any stack that the grammar has accepted.
BOTTOM, ACCEPTED = 0, -1

# An LR(0) item: (nonterminal, production body, dot position).
_ParseItem = tuple[str, tuple[str, ...], int]
_START_SYMBOL = ""


@dataclass(frozen=True)
class RoleGrammar:
    """A grammar of valid role sequences, with the edit costs for repairing invalid ones.

    `rules` maps each nonterminal to its productions, and the first key is the start symbol. All
    other symbols are role initials. Edits can only introduce `assignable` roles. The default
    accepts an optional system turn followed by user/assistant pairs, or an empty conversation.
    """

    rules: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "Chat": ["", "Talk", "s Talk"],
            "Talk": ["u a", "Talk u a"],
        }
    )
    assignable: Sequence[str] = ("user", "assistant")
    rerole_cost: int = 3
    delete_cost: int = 4
    insert_cost: int = 3
    truncated_cost: int = 3

    def __post_init__(self):
        if (
            min(self.rerole_cost, self.delete_cost, self.insert_cost) < 1
            or self.truncated_cost < 0
        ):
            raise ValueError(
                "every edit must cost something, and no cost may be negative"
            )


class Turn(NamedTuple):
    """A turn's role initial and the cost of keeping the turn (None if it must be deleted)."""

    initial: str
    surcharge: int | None


class Edit(NamedTuple):
    """A single edit operation. `role` is the assigned role, or empty if none is assigned."""

    action: str
    role: str
    cost: int


class Reading(NamedTuple):
    """A candidate parse of the turns so far. `roles` holds the initial of each assigned role."""

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, action: str, cost: int, role: str = "") -> "Reading":
        return Reading(self.cost + cost, self.audit + action, self.roles + role)


class RoleParser:
    """Repairs role sequences against a grammar. Node IDs are deterministic across processes.

    Repetition must use left recursion. This keeps the set of stack nodes finite, so a long
    conversation can be split into chunks that are each parsed from every possible start node.
    """

    def __init__(self, grammar: RoleGrammar):
        self.grammar = grammar
        self._bodies = {
            name: [tuple(body.split()) for body in bodies]
            for name, bodies in grammar.rules.items()
        }
        self._roles = {role[0]: role for role in grammar.assignable}
        symbols = {
            symbol
            for bodies in self._bodies.values()
            for body in bodies
            for symbol in body
        }
        initials = sorted(symbols - self._bodies.keys())
        self._nodes = [
            (self._closure({(_START_SYMBOL, (next(iter(self._bodies)),), 0)}), None)
        ]
        self._shifts: dict[int, dict[str, list[int]]] = {}
        worklist = [BOTTOM]
        while worklist:
            if (top := worklist.pop()) not in self._shifts:
                self._shifts[top] = {
                    initial: self._shifted(top, initial) for initial in initials
                }
                worklist += (
                    target
                    for targets in self._shifts[top].values()
                    for target in targets
                )
        self._accepting = set(filter(self._accepts, self._shifts))
        if not self.parse([], BOTTOM, is_last=True):
            raise ValueError(
                "the grammar accepts no conversation that edits alone could make"
            )

    def _closure(self, items: set[_ParseItem]) -> frozenset[_ParseItem]:
        while True:
            expected = (body[dot] for _, body, dot in items if dot < len(body))
            predicted = {
                (name, body, 0)
                for name in expected
                for body in self._bodies.get(name, ())
            }
            if predicted <= items:
                return frozenset(items)
            items |= predicted

    def _path(self, node: int | None) -> Iterator[int]:
        while node is not None:
            yield node
            node = self._nodes[node][1]

    def _pushed(self, parent: int, symbol: str) -> int | None:
        """Return the GOTO node for `symbol` on top of `parent`, or None if there is none."""
        items = self._nodes[parent][0]
        kernel = {
            (name, body, n + 1)
            for name, body, n in items
            if body[n : n + 1] == (symbol,)
        }
        if not kernel:
            return None
        state = self._closure(kernel)
        if any(self._nodes[node][0] == state for node in self._path(parent)):
            raise ValueError(
                "the grammar nests without bound; write repeats with left recursion"
            )
        if (state, parent) not in self._nodes:
            self._nodes.append((state, parent))
        return self._nodes.index((state, parent))

    def _reduced(self, top: int) -> list[int]:
        """Return `top` and all stack tops reachable by reductions. Conflicts fork the stack."""
        tops = [top]
        for node in tops:
            for name, body, dot in sorted(self._nodes[node][0]):
                if dot == len(body) and name != _START_SYMBOL:
                    target = self._pushed(list(self._path(node))[dot], name)
                    tops += [target] * (target not in tops)
        return tops

    def _shifted(self, top: int, initial: str) -> list[int]:
        targets = (self._pushed(node, initial) for node in self._reduced(top))
        return [node for node in targets if node is not None]

    def _accepts(self, top: int) -> bool:
        items = (item for node in self._reduced(top) for item in self._nodes[node][0])
        return any(name == _START_SYMBOL and dot for name, _, dot in items)

    @property
    def tops(self) -> list[int]:
        """All nodes that can be the stack top between two turns."""
        return sorted(self._shifts)

    @property
    def neighbours(self) -> list[str]:
        """All valid pairs of adjacent role initials."""
        transitions = (
            shift for shifts in self._shifts.values() for shift in shifts.items()
        )
        pairs = {
            first + second
            for first, tops in transitions
            for top in tops
            for second, targets in self._shifts[top].items()
            if targets
        }
        return sorted(pairs)

    def _with_insertions(self, candidates: dict[int, Reading]) -> dict[int, Reading]:
        """Return the best candidate for each stack top reachable by zero or more insertions."""
        heap = sorted((candidate, top) for top, candidate in candidates.items())
        best = {}
        while heap:
            candidate, top = heapq.heappop(heap)
            if top not in best:
                best[top] = candidate
                for initial in self._roles:
                    extended = candidate.then(INSERT, self.grammar.insert_cost, initial)
                    for target in self._shifts[top].get(initial, ()):
                        heapq.heappush(heap, (extended, target))
        return best

    def _actions(
        self, top: int, candidate: Reading, turn: Turn
    ) -> Iterator[tuple[int, Reading]]:
        yield top, candidate.then(DELETE, self.grammar.delete_cost)
        if turn.surcharge is None:
            return
        for target in self._shifts[top].get(turn.initial, ()):
            yield target, candidate.then(KEEP, turn.surcharge)
        for initial in self._roles:
            for target in self._shifts[top].get(initial, ()):
                yield target, candidate.then(
                    REROLE, turn.surcharge + self.grammar.rerole_cost, initial
                )

    def parse(
        self, turns: Iterable[Turn], start: int, is_last: bool
    ) -> dict[int, Reading]:
        """Return the best candidate for each final stack top, or only for ACCEPTED if `is_last`."""
        candidates = {start: Reading()}
        for turn in turns:
            frontier, candidates = self._with_insertions(candidates), {}
            for top, candidate in frontier.items():
                for target, extended in self._actions(top, candidate, turn):
                    candidates[target] = min(candidates.get(target, extended), extended)
        if not is_last:
            return candidates
        frontier = self._with_insertions(candidates)
        accepted = [frontier[top] for top in frontier.keys() & self._accepting]
        return {ACCEPTED: min(accepted)} if accepted else {}

    def repair(
        self, turns: Sequence[Turn], start: int = BOTTOM, end: int = ACCEPTED
    ) -> list[Edit]:
        """Return the minimum-cost edits from `start` to `end`, breaking ties by audit string."""
        best = self.parse(turns, start, is_last=end == ACCEPTED)[end]
        grammar = self.grammar
        roles = iter(best.roles)
        surcharges = (turn.surcharge for turn in turns)
        costs = {DELETE: grammar.delete_cost, INSERT: grammar.insert_cost}
        costs |= {KEEP: 0, REROLE: grammar.rerole_cost}
        edits = []
        for action in best.audit:
            surcharge = 0 if action == INSERT else next(surcharges)
            role = self._roles[next(roles)] if action in (INSERT, REROLE) else ""
            edits.append(
                Edit(
                    action, role, costs[action] + (0 if action == DELETE else surcharge)
                )
            )
        return edits

    def routes(
        self, turns: Sequence[Turn], is_last: bool
    ) -> list[tuple[int, int, int, int]]:
        """Return (start, end, cost, audit rank) for each route through a conversation chunk."""
        parses = [
            (start, end, candidate)
            for start in self.tops
            for end, candidate in self.parse(turns, start, is_last).items()
        ]
        audits = sorted({candidate.audit for _, _, candidate in parses})
        return [
            (start, end, best.cost, audits.index(best.audit))
            for start, end, best in parses
        ]


def best_route(pieces: Iterable[Iterable[tuple[int, int, int, int]]]) -> list[int]:
    """Return the stack tops at chunk boundaries along the best parse, from BOTTOM to ACCEPTED.

    In non-final chunks no audit string is a prefix of another, so ranks can be compared instead.
    """
    frontier, backpointers = {BOTTOM: (0, 0)}, []
    for routes in pieces:
        best: dict[int, tuple[int, tuple[int, int], int]] = {}
        for start, end, cost, rank in routes:
            if start in frontier:
                candidate = frontier[start][0] + cost, (frontier[start][1], rank), start
                best[end] = min(best.get(end, candidate), candidate)
        audits = sorted({audit for _, audit, _ in best.values()})
        frontier = {
            end: (cost, audits.index(audit)) for end, (cost, audit, _) in best.items()
        }
        backpointers.append({end: start for end, (_, _, start) in best.items()})
    tops = [ACCEPTED]
    for predecessors in reversed(backpointers):
        tops.append(predecessors[tops[-1]])
    return tops[::-1]
