"""Row pattern matching with regular expressions, compiled into a single Spark expression.

A pattern is compiled to a position automaton (Glushkov, 1961), with one state per occurrence of a
condition. The expression scans a series once and tracks the earliest start row from which each
state is reachable. This yields the longest match ending at each row, without backtracking.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

# Range quantifiers are unrolled, so this limits the size of a pattern, not the length of a match.
MAX_STATES = 1_000

_QUANTIFIERS = {"*": (0, None), "+": (1, None), "?": (0, 1)}
_RANGE_QUANTIFIER = r"\{(\d+)(,?)(\d*)\}"


class _Fragment(NamedTuple):
    """The start and end states of a subpattern, and whether it can match zero rows."""

    firsts: frozenset[int]
    lasts: frozenset[int]
    is_optional: bool


_EMPTY_FRAGMENT = _Fragment(frozenset(), frozenset(), True)

# Allocates new states for a subpattern on each call, so range quantifiers can be unrolled.
_FragmentBuilder = Callable[[], _Fragment]


class RowPattern:
    """A pattern over named conditions, with `|`, `()`, `*`, `+`, `?`, `{n}`, `{n,}` and `{n,m}`.

    Whitespace between names is optional; the tokenizer takes the longest matching name. Raises
    ValueError if the pattern is malformed, references an unknown condition or can match zero rows.
    """

    def __init__(self, text: str, conditions: Sequence[str]):
        self._text = text
        self._conditions = list(conditions)
        names_regex = "|".join(
            map(re.escape, sorted(conditions, key=len, reverse=True))
        )
        tokens = re.finditer(
            rf"{names_regex or '(?!)'}|{_RANGE_QUANTIFIER}|\w+|\S", text
        )
        self._tokens = ["", *reversed([token[0] for token in tokens])]
        # The condition index and the predecessor states of each state.
        self._tests: list[int] = []
        self._sources: list[set[int]] = []
        build = self._alternatives()
        self._expect("")
        self._whole = build()
        if self._whole.is_optional:
            raise ValueError(f"the pattern {text!r} can match zero rows")

    def matches_sql(self, masks: str) -> str:
        """Return SQL for the `first` and `last` index of the longest match ending at each row.

        `masks` is an array with one bigint per row, where bit k is set if condition k holds.
        """

        def least_sql(starts: list[str]) -> str:
            return f"least({', '.join(starts)}, int(NULL))"

        def transition_sql(state: int) -> str:
            starts = [
                f"walk.starts[{source}]" for source in sorted(self._sources[state])
            ]
            starts += ["walk.place"] * (state in self._whole.firsts)
            return f"if(bit_get(mask, {self._tests[state]}) = 1, {least_sql(starts)}, NULL)"

        starts = f"array({', '.join(map(transition_sql, range(len(self._tests))))})"
        first = least_sql([f"starts[{state}]" for state in sorted(self._whole.lasts)])
        match = f"struct({first} AS first, walk.place AS last)"
        matches = f"if({first} IS NULL, walk.found, array_append(walk.found, {match}))"
        acc_type = "struct<place: int, starts: array<int>, found: array<struct<first: int, last: int>>>"
        return f"""aggregate({masks},
            CAST(struct(0, array_repeat(int(NULL), {len(self._tests)}), array()) AS {acc_type}),
            (walk, mask) -> transform(array({starts}), starts -> named_struct(
                'place', walk.place + 1, 'starts', starts, 'found', {matches}))[0],
            walk -> walk.found)"""

    def _mistake(self, token: str) -> ValueError:
        if token[:1].isalpha():
            return ValueError(
                f"the pattern {self._text!r} names an unknown condition {token!r}"
            )
        return ValueError(
            f"the pattern {self._text!r} is malformed at {token or 'its end'}"
        )

    def _expect(self, expected: str) -> None:
        if (token := self._tokens.pop()) != expected:
            raise self._mistake(token)

    def _alternatives(self) -> _FragmentBuilder:
        branches = [self._sequence()]
        while self._tokens[-1] == "|":
            self._tokens.pop()
            branches.append(self._sequence())

        def build() -> _Fragment:
            firsts, lasts, optional = zip(*(branch() for branch in branches))
            return _Fragment(
                frozenset.union(*firsts), frozenset.union(*lasts), any(optional)
            )

        return build

    def _sequence(self) -> _FragmentBuilder:
        builders = [self._repeat()]
        while self._tokens[-1] not in ("|", ")", ""):
            builders.append(self._repeat())
        return lambda: reduce(self._joined, (build() for build in builders))

    def _repeat(self) -> _FragmentBuilder:
        build_atom = self._single()
        token = self._tokens[-1]
        if range_match := re.fullmatch(_RANGE_QUANTIFIER, token):
            lower, comma, upper = range_match.groups()
            lower, upper = int(lower), (
                None if comma and not upper else int(upper or lower)
            )
        elif token in _QUANTIFIERS:
            lower, upper = _QUANTIFIERS[token]
        else:
            return build_atom
        if upper is not None and upper < max(lower, 1):
            raise self._mistake(token)
        self._tokens.pop()

        def build() -> _Fragment:
            tail = _EMPTY_FRAGMENT
            for index in reversed(range(upper or max(lower, 1))):
                fragment = build_atom()
                if upper is None and tail is _EMPTY_FRAGMENT:
                    self._joined(fragment, fragment)
                tail = self._joined(fragment, tail)
                tail = tail._replace(is_optional=tail.is_optional or index >= lower)
            return tail

        return build

    def _single(self) -> _FragmentBuilder:
        token = self._tokens.pop()
        if token == "(":
            build_group = self._alternatives()
            self._expect(")")
            return build_group
        if token not in self._conditions:
            raise self._mistake(token)
        return lambda: self._state(self._conditions.index(token))

    def _state(self, condition_index: int) -> _Fragment:
        if len(self._tests) == MAX_STATES:
            raise ValueError(
                f"the pattern {self._text!r} spells out over {MAX_STATES} conditions"
            )
        states = frozenset([len(self._tests)])
        self._tests.append(condition_index)
        self._sources.append(set())
        return _Fragment(states, states, False)

    def _joined(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for state in tail.firsts:
            self._sources[state] |= head.lasts
        return _Fragment(
            head.firsts | tail.firsts if head.is_optional else head.firsts,
            head.lasts | tail.lasts if tail.is_optional else tail.lasts,
            head.is_optional and tail.is_optional,
        )
