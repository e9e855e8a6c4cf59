"""Regular expressions over bytes, compiled to minimal deterministic automata.

An expression becomes a graph with free steps, subset construction turns the graphs of all
expressions into one deterministic automaton, and states that no continuation tells apart
are merged.  What is left is an array: the next state for each state and byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np

#: Place of a row's mark, after its 256 followers.
_MARK = itemgetter(256)


class _Parser:
    """Reads literals, ``\\xNN``, other escaped characters, classes, ``|``, ``* + ? {m} {m,} {m,n}`` and groups.

    In a group that begins with ``?i:`` ASCII letters match in either case.
    """

    def __init__(self, pattern: str):
        self.left, self.any_case = list(reversed(pattern)), False

    def parse(self) -> tuple:
        node = self.either()
        if self.left:
            raise ValueError(f"unexpected {self.left[-1]!r} in a pattern")
        return node

    def follows(self, signs: str) -> bool:
        return bool(self.left) and self.left[-1] in signs

    def either(self) -> tuple:
        options = [self.sequence()]
        while self.follows("|"):
            self.left.pop()
            options.append(self.sequence())
        return ("or", options)

    def sequence(self) -> tuple:
        parts = []
        while self.left and not self.follows("|)"):
            part = self.single()
            while self.follows("*+?{"):
                part = ("repeat", part, *self.bounds())
            parts.append(part)
        return ("seq", parts)

    def bounds(self) -> tuple[int, int | None]:
        sign = self.left.pop()
        if sign != "{":
            return {"*": (0, None), "+": (1, None), "?": (0, 1)}[sign]
        text = "".join(iter(self.left.pop, "}"))
        low, comma, high = text.partition(",")
        return int(low), int(high) if high else None if comma else int(low)

    def single(self) -> tuple:
        sign = self.left.pop()
        if sign == "(":
            outside = self.any_case
            if self.follows("?"):
                self.any_case = "i" in "".join(iter(self.left.pop, ":"))
            node = self.either()
            self.left.pop()
            self.any_case = outside
            return node
        if sign != "[":
            return self.among({self.byte(sign)})
        negated = self.follows("^")
        if negated:
            self.left.pop()
        members: set[int] = set()
        while not self.follows("]"):
            low = high = self.byte(self.left.pop())
            if self.follows("-") and self.left[-2] != "]":
                self.left.pop()
                high = self.byte(self.left.pop())
            members.update(range(low, high + 1))
        self.left.pop()
        return self.among(set(range(256)) - members if negated else members)

    def among(self, members: set[int]) -> tuple:
        if self.any_case:
            members = members | {b ^ 32 for b in members if 65 <= b & ~32 <= 90}
        return ("set", frozenset(members))

    def byte(self, sign: str) -> int:
        if sign == "\\":
            sign = self.left.pop()
            if sign == "x":
                return int(self.left.pop() + self.left.pop(), 16)
        if ord(sign) > 127:
            raise ValueError("patterns are written in ASCII; \\xNN names other bytes")
        return ord(sign)


class _Graph:
    """States with free steps and steps over byte sets."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.steps: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.steps.append([])
        return len(self.free) - 1

    def add(self, node: tuple, at: int, backward: bool) -> int:
        """Adds what ``node`` matches from state ``at``, and returns the state after it."""
        kind, inner = node[:2]
        if kind == "set":
            end = self.state()
            self.steps[at].append((inner, end))
            return end
        if kind == "seq":
            for part in reversed(inner) if backward else inner:
                at = self.add(part, at, backward)
            return at
        end = self.state()
        if kind == "or":
            for option in inner:
                self.free[self.add(option, at, backward)].append(end)
            return end
        low, high = node[2:]
        for _ in range(low):
            at = self.add(inner, at, backward)
        if high is None:
            loop = self.state()
            self.free[at].append(loop)
            self.free[self.add(inner, loop, backward)].append(loop)
            at = loop
        for _ in range((high or low) - low):
            self.free[at].append(end)
            at = self.add(inner, at, backward)
        self.free[at].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        found, left = set(states), list(states)
        while left:
            new = set(self.free[left.pop()]) - found
            found |= new
            left += new
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``following[state, byte]`` is the next state; ``accepts[state]`` are the numbers of the expressions that end there."""

    following: np.ndarray
    accepts: tuple[frozenset[int], ...]

    def linked(self, sets: list[frozenset[int]]) -> list:
        """The start as a list of the 256 states that follow it, each such a list too, and a mark.

        The mark is the place in ``sets`` of what the state accepts.  A state that leads to no match is None.
        """
        own = np.arange(len(self.accepts))
        dead = (self.following == own[:, None]).all(axis=1) & np.array([not a for a in self.accepts])
        rows = [None if d else [] for d in dead]
        for row, following, accepted in zip(rows, self.following.tolist(), self.accepts, strict=True):
            if row is not None:
                row += [*map(rows.__getitem__, following), sets.index(accepted)]
        return rows[0]


def compile_patterns(patterns: list[str], anywhere: bool = False, backward: bool = False) -> Automaton:
    """One automaton for all ``patterns``.

    With ``anywhere`` a match may begin at any byte, else at the first one only; ``backward`` reads bytes from last
    to first.
    """
    graph = _Graph()
    start, ends = graph.state(), {}
    for number, pattern in enumerate(patterns):
        own = graph.state()
        graph.free[start].append(own)
        ends[graph.add(_Parser(pattern).parse(), own, backward)] = number
    sets = sorted({s for steps in graph.steps for s, _ in steps}, key=sorted)
    member = np.array([[b in s for b in range(256)] for s in sets], bool).reshape(-1, 256)
    _, examples, kind = np.unique(member, axis=1, return_index=True, return_inverse=True)  # bytes that no set tells apart
    first = graph.closure({start})
    numbers, table = {first: 0}, []
    for states in (queue := [first]):  # grows while it is read
        row = []
        for byte in examples.tolist():
            to = {end for s in states for allowed, end in graph.steps[s] if byte in allowed}
            reached = graph.closure(to | {start} if anywhere else to)
            if reached not in numbers:
                numbers[reached] = len(numbers)
                queue.append(reached)
            row.append(numbers[reached])
        table.append(row)
    accepts = [frozenset(ends[s] for s in states if s in ends) for states in queue]
    return _minimal(np.array(table), accepts, kind.reshape(-1))


def _minimal(table: np.ndarray, accepts: list[frozenset[int]], kind: np.ndarray) -> Automaton:
    """Merges states until two that are left differ in what they accept after some bytes."""
    distinct = sorted(set(accepts), key=sorted)
    group, count = np.array([distinct.index(a) for a in accepts]), 0
    while group.max() + 1 > count:
        count = group.max() + 1
        _, examples, group = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
        group = group.reshape(-1)
    order = np.argsort(examples)  # the start stays first
    place = np.argsort(order)
    examples = examples[order]
    return Automaton(place[group[table[examples]]][:, kind].astype(np.int32), tuple(accepts[e] for e in examples))


def marks_along(data: Iterator[int], start: list) -> bytes:
    """The mark of the state before each byte of ``data`` and after the last one."""
    return bytes(map(_MARK, accumulate(data, getitem, initial=start)))


def longest_match(data: bytes, at: int, start: list) -> int:
    """Where the longest match that begins at ``at`` ends, or -1 if there is none."""
    row, end = start, at if start[256] else -1
    for i in range(at, len(data)):
        row = row[data[i]]
        if row is None:
            break
        if row[256]:
            end = i + 1
    return end
