"""Secrets in texts, found by one automaton for all rules.

The rules are compiled together into an automaton that reads a text once, from its last byte to its
first, and marks every place where a rule's match begins.  From the leftmost free mark of a rule the match
is then followed to its end, so that only matches are read again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.automata import compile_patterns, longest_match, marks_along


@dataclass(frozen=True)
class Rule:
    """A ``kind`` of secret: ``lead`` and then ``value``, both as long as they can be.

    A match whose value has fewer than ``least`` bytes doesn't count, and what it covers isn't searched again.
    """

    kind: str
    value: str
    least: int = 1
    lead: str = ""


#: Values assigned to credential names, access key numbers, and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"[A-Za-z0-9+/_.=-]+", 8, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Key blocks, tokens with the prefixes of code hosts, chat and model services, signed web tokens, passwords in addresses.
FURTHER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("service_token", r"(gh[opsur]_|github_pat_|glpat-|xox[abprs]-|sk-)[A-Za-z0-9_]+", 24),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("address_password", r"[^\x00-\x20:/@]+@", 4, r"://[^\x00-\x20:/@]+:"),
)
RULES = BASE_RULES + FURTHER_RULES

Span = tuple[int, int, int]


class Scanner:
    """The compiled ``rules``; about 1 MB, so it is sent with every task."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.whole = compile_patterns([f"({r.lead})({r.value})" for r in rules], anywhere=True, backward=True)
        self.parts = [(compile_patterns([r.lead]), compile_patterns([r.value])) for r in rules]

    def finder(self) -> Callable[[str], list[Span]]:
        """A function from a text to its spans: start and end in code points and the rule's number between them, in order."""
        sets = sorted(set(self.whole.accepts), key=sorted)  # the empty set is first
        begins = self.whole.linked(sets)
        parts = [tuple(p.linked([frozenset(), frozenset([0])]) for p in pair) for pair in self.parts]

        def find(text: str) -> list[Span]:
            data = text.encode("utf-8", "surrogatepass")
            marks = np.frombuffer(marks_along(reversed(data), begins), np.uint8)[::-1]
            places = np.flatnonzero(marks)
            spans = []
            for number in range(len(self.rules)) if len(places) else ():
                own = np.array([number in s for s in sets])
                spans += [(a, number, b) for a, b in self._follow(data, places[own[marks[places]]].tolist(), number, parts[number])]
            return _in_code_points(sorted(spans), data, len(text))

        return find

    def _follow(self, data: bytes, starts: list[int], number: int, parts: tuple[list, list]) -> Iterator[tuple[int, int]]:
        free, least = 0, self.rules[number].least
        for start in starts:
            if start >= free:
                value = longest_match(data, start, parts[0])
                free = longest_match(data, value, parts[1])
                if free - value >= least:
                    yield start, free


def _in_code_points(spans: list[Span], data: bytes, length: int) -> list[Span]:
    if not spans or len(data) == length:
        return spans
    begins = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
    return [(int(begins[a]), n, int(begins[b])) for a, n, b in spans]


def with_secrets(docs: DataFrame, column: str = "secrets", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``column``: ``kind, start, end`` of every secret in ``text``, by start, then in the order of ``rules``.

    Positions count code points, the end is exclusive.  Spans of one rule don't overlap, those of different rules
    may.  Null and empty texts have none.
    """
    scanner = Scanner(rules)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = scanner.finder()
        for texts in batches:
            yield pd.Series([[(rules[n].kind, a, b) for a, n, b in find(t or "")] for t in texts], dtype="object")

    return docs.withColumn(column, found(F.col("text")))
