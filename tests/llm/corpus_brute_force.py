"""Plain single-machine versions of what the corpus operators compute, and odd texts to try them on."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

BLANKS = r"[^\x20\x09-\x0D]+"

#: Invented texts: empty, blank, long runs, many scripts, personal data that belongs to nobody.
ODD_TEXTS = [
    None, "", " ", "\n\n\t", "word", "a" * 3000, "ab " * 700, " " * 500 + "x", " one two　three", "été ÀÉ ß İ 漢字 🙂🙂 ﷽",
    "line one is here\nline one is here\n\nline two\r\nline one is here", "#*$%&|<> 12 <b>|</b> $5 & more", "don't we'll I'M  they've   ",
    "write to jo.doe+x@mail.example.org or @b.c or a@b or x@y.z.", "hosts 10.0.0.1, 256.1.1.1 and 1.2.3.4.5 or 010.1.1.1",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 12345", "call +49 (30) 1234-5678 or +1 2 or +44 20 7946 0958.", "<|endoftext|> \x00 \x1c \x85   end",
    "api_key = 'sk-a1b2c3d4e5f6g7h8' and token: 9f8e7d6c5b4a39281706f5e4d3c2b1a0", "the same five words again " * 6, "﻿bom퟿",
]


def words(text: str | None) -> list[str]:
    return re.findall(BLANKS, text or "")


def text_counts(text: str | None) -> dict[str, int]:
    own, text = words(text), text or ""
    windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if words(x)]
    return {"n_words": len(own), "word_chars": sum(map(len, own)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i:i + width]) for i in range(max(len(own) - width + 1, 1))} if own else set()


def near_duplicate_groups(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    """The smallest id that each id is linked with, by comparing all pairs."""
    sets = {i: shingles(t, width) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in texts}


def personal_data(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of e-mail and IP addresses, card and phone numbers."""
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    found = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else False,
                    12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15][kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def greedy_pieces(word: str, pieces: set[str]) -> int:
    """Longest-match pieces of a word, 0 if a part matches none."""
    at, n = 0, 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 0
        at, n = end, n + 1
    return n
