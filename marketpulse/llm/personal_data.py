"""Personal data in texts: fixed patterns, and further spans by weak supervision.

E-mail addresses, IP addresses, card and phone numbers follow fixed patterns and
checks.  Beyond them, key-like strings and other long numbers are candidates.
Several labelers (formats, a gazetteer of credential words, the surroundings, the
mix of characters) vote on each candidate or abstain.  Expectation-maximisation
over all vote combinations of the corpus estimates how reliable each labeler is,
and a classifier trained on the resulting chances decides on every candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.common import fit_logistic, free_name, stored

KINDS = ["email", "ip", "card", "phone", "secret", "number"]
BASE = KINDS[:4]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_KEY = re.compile(r"[A-Za-z0-9_+/-]{12,}")
_NUMBER = re.compile(r"(?<![\w(])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}(?!\w)")
_KEY_FORMAT = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{12,}|(?:sk|pk|ghp|xox[abp])[-_][A-Za-z0-9-]{8,}|[0-9a-f]{16,}|[0-9A-F]{16,}")
_ASSIGNED = re.compile(r"[A-Za-z_]\s?[=:]\s?[\"']?$")
#: Words that announce credentials or contact data.
GAZETTEER = re.compile(r"(?i)passw(?:or)?d|secret|token|api.?key|credential|account|phone|telefon|teléfono|téléphone|mobil|iban|passport")
_WORDLIKE = re.compile(r"[a-z]{6,}|[A-Z][a-z]{4,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern; walking back from each @ keeps long texts linear."""
    free = 0
    at = text.find("@")
    while at >= 0:
        match = _DOMAIN.match(text, at)
        start = free + len(text[free:at].rstrip(_LOCAL)) if match else at
        if start < at:
            yield start, match.end()
            free = match.end()
        else:
            free = at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` in code points, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _votes(text: str, start: int, end: int) -> str:
    """One character for each labeler: 1 personal, 0 harmless, - no opinion."""
    span, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 1]
    digits = _digits(span)
    unchecked = 12 <= len(digits) <= 19 and not re.search(r"[^0-9 -]", span)  # a card number would have passed its check
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span[:64], span[1:64], strict=False))
    return "".join([
        "0" if unchecked else "1" if _KEY_FORMAT.fullmatch(span) else "-",
        "1" if _ASSIGNED.search(before) else "-",
        "1" if GAZETTEER.search(before) else "-",
        "1" if before[-1:] in ("'", '"') and after == before[-1:] else "-",
        "1" if changes >= 4 else "0" if changes <= 1 else "-",
        "0" if _WORDLIKE.search(span) else "-"])


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[str, str]]:
    """``(span, mark)`` of what the fixed patterns left; a mark holds the votes and the span's coarse shape."""
    if not _DIGIT.search(text):
        return []
    taken, out = [(a, b) for a, _, b in known], []
    for kind, pattern in ((4, _KEY), (5, _NUMBER)):
        at = 0
        for m in pattern.finditer(text):
            a, b = m.span()
            digits = len(_DIGIT.findall(m[0]))
            if digits < 2 or (kind == 4 and digits == b - a):
                continue
            while at < len(taken) and taken[at][1] <= a:
                at += 1
            if any(x < b and a < y for x, y in taken[at:at + 4]):
                continue
            upper = sum(c.isupper() for c in m[0])
            shape = f"{kind - 4}{min(b - a, 39) // 4}{4 * digits // (b - a)}{3 * upper // (b - a)}"
            out.append((f"{KINDS[kind]}:{a}:{b}", f"{_votes(text, a, b)}{shape}"))
    return out


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def with_findings(docs: DataFrame, found: str) -> DataFrame:
    """``docs`` with the struct ``found``: ``base`` (joined spans), ``spans`` and ``marks`` of the candidates."""
    @F.pandas_udf("base string, spans array<string>, marks array<string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            text = text or ""
            base = base_spans(text)
            more = candidates(text, base)
            rows.append((_joined(base), [s for s, _ in more], [m for _, m in more]))
        return pd.DataFrame(rows, columns=["base", "spans", "marks"])

    return docs.withColumn(found, find(F.col("text")))


@dataclass(frozen=True)
class SpanModel:
    """``weights`` of the votes and the shape, the bias last; ``reliability``: each labeler's chance to be right."""

    weights: tuple[float, ...] = ()
    reliability: tuple[float, ...] = ()

    def accepts(self, marks: list[str]) -> np.ndarray:
        if not self.weights or not len(marks):
            return np.zeros(len(marks), bool)
        return _features(marks) @ np.array(self.weights[:-1]) + self.weights[-1] > 0


def _features(marks: list[str]) -> np.ndarray:
    votes = [[(c == "1") - (c == "0") for c in m[:6]] for m in marks]
    shapes = [[int(c) / 3 for c in m[6:]] for m in marks]
    return np.hstack([np.array(votes, float), np.array(shapes, float)])


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Each row's chance to be personal data, and each labeler's reliability, by expectation-maximisation.

    ``votes`` has 1, -1 or 0 (no opinion).  A labeler is right with one unknown chance, kept between
    0.55 and 0.99: a labeler is trusted to be better than a coin.  Before any vote a candidate is at most
    as likely personal as not, so that one without evidence isn't taken for personal data.
    """
    right, prior = np.full(votes.shape[1], 0.75), 0.5
    for _ in range(rounds):
        odds = votes @ np.log(right / (1 - right)) + np.log(prior / (1 - prior))
        chance = 1 / (1 + np.exp(-odds))
        agrees = np.where(votes > 0, chance[:, None], 1 - chance[:, None]) * (votes != 0)
        said = ((votes != 0) * counts[:, None]).sum(axis=0)
        right = np.clip(((agrees * counts[:, None]).sum(axis=0) + 1.5) / (said + 2), 0.55, 0.99)
        prior = float(np.clip((chance * counts).sum() / counts.sum(), 0.05, 0.5))
    return chance, right


def learn(found: DataFrame) -> SpanModel:
    """The model of all candidates; ``found`` has the column ``marks``.

    Only counts of distinct marks reach the driver: votes and shapes have a few thousand combinations at most.
    """
    rows = found.select(F.explode("marks").alias("mark")).groupBy("mark").count().orderBy("mark").collect()
    if not rows:
        return SpanModel()
    marks, counts = [r["mark"] for r in rows], np.array([r["count"] for r in rows], float)
    x = _features(marks)
    chance, right = estimate_reliability(x[:, :6], counts)
    return SpanModel(tuple(fit_logistic(x, chance, counts).tolist()), tuple(right.tolist()))


def _all_spans(base: str, spans: list[str], marks: list[str], model: SpanModel) -> list[tuple[int, int, int]]:
    """Base spans and accepted candidates as ``(start, kind number, end)``, in order."""
    texts = [*filter(None, base.split(",")), *(s for s, yes in zip(spans, model.accepts(marks), strict=True) if yes)]
    return sorted((int(a), KINDS.index(k), int(b)) for k, a, b in (t.split(":") for t in texts))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``docs`` (``doc_id, text``).

    Both hold ``kind:start:end`` (code points, the end exclusive) by start, then kind, joined by
    commas: ``base`` what the fixed patterns find, ``spans`` that and the accepted candidates.
    Null and empty texts have none.
    """
    found = stored(with_findings(docs.select("doc_id", "text"), "found").select("doc_id", "found.*"), "personal-data")
    model = learn(found)

    @F.pandas_udf("string")
    def joined(base: pd.Series, spans: pd.Series, marks: pd.Series) -> pd.Series:
        return pd.Series([_joined(_all_spans(b, list(s), list(m), model)) if len(s) else b
                          for b, s, m in zip(base, spans, marks, strict=True)], dtype="object")

    return found.select("doc_id", "base", joined("base", "spans", "marks").alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each found span replaced by its kind, as in ``[EMAIL]``; overlapping spans become one."""
    column = free_name(docs, "found")
    found = stored(with_findings(docs, column), "documents-with-findings")
    model = learn(found.select(F.col(column)["marks"].alias("marks")))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, base: pd.Series, spans: pd.Series, marks: pd.Series) -> pd.Series:
        out = []
        for text, b, s, m in zip(texts, base, spans, marks, strict=True):
            at, parts = 0, []
            for start, kind, end in _all_spans(b, list(s), list(m), model) if b or len(s) else []:
                if start >= at:
                    parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype="object")

    own = F.col(column)
    return found.withColumn("text", masked("text", own["base"], own["spans"], own["marks"])).select(*[F.col(f"`{c}`") for c in docs.columns])
