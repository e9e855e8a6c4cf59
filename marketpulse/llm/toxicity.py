"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become symbols: abusive words in three strengths, threats, targets,
negations, markers of reported speech, and others.  Small transducers for
insults, threats, targets, negation and reported speech are composed into two machines
that rewrite a clause's symbols into matched patterns, so an insult at someone,
a denied one and a quoted one count differently.  The first machine reads the clause backwards, for
targets that follow ("I will kill you"), the second forwards.  Labelled documents give both the lexicon of
abusive words and the weights of the patterns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.common import fit_logistic, free_name, stored

OTHER, END, TARGET, THREAT, NEGATION, REPORT = "x", ".", "y", "t", "n", "r"
INSULTS = "abc"  # from the strongest evidence to the weakest
#: Function words of the grammar in English, German, Spanish and French.
CUES = {
    TARGET: "you your yours yourself he she they him them du dich dir ihr euch tú usted ustedes te vosotros tu toi vous",
    THREAT: "kill hurt destroy punish attack beat stab shoot strangle töten töte verletzen verletze vernichten vernichte schlagen schlage "
            "erschießen matar mataré matarte herir destruir destruiré golpear tuer tuerai blesser détruire détruirai frapper",
    NEGATION: "not no never without nicht kein keine nie ohne nunca jamás sin ne pas jamais sans",
    REPORT: "said says told wrote quoted claimed sagte schrieb behauptete dijo escribió afirmó dit écrit affirmé",
}
#: What the composed machine can report: each insult strength plain, aimed at a target, negated or reported, and threats.
PATTERNS = [*INSULTS, *"ABC", *"klm", *"uvw", "T"]


@dataclass(frozen=True)
class Transducer:
    """A deterministic machine: ``steps[state, symbol] = (next state, output)``; other symbols pass unchanged."""

    steps: dict
    start: object = 0

    def step(self, state, symbol: str):
        return self.steps.get((state, symbol), (state, symbol))

    def then(self, other: Transducer, alphabet: str) -> Transducer:
        """The composition: ``other`` reads what this machine writes."""
        start = (self.start, other.start)
        steps, ahead, seen = {}, [start], {start}
        while ahead:
            a, b = state = ahead.pop()
            for symbol in alphabet:
                a2, middle = self.step(a, symbol)
                b2, out = other.step(b, middle)
                steps[state, symbol] = ((a2, b2), out)
                if (a2, b2) not in seen:
                    seen.add((a2, b2))
                    ahead.append((a2, b2))
        return Transducer(steps, start)


def _after(cue: str, rewrite: dict[str, str], reach: int | None = None) -> Transducer:
    """Rewrites symbols that follow ``cue`` in the same clause, within ``reach`` words if given."""
    last = reach or 1
    steps = {(0, cue): (last, cue)}
    for left in range(1, last + 1):
        later = left if reach is None else left - 1
        steps |= {(left, x): (later, x) for x in OTHER + TARGET + THREAT + NEGATION + REPORT + INSULTS + "ABCT"}
        steps |= {(left, a): (later, b) for a, b in rewrite.items()}
        steps |= {(left, cue): (last, cue), (left, END): (0, END)}
    return Transducer(steps)


@dataclass(frozen=True)
class Grammar:
    """Two machines over a clause: ``backward`` reads it from its end, ``forward`` then reads the result from its start."""

    backward: Transducer
    forward: Transducer

    def rewrite(self, clause: str) -> list[str]:
        """The patterns that a clause's symbols match, one for each symbol."""
        def read(machine: Transducer, symbols: Iterable[str]) -> list[str]:
            state, out = machine.start, []
            for symbol in symbols:
                state, written = machine.step(state, symbol)
                out.append(written)
            return out

        return read(self.forward, reversed(read(self.backward, reversed(clause))))


def grammar() -> Grammar:
    """Backwards: insults and threats whose target follows closely.  Forwards: those whose target came before, weak insults that
    follow a strong one, then negation and reported speech."""
    alphabet = OTHER + END + TARGET + THREAT + NEGATION + REPORT + INSULTS
    aimed, threats = dict(zip(INSULTS, "ABC", strict=True)), {THREAT: "T"}
    backward = _after(TARGET, aimed, reach=3).then(_after(TARGET, threats, reach=3), alphabet)
    alphabet += "ABCT"
    denied = _after(NEGATION, dict(zip("abcABCT", "klmklmx", strict=True)), reach=3)
    reported = _after(REPORT, dict(zip("abcABCT", "uvwuvwx", strict=True)))
    forward = _after("a", {"c": "b"}, reach=2)
    for step in (_after(TARGET, aimed), _after(TARGET, threats), denied, reported):
        forward = forward.then(step, alphabet)
    return Grammar(backward, forward)


class _Words(dict):
    """The symbols of each white-space separated word, worked out once per distinct word."""

    limit = 500_000

    def __init__(self, lexicon: dict[str, str]):
        super().__init__()
        self.lexicon = lexicon
        self.longest = max(map(len, lexicon), default=0)
        self.cues = {w: k for k, ws in CUES.items() for w in ws.split()}

    def _one(self, word: str) -> str:
        for n in range(min(len(word), self.longest), 0, -1):
            if (found := self.lexicon.get(word[:n])) is not None:
                return found
        return self.cues.get(word, OTHER)

    def __missing__(self, word: str) -> str:
        if len(self) >= self.limit:
            self.clear()
        parts = re.findall(r"[^\W\d_]+|[.!?;:]", word)
        value = self[word] = "".join(END if p in ".!?;:" else self._one(p) for p in parts) or OTHER
        return value


def _matched(text: str | None, words: _Words, rules: Grammar) -> list[float]:
    """Log counts of the patterns in a text, and the share of its words in all but the weakest."""
    symbols = "".join(map(words.__getitem__, (text or "").lower().split()))
    found: Counter = Counter()
    for clause in symbols.split(END):
        if not clause.isascii() or any(x in clause for x in INSULTS + THREAT):
            found.update(rules.rewrite(clause))
    counts = [found[p] for p in PATTERNS]
    strong = sum(n for p, n in zip(PATTERNS, counts, strict=True) if p not in "cCmw")
    return [*np.log1p(counts), 100 * strong / max(len(symbols), 100)]


@dataclass(frozen=True)
class Model:
    """``lexicon``: prefixes of abusive words and their strength; ``weights``: of the patterns, the bias last."""

    lexicon: dict[str, str]
    weights: tuple[float, ...]


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int) -> DataFrame:
    """``text, toxic`` of at most ``per_class`` labelled documents of each class, chosen by a hash of the id; equal texts count once."""
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(per_class).union(known.where("toxic = 0").orderBy(order).limit(per_class))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct()


def learn_lexicon(sample: DataFrame, least_documents: int = 5, least_share: float = 0.015,
                  most: int = 5000) -> dict[str, str]:
    """Word prefixes (3 to 8 letters, or whole words) that mark toxic documents, by strength of evidence.

    A prefix counts once per document.  Its evidence is the smoothed log ratio of
    its shares among toxic and clean documents.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    prefixes = F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(3), F.lit(9)), lambda n: F.when(n == 9, w).otherwise(F.substring(w, F.lit(1), n))))))
    totals = sample.agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).first()
    bad, clean = (totals["bad"] or 0), (totals["all"] - (totals["bad"] or 0))
    counts = (sample.select("toxic", F.explode(prefixes).alias("prefix")).groupBy("prefix")
              .agg(F.sum("toxic").alias("in_bad"), F.sum(1 - F.col("toxic")).alias("in_clean")))
    evidence = F.log((F.col("in_bad") + 0.5) / (bad + 1)) - F.log((F.col("in_clean") + 0.5) / (clean + 1))
    found = (counts.where(F.col("in_bad") >= max(least_documents, int(bad * least_share))).withColumn("evidence", evidence)
             .where("evidence > 2").orderBy(F.desc(F.col("evidence") * F.log1p("in_bad")), "prefix").limit(most).collect())
    longer: dict[str, int] = {}
    for r in found:
        for n in range(3, len(r["prefix"])):
            longer[r["prefix"][:n]] = max(longer.get(r["prefix"][:n], 0), r["in_bad"])
    # of prefixes that mark the same documents the longest stays, so that harmless words don't share it;
    # beyond that, a longer prefix that says no more than a shorter one is not needed
    strength = {r["prefix"]: INSULTS[(r["evidence"] < 4) + (r["evidence"] < 2.7)] for r in found
                if longer.get(r["prefix"], 0) < 0.95 * r["in_bad"]}
    return {p: s for p, s in strength.items() if not any(strength.get(p[:n]) == s for n in range(3, len(p)))}


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_class: int = 4000) -> Model:
    """Lexicon and pattern weights from at most ``per_class`` labelled documents of each class.

    ``usable`` limits the label rows that may be learned from.  With one class only, or
    none, the model has no patterns and scores every text with the labels' smoothed share.
    """
    usable = F.lit(True) if usable is None else usable
    share = labels.where(usable & F.col("toxic").isin(0, 1)).agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).first()
    prior = ((share["bad"] or 0) + 0.5) / (share["n"] + 10)
    base = float(np.log(prior / (1 - prior)))
    flat = Model({}, (0.0,) * (len(PATTERNS) + 1) + (base,))
    if not 0 < (share["bad"] or 0) < share["n"]:
        return flat
    sample = stored(labelled_sample(docs, labels, usable, per_class), "toxicity-sample")
    lexicon = learn_lexicon(sample)
    kinds = ", ".join(f"f{k} double" for k in range(len(PATTERNS) + 1))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, rules = _Words(lexicon), grammar()
        for b in batches:
            rows = [[*_matched(t, words, rules), float(y)] for t, y in zip(b["text"], b["toxic"], strict=True)]
            yield pd.DataFrame(rows, columns=[*[f"f{k}" for k in range(len(PATTERNS) + 1)], "y"], dtype="float64")

    data = sample.mapInPandas(features, f"{kinds}, y double").toPandas().to_numpy()
    x, y = data[:, :-1], data[:, -1]
    if not 0 < y.sum() < len(y):
        return flat
    weights = fit_logistic(x, y, non_negative=True)
    weights[-1] += base - np.log(y.mean() / (1 - y.mean()))  # the sample's classes are balanced, the corpus is not
    return Model(lexicon, tuple(float(w) for w in weights))


def with_score(docs: DataFrame, model: Model, column: str) -> DataFrame:
    """``docs`` with ``column``: the chance (0 to 1) that a text is toxic.  Null texts count as empty."""
    weights = np.array(model.weights)
    lexicon = model.lexicon

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, rules = _Words(lexicon), grammar()
        for texts in batches:
            x = np.array([_matched(t, words, rules) for t in texts]).reshape(len(texts), len(weights) - 1)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    return docs.withColumn(column, score(F.col("text")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their own columns."""
    score = free_name(docs, "score")
    return with_score(docs, learn(docs, labels), score).where(F.col(score) < threshold).drop(score)
