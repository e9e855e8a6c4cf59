"""Quality rules with risk-controlled cutoffs, in DataFrame operations only.

Every text gets a few counts.  Two fixed base rules reject texts that are too
short or that repeat themselves.  The further rules compare a ratio with a
cutoff that is chosen from labelled documents, separately for each stratum (the
language): the cutoffs are used only if an exact binomial test shows that together
they reject at most a stated share of good documents.  Strata with too few good
documents for such a test are tested as one; if they are too few even then, no cutoff is used there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.common import free_name, let, stored

SPACES = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Risk:
    """``false_rejects``: the share of a stratum's good documents that all cutoffs together may
    reject; ``error``: the chance that the certified cutoffs of any stratum break that share."""

    false_rejects: float = 0.02
    error: float = 0.05
    max_strata: int = 1000


#: Cutoffs that are tried for each ratio, from the most lenient on; a ratio above its cutoff rejects.
GRIDS = {
    "symbols_per_word": [4.0, 2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05],
    "duplicate_lines_per_word": [0.5, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01],
    "repeated_word_share": [0.18, 0.15, 0.12, 0.1, 0.08, 0.05, 0.03],
    "chars_per_word": [40.0, 30.0, 20.0, 15.0, 12.0, 10.0, 9.0, 8.0],
}
#: The order in which cutoffs are added: the most lenient of every ratio, then the next of every ratio, and so on.
#: Repeated words come last, since a base rule limits them already.
STEPS = sorted(((rule, k, cutoff) for rule, grid in GRIDS.items() for k, cutoff in enumerate(grid)),
               key=lambda s: (s[0] == "repeated_word_share", s[1]))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more: sort, keep equal neighbours, sum the cover."""
    def covered(ordered: Column) -> Column:
        def repeats(x: Column, i: Column) -> Column:
            return (F.coalesce(F.get(ordered, i - 1)["hash"] == x["hash"], F.lit(False))
                    | F.coalesce(F.get(ordered, i + 1)["hash"] == x["hash"], F.lit(False)))

        starts = F.array_sort(F.transform(F.filter(ordered, repeats), lambda x: x["at"]))
        zero = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(starts, zero, lambda acc, at: F.struct(
            (acc["total"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("total"), at.alias("last")),
            lambda acc: acc["total"])

    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return let(F.sort_array(pairs), covered)


def text_counts(text: Column) -> Column:
    """A struct of the columns ``COUNTS`` (long) for one text; a null text counts as empty.

    Words are separated by ASCII white space.  ``n_symbols`` counts ``#*$%&|<>``.
    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    ``n_repeat_words`` counts words in windows of five words that the text holds
    twice or more, the first time included; windows are compared by 64-bit hash.
    """
    text = F.coalesce(text, F.lit(""))
    flat = F.translate(text, SPACES, " " * len(SPACES))
    hashes = F.transform(F.array_remove(F.split(flat, " "), ""), lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " " + SPACES, "")) > 0)

    def counts(h: Column) -> Column:
        at = [lambda i, k=k: F.get(h, i + k) for k in range(1, WINDOW)]
        heads = F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))
        windows = F.transform(heads, lambda x, i: F.xxhash64(x, *[f(i) for f in at]))
        repeated = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
                       .otherwise(_repeated_words(w)))
        return F.struct(F.size(h).cast("long").alias("n_words"), repeated.cast("long").alias("n_repeat_words"))

    words = let(hashes, counts)
    dup = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return let(words, lambda w: F.struct(
        w["n_words"].alias("n_words"),
        F.length(F.translate(text, " " + SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        dup.cast("long").alias("n_dup_lines"),
        w["n_repeat_words"].alias("n_repeat_words")))


def base_failed(c: Column) -> Column:
    """Under ten words, or over a fifth of the words in repeated windows."""
    return (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])


def _ratios(c: Column) -> dict[str, Column]:
    words = F.greatest(c["n_words"], F.lit(1)).cast("double")
    return {"symbols_per_word": c["n_symbols"] / words, "duplicate_lines_per_word": c["n_dup_lines"] / words,
            "repeated_word_share": c["n_repeat_words"] / words, "chars_per_word": c["word_chars"] / words}


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly in log space."""
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))
    zero = F.struct(first.alias("term"), first.alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k < 1, F.array().cast("array<bigint>")).otherwise(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))))
    return F.least(F.lit(1.0), F.exp(F.aggregate(steps, zero, add, lambda acc: acc["total"])))


def _test_groups(sizes: DataFrame, risk: Risk) -> DataFrame:
    """``sizes`` (``stratum, n``) with the ``test_group`` that each stratum is tested in.

    A stratum in which even cutoffs that reject no good document would fail the test is tested
    together with the other small ones, never with one that is large enough for a test of its own.
    """
    strata = sizes.agg(F.count("*").alias("strata"))
    least = F.log(F.lit(risk.error) / F.col("strata")) / F.log(F.lit(1 - risk.false_rejects))
    return sizes.join(F.broadcast(strata)).select("stratum", F.when(F.col("n") >= least, F.col("stratum")).alias("test_group"))


def certified_cutoffs(counted: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """The tightest certified cutoffs for each stratum: ``stratum, rule, cutoff``.

    ``counted`` has ``doc_id, stratum, counts``; ``labels`` has ``doc_id, quality`` (1: good).
    Cutoffs are added in the fixed order ``STEPS``, and all added so far are tested together,
    stopping at the first test that fails, so neither the number of cutoffs nor that of rules
    needs a correction; the error is divided by the number of strata (Bonferroni).
    Documents that a base rule rejects, and labels without an id or value, take no part; of
    several labels for one id the best counts.
    """
    good = (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
            .where("quality = 1").select("doc_id"))
    held_out = counted.where(~base_failed(F.col("counts"))).join(good, "doc_id")
    ratios = _ratios(F.col("counts"))
    first = F.coalesce(*[F.when(ratios[rule] > cutoff, F.lit(i)) for i, (rule, _, cutoff) in enumerate(STEPS)], F.lit(len(STEPS)))
    sums = [F.sum((F.col("first") <= i).cast("long")).alias(f"rejected_{i}") for i in range(len(STEPS))]
    per_stratum = stored(held_out.select("stratum", first.alias("first")).groupBy("stratum").agg(F.count("*").alias("n"), *sums),
                         "good-documents")
    groups = _test_groups(per_stratum.select("stratum", "n"), risk)
    rows = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"),
                              F.col(f"rejected_{i}").alias("rejected")) for i, (rule, _, cutoff) in enumerate(STEPS)])
    tests = (per_stratum.join(groups, "stratum").select("test_group", "n", F.inline(rows))
             .groupBy("test_group", "step", "rule", "cutoff").agg(F.sum("n").alias("n"), F.sum("rejected").alias("rejected")))
    strata = per_stratum.agg(F.count("*").alias("strata"))
    chance = binomial_cdf(F.col("rejected"), F.col("n"), risk.false_rejects)
    failed = (tests.join(F.broadcast(strata)).withColumn("passed", chance <= F.lit(risk.error) / F.col("strata"))
              .groupBy("test_group").agg(F.min(F.when(~F.col("passed"), F.col("step"))).alias("failed_at"),
                                         F.collect_list(F.struct("step", "rule", "cutoff")).alias("steps")))
    certified = (failed.select("test_group", "failed_at", F.inline("steps"))
                 .where(F.col("failed_at").isNull() | (F.col("step") < F.col("failed_at")))
                 .groupBy("test_group", "rule").agg(F.min("cutoff").alias("cutoff")))
    return (groups.join(certified, groups["test_group"].eqNullSafe(certified["test_group"]))
            .select("stratum", "rule", "cutoff"))


def verdict(counts: Column, stratum: Column, cutoffs: DataFrame, risk: Risk = Risk()) -> Column:
    """True where no base rule and no certified cutoff rejects the document.

    The cutoffs, one per stratum and rule, become constants of the expression.
    """
    rows = cutoffs.limit(risk.max_strata * len(GRIDS) + 1).collect()
    if len(rows) > risk.max_strata * len(GRIDS):
        raise ValueError(f"more than {risk.max_strata} strata; choose a coarser stratum")
    kept = ~base_failed(counts)
    for rule, ratio in _ratios(counts).items():
        own = [x for r in rows if r["rule"] == rule for x in (F.lit(r["stratum"]), F.lit(r["cutoff"]))]
        if own:
            cutoff = F.try_element_at(F.create_map(*own), stratum)
            kept = kept & F.coalesce(ratio <= cutoff, F.lit(True))
    return kept


def _stratum(docs: DataFrame) -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")


def assess(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id, text`` and, if there, ``lang``).

    Returns ``doc_id``, the counts, ``base_failed`` and ``kept``, a row for each input row.
    A null or empty text has no words and fails the base rule.  Without enough labels no
    cutoff is certified and the base rules alone decide.
    """
    counted = stored(docs.select("doc_id", _stratum(docs).alias("stratum"), text_counts(F.col("text")).alias("counts")),
                     "text-counts")
    counts = F.col("counts")
    kept = verdict(counts, F.col("stratum"), certified_cutoffs(counted, labels, risk), risk)
    return counted.select("doc_id", *[counts[c].alias(c) for c in COUNTS], base_failed(counts).alias("base_failed"),
                          kept.alias("kept"))


def drop_rejected(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """The rows of ``docs`` that :func:`assess` keeps, with their own columns."""
    stratum, counts = free_name(docs, "stratum"), free_name(docs, "counts")
    counted = stored(docs.withColumns({stratum: _stratum(docs), counts: text_counts(F.col("text"))}), "counted-documents")
    cutoffs = certified_cutoffs(counted.select("doc_id", F.col(stratum).alias("stratum"), F.col(counts).alias("counts")),
                                labels, risk)
    return counted.where(verdict(F.col(counts), F.col(stratum), cutoffs, risk)).select(*[F.col(f"`{c}`") for c in docs.columns])
