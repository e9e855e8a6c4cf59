"""Quality rules, toxicity, personal data, word pieces and byte pairs against plain versions and on odd rows."""

from __future__ import annotations

import math

import pytest
import tiktoken
from corpus_brute_force import ODD_TEXTS, greedy_pieces, personal_data, text_counts
from pyspark.sql import functions as F

from marketpulse.llm import byte_pairs, personal_data as finder, quality, toxicity, word_pieces
from marketpulse.llm.common import tokenizer_file
from marketpulse.llm.encoders import SPLIT, Vocabulary, read_ranks

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """A row for each odd text, one twice, one without an id, and columns named like the operators' own."""
    rows = [(i, t, None if i % 5 == 0 else "en", i, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id here", "en", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, counts int, found string").repartition(3)


def test_text_counts(odd_docs):
    rows = odd_docs.select("text", quality.text_counts(F.col("text")).alias("c")).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    for r in rows:
        assert r["c"].asDict() == text_counts(r["text"]), r["text"]


def test_binomial_cdf(spark):
    cases = [(0, 10), (3, 10), (10, 10), (7, 400), (0, 0)]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality.binomial_cdf(F.col("k"), F.col("n"), 0.02).alias("p"))
    for k, n, p in got.collect():
        assert p == pytest.approx(sum(math.comb(n, i) * 0.02**i * 0.98**(n - i) for i in range(k + 1)))


def test_cutoffs_reject_marked_texts_and_hold_their_risk(spark):
    clean = [(i, " ".join(f"w{i}x{k}" for k in range(40)), "en") for i in range(3000)]
    noisy = [(i, " ".join(f"#{i}*{k}|&" for k in range(40)), "en") for i in range(3000, 3100)]
    few = [(i, " ".join(f"#{i}*{k}|&" for k in range(40)), "xx") for i in range(3100, 3110)]
    docs = spark.createDataFrame(clean + noisy + few, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 3000), 0) for i in range(3110)], LABELS)
    kept = {r["doc_id"] for r in quality.assess(docs, labels).where("kept").collect()}
    assert kept >= set(range(3000)) and not kept & set(range(3000, 3100))
    assert kept >= set(range(3100, 3110))  # a stratum without good labels gets no cutoff


def test_rare_languages_get_cutoffs_too(spark):
    sizes = {"en": 3000, "de": 400, "fr": 150, "es": 100}  # invented words stand for texts of each language
    clean = [(" ".join(f"w{i}x{k}" for k in range(20)), lang) for lang, n in sizes.items() for i in range(n)]
    noisy = [(" ".join(f"#{i}*{k}|&" for k in range(20)), lang) for lang in sizes for i in range(5)]
    rows = [(i, *row) for i, row in enumerate(clean + noisy)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < len(clean)), 0) for i in range(len(rows))], LABELS)
    assert {r["doc_id"] for r in quality.assess(docs, labels).where("kept").collect()} == set(range(len(clean)))
    few = docs.where("lang in ('en', 'es')")
    kept = {r["lang"]: r["count"] for r in quality.drop_rejected(few, labels).groupBy("lang").count().collect()}
    # the Spanish texts alone are too few to certify a cutoff, and those of a large language don't speak for them
    assert kept == {"en": sizes["en"], "es": sizes["es"] + 5}


def test_quality_without_labels_and_rows(spark, odd_docs):
    none = spark.createDataFrame([], LABELS)
    rows = quality.assess(odd_docs, none).collect()
    assert len(rows) == odd_docs.count() and all(r["kept"] != r["base_failed"] for r in rows)
    assert quality.assess(odd_docs.limit(0), none).count() == 0
    left = quality.drop_rejected(odd_docs, none)
    assert left.columns == odd_docs.columns and left.count() == sum(r["kept"] for r in rows)


def test_quality_runs_no_python(spark, odd_docs):
    plan = odd_docs.select(quality.text_counts(F.col("text")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("clause, pattern", [
    (["c", "x"], "c"), (["y", "x", "a"], "A"), (["n", "a"], "k"), (["y", "n", "x", "b"], "l"),
    (["n", "x", "x", "x", "a"], "a"), (["r", "x", "y", "a"], "u"), (["y", "t"], "T"), (["t", "x"], "t"), (["n", "y", "t"], "x"),
    (["x", "x", "t", "y"], "T"), (["a", "x", "y"], "A"), (["x", "n", "t", "y"], "x"), (["r", "t", "y"], "x"), (["t", "x", "x", "x", "y"], "t")])
def test_grammar_rewrites_clauses(clause, pattern):
    out = toxicity.grammar().rewrite("".join(clause))
    assert pattern in out and not set(out) & (set(toxicity.PATTERNS) - {pattern})


def test_toxicity_learns_from_labels(spark, odd_docs):
    # invented words stand in for insults
    docs = spark.createDataFrame([(i, f"you are a zorgel number {i}" if i % 4 == 0 else f"we met a friend number {i}") for i in range(400)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)] + [(None, 1, 1), (7, None, None)], LABELS)
    model = toxicity.learn(docs, labels, F.col("doc_id") < 300)
    unseen = toxicity.with_score(docs.where("doc_id >= 300"), model, "score").collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 4 == 0) for r in unseen)
    assert all(0 <= r["score"] < 0.3 for r in toxicity.with_score(odd_docs, model, "score").collect())
    left = toxicity.drop_toxic(docs.withColumn("score", F.lit("own")), labels)
    assert left.columns == ["doc_id", "text", "score"] and left.count() == 300


def test_toxicity_without_labels(spark, odd_docs):
    none = spark.createDataFrame([], LABELS)
    scores = {r["score"] for r in toxicity.with_score(odd_docs, toxicity.learn(odd_docs, none), "score").collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 1
    assert toxicity.drop_toxic(odd_docs, none).count() == odd_docs.count()


def test_base_spans():
    for text in ODD_TEXTS:
        assert finder.base_spans(text or "") == personal_data(text), text
    for text in ["1.2.3.4.5.6.7.8", "a@b.c.d@e.f", "@@a@b.co", "+1234567890+1234567890", "4111111111111111 4111111111111111", "%@-.-", "a@b.c@d.e"]:
        assert finder.base_spans(text) == personal_data(text), text


def test_personal_data_spans_and_masks(spark, odd_docs):
    rows = finder.find_personal_data(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert set(filter(None, r["base"].split(","))) <= set(r["spans"].split(","))
    masked = finder.mask_personal_data(odd_docs)
    assert masked.columns == odd_docs.columns
    texts = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert texts[13] == "write to [EMAIL] or @b.c or a@b or [EMAIL]." and texts[0] is None and texts[1] == ""
    assert finder.find_personal_data(odd_docs.limit(0)).count() == 0


def test_labelers_find_keys_beyond_the_fixed_patterns(spark):
    # made-up credentials and harmless codes
    rows = [(i, f"password = 'sk-{i:04d}a1b2c3d4e5f6'" if i % 2 else f"see the chapter-{i:02d}-introduction-text") for i in range(10, 90)]
    found = finder.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(("secret:" in r["spans"]) == (r["doc_id"] % 2 == 1) for r in found)


def test_reliability_of_a_careless_labeler_is_lower():
    import numpy as np

    votes = np.array([[1, 1, 1], [1, 1, -1], [-1, -1, -1], [-1, -1, 1]], float)
    chance, right = finder.estimate_reliability(votes, np.array([30.0, 20.0, 30.0, 20.0]))
    assert right[0] == right[1] > right[2] and list(chance > 0.5) == [True, True, False, False]


def test_word_pieces(spark, odd_docs):
    pieces = ["▁", "▁a", "▁ab", "a", "ab", "abcd", "b", "bc", "c", "cde", "▁the", "th", "e", "▁x"]
    counter = word_pieces.PieceCounter(pieces)
    for word in ["a", "ab", "abc", "abcde", "abcdabcde", "aabbcc", "the", "thethe", "x", "xd", "d", "", "abcdab" * 50]:
        assert counter[word] == greedy_pieces("▁" + word, set(pieces)), word
    rows = word_pieces.token_counts(odd_docs, pieces).collect()
    assert len(rows) == odd_docs.count()
    assert next(r for r in rows if r["doc_id"] == 0).asDict() == {"doc_id": 0, "n_words": 0, "n_unknown": 0, "n_tokens": 0}


def test_byte_pairs_encode_like_the_library_and_decode_back(spark, odd_docs):
    vocabulary = Vocabulary.load(spark, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=read_ranks(vocabulary.data.value), special_tokens={})
    runs = ["ab" * 4001 + "aba", "=" * 5000, "the" * 999, "é" * 777, "0123456789" * 300, "\n" * 1000, "aaab" * 500]
    docs = odd_docs.select("text").union(spark.createDataFrame([(t,) for t in runs], "text string"))
    encoded = byte_pairs.with_ids(docs, vocabulary)
    for r in encoded.withColumn("back", byte_pairs.decoded(F.col("ids"), vocabulary)).collect():
        text = r["text"] or ""
        assert r["ids"] == library.encode_ordinary(text), text[:40]
        assert bytes(r["back"]) == text.encode()
    unknown = spark.createDataFrame([([1, 10**6],), (None,)], "ids array<int>")
    assert [r[0] for r in unknown.select(byte_pairs.decoded(F.col("ids"), vocabulary)).collect()] == [None, None]


def test_byte_pairs_merge_a_known_word_only_once(monkeypatch):
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder, merged = byte_pairs.Encoder(ranks, most_kept=60), []
    merge = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda text, ends: merged.append(text) or merge(text, ends))

    def check(*texts):
        assert [ids.tolist() for ids in encoder.encode(list(texts))] == [library.encode_ordinary(t) for t in texts]
        return merged.pop()

    assert check("xqzjv the xqzjv", "") == b"xqzjv xqzjv"  # made-up words; " the" is a token of its own
    assert check(" xqzjv the kwvbq") == b" kwvbq"
    with pytest.raises(TypeError):
        encoder.encode([" zzyqx", None])
    assert check(" zzyqx kwvbq") == b" zzyqx kwvbq"  # a call that broke off leaves nothing half known
    check("".join(f" q{i}xz" for i in range(60)))
    assert check(" kwvbq") == b" kwvbq"  # full, so it started anew
