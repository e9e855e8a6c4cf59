"""Secret scan, whitening and periodic runs against brute force."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from marketpulse.llm import whitening
from marketpulse.llm.automata import compile_patterns, longest_match
from marketpulse.llm.byte_pairs import with_ids
from marketpulse.llm.common import text_slices
from marketpulse.llm.encoders import Vocabulary
from marketpulse.llm.near_duplicates import Similarity, group_near_duplicates
from marketpulse.llm.periodic_runs import collapsed, find_runs, with_runs
from marketpulse.llm.recompression import Grammar
from marketpulse.llm.secret_scan import BASE_RULES, Scanner, with_secrets
from marketpulse.llm.tool_calls import format_chats

# All secrets below are made up for these tests.
BASE_PATTERNS = [(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
                 (r"(AKIA[A-Z0-9]+)", 16), (r"([0-9a-f]+)", 32)]


def spans_by_search(text):
    return sorted((m.start(), kind, m.end()) for kind, (pattern, least) in enumerate(BASE_PATTERNS)
                  for m in re.finditer(pattern, text, re.ASCII) if len(m[1]) >= least)


def runs_by_search(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and j > i:
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


@pytest.mark.parametrize("pattern", [r"(a|bc)*d", r"[^\x00-\x20]+@", r"a{2,4}b?", r"x(?i:kEy|ke)-+", r"\.\x41{3}", r""])
def test_automaton_agrees_with_expressions(pattern):
    start = compile_patterns([pattern]).linked([frozenset(), frozenset([0])])
    rnd = random.Random(7)
    for _ in range(500):
        text = "".join(rnd.choice("abcdAxKeYky-.@ ") for _ in range(rnd.randint(0, 9)))
        ends = [n for n in range(len(text) + 1) if re.fullmatch(pattern, text[:n])]
        assert longest_match(text.encode(), 0, start) == max(ends, default=-1), text


def test_secrets_agree_with_expressions():
    find, rnd = Scanner(BASE_RULES).finder(), random.Random(3)
    parts = ["password", "Token", "api_key", "APIKEY", "=", ":", " ", "'", '"', "abcdef12", "AKIA", "AKIAQ1", "0123456789abcdef",
             "é", "token=", "\n", "/", "ABCDEFGHIJKL", "\ud800", "ſecret=abcdefghij"]
    for _ in range(5000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 14)))
        assert find(text) == spans_by_search(text), text


def test_secrets_of_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (2, "é token: abcdefgh", None), (2, "é token: abcdefgh", None),
            (None, "a https://me:hunter22@host -----BEGIN RSA PRIVATE KEY-----", "y"), (3, "word " * 50_000 + "AKIA0123456789AB", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = [(r.doc_id, [tuple(s) for s in r.secrets]) for r in with_secrets(docs).collect()]
    assert got == [(1, []), (1, []), (2, [("assign", 2, 17)]), (2, [("assign", 2, 17)]),
                   (None, [("address_password", 7, 22), ("private_key", 27, 58)]), (3, [("access", 250_000, 250_016)])]
    assert with_secrets(docs.limit(0)).count() == 0


def test_common_lengths_agree_with_comparison():
    rnd = random.Random(5)
    for _ in range(300):
        unit = [rnd.randint(0, 3) for _ in range(rnd.randint(1, 9))]
        text = np.array([unit[i % len(unit)] if rnd.random() < 0.95 else 4 for i in range(rnd.randint(1, 40))] + [9])
        pairs = [(i, j) for i in range(len(text)) for j in range(len(text)) if i != j]
        a, b = map(np.array, zip(*pairs, strict=True))
        expected = [next(k for k in range(len(text)) if text[i + k] != text[j + k]) for i, j in pairs]
        assert Grammar(text).common(a, b).tolist() == expected


@pytest.mark.parametrize("block", [1, 200_000])
def test_runs_agree_with_comparison(block):
    rnd = random.Random(11)
    for _ in range(500):
        texts = []
        for _ in range(rnd.randint(0, 4)):
            texts.append([])
            for _ in range(rnd.randint(0, 5)):
                unit = [rnd.choice([b"a", b"b", b"c"]) for _ in range(rnd.randint(1, 7))]
                texts[-1] += [unit[i % len(unit)] for i in range(rnd.randint(0, 40))]
        assert find_runs(texts, block) == list(map(runs_by_search, texts))


def test_runs_of_odd_rows(spark):
    texts = [None, "", " \n", "a b " * 5 + "a c", "no run here", "x " * 6, "x " * 5, "a b " * 5 + "a c"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for size in (1, 1_000_000):
        got = [([tuple(x) for x in r.repeats.runs], r.repeats.collapsed) for r in with_runs(docs, slice_chars=size).orderBy("doc_id").collect()]
        assert got == [([], ""), ([], ""), ([], ""), ([(0, 11, 2)], "a b c"), ([], "no run here"), ([(0, 6, 1)], "x"),
                       ([], "x x x x x"), ([(0, 11, 2)], "a b c")]
    assert with_runs(docs.limit(0)).count() == 0
    assert collapsed([b"a"] * 8, [(0, 8, 1)]) == [b"a"]


def test_slices_change_no_ids(spark):
    texts = ["one two", None, "", "three " * 40, "four"]
    assert list(text_slices(texts, 12)) == [["one two", "", ""], ["three " * 40], ["four"]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    vocabulary = Vocabulary.load(spark, "byte_bpe_multi_50k.tiktoken")
    assert with_ids(docs, vocabulary, slice_chars=1).collect() == with_ids(docs, vocabulary).collect()


def whole(spark, vectors):
    return spark.createDataFrame([(i, [int(c) for c in v]) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")


def test_whitening_agrees_with_the_covariance(spark):
    x = np.random.default_rng(2).integers(-60, 60, (120, 12)) * np.arange(1, 13) + 1_000_000
    got = whitening.whiten(whole(spark, x), 5).toPandas().sort_values(["vec_id", "component"])
    far = (len(x) * x - x.sum(axis=0)) / len(x)
    variances, axes = np.linalg.eigh(far.T @ far / len(x))
    variances, axes = variances[::-1], axes[:, ::-1]
    expected = far @ axes[:, :5] / np.sqrt(variances[:5])
    white = got["whitened"].to_numpy().reshape(-1, 5)
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, rtol=0, atol=1e-9)
    assert np.allclose(got["explained"][:5], variances[:5] / variances.sum())
    assert got["deviation"][::5].tolist() == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got["identity_error"].max() < 1e-12


def test_whitening_of_odd_rows(spark):
    entries = [[1.0, 2.0], None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [3.0, 2.0], [3.0, 2.0]]
    rows = spark.createDataFrame([(i, e, 0) for i, e in enumerate(entries)], "vec_id long, e array<float>, n int")
    kept = whitening.whole_numbers(rows, "e", 64, 0)
    assert [r.vector for r in kept.orderBy("vec_id").collect()] == [[64, 128], [192, 128], [192, 128]]
    got = whitening.whiten(kept).orderBy("component", "vec_id").collect()
    assert [r.component for r in got] == [1, 1, 1, 2, 2, 2]
    assert [round(r.whitened ** 2, 9) for r in got[:3]] == [2.0, 0.5, 0.5]
    assert [r.whitened for r in got[3:]] == [None] * 3  # the second component has no variance
    assert whitening.whiten(kept.limit(0)).count() == 0


def test_special_tokens_of_the_named_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    named = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = Vocabulary.load(spark, "byte_bpe_50k.tiktoken", described_by="byte_bpe_50k.json").encoder()
    for text in ["one<|endoftext|> two", "<|endoftext|><|endoftext|>", "<|endoftext", " é  x\n\n"]:
        assert encode(text).tolist() == named.encode(text, add_special_tokens=False).ids


def test_one_id_with_several_texts(spark):
    """Each text is grouped by itself, and a group's id is the smallest that any of its texts has."""
    rnd = random.Random(9)
    a, b, c = ([f"w{rnd.randint(0, 9999)}" for _ in range(120)] for _ in range(3))
    rows = [(1, a), (1, b), (2, [*a, "x"]), (3, [*b, "x"]), (4, [*c, "x"]), (4, a), (5, c), (6, ["alone"] * 9)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    got = group_near_duplicates(docs, Similarity(words=3, percent=85)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (4, 4), (5, 4), (6, 6)]


def test_odd_tool_calls(spark):
    """Calls made up for this test: lists of types, deep nesting, half a surrogate pair, NaN, and repeated rows."""
    schema = '{"properties":{"n":{"type":["integer","null"]}}}'
    arguments = {"a": '{"n":1.0}', "b": '{"n":null}', "c": '{"n":"1"}', "d": '{"n":' + "[" * 100_000 + "]" * 100_000 + "}", "e": '{"n":"\\ud800"}', "f": '{"n":NaN}'}
    rows = [("x", 1, "assistant", None, [(i, "tool", a)], None) for i, a in arguments.items()]
    rows += [rows[0]] + [("x", 2, "tool", "7", None, i) for i in "aabcdef"]
    messages = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, "
                                           "calls array<struct<id:string,name:string,arguments:string>>, call_id string")
    tools = spark.createDataFrame([("tool", schema)], "name string, schema string")
    got = sorted((r.part, r.id, r.fault or "") for r in format_chats(messages, tools).collect())
    assert got == [(1, "a", ""), (1, "a", "repeated id"), (1, "b", ""), (1, "c", "arguments.n is not of type integer or null"),
                   (1, "d", "arguments are nested too deeply"), (1, "e", "arguments are not JSON"), (1, "f", "arguments are not JSON"),
                   (2, "a", ""), (2, "a", "repeated id"), *((2, i, "") for i in "bcdef")]
    assert format_chats(messages.limit(0), tools).count() == 0
