"""Near duplicates, vector search, packing, archives, tool calls and the pipeline against plain versions."""

from __future__ import annotations

import base64
import hashlib
import json
import random

import corpus_pipeline
import numpy as np
import pytest
from corpus_brute_force import ODD_TEXTS, near_duplicate_groups, shingles
from pyspark.sql import functions as F

from marketpulse.llm import packing, tool_calls, vector_search, web_archives
from marketpulse.llm.encoders import Vocabulary
from marketpulse.llm.near_duplicates import Similarity, components, drop_near_duplicates, group_near_duplicates


def _invented(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, width, percent):
    rng = random.Random(4)
    texts: list[str | None] = list(ODD_TEXTS)
    for _ in range(25):
        origin = _invented(rng, rng.choice([8, 60, 200]))
        texts += [origin, origin.upper()]
        for changes in (1, 2, 4, 8):
            own = origin.split()
            for _ in range(changes):
                own[rng.randrange(len(own))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(own))
    for k in range(40):  # a chain in which only neighbours are alike
        texts.append(" ".join(f"c{i}" for i in range(4 * k, 4 * k + 120)))
    by_id = {7 * i % 1009: t for i, t in enumerate(texts)}
    docs = spark.createDataFrame(list(by_id.items()), "doc_id long, text string").repartition(3)
    expected = near_duplicate_groups(by_id, width, percent)
    rows = group_near_duplicates(docs, Similarity(words=width, percent=percent)).collect()
    assert len(rows) == len(by_id)
    for r in rows:
        assert r["n_shingles"] == len(shingles(by_id[r["doc_id"]], width))
        assert (r["component_id"], r["kept"]) == (expected[r["doc_id"]], expected[r["doc_id"]] == r["doc_id"]), by_id[r["doc_id"]]


def test_near_duplicates_of_odd_rows(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, text, 1), (1, text, 1), (2, text, 2), (None, text, 3), (3, None, 4), (4, None, 5)],
                                 "doc_id long, text string, keep int")
    rows = sorted(map(tuple, group_near_duplicates(docs).collect()), key=repr)
    assert rows == [(1, 4, 1, True), (1, 4, 1, True), (2, 4, 1, False), (3, 0, 3, True), (4, 0, 4, True), (None, 4, None, True)]
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["keep"] for r in left.collect()) == [1, 3, 4, 5]
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 200), (200, 100), (7, 7)], "a long, b long")
    got = {r["node"]: r["root"] for r in components(edges).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {200: 100}


def test_search_matches_all_inner_products(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-3, 4, 8).astype(float).tolist()) for i in range(700)]  # few values, so many ties
    rows += [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (None, [1.0] * 8), (903, [float("inf")] * 8)]
    found = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    vectors = found.select("vec_id", vector_search.quantised(F.col("embedding"), 4).alias("vector"))
    table = np.array([v for _, v in rows[:700]], np.int64) * 4
    for block_rows in (100, 16384):
        got = vector_search.search(vectors, F.col("vec_id") % 50 == 0, k=5, block_rows=block_rows, query_rows=4)
        expected = set()
        for q in range(0, 700, 50):
            scores = table @ table[q]
            best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
            expected |= {(q, r, int(i), int(scores[i])) for r, i in enumerate(best, 1)}
        assert set(map(tuple, got.collect())) == expected


def test_search_in_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1, 2]), (1, [3, -4]), (2, [0, 0])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, vector_search.search(few, F.col("vec_id") == 0).collect())) == [(0, 1, 2, 0), (0, 2, 1, -5)]
    assert vector_search.search(few.limit(0), F.lit(True)).count() == 0


def test_search_broadcasts_no_copies(spark, capsys):
    vectors = spark.range(400).select(F.col("id").alias("vec_id"), F.array(F.col("id") % 7, F.col("id") % 5).alias("vector"))
    got = vector_search.search(vectors, F.col("vec_id") % 20 == 0, k=1, block_rows=100, query_rows=10)
    assert len(got.collect()) == 20
    got.explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "Broadcast" not in plan


def test_packing_places_every_piece_once(spark):
    rng = random.Random(6)
    rows = list(enumerate([*ODD_TEXTS, *(_invented(rng, rng.choice([3, 30, 90])) for _ in range(300)), _invented(rng, 3000)]))
    docs = spark.createDataFrame([*rows, rows[4], (None, "no id")], "doc_id long, text string").repartition(3)
    vocabulary = Vocabulary.load(spark, "byte_bpe_50k.tiktoken")
    encode, size = vocabulary.encoder(), 256
    packed = packing.pack(docs, vocabulary, size).toPandas().sort_values(["sequence_id", "offset"])
    for _, own in packed.groupby("sequence_id"):
        ends = own["length"].cumsum()
        assert list(own["offset"]) == [0, *ends[:-1]] and ends.iloc[-1] <= size
    lengths = {i: len(encode(t or "")) + 1 for i, t in rows}
    for i, own in packed[packed["doc_id"].notna() & (packed["doc_id"] != 4)].groupby("doc_id"):
        own = own.sort_values("piece")
        assert own["length"].sum() == lengths[i] and list(own["start"]) == [0, *own["length"].cumsum()[:-1]]
        assert set(own["length"].iloc[1:]) <= {size}
    assert (packed["doc_id"] == 4).sum() == 2 and packed["doc_id"].isna().sum() == 1
    least = -(-int(packed["length"].sum()) // size)
    assert packed["sequence_id"].nunique() <= 1.02 * least + 1
    assert packing.pack(docs.limit(0), vocabulary, size).count() == 0


def test_plan_holds_each_length_as_often_as_it_occurs():
    histogram = {3: 50, 5: 41, 7: 12, 10: 4, 1: 1}
    plan = packing.plan(histogram, 10)
    held = {n: sum(k * config.count(n) for config, k in plan.items()) for n in histogram}
    assert held == histogram and all(sum(c) <= 10 for c in plan)
    assert sum(plan.values()) <= -(-sum(n * k for n, k in histogram.items()) // 10) + 3


@pytest.mark.parametrize("histogram, least", [
    ({512: 1000, 1536: 1000}, 1000),
    ({1034: 600, 532: 600, 522: 600, 492: 1200}, 900),  # best-fit alone needs 1100
])
def test_plan_of_frequent_lengths_needs_fewest_sequences(histogram, least):
    plan = packing.plan(histogram, 2048)
    held = {n: sum(k * config.count(n) for config, k in plan.items()) for n in histogram}
    assert held == histogram and all(sum(c) <= 2048 for c in plan)
    assert sum(plan.values()) == least


def test_program_covers_many_lengths_near_the_least_number_of_sequences():
    rng = random.Random(1)
    histogram = {rng.randrange(300, 1100): rng.randrange(1, 200) for _ in range(300)}
    program = packing.fractional_packing(histogram, 2048)
    for n, k in histogram.items():
        assert sum(uses * config.count(n) for config, uses in program) == pytest.approx(k)
    least = sum(n * k for n, k in histogram.items()) / 2048
    assert sum(uses for _, uses in program) <= 1.005 * least
    assert sum(packing.plan(histogram, 2048).values()) <= 1.01 * least


def test_archives_return_every_page(spark, scratch):
    page = "<html>" + "some invented page text " * 20
    rows = [(i, f"http://a.example/{i}", f"{page}{i % 40}</html>") for i in range(200)]
    rows += [(300, None, None), (301, "http://b c\r\n.example", ""), (302, "u", "é" * 20000), (None, "v", "only here"), (None, "w", rows[0][2])]
    path = f"{scratch}/archives"
    web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    got = web_archives.read_archives(spark, path).collect()
    first: dict[str, int] = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    expected = []
    for i, _, html in rows:
        data, origin = (html or "").encode(), first.get(html or "")
        is_first = origin is None or origin == i
        expected.append((i, "response" if is_first else "revisit", None if is_first else origin, len(data),
                         base64.b32encode(hashlib.sha1(data).digest()).decode(), data if is_first else None))
    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    assert sorted((tuple(r[n] for n in names) for r in got), key=repr) == sorted(expected, key=repr)


def test_archives_of_no_pages(spark, scratch):
    web_archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert web_archives.read_archives(spark, f"{scratch}/none").count() == 0


def test_tool_calls_are_linked_and_ordered(spark):
    # an invented chat: b uses a's result but comes first, c has no result, d's arguments break the schema
    def call(i, name, **arguments):
        return (i, name, json.dumps(arguments))

    messages = [("k", 1, "user", "hello", None, None),
                ("k", 2, "assistant", None, [call("b", "add", x={"$result": "a"})], None), ("k", 3, "tool", "5", None, "b"),
                ("k", 4, "assistant", "now", [call("a", "add", x=2), call("c", "add", x=1), call("d", "add", x="no")], None),
                ("k", 5, "tool", "4", None, "a"), ("k", 6, "tool", "7", None, "d"), ("k", 7, "tool", "lost", None, "z"),
                ("k", 8, "assistant", None, [call("e", "add", x={"$result": "f"}), call("f", "add", x={"$result": "e"}), ("g", "what", "{")], None),
                (None, None, None, None, None, None)]
    schema = "conv_id string, turn int, role string, text string, calls array<struct<id: string, name: string, arguments: string>>, call_id string"
    tools = spark.createDataFrame([("add", '{"type":"object","properties":{"x":{"type":"integer"}}}')], "name string, schema string")
    rows = (tool_calls.format_chats(spark.createDataFrame(messages, schema), tools).where("conv_id = 'k'")
            .orderBy("turn", "level", "part", "id").collect())
    order = [(r["part"], r["id"]) for r in rows if r["id"] in ("a", "b")]
    assert order == [(1, "a"), (2, "a"), (1, "b"), (2, "b")]
    faults = {(r["part"], r["id"]): r["fault"] for r in rows if r["fault"]}
    assert faults == {(1, "c"): "no result", (1, "d"): "arguments.x is not of type integer", (2, "z"): "no call",
                      (1, "e"): "can't be ordered", (1, "f"): "can't be ordered", (1, "g"): "arguments are not JSON"}
    for r in rows:
        assert r["entry"] == tool_calls.canonical(json.loads(r["entry"]))


def test_pipeline_stages(spark, scratch):
    rng = random.Random(7)
    good = [_invented(rng, 60) for _ in range(50)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*good, *good[:10], good[0] + " end", "too short", None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(range(50))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
