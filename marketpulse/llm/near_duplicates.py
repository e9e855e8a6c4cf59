"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Each of its hash functions gives two
signature values, the smallest and the largest hash in the set; bands of values
put similar documents into common buckets.  Documents with equal sets are
one node throughout, so large groups of copies cost nothing further.

Inside a bucket not every pair is compared.  The member that shares most buckets
(usually the text that the others were made from) is compared with the rest, and
links join nodes into components.  After that only nodes whose components still differ
are compared, and of those only pairs that share one of their rarest shingles, without
which they can't be similar enough.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.common import free_name, stored


@dataclass(frozen=True)
class Similarity:
    """Two sets of ``words``-word shingles are linked if 100 * |common| >= percent * |union|.

    A linked pair shares no bucket with chance (1 - s^band_rows)^bands at similarity s:
    4e-7 at 0.85 and 5e-5 at 0.8 with the defaults.
    """

    words: int = 5
    percent: int = 80
    bands: int = 25
    band_rows: int = 5


class _WordHashes(dict):
    limit = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _odd(n: int, seed: int) -> np.ndarray:
    """``n`` odd multipliers, the same in every process."""
    return _mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def shingle_hashes(text: str | None, words: int, cache: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    A-Z are lower-cased and words split at ASCII white space.  A text with fewer words than
    a shingle is one shingle as a whole; one without words has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(cache.__getitem__, tokens), np.uint64, len(tokens))
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for k, factor in enumerate(_odd(width, 1)):
        total += _mix(hashes[k:k + count] * factor)
    return np.unique(_mix(total))


def min_max_bands(shingles: np.ndarray, sim: Similarity) -> np.ndarray:
    """One 64-bit bucket key for each band of the min-max signature."""
    values = sim.bands * sim.band_rows
    factors = _odd(-(-values // 2), 2)[:, None]
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for k in range(0, len(shingles), 2048):
        hashed = factors * shingles[None, k:k + 2048]
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    rows = np.concatenate([low, high])[:values].reshape(sim.bands, sim.band_rows)
    keys = (_mix(rows) * _odd(sim.band_rows, 3)).sum(axis=1, dtype=np.uint64) + np.arange(sim.bands, dtype=np.uint64)
    return _mix(keys).view(np.int64)


def signatures(docs: DataFrame, sim: Similarity) -> DataFrame:
    """``doc_id, n_shingles, same, buckets``: ``same`` is equal for equal sets; both are null without words."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = _WordHashes()
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
                s = shingle_hashes(text, sim.words, cache)
                rows.append((doc_id, len(s), xxhash.xxh3_128_digest(s) if len(s) else None, min_max_bands(s, sim) if len(s) else None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "same", "buckets"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign, "doc_id long, n_shingles long, same binary, buckets array<long>")


def numbered(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` (``doc_id, same``, ...) with ``node``, which stands for the set ``same``: an id that only it has.

    That is the smallest id of its documents, but if that id has other sets as well (``repeated``), only one of them has it; the
    others have their hash.
    """
    own = F.col("first_set").isNull() | (F.col("first_set") == F.col("same"))
    return rows.join(repeated, "doc_id", "left").withColumn("node", F.when(own, F.col("doc_id")).otherwise(F.xxhash64("same"))).drop("first_set")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, same, shingles`` for documents with an id."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = _WordHashes()
        for b in batches:
            found = [shingle_hashes(t, words, cache) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "same": [xxhash.xxh3_128_digest(s) for s in found], "shingles": [s.view(np.int64) for s in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(sets, "doc_id long, same binary, shingles array<long>")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (``a, b``): ``node, root``, the root being the smallest node.

    Alternates large-star and small-star steps until the edges stay the same; each step
    points nodes at a smaller neighbour with one grouping and one join.
    """
    def pointed(pairs: DataFrame, upward: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        joined = pairs.join(least, "a")
        if upward:  # larger neighbours move to the smallest of all
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.union(least.select("a", F.col("m").alias("b")))

    def checked(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = stored(df.where("a <> b").distinct(), "components")
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = checked(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = pointed(both, upward=True)
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        edges, new = checked(pointed(down, upward=False))
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new


def _confirmed(pairs: DataFrame, sets: DataFrame, sim: Similarity) -> DataFrame:
    """The pairs ``a, b`` that are similar enough on their full sets."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(one, "a").join(two, "b").withColumn("common", common)
            .where(100 * F.col("common") >= sim.percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b"))


def _sizes_allow(a: Column, b: Column, sim: Similarity) -> Column:
    return 100 * F.least(a, b) >= sim.percent * F.greatest(a, b)


def _rare_pairs(nodes: DataFrame, sets: DataFrame, sim: Similarity) -> DataFrame:
    """Pairs ``a, b`` of ``nodes`` (``node, n, root``) with different roots that may be similar enough; no link is missing.

    All sets are put in one order, the rarest shingles first.  Two sets that have c shingles in common
    have the first of these at least c places before the end of each, so most pairs of a large group of texts with
    changes of their own never meet: what they share comes too late.
    """
    held = sets.join(nodes, "node").select("node", "n", "root", F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders"), (F.min("root") < F.max("root")).alias("mixed")).where("holders > 1")
    ordered = (held.join(shared, "shingle").groupBy("node", "n", "root")
               .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle", "mixed"))).alias("own")))
    first = ordered.select("node", "n", "root", F.posexplode("own").alias("at", "s"), F.size("own").alias("size")).select(
        "node", "n", "root", F.col("s.shingle").alias("shingle"), "s.mixed", (F.col("size") - F.col("at")).alias("left"))
    first = stored(first.where(F.col("mixed") & (100 * F.col("left") >= sim.percent * F.col("n"))).drop("mixed"), "rare-shingles")
    p, q = first.alias("p"), first.alias("q")
    enough = (100 + sim.percent) * F.least("p.left", "q.left") >= sim.percent * (F.col("p.n") + F.col("q.n"))
    return (p.join(q, (F.col("p.shingle") == F.col("q.shingle")) & (F.col("p.root") < F.col("q.root"))
                   & _sizes_allow(F.col("p.n"), F.col("q.n"), sim) & enough)
            .select(F.col("p.node").alias("a"), F.col("q.node").alias("b")).distinct())


def linked_nodes(docs: DataFrame, nodes: DataFrame, repeated: DataFrame, sim: Similarity) -> DataFrame:
    """``node, root`` for the nodes (``node, n, buckets``) that have a link, but for the roots themselves."""
    placed = nodes.select("node", "n", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(placed.join(shared, "bucket"), "bucket-members")
    hubs = members.groupBy("node").agg(F.sum("size").alias("score"))
    wanted = hubs.select(F.col("node").alias("doc_id")).union(repeated.select("doc_id"))
    sets = stored(numbered(shingle_sets(docs.join(wanted, "doc_id", "left_semi"), sim.words), repeated).select("node", "shingles")
                  .dropDuplicates(["node"]), "shingle-sets")
    members = stored(members.join(hubs, "node"), "scored-members")
    roots, links, parts = None, None, 1
    while True:
        if roots is None:
            now = members.withColumn("root", F.col("node"))
        else:
            now = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        by_root = now.groupBy("bucket", "root").agg(F.count("*").alias("k"))
        open_ = (by_root.groupBy("bucket").agg(F.sum("k").alias("members"), F.sum(F.col("k") * F.col("k")).alias("inside"))
                 .where("members * members > inside"))
        open_ = stored(open_, "open-buckets")
        left = open_.agg(F.sum("members").alias("rows"), F.sum(F.expr("(members * members - inside) / 2")).alias("pairs")).first()
        if not left["rows"]:
            break
        now = now.join(open_.select("bucket"), "bucket", "left_semi")
        last = roots is not None and left["pairs"] <= 20 * left["rows"] * parts
        if last:
            pairs = _rare_pairs(now.select("node", "n", "root").distinct(), sets, sim)
        else:
            part = F.pmod(F.xxhash64("node"), F.lit(parts))
            hub = now.groupBy("bucket", part.alias("part")).agg(F.max_by(
                F.struct("node", "n", "root"), F.struct("score", F.col("node"))).alias("hub")).drop("part")
            pairs = (now.join(hub, "bucket").where((F.col("hub.root") != F.col("root")) & _sizes_allow(F.col("hub.n"), F.col("n"), sim))
                     .select(F.col("hub.node").alias("a"), F.col("node").alias("b")).distinct())
        found = _confirmed(pairs, sets, sim)
        links = found if roots is None else found.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        roots = components(links)
        if last:
            break
        parts *= 8
    return roots if roots is not None else nodes.select("node", F.col("node").alias("root")).limit(0)


def group_near_duplicates(docs: DataFrame, sim: Similarity = Similarity()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that links lead to; ``kept`` marks the row with that id.
    A null text counts as empty; rows without words or without an id are linked with nothing
    and kept.  Rows that repeat an id are each grouped by their own text.
    """
    signed = stored(signatures(docs, sim), "signatures")
    nodes = stored(signed.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets")), "distinct-sets")
    repeated = stored(signed.where("same is not null").groupBy("doc_id").agg(F.min("same").alias("first_set"), F.max("same").alias("last_set"))
                      .where("first_set < last_set").drop("last_set"), "ids-of-several-sets")
    nodes = numbered(nodes, repeated)
    roots = linked_nodes(docs, nodes, repeated, sim)
    members = roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
    placed = nodes.select("same", "doc_id", "node").join(members, "node")
    least = placed.groupBy("root").agg(F.min("doc_id").alias("least"))
    own = nodes.select("same", "doc_id").join(placed.join(least, "root").select("same", "least"), "same", "left").select(
        "same", F.coalesce("least", "doc_id").alias("component_id"))
    grouped = signed.select("doc_id", "n_shingles", "same").join(own, "same", "left")
    component = F.when(F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.coalesce("component_id", "doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, sim: Similarity = Similarity()) -> DataFrame:
    """One document of each group, with the columns of ``docs``; repeated rows of one id and text count once."""
    keep = free_name(docs, "keep")
    groups = group_near_duplicates(docs, sim)
    dropped = groups.where("not kept").select(F.col("doc_id").alias(keep)).distinct()
    left = docs.join(dropped, F.col("doc_id") == F.col(keep), "left_anti")
    named = left.where("doc_id is not null").dropDuplicates(["doc_id", "text"])
    return named.unionByName(left.where("doc_id is null"))
