"""Byte-level BPE encoding and decoding with a queue of merge ranks.

The distinct pre-tokens of a batch form one linked list of tokens.  Each
neighbouring pair that the vocabulary can merge waits in the bucket of its rank, and a
two-level bitmap tells which buckets are filled: finding the lowest set bit on each
level gives the next rank, and all pairs of its bucket merge together.  Pairs that an
earlier merge changed are skipped.  So the work grows with the text, however
long a pre-token is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.common import text_slices
from marketpulse.llm.encoders import SPLIT, Vocabulary, read_ranks


class RankQueue:
    """Positions in buckets of ranks; the bucket of the lowest rank comes first.

    ``ranks`` are those of positions 0, 1, ... at the start; a rank of ``size`` or more isn't queued.
    """

    def __init__(self, ranks: np.ndarray, size: int):
        self.order = np.argsort(ranks, kind="stable").astype(np.int32)
        self.bounds = np.searchsorted(ranks[self.order], np.arange(size + 1)).tolist()
        self.added: dict[int, list[int]] = {}
        self.opened: set[int] = set()
        self.filled, self.words = 0, [0] * ((size >> 8) + 1)  # a bit for each filled bucket, and one for each word with a bit
        for rank in np.flatnonzero(np.diff(self.bounds)).tolist():
            self._mark(rank)

    def _mark(self, rank: int) -> None:
        self.words[rank >> 8] |= 1 << (rank & 255)
        self.filled |= 1 << (rank >> 8)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        added = self.added
        for rank, at in zip(ranks.tolist(), positions.tolist(), strict=True):
            if rank in added:
                added[rank].append(at)
            else:
                added[rank] = [at]
                self._mark(rank)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and the positions in its bucket, in order."""
        high = (self.filled & -self.filled).bit_length() - 1
        word = self.words[high]
        rank = (high << 8) + (word & -word).bit_length() - 1
        self.words[high] = word & (word - 1)
        if not self.words[high]:
            self.filled &= self.filled - 1
        found = self.order[self.bounds[rank]:self.bounds[rank + 1]]
        if rank in self.added:
            left = [] if rank in self.opened else found.tolist()
            found = np.array(sorted({*left, *self.added.pop(rank)}), np.int64)  # most buckets are small
        self.opened.add(rank)
        return rank, found


class Encoder:
    """Encodes texts with the ranks of a vocabulary that has every single byte.

    It remembers the pre-tokens of earlier texts until they have more than ``most_kept`` ids.
    """

    def __init__(self, ranks: dict[bytes, int], most_kept: int = 1_000_000):
        self.most_kept = most_kept
        self.forget()
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        self.split = regex.compile(SPLIT).findall
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        parts = [(ranks[t[:i]] * (self.size + 1) + ranks[t[i:]], r) for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        pairs = np.array(sorted(parts), np.int64).reshape(-1, 2)
        self.pairs, self.merged = np.append(pairs[:, 0], np.iinfo(np.int64).max), np.append(pairs[:, 1], self.size)
        self.of_bytes = self.rank_of(np.repeat(self.bytes, 256), np.tile(self.bytes, 256)).astype(np.int32).reshape(256, 256)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens merged, or ``size`` if the vocabulary doesn't have it."""
        key = left * np.int64(self.size + 1) + right
        at = np.searchsorted(self.pairs, key)
        return np.where(self.pairs[at] == key, self.merged[at], self.size)

    def merge(self, text: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces of ``text`` and where each piece's ids end; ``ends`` tells where the pieces do.

        In a piece the pair of lowest rank merges first, of equal ones the leftmost.
        """
        n, raw = len(text), np.frombuffer(text, np.uint8)
        if not n:
            return np.zeros(0, np.int32), ends
        # position n stands for what is before and after a piece; its token is in no pair
        token = np.append(self.bytes[raw], np.int32(self.size))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends - 1] = after[n] = n
        before[np.append(0, ends)] = n
        waits = np.full(n + 1, self.size, np.int32)
        waits[:n - 1] = self.of_bytes[raw[:-1], raw[1:]]
        waits[ends - 1] = self.size
        queue = RankQueue(waits[:n], self.size)
        starts = np.ones(n, bool)
        while queue.filled:
            rank, at = queue.pop()
            at = waiting = at[waits[at] == rank]
            if not len(at):
                continue
            gone = after[at]
            overlap = gone[:-1] == at[1:]
            if overlap.any():  # of pairs that overlap in a row, every other one merges
                count = np.arange(len(at))
                first = np.append(True, ~overlap)
                at = at[(count - np.maximum.accumulate(np.where(first, count, 0))) % 2 == 0]
                gone = after[at]
            following, left = after[gone], before[at]
            beside = following[:-1] == at[1:]
            token_left, merged = token[left], np.full(len(at), rank, np.int32)
            if beside.any():
                token_left[1:][beside], left[1:][beside] = rank, at[:-1][beside]
            ranks = self.rank_of(np.concatenate([merged, token_left]), np.concatenate([token[following], merged]))
            right_rank, left_rank = ranks[:len(at)], ranks[len(at):]
            if ranks.min() < rank:  # a merge made a pair whose turn is before the rest of this bucket
                k = int(np.argmax((right_rank < rank) | (left_rank < rank))) + 1
                later = waiting[waiting > at[k - 1]]
                queue.push(np.full(len(later), rank), later)
                at, gone, following, left, right_rank, left_rank = (
                    x[:k] for x in (at, gone, following, left, right_rank, left_rank))
                ranks = np.concatenate([right_rank, left_rank])
            starts[gone], waits[gone] = False, self.size
            token[at], after[at], before[following] = rank, following, at
            waits[at] = right_rank
            waits[left] = left_rank
            new = ranks < self.size
            queue.push(ranks[new], np.concatenate([at, left])[new])
        return token[:n][starts], np.cumsum(starts)[ends - 1]

    def forget(self) -> None:
        """Drops the pre-tokens remembered from earlier texts."""
        self.numbers, self.ids, self.counts = _Numbers(), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text.  Only pre-tokens that earlier texts didn't have are merged."""
        known = len(self.counts)
        if len(self.ids) > self.most_kept or len(self.numbers) != known:  # full, or an earlier call broke off
            self.forget()
            known = 0
        numbers = self.numbers
        split = [np.fromiter(map(numbers.__getitem__, self.split(t)), np.int32) for t in texts]
        ids, counts = self.encode_pieces([p.encode("utf-8", "surrogatepass") for p in islice(numbers, known, None)])
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        first = np.cumsum(self.counts) - self.counts
        out = []
        for own in split:
            n = self.counts[own]
            out.append(self.ids[np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return out

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens in a row, and how many each has."""
        # a pre-token that the vocabulary has is one token, whatever its merges would give
        whole = np.array([self.ranks.get(p, -1) for p in pieces], np.int32)
        rest = whole < 0
        pieces = list(compress(pieces, rest))
        merged, ends = self.merge(b"".join(pieces), np.cumsum([len(p) for p in pieces], dtype=np.int64))
        counts = np.ones(len(whole), np.int64)
        counts[rest] = np.diff(ends, prepend=0)
        ids = np.repeat(whole, counts)
        ids[ids < 0] = merged
        return ids, counts


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        value = self[key] = len(self)
        return value


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> Encoder:
    """The encoder of a rank file; a worker process keeps it for its next tasks."""
    return Encoder(read_ranks(rank_file))


def with_ids(docs: DataFrame, vocabulary: Vocabulary, column: str = "ids", slice_chars: int = 2_000_000) -> DataFrame:
    """``docs`` with ``column``: the token ids of ``text``.  A null text counts as empty and has none.

    Strings of special tokens are ordinary text.  Texts are encoded in slices of ``slice_chars``, which bounds the
    memory of a task but for a single longer text.
    """
    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(vocabulary.data.value)
        for texts in batches:
            for part in text_slices(texts, slice_chars):
                yield pd.Series(encoder.encode(part), dtype="object")

    return docs.withColumn(column, encoded(F.col("text")))


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for; null for null, or if an id isn't in the vocabulary."""
    ranks = read_ranks(vocabulary.data.value)
    tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.hex()
    table = F.split(F.lit(",".join(tokens)), ",")  # constant, so Spark works it out once
    return F.when(F.forall(ids, lambda i: F.coalesce(F.get(table, i), F.lit("")) != ""),
                  F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), "")))
