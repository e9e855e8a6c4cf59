"""Byte-level vocabularies given as rank files, for use inside tasks."""

from __future__ import annotations

import base64
import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from marketpulse.llm.common import tokenizer_file

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(data: bytes) -> dict[bytes, int]:
    """``token bytes -> rank`` of a rank file (base64 token and rank on each line)."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}


@dataclass(frozen=True)
class Vocabulary:
    """A rank file (about 1 MB) sent once to each executor, and the ids of strings that are always one token."""

    data: Broadcast
    special: tuple[tuple[str, int], ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, name: str, folder: str | None = None, described_by: str | None = None) -> Vocabulary:
        """The rank file ``name``, with the added tokens that the tokenizer file ``described_by`` lists if given."""
        added = json.loads(tokenizer_file(described_by, folder))["added_tokens"] if described_by else []
        return cls(spark.sparkContext.broadcast(tokenizer_file(name, folder)), tuple((t["content"], t["id"]) for t in added))

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function from a text to its ids; strings of special tokens are ordinary text unless the vocabulary has them."""
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(self.data.value), special_tokens=dict(self.special))
        return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
