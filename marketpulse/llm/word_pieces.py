"""Token counts of greedy word pieces in one pass over each word.

The pieces form a trie.  Every node also has a failure link: where matching goes
on once the longest pieces at the front of what was read are split off, and how many
pieces that were.  A word's count is the sum of these numbers; no piece is ever
built, and no character is read twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.common import tokenizer_file

#: Marks the start of a word in the vocabulary.
START = "▁"


def word_pieces(name: str, folder: str | None = None) -> list[str]:
    """The pieces of a vocabulary file, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file(name, folder))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter(dict):
    """``counter[word]``: into how many longest pieces a word falls from its start on; 0 if some part matches none."""

    limit = 500_000

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        self.steps: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.steps[node]:
                    self.steps[node][c] = len(self.steps)
                    self.steps.append({})
                    whole.append(False)
                node = self.steps[node][c]
            whole[node] = node > 0
        self.link: list[int | None] = [None] * len(self.steps)
        self.split_off = [0] * len(self.steps)
        level = [0]
        while level:
            for node in level:
                for c, child in self.steps[node].items():
                    if whole[child]:
                        self.link[child], self.split_off[child] = 0, 1
                    else:
                        self.link[child], self.split_off[child] = self._fall(self.link[node], c, self.split_off[node])
            level = [child for node in level for child in self.steps[node].values()]

    def _fall(self, node: int | None, c: str, count: int) -> tuple[int | None, int]:
        """The node after reading ``c`` from ``node`` or the first of its links that can, and the pieces split off."""
        while node is not None and c not in self.steps[node]:
            count += self.split_off[node]
            node = self.link[node]
        return (None if node is None else self.steps[node][c]), count

    def count(self, text: str) -> int:
        node, total = 0, 0
        for c in text:
            node, total = self._fall(node, c, total)
            if node is None:
                return 0
        while node:
            total += self.split_off[node]
            node = self.link[node]
        return 0 if node is None else total

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.count(START + word)
        return value


def token_counts(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """``doc_id, n_words, n_unknown, n_tokens`` for every row of ``docs`` (``doc_id, text``).

    Words are separated by white space.  A word that the pieces can't spell is unknown and
    counts as one token.  Null and empty texts have no words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("n_words long, n_unknown long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(sent.value)
        for texts in batches:
            rows = []
            for text in texts:
                counts = list(map(counter.__getitem__, (text or "").split()))
                unknown = counts.count(0)
                rows.append((len(counts), unknown, sum(counts) + unknown))
            yield pd.DataFrame(rows, columns=["n_words", "n_unknown", "n_tokens"])

    return docs.select("doc_id", counted(F.col("text")).alias("counts")).select("doc_id", "counts.*")
