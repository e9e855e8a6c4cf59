"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.session import fresh_dir
from marketpulse.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder on the shared checkpoint storage, and read back.

    Later steps read the files in place of computing ``df`` again, and a lost
    executor costs nothing that was already written.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark ignores case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_slices(texts: Iterable[str | None], most_chars: int) -> Iterator[list[str]]:
    """Neighbouring texts of at most ``most_chars`` characters in total, or one longer one; null becomes empty."""
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > most_chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's bytes, from ``folder`` or the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def fit_logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray | None = None, ridge: float = 1.0,
                 non_negative: bool = False) -> np.ndarray:
    """Logistic regression of ``y`` (0 to 1) on ``x`` by Newton steps: the weights, then the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    counts = np.ones(len(x)) if counts is None else counts
    keep = np.full(x.shape[1], ridge)
    keep[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (counts * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(keep)
        w = w - np.linalg.solve(hessian, x.T @ (counts * (p - y)) + keep * w)
        if non_negative:
            w[:-1] = np.maximum(w[:-1], 0)
    return w
