"""Expressions over per-exchange price maps (exchange name -> price, 0 meaning no price)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_entries(prices: Column, listed: Column | None = None) -> Column:
    """Map entries with a price strictly above 0, sorted by exchange name.

    With ``listed`` (an array of exchange ids) only those exchanges count.
    """
    entries = F.array_sort(F.map_entries(prices))
    if listed is None:
        return F.filter(entries, lambda e: e["value"] > 0)
    return F.filter(entries, lambda e: (e["value"] > 0) & F.array_contains(listed, e["key"]))


def best_price(entries: Column) -> Column:
    return F.array_max(F.transform(entries, lambda e: e["value"]))


def low_price(entries: Column) -> Column:
    return F.array_min(F.transform(entries, lambda e: e["value"]))


def first_exchange_at(entries: Column, price: Column) -> Column:
    """The first exchange (by name) whose price equals ``price``."""
    return F.try_element_at(F.filter(entries, lambda e: e["value"] == price), F.lit(1))["key"]


def inverted(prices: Column) -> Column:
    """Reciprocal of every price; 0 or null gives 0."""
    return F.transform_values(
        prices, lambda k, v: F.when(v.isNull() | (v == 0), F.lit(0.0)).otherwise(F.lit(1.0) / v))
