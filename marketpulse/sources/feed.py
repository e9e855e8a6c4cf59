"""Decoding of keyed feed messages into typed tick and pair rows.

Payloads are JSON text.  Each is parsed once into a variant; validity rules
look at the JSON type of each field, so a number sent as a string is told
apart from a number.  Invalid messages (null or cut payloads, wrong types,
unreadable times) are kept with their ``seq`` for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions import times

TICK_TOPIC = "asset_data"
MATRIX_TOPIC = "market_data"

# Variant type names of JSON numbers.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))\z"
# Decimal number text, optionally signed.
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
PRICE_SUFFIX = "_price"


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_string(v: Column, name: str) -> Column:
    return F.coalesce(_kind(_field(v, name)) == F.lit("STRING"), F.lit(False))


def _string(v: Column, name: str) -> Column:
    return F.when(_is_string(v, name), F.try_variant_get(v, f"$.{name}", "string"))


def _is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))


def parsed(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic with their payload parsed (``_v`` null when not JSON)."""
    return (messages.where(F.col("topic") == F.lit(topic))
            .withColumn("_v", F.expr("try_parse_json(payload)")))


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Tick messages with typed fields and a ``valid`` flag.

    Valid: a JSON object with a non-empty string ``asset_id``, a ``price`` that
    is a JSON number or a string holding a decimal number, and ``updated_at``
    as strict zone-less ISO text (read as UTC).  ``name`` is the string given,
    else null.
    """
    p = parsed(messages, TICK_TOPIC)
    v = F.col("_v")
    price_field = _field(v, "price")
    price_kind = _kind(price_field)
    price_text = F.when(price_kind == F.lit("STRING"), F.try_variant_get(v, "$.price", "string"))
    price = (F.when(price_kind.rlike(_NUMBER_TYPE), F.try_variant_get(v, "$.price", "double"))
             .when(price_text.rlike(_DECIMAL_TEXT), price_text.try_cast("double")))
    asset_id = _string(v, "asset_id")
    ts = times.parse_iso_utc(_string(v, "updated_at"))
    valid = (_is_object(v) & F.coalesce(asset_id != F.lit(""), F.lit(False))
             & price.isNotNull() & ts.isNotNull())
    return p.select(
        "seq", "topic", "msg_key", "payload", "published_at",
        asset_id.alias("asset_id"), _string(v, "name").alias("name"),
        price.alias("price"), ts.alias("updated_at"), F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def decode_matrix(messages: DataFrame) -> DataFrame:
    """Pair price-row messages with typed fields and a ``valid`` flag.

    Valid: a JSON object with string ``base_asset`` and ``quote_asset`` and
    strict ISO ``updated_at``.  ``prices`` has one entry per field ending in
    ``_price`` that holds a JSON number, keyed by the name without the suffix.
    """
    p = parsed(messages, MATRIX_TOPIC)
    v = F.col("_v")
    base, quote = _string(v, "base_asset"), _string(v, "quote_asset")
    ts = times.parse_iso_utc(_string(v, "updated_at"))
    valid = _is_object(v) & base.isNotNull() & quote.isNotNull() & ts.isNotNull()
    fields = F.try_variant_get(v, "$", "map<string,variant>")
    numeric = F.map_filter(fields, lambda k, x: k.endswith(PRICE_SUFFIX) & _kind(x).rlike(_NUMBER_TYPE))
    renamed = F.transform_keys(numeric, lambda k, x: F.regexp_replace(k, PRICE_SUFFIX + "$", ""))
    prices = F.transform_values(renamed, lambda k, x: F.try_variant_get(x, "$", "double"))
    ok = F.coalesce(valid, F.lit(False))
    return p.select(
        "seq", "topic", "msg_key", "payload", "published_at",
        base.alias("base_asset"), quote.alias("quote_asset"), ts.alias("updated_at"),
        F.when(ok, prices).alias("prices"), ok.alias("valid"),
    )


def first_arrivals(decoded: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The lowest-``seq`` valid row per key: what the stored history keeps.

    A partial-then-final ``min_by`` aggregate on the key.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("seq"))
    return (decoded.where(F.col("valid")).groupBy(*keys).agg(first.alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in cols]))


TICK_COLUMNS = ["seq", "asset_id", "name", "price", "updated_at"]
MATRIX_COLUMNS = ["seq", "base_asset", "quote_asset", "updated_at", "prices"]


def stored_ticks(messages: DataFrame) -> DataFrame:
    """Valid tick messages, the first arrival per ``(asset_id, updated_at)``."""
    return first_arrivals(decode_ticks(messages), ["asset_id", "updated_at"], TICK_COLUMNS)


def stored_matrix(messages: DataFrame) -> DataFrame:
    """Valid pair messages, the first arrival per ``(base_asset, quote_asset, updated_at)``."""
    return first_arrivals(decode_matrix(messages), ["base_asset", "quote_asset", "updated_at"], MATRIX_COLUMNS)
