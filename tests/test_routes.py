"""Routes over quoted pairs, on small tables made up here."""

from __future__ import annotations

import pytest

from marketpulse.operators import routes

QUOTES = "poll_id long, exchange_id string, base_asset string, quote_asset string, price_unconverted double"


def test_loops_and_routes(spark):
    rows = [(1, "X", "B", "A", 2.0), (1, "X", "C", "B", 3.0), (1, "X", "C", "A", 5.0), (1, "X", "C", "A", 5.0),  # A > C > B > A brings 6/5
            (1, "X", "D", "C", 1.0), (1, "Y", "D", "C", 4.0), (1, "Z", "D", "A", 100.0), (1, "X", "E", "F", 1.0), (1, "X", "A", "A", 9.0),
            (2, "X", "C", "A", float("nan")), (2, "X", "B", "A", None), (2, "X", "B", "A", 0.0)]
    quotes = spark.createDataFrame(rows, QUOTES)
    exchanges = spark.createDataFrame([("X",), ("Y",)], "exchange_id string")
    (loop,) = routes.gaining_loops(quotes, exchanges).collect()
    assert tuple(loop)[:5] == (1, "X", "A", "C", "B") and loop.gain_pct == pytest.approx(20)
    got = {r.asset_id: (r.n_steps, r.rate, r.route) for r in routes.conversion_rates(quotes, exchanges, "A").collect()}
    assert got == {"B": (1, 2.0, ["B", "A"]), "C": (1, 5.0, ["C", "A"]), "D": (2, 20.0, ["D", "C", "A"]), "E": (None,) * 3, "F": (None,) * 3}
    assert routes.gaining_loops(quotes.limit(0), exchanges).count() == routes.conversion_rates(quotes.limit(0), exchanges, "A").count() == 0
