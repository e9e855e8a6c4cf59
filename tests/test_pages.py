"""Reading JSON pages of the feed; the pages are made up here."""

from __future__ import annotations

import pytest

from marketpulse.plans.pages import load_feed_pages
from marketpulse.sources.pages import MissingPages


def test_pages_are_loaded_whole(spark, scratch):
    lines = ['{"page":"a1","next":"a2","assets":[{"poll_id":1,"polled_at":"2025-02-01T00:00:00","asset_id":" x ","price":1,"updated_at":"N/A"},'
             '{"poll_id":1,"asset_id":"Y","updated_at":"2025-02-01T00:00:00.5"}]}',
             '{"page":"a2","next":"","assets":[{"poll_id":1,"asset_id":"Y","updated_at":"2025-02-01T00:00:00.5"}]}',
             '{"page":"m1","next":"","markets":[{"poll_id":1,"base_asset":"Y","exchange_id":"E","quote_asset":"U","price":2.5,"status":""}]}',
             '{"page":"m2","next":"","markets":[]}']
    for i, line in enumerate(lines):
        spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(f"{scratch}/pages/{i}")
    got = load_feed_pages(spark, f"{scratch}/pages", f"{scratch}/tables").collect()
    assert sorted((r.kind, r.asset_id, r.exchange_id, r.price, r.status, r.updated_at is None) for r in got if r.asset_id != "Y") == [
        ("asset", " x ", None, 1.0, None, True)]
    assert sorted((r.kind, r.price, r.status) for r in got if r.asset_id == "Y" and r.kind == "quote") == [("quote", 2.5, "")]
    assert len(got) == 4
    with pytest.raises(MissingPages, match="a2"):
        load_feed_pages(spark, f"{scratch}/pages/0", f"{scratch}/other")
