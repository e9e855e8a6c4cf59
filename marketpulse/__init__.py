"""marketpulse: market price monitoring as Spark DataFrame jobs.

The package turns polled asset snapshots, exchange quotes, keyed feed
messages, a holdings ledger and price alarms into the tables a market
dashboard needs: run segmentation of price histories, movers reports,
leaderboards, cross-exchange price matrices, portfolio valuation and
price alerts, in batch and as Structured Streaming jobs.

Layout:

* ``sources``   -- typed reads of the stored tables and feed messages, and sinks.
* ``functions`` -- column-level helpers (time parsing, price maps, keyed scans).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- named jobs ``(spark, data_dir, ...) -> DataFrame``.
* ``streaming`` -- Structured Streaming versions of the ingestion and state jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
