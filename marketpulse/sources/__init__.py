"""Typed reads of the stored tables, feed decoding, and table sinks."""
