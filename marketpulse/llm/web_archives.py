"""Web archives: one WARC record for each page, compressed with a shared dictionary.

A Zstandard dictionary is built from a sample of the records.  Every archive file
starts with it in a skippable frame; each record follows as a frame of its own,
so that single records can be read.  A page whose payload was archived before becomes a
revisit record without payload.

Spark's text format writes and reads the files, on any storage that Spark reaches.
Its line separator is itself an empty skippable frame, which decoders pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import stored

#: An empty skippable frame: magic number and length 0.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIELDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _name(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _number(name: str | None) -> int | None:
    digits = (name or "").strip("<>").removeprefix("urn:page:")
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A WARC record: a response, or a revisit of page ``first`` if given.

    A page without an address is its own target.  Blanks and control characters of an address are escaped.
    """
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or _name(page_id))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    revisit = [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <{_name(first)}>"] if first is not None else []
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <{_name(page_id)}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", *revisit, f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join([*head, "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _head(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}, rest


def parsed(data: bytes) -> tuple:
    """The fields of a record, its payload checked against its digest."""
    warc, rest = _head(data)
    http, payload = _head(rest[:int(warc["content-length"])])
    digest, kind = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {warc['warc-record-id']} doesn't match its digest")
    return (_number(warc["warc-record-id"]), warc["warc-target-uri"], kind, _number(warc.get("warc-refers-to")),
            int(http["content-length"]), digest, payload if kind == "response" else None)


def train_dictionary(samples: list[bytes], size: int = 65_536) -> bytes:
    """A dictionary for records like ``samples``; empty if they are too few to build one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _frame(data: bytes, dictionary: bytes) -> bytes:
    """One compressed frame that doesn't contain the separator; another level gives other bytes if it would."""
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    frames = (zstandard.ZstdCompressor(level=n, dict_data=shared).compress(data) for n in range(4, 20))
    return next(f for f in frames if SEPARATOR not in f)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, sample_records: int = 1000) -> None:
    """Writes a record for each row of ``pages`` (``page_id, url, html``) to the new folder ``path``.

    The payload is the html in UTF-8, null counting as empty.  Of pages with equal payloads of
    at least ``least_bytes`` bytes the one with the smallest id is the response, the others
    revisit it.  A row without an id revisits it too; if none has an id, all are responses, and so are
    rows that repeat both the smallest id and its payload.

    The dictionary is built from at most ``sample_records`` pages, of each a window of at most 16,384 characters; a hash of the
    id chooses the pages and the windows.  It serves compression alone: every page is archived whole.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("same", F.sha1("html"))
    repeated = stored(rows.where(F.octet_length("html") >= least_bytes).groupBy("same")
                      .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    drawn, at = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)), F.pmod(F.xxhash64("url", "page_id"), F.greatest(F.length("html") - 16_384, F.lit(1)))
    share = sample_records / max(rows.count(), 1)
    sample = (rows.where(drawn < share * (1 << 30)).limit(sample_records)
              .select("page_id", "url", F.substring("html", at.cast("int") + 1, F.lit(16_384)).alias("html")).collect())
    dictionary = train_dictionary([record(r["page_id"], r["url"], r["html"].encode("utf-8", "surrogatepass"), None, date) for r in sample])
    opening = dictionary if SEPARATOR not in dictionary else _frame(dictionary, b"")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"value": [DICTIONARY_MAGIC + struct.pack("<I", len(opening)) + opening]})
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(dict_data=shared).compress
        for b in batches:
            frames = []
            for page_id, url, html, first in zip(b["page_id"].astype("object"), b["url"], b["html"], b["first"].astype("object"), strict=True):
                page_id, first = (None if pd.isna(x) else int(x) for x in (page_id, first))
                data = record(page_id, url, html.encode("utf-8", "surrogatepass"), None if first == page_id else first, date)
                frame = compress(data)
                frames.append(frame if SEPARATOR not in frame else _frame(data, dictionary))
            yield pd.DataFrame({"value": frames})

    ids = ["page_id", "first"]  # as text, since pandas has no whole numbers beside nulls
    joined = rows.join(repeated, "same", "left").select("url", "html", *[F.col(c).cast("string") for c in ids])
    (joined.mapInPandas(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", SEPARATOR.decode()).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload`` of every record below ``path``.

    Bytes and digest are those of the full payload; revisit records don't hold it (``payload`` is null).
    """
    frames = spark.read.option("lineSep", SEPARATOR.decode()).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    openings = [bytes(r["frame"])[8:] for r in frames.where(is_dictionary).distinct().collect()]  # one for each write

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        readers = {0: zstandard.ZstdDecompressor()}
        for opening in filter(None, openings):
            raw = readers[0].decompress(opening) if opening[:4] == zstandard.FRAME_HEADER else opening
            shared = zstandard.ZstdCompressionDict(raw)
            readers[shared.dict_id()] = zstandard.ZstdDecompressor(dict_data=shared)
        for b in batches:
            rows = [parsed(readers[zstandard.get_frame_parameters(f).dict_id].decompress(f)) for f in b["frame"]]
            names = [c.split()[0] for c in _FIELDS.split(", ")]
            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return frames.where(~is_dictionary).mapInPandas(read, _FIELDS)
