"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A seek table at
the end of a bundle gives the size of every frame, in the public seekable format
that other tools skip over, and an index maps each record to its frame and its
offset there, so one record costs one frame to read.  A bundle is a complete
``.warc.zst`` file, held as a binary column so that any store Spark can write to
will do.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of records after which a frame, and of frames after which a bundle, is full.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 25
#: Payloads shorter than this are stored again rather than referred to.
MIN_REVISIT_BYTES = 0
#: The pages carry no capture time.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
#: Magic numbers of the seekable format: the skippable frame that holds the table, and its footer.
TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1
BUNDLES = "bundle string, content binary, index array<struct<page_id: string, frame: int, offset: int>>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record; a revisit carries the HTTP head and the digest but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {UNKNOWN_DATE}",
        f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~') if url else f'urn:page:{page_id}'}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames of these compressed and plain sizes."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, FOOTER_MAGIC)
    return struct.pack("<II", TABLE_MAGIC, len(entries) + len(footer)) + entries + footer


def frame_starts(bundle: bytes) -> list[int]:
    """Where each frame begins, from the seek table alone; one more entry for the end of the last."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != FOOTER_MAGIC:
        raise ValueError("the bundle has no seek table")
    starts = [0]
    for packed, _ in struct.iter_unpack("<II", bundle[-9 - 8 * count : -9]):
        starts.append(starts[-1] + packed)
    return starts


def read_frame(bundle: bytes, starts: list[int], frame: int) -> bytes:
    return zstandard.ZstdDecompressor().decompress(bundle[starts[frame] : starts[frame + 1]])


def parse_record(frame: bytes, offset: int) -> dict[str, str | int | None]:
    """The record at ``offset``; the digest of a payload that is there must match it."""
    end = frame.index(b"\r\n\r\n", offset)
    head = dict(line.split(": ", 1) for line in frame[offset:end].decode().split("\r\n")[1:])
    block = frame[end + 4 : end + 4 + int(head["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if head["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
    named = lambda field: head[field][len("<urn:page:") : -1] if field in head else None
    return {
        "page_id": named("WARC-Record-ID"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": head["WARC-Type"],
        "refers_to": named("WARC-Refers-To"),
    }


def _bundled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    packer = zstandard.ZstdCompressor(level=3, write_content_size=True)
    part, number = TaskContext.get().partitionId(), 0
    content, frames, index, frame = bytearray(), [], [], bytearray()

    def end_frame() -> None:
        packed = packer.compress(bytes(frame))
        content.extend(packed)
        frames.append((len(packed), len(frame)))
        frame.clear()

    def end_bundle() -> pd.DataFrame:
        if frame:
            end_frame()
        row = (f"pages-{part:05d}-{number:05d}.warc.zst", bytes(content) + seek_table(frames), list(index))
        content.clear(), frames.clear(), index.clear()
        return pd.DataFrame([row], columns=["bundle", "content", "index"])

    for batch in batches:
        for page_id, url, html, refers_to in batch.itertuples(index=False, name=None):
            index.append({"page_id": page_id, "frame": len(frames), "offset": len(frame)})
            frame += warc_record(page_id or "", url, (html or "").encode("utf-8", "replace"), refers_to)
            if len(frame) >= FRAME_BYTES:
                end_frame()
            if len(content) >= BUNDLE_BYTES:
                yield end_bundle()
                number += 1
    if index:
        yield end_bundle()


def write_archives(pages: DataFrame, target: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write every page (page_id, url, html) as a record into bundles under ``target``.

    Of equal payloads of ``min_revisit_bytes`` or more, the one with the smallest
    ``page_id`` is stored and the others refer to it.  A null html is an empty
    payload, a null url is named after the page.  Pages without an id are stored
    whole.  Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    short = pages.select("page_id", F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    first = short.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = short.where(F.col("size") >= min_revisit_bytes).join(first, "digest").where("first < page_id")
    again = again.select(F.col("page_id").alias("of"), F.col("digest").alias("same"), F.col("first").cast("string")).distinct()
    same = (F.col("page_id") == F.col("of")) & (F.sha1(html.cast("binary")) == F.col("same"))
    rows = pages.select("page_id", "url", "html").join(again, same, "left").select(F.col("page_id").cast("string"), "url", "html", "first")
    rows.mapInPandas(_bundled, BUNDLES).write.parquet(target)


def read_archives(spark: SparkSession, target: str) -> DataFrame:
    """Every record in the bundles under ``target``, found through the indexes, with its payload checked."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content, index in zip(batch["content"], batch["index"]):
                starts, rows, number, frame = frame_starts(content), [], -1, b""
                for place in index:
                    if place["frame"] != number:
                        number = place["frame"]
                        frame = read_frame(content, starts, number)
                    rows.append(parse_record(frame, place["offset"]))
                yield pd.DataFrame(rows)

    fields = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    found = spark.read.schema(BUNDLES).parquet(target).select("content", "index").mapInPandas(records, fields)
    whole = {name: F.expr(f"try_cast({name} AS long)") for name in ("page_id", "refers_to")}
    return found.withColumns(whole)
