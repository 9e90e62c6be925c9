"""Web archives (WARC 1.1) with one Zstandard frame per record, written and read by Spark.

An archive begins with a skippable frame that holds the dictionary its records are compressed
with, so single records stay small and can be decoded on their own. Every writing task trains
the dictionary of its own archive on the first records it gets. A page whose payload an earlier
page has too becomes a revisit record: headers that name the earlier record, and no payload.

Archives are written through Spark's text sink, whose line ends are empty skippable frames.
They therefore live in any store that Spark writes to, and appear only when their task has
succeeded. Each is as large as one partition of the pages.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.arrow import text_slices
from kpiloom.llm.links import stored
from kpiloom.session import scratch_path
from kpiloom.tables import load

LEAST_SHARED = 100  # bytes of a payload from which copies become revisits
DICTIONARY = 64 << 10  # bytes
SAMPLE = 8 << 20  # bytes of pages that a task trains its archive's dictionary on

_DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"  # the skippable frame kept for dictionaries
_FRAME = b"\x28\xb5\x2f\xfd"
_LINE_END = "P*M\x18\0\0\0\0"  # a skippable frame of no bytes
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "<urn:page:%s>"

RECORDS = (
    "archive string, offset long, record_type string, record_id string, refers_to string, url string, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One page as a record; ``first`` is the page that has its payload, if another one does."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if first is None else b"")
    name = lambda i: _RECORD % ("" if i is None else i)
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()) or "about:blank",
        "WARC-Payload-Digest": "sha256:" + digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if first is not None:
        fields |= {"WARC-Refers-To": name(first), "WARC-Profile": _SAME_PAYLOAD}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """None where the samples are too few or too unlike to gain from a dictionary."""
    try:
        return zstandard.train_dictionary(DICTIONARY, samples, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def first_pages(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """``(digest, first)``: the smallest page_id of each payload that several pages have."""
    sized = pages.where(F.octet_length("html") >= least).select(F.sha2(F.col("html").cast("binary"), 256).alias("digest"), "page_id")
    return sized.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")


def write_archives(spark: SparkSession, pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Write every row of ``pages(page_id, url, html, ...)`` as a record to the new folder ``path``.

    A NULL html is an empty payload, and a NULL or blank url ``about:blank``. Of the pages that
    share a payload of at least LEAST_SHARED bytes, the one with the smallest page_id holds it
    and the others revisit it; a page without id revisits any that has one. Rows that repeat a
    page are records of their own. No rows make no archives.
    """
    when = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    firsts = stored(spark, first_pages(pages), "first-pages")
    marked = (
        pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"))
        .join(firsts, "digest", "left")
        .withColumn("first", F.when(F.col("page_id").isNull() | (F.col("page_id") > F.col("first")), F.col("first")))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = None
        for part in text_slices(batches, "html", SAMPLE):
            columns = (part.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "first"))
            records = [record(i, url, html.encode(), digest, first, when) for i, url, html, digest, first in zip(*columns)]
            head = b""
            if compress is None:
                if dictionary := train_dictionary(records):
                    packed = zstandard.compress(dictionary.as_bytes())
                    head = _DICTIONARY_FRAME + struct.pack("<I", len(packed)) + packed
                compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
            frames = [compress(r) for r in records]
            yield pa.RecordBatch.from_arrays([pa.array([head + frames[0], *frames[1:]], pa.binary())], ["frame"])

    frames = marked.mapInArrow(run, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", _LINE_END).option("maxRecordsPerFile", 0).text(path)


def frames_of(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of each data frame, decoded with the dictionary of the leading frame."""
    at, dictionary = 0, None
    while at < len(archive):
        magic = bytes(archive[at : at + 4])
        if magic[1:] == _DICTIONARY_FRAME[1:] and magic[0] >> 4 == 5:
            end = at + 8 + struct.unpack("<I", archive[at + 4 : at + 8])[0]
            if end > len(archive):
                raise ValueError("skippable frame is cut off")
            if magic == _DICTIONARY_FRAME and at == 0:
                content = bytes(archive[8:end])
                if content[:4] == _FRAME:
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                dictionary = zstandard.ZstdCompressionDict(content)
            at = end
            continue
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        start, step, out = at, 1 << 14, []
        while not decoder.eof:
            if at >= len(archive):
                raise ValueError("frame is cut off")
            out.append(decoder.decompress(archive[at : at + step]))
            at, step = min(at + step, len(archive)), min(2 * step, 1 << 20)
        at -= len(decoder.unused_data)
        yield start, b"".join(out)


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(content: bytes) -> tuple:
    """Columns of RECORDS from record_type to payload; a ValueError says what is not valid."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError(f"unknown version {version[:20]!r}")
    fields = _fields(lines)
    if missing := [f for f in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(f)]:
        raise ValueError("missing " + ", ".join(missing))
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"Content-Length {length} where the block has {len(rest) - 4} bytes")
    payload, kind = rest[:-4], fields["warc-type"]
    size = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        told = _fields(head.split(b"\r\n")[1:]).get("content-length", "")
        size = int(told) if told.isdecimal() else len(payload)
        if kind != "revisit" and size != len(payload):
            raise ValueError(f"payload of {len(payload)} bytes instead of {size}")
    digest = fields.get("warc-payload-digest", "")
    if digest.startswith("sha256:"):
        digest = digest.removeprefix("sha256:")
        if kind != "revisit" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError("payload differs from its digest")
    return kind, fields["warc-record-id"], fields.get("warc-refers-to"), fields.get("warc-target-uri"), size, digest or None, payload


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row of RECORDS for every record of the archives at ``path``; NULL payloads if not wanted.

    A revisit has the size and digest of the payload it refers to, and an empty payload. A record
    whose headers, lengths or digest are not valid has only its place and ``problem``. Where a
    frame cannot be decoded, one such row stands for the rest of that archive. Archives are read
    whole, one at a time, and can have up to 2 GB.
    """

    def rows(name: str, archive: memoryview) -> Iterator[tuple]:
        offset = 0
        try:
            for offset, content in frames_of(archive):
                try:
                    *known, payload = parse_record(content)
                    yield name, offset, *known, payload if payloads else None, None
                except ValueError as e:
                    yield name, offset, *[None] * 7, str(e)
        except (ValueError, zstandard.ZstdError) as e:
            yield name, offset, *[None] * 7, f"archive cannot be read on from here: {e}"

    kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary(), pa.string()]
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archives in batches:
            for name, content in zip(archives.column("path"), archives.column("content")):
                held, size = [], 0
                for row in rows(name.as_py(), memoryview(content.as_buffer())):
                    held.append(row)
                    size += len(row[-2] or b"") + 500
                    if size > SAMPLE:
                        yield batch(held)
                        held, size = [], 0
                if held:
                    yield batch(held)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, RECORDS)


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to archives, and report the records that reading them back gives."""
    path = scratch_path(spark, "archives")
    write_archives(spark, load(spark, base, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    valid = F.when(F.col("problem").isNotNull(), F.raise_error(F.concat_ws(" ", "archive", "offset", "problem")).cast("string")).otherwise(F.col("record_type"))
    return read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", valid.alias("record_type"), page("refers_to").alias("refers_to"))
