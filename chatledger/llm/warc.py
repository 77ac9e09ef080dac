"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory containing ``bundles/`` and a Parquet ``index/``. A bundle groups its
records into independent frames, and the index maps each record id to a bundle, a frame and an
offset in that frame, so reading a record decompresses only one frame. Each bundle also embeds its
own index entries.

Executors write the bundles through PyArrow filesystems, naming each by its content hash, and Spark
commits the index. All reads go through the index, so files orphaned by failed tasks are never read.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chatledger.functions.binding import let
from chatledger.llm.columns import fingerprint
from chatledger.llm.seekable import SeekableReader, SeekableWriter
from chatledger.llm.workers import ship_package
from chatledger.operators.lookups import Lookup
from chatledger.operators.skew import HotKeys
from chatledger.runtime.folders import Folder
from chatledger.runtime.scratch import Scratch
from chatledger.runtime.session import get_shuffle_partitions

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 32 << 20

# The WARC 1.1 revisit profile and the RFC 4648 Base32 alphabet.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_BLANK_LINE = b"\r\n\r\n"
# Number of consecutive frames assigned to the same task, which opens their bundle only once.
_FRAMES_PER_READ = 8
_ROWS_PER_BATCH = 256

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "original_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "original_id": pa.string(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive in the directory ``path``, on a filesystem shared by all executors."""

    spark: SparkSession
    path: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> None:
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: the page with the highest id is stored as a
        ``response``, and the others as ``revisit`` records that reference it and omit the payload.

        Records never span frames, so a large record produces a large frame. Duplicate rows produce
        duplicate records. A null page id sorts lowest. Spaces, control and non-ASCII characters in
        a URL are percent-encoded, and a null URL is stored as an empty string. Other columns are
        ignored, and empty input produces an empty archive.
        """
        ship_package(self.spark)
        html = F.coalesce("html", F.lit(""))
        records = pages.select("page_id", "url", html.cast("binary"), fingerprint(html))
        records = records.toDF("page_id", "url", "payload", "content")
        records = records.withColumn(
            "record_id", _record_id("page_id", "url", "content")
        )
        originals = (
            records.where(F.octet_length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(F.struct("page_id", "record_id")).alias("last"),
                F.count("*").alias("n"),
            )
            .where(F.col("n") > 1)
            .select("content", F.col("last.record_id").alias("original_id"))
        )
        write_bundles = partial(
            _write_bundles,
            folder=self._bundles,
            date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            frame_bytes=frame_bytes,
            bundle_bytes=bundle_bytes,
        )
        with Scratch(self.spark) as scratch:
            lookup = Lookup.prepare(originals, records, ["content"], scratch)
            annotated = lookup.join(records, "content", "left").withColumns(
                {
                    "original_id": F.nullif("original_id", "record_id"),
                    "digest": payload_digest("payload"),
                }
            )
            index = annotated.mapInArrow(
                write_bundles, from_arrow_schema(_INDEX_SCHEMA)
            )
            index.write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        """Read the index of record locations. A revisit's ``original_id`` identifies its response."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.path}/index"
        )

    def records(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the raw records for the given `index` entries, or all records by default."""
        ship_package(self.spark)
        entries = self.index() if entries is None else entries
        frame_group = F.floor(F.col("frame") / _FRAMES_PER_READ)
        return (
            entries.select("bundle", "frame", "offset", "length")
            .repartition(get_shuffle_partitions(self.spark), "bundle", frame_group)
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(
                partial(_read_records, folder=self._bundles),
                from_arrow_schema(_RECORD_SCHEMA),
            )
        )

    def pages(self, entries: DataFrame | None = None) -> DataFrame:
        """Read `records`, resolving each revisit to its response's payload and page id (``refers_to``)."""
        entries = self.index() if entries is None else entries
        revisits = entries.where(F.isnotnull("original_id"))
        original_ids = revisits.select(
            F.col("original_id").alias("record_id")
        ).distinct()
        originals = (
            self.index().join(original_ids, "record_id").dropDuplicates(["record_id"])
        )
        payloads = self.records(originals).select("record_id", "page_id", "payload")
        resolved_revisits = HotKeys.measure(revisits, "original_id").join(
            self.records(revisits).drop("payload"),
            payloads.toDF("original_id", "refers_to", "payload").hint("merge"),
            "original_id",
        )
        responses = self.records(entries.where(F.isnull("original_id")))
        return responses.unionByName(resolved_revisits, allowMissingColumns=True)

    @property
    def _bundles(self) -> str:
        return Folder(self.spark, f"{self.path}/bundles").uri.replace(
            "s3a://", "s3://", 1
        )


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        # Every ten hex digits convert to eight Base32 digits.
        chunks = (F.substring(hex_digest, start, 10) for start in range(1, 40, 10))
        digits = F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in chunks))
        return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_DIGITS)

    return let(F.sha1(payload), hex_to_base32)


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that retried tasks write identical records."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _format_record(page: dict, date: str) -> bytes:
    is_revisit = page["original_id"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe=_VISIBLE_ASCII),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{page['original_id']}>" if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != "WARC/1.1" or body[int(fields["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("the index does not point at a whole WARC record")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "original_id": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "stated_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": body.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)[2],
    }


def _write_bundles(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to bundles, and yield the index entries of each finished bundle."""
    writer, entries = SeekableWriter(), []
    for content, frame_entries in _frames(_iter_rows(batches), date, frame_bytes):
        frame_index = writer.add_frame(content)
        entries += [entry | {"frame": frame_index} for entry in frame_entries]
        if writer.size >= bundle_bytes:
            yield _flush_bundle(writer, entries, folder)
            writer, entries = SeekableWriter(), []
    if entries:
        yield _flush_bundle(writer, entries, folder)


def _frames(
    pages: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Yield each frame's content with the ids, offset and length of every record in it."""
    content, entries = bytearray(), []
    for page in pages:
        record = _format_record(page, date)
        id_fields = {
            name: page[name] for name in ("record_id", "page_id", "original_id")
        }
        entries.append(id_fields | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _flush_bundle(
    writer: SeekableWriter, entries: list[dict], folder: str
) -> pa.RecordBatch:
    locations = list(map(itemgetter("record_id", "frame", "offset", "length"), entries))
    bundle = writer.finish(note=json.dumps(locations).encode())
    name = f"{sha256(bundle).hexdigest()[:32]}.warc.zst"
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(bundle)
    fs.move(temp_path, f"{path}/{name}")
    return pa.RecordBatch.from_pylist(
        [entry | {"bundle": name} for entry in entries], _INDEX_SCHEMA
    )


def _read_records(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read the records for index entries sorted by bundle and frame."""
    fs, path = FileSystem.from_uri(folder)
    for name, bundle_entries in groupby(_iter_rows(batches), itemgetter("bundle")):
        with fs.open_input_file(f"{path}/{name}") as file:
            reader = SeekableReader(file)
            for frame_index, entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame_index)
                locations = map(itemgetter("offset", "length"), entries)
                records = [
                    _parse_record(content[start : start + size])
                    for start, size in locations
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()
