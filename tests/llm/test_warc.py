import io
import json
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pytest
import zstandard
from pyspark.errors import AnalysisException

from chatledger.llm.seekable import SeekableReader, SeekableWriter
from chatledger.llm.warc import WarcArchive
from tests.llm.corpus import make_random_text, with_extra_columns
from tests.support import NO_BROADCAST_CONF, collect_multiset, rows, settings, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic test data, including pages and URLs that mimic WARC record syntax.
RECORDS = [
    (1, "http://a.example/é b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.example/long", "é" * 50_000),
    (5, "http://a.example/twice", "twice"),
    (5, "http://a.example/twice", "twice"),
    (None, "http://a.example/unnumbered", "twice"),
    *(
        (n, f"http://a.example/{n}", make_random_text(n if n % 3 else 0, 50))
        for n in range(10, 100)
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc")
    pages_df = with_extra_columns(
        table(spark, PAGES_SCHEMA, RECORDS).coalesce(2), "payload", "record_id"
    )
    with settings(spark, NO_BROADCAST_CONF):
        WarcArchive(spark, str(archive_dir)).write(
            pages_df, frame_bytes=2000, bundle_bytes=4000
        )
    return archive_dir


def test_payloads_round_trip_and_last_duplicate_is_response_record(spark, folder):
    last_id_by_html = {html or "": page_id for page_id, _, html in RECORDS if page_id}
    expected = Counter()
    for page_id, _, html in RECORDS:
        payload = (html or "").encode()
        response_id = last_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        expected[
            page_id, payload, b32encode(sha1(payload).digest()).decode(), *type_and_ref
        ] += 1
    pages_df = WarcArchive(spark, str(folder)).pages()
    assert (
        collect_multiset(
            pages_df.select(
                "page_id", "payload", "stated_digest", "record_type", "refers_to"
            )
        )
        == expected
    )


def test_fetches_individual_records_via_index(spark, folder):
    archive = WarcArchive(spark, str(folder))
    index_df = archive.index().filter("page_id IN (1, 12)")
    assert sorted(
        rows(archive.records(index_df).select("page_id", "url", "payload"))
    ) == [
        (
            1,
            "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20revisit",
            RECORDS[0][2].encode(),
        ),
        (12, "http://a.example/12", b""),
    ]
    assert (
        archive.pages(index_df).filter("page_id = 12").first().payload
        == make_random_text(0, 50).encode()
    )


def test_bundles_are_valid_zstandard_with_embedded_index(folder):
    bundles = list((folder / "bundles").iterdir())
    record_count = 0
    for bundle in bundles:
        reader = SeekableReader(io.BytesIO(bundle.read_bytes()))
        records = []
        for record_id, frame, offset, length in json.loads(reader.note()):
            records.append(reader.frame(frame)[offset : offset + length])
            assert f"\r\nWARC-Record-ID: <{record_id}>\r\n".encode() in records[-1]
        stream = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        assert stream.read() == b"".join(records)
        record_count += len(records)
    assert len(bundles) > 2 and record_count == len(RECORDS)


def test_reads_intact_frame_when_another_is_corrupted():
    writer = SeekableWriter()
    for content in (b"first", b"second"):
        writer.add_frame(content)
    # Deliberately corrupt the first frame.
    corrupted = b"\0" * 8 + writer.finish(b"")[8:]
    assert SeekableReader(io.BytesIO(corrupted)).frame(1) == b"second"
    with pytest.raises(ValueError, match="cut off"):
        SeekableReader(io.BytesIO(corrupted[:-1]))


def test_skips_dedup_for_payloads_below_size_threshold(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path / "with space"))
    archive.write(
        table(spark, PAGES_SCHEMA, [(n, "", "abc"[: 2 + n // 2]) for n in range(4)]), 3
    )
    records = sorted(rows(archive.records().select("page_id", "record_type")))
    assert [record_type for _, record_type in records] == [
        "response",
        "response",
        "revisit",
        "response",
    ]


def test_empty_archive_is_readable_and_not_overwritten(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(table(spark, PAGES_SCHEMA, []))
    assert rows(archive.pages()) == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        archive.write(table(spark, PAGES_SCHEMA, RECORDS))
