import base64
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import SparkRuntimeException

from peerscope.llm import warc
from peerscope.llm.warc_format import serialize_record, iter_records
from tests.helpers import assert_rows_equal
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)
# Valid synthetic WARC record that the tests deliberately corrupt.
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n"
    b"Note: folded\r\n line\r\nWARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING").coalesce(1)
    )


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_round_trip(spark, tmp_path, min_bytes):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        RECORD.decode(),
        generate_text(1, 100_000),
        "x" * 400_000,
    ]
    contents = [
        *(f"<html><p>{generate_text(seed, 200)}</p></html>" for seed in range(300)),
        *edge_cases * 3,
    ]
    urls = [
        "https://example.org/é",
        None,
        "",
        "https://example.org/\r\nWARC-Type: forged",
    ]
    rows = [(i - 5, urls[i % 4], html) for i, html in enumerate(contents)]
    rows += [rows[301], rows[-1]]
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(
        create_pages_df(spark, [*rows, (None, None, "no id")]),
        archive_dir,
        NOON,
        min_bytes,
    )

    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads)
        if len(payload) >= min_bytes
    }
    revisit_targets = {
        page_id: max_ids[payload]
        for page_id, payload in payloads
        if max_ids.get(payload, page_id) != page_id
    }
    expected = [
        (
            page_id,
            len(body),
            base64.b32encode(hashlib.sha1(body).digest()).decode(),
            record_type,
            revisit_targets.get(page_id),
        )
        for page_id, body in payloads
        for record_type in ["revisit" if page_id in revisit_targets else "response"]
    ]
    assert_rows_equal(warc.page_index(warc.read_archives(spark, archive_dir)), expected)
    metadata_df = warc.read_archives(spark, archive_dir, payloads=False)
    assert "payload" not in metadata_df.columns
    assert_rows_equal(warc.page_index(metadata_df), expected)
    streamed_df = warc.read_archives(spark, archive_dir, whole_file_bytes=0).select(
        "payload"
    )
    assert_rows_equal(
        streamed_df,
        ((b"" if page_id in revisit_targets else body,) for page_id, body in payloads),
    )

    largest_archive = max(
        (tmp_path / "archives").glob("*.warc.zst"), key=lambda file: file.stat().st_size
    ).read_bytes()
    first_record = next(iter_records(io.BytesIO(largest_archive)))
    assert (
        largest_archive.startswith(b"\x5d\x2a\x4d\x18")
        and zstandard.get_frame_parameters(
            largest_archive[first_record.offset :]
        ).dict_id
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(create_pages_df(spark, []), str(tmp_path / "none"), NOON)
    assert warc.read_archives(spark, str(tmp_path / "none")).isEmpty()


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "not a WARC"),
        (b"Length: 5", b"Length: 4", "length"),
        (b"Length: 5", b"Length: +5", "length"),
        (b"Length: 5", b"Length: 99999999999999999999", "length"),
        (b"hello\r\n\r\n", b"hello\r\n..", "length"),
        (b"hello", b"jello", "digest"),
        (b"warc-type", b"kind", "missing header"),
        (b"Note", b"Content-Length", "repeated header"),
        (b"Note:", b"Note", "malformed header"),
        (b"2025-01-01T", b"noon", "malformed date"),
    ],
)
def test_corrupt_record_does_not_affect_next_record(old, new, error):
    bad, good = iter_records(
        io.BytesIO(
            zstandard.compress(RECORD.replace(old, new)) + zstandard.compress(RECORD)
        )
    )
    assert error in bad.error
    assert (good.offset, good.payload, good.headers["note"], good.error) == (
        bad.length,
        b"hello",
        "folded line",
        None,
    )


@pytest.mark.parametrize(
    ("start", "error"),
    [(RECORD, "length"), (b"", "not a WARC")],
    ids=["record", "none"],
)
def test_decompression_is_bounded_by_declared_length(start, error):
    archive = zstandard.compress(start + bytes(64 << 20)) + zstandard.compress(RECORD)
    tracemalloc.start()
    try:
        bad, good = iter_records(io.BytesIO(archive))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert error in bad.error and good.payload == b"hello" and peak_bytes < 1 << 20


def test_parses_headers_across_buffer_boundaries():
    for header_bytes in [*range((64 << 10) - 16, (64 << 10) + 4), 3 << 20]:
        padded = RECORD.replace(
            b"folded", b"folded" + b"x" * (header_bytes - RECORD.index(b"\r\n\r\n"))
        )
        assert [
            record.payload
            for record in iter_records(io.BytesIO(zstandard.compress(padded)))
        ] == [b"hello"]


def test_validates_frame_checksum():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    bad, good = iter_records(io.BytesIO(frame[:-1] + bytes([frame[-1] ^ 1]) + frame))
    assert "checksum" in bad.error and good.payload == b"hello"


@pytest.mark.parametrize("part", ["Block", "Payload"])
@pytest.mark.parametrize("label", ["md5", "SHA-1", "sha256", "sha512"])
@pytest.mark.parametrize(
    "spell", [bytes.hex, lambda digest: base64.b32encode(digest).decode()]
)
def test_validates_digests_for_common_algorithms_and_encodings(part, label, spell):
    digest = spell(hashlib.new(label.lower().replace("-", ""), b"hello").digest())
    required_headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:1>",
        "WARC-Date": "2025",
    }
    headers = required_headers | {f"WARC-{part}-Digest": f"{label}:{digest}"}
    records = (serialize_record(headers, body) for body in (b"hello", b"jello"))
    good, bad = iter_records(io.BytesIO(b"".join(map(zstandard.compress, records))))
    assert (good.error, bad.error) == (
        None,
        f"the digest doesn't match the {part.lower()}",
    )


def test_validates_digest_when_payloads_are_excluded(spark, tmp_path):
    (tmp_path / "altered.warc.zst").write_bytes(
        zstandard.compress(RECORD.replace(b"hello", b"jello"))
    )
    records_df = warc.read_archives(spark, str(tmp_path), strict=False, payloads=False)
    assert_rows_equal(
        records_df.select("payload_bytes", "error"),
        [(None, "the digest doesn't match the payload")],
    )


def test_corrupt_archives_report_errors_or_raise_in_strict_mode(spark, tmp_path):
    frame = zstandard.compress(RECORD)
    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:-3])
    (tmp_path / "other.warc.zst").write_bytes(b"plain text")
    records_df = warc.read_archives(spark, str(tmp_path), strict=False).select(
        "offset", "error"
    )
    assert_rows_equal(
        records_df,
        [
            (0, None),
            (len(frame), "the archive is cut off"),
            (0, "not a Zstandard frame"),
        ],
    )
    with pytest.raises(SparkRuntimeException, match="at byte"):
        warc.read_archives(spark, str(tmp_path)).count()
