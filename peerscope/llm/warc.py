"""Write web pages to Zstandard-compressed WARC archives, and read such archives into a DataFrame."""

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerscope import storage
from peerscope.functions.text import extract_first_group, fill_null
from peerscope.llm.warc_format import (
    EMPTY_FRAME,
    build_dictionary_frame,
    serialize_record,
    iter_records,
    sha1_base32,
)
from peerscope.operators.staging import reshuffle_for_skew_join, stage, temporary_stages

_PAGE_URN = "urn:peerscope:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_DICTIONARY_BYTES = 64 << 10
_SAMPLE_RECORDS, _SAMPLE_BYTES = 500, 8 << 10
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = """path STRING, offset LONG, length LONG, headers MAP<STRING, STRING>, http_head STRING,
    payload BINARY, payload_bytes LONG, error STRING"""


def _target_uri(page_id: int, url: str | None) -> str:
    return quote(url, safe=punctuation) if url else f"{_PAGE_URN}{page_id}"


def _serialize_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{_PAGE_URN}{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["page_id"], page["url"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_PAGE_URN}{original['page_id']}>",
            "WARC-Refers-To-Target-URI": _target_uri(**original),
            "WARC-Refers-To-Date": date,
        }
    return serialize_record(
        headers,
        _HTTP_HEAD.format(len(payload)).encode() + (b"" if original else payload),
    )


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    sample = [record[:_SAMPLE_BYTES] for record in records[:_SAMPLE_RECORDS]]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=512, d=8)
    except zstandard.ZstdError:
        # Training fails with too few records, and the format allows archives without a dictionary.
        return None


def _build_archive_frames(
    batches: Iterator[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Compress a partition's pages into the frames of one archive, using a dictionary trained on the first batch."""
    serialized_batches = (
        [_serialize_page(page, date) for page in batch.to_pylist()] for batch in batches
    )
    if first_batch := next(serialized_batches, None):
        if dictionary := _train_dictionary(first_batch):
            yield pa.record_batch({"frame": [build_dictionary_frame(dictionary)]})
        compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
        for records in chain([first_batch], serialized_batches):
            yield pa.record_batch(
                {"frame": pa.array(map(compressor.compress, records), pa.binary())}
            )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of a page with a higher ID. Shuffles digests rather than payloads."""
    with temporary_stages() as retain:
        digests = stage(captures.where(length("payload") >= min_bytes).drop("payload"))
        original = F.max(struct("page_id", "url")).alias("original")
        duplicate_groups = (
            digests.groupBy("digest")
            .agg(original, count("*").alias("pages"))
            .where("pages > 1")
        )
        revisits = digests.join(
            reshuffle_for_skew_join(duplicate_groups), "digest"
        ).where("page_id < original.page_id")
        return retain(revisits.select("page_id", "digest", "original").distinct())


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``*.warc.zst`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID
    gets the response record and the others get revisit records. Null HTML becomes an empty payload, and a
    page without a URL uses its ID-based URN as the target URI. Duplicate rows are preserved, and rows with
    a null ID are dropped.
    """
    spark = pages.sparkSession
    payload = fill_null("html", "").cast("binary")
    captures = pages.where(isnotnull("page_id")).select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    with_originals = captures.join(
        _find_revisits(captures, min_revisit_bytes), ["page_id", "digest"], "left"
    ).drop("digest")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    frames = with_originals.mapInArrow(
        partial(_build_archive_frames, date=date, level=level), "frame BINARY"
    )
    with storage.committing(spark, output_dir) as pending:
        # Spark's text writer passes bytes through and commits each task once, on any file system. It
        # requires a line separator, so use an empty skippable frame, which readers ignore.
        frames.select(col("frame").cast("string")).write.option(
            "maxRecordsPerFile", 0
        ).text(pending.path, compression="none", lineSep=EMPTY_FRAME.decode("ascii"))
        for file in storage.glob_paths(spark, f"{pending.path}/part-*.txt"):
            storage.rename(spark, file, f"{file.removesuffix('.txt')}.warc.zst")


def _open(path: str, content: bytes | None) -> io.BufferedIOBase:
    if content is not None:
        return io.BytesIO(content)
    fs, fs_path = FileSystem.from_uri(path)
    return io.BufferedReader(fs.open_input_file(fs_path), _BATCH_BYTES)


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in chain.from_iterable(zip(*batch.columns) for batch in batches):
        with _open(file_path := path.as_py(), content.as_py()) as stream:
            for record in iter_records(stream):
                payload_bytes = None if record.error else len(record.payload)
                rows.append(
                    dict(
                        zip(record._fields, record),
                        path=file_path,
                        payload_bytes=payload_bytes,
                    )
                )
                buffered_bytes += record.length + (payload_bytes or 0)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    payloads: bool = True,
    whole_file_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the records of all ``*.warc.zst`` files under a path, validating headers, lengths and digests.

    Each row has the ``path``, ``offset`` and ``length`` of its frame, its ``headers``, any ``http_head``, the
    ``payload`` and its ``payload_bytes``. With ``payloads=False``, payloads are still decoded and validated
    but not passed to Spark, which cannot push column pruning into a Python UDF.

    Corrupt data fails the job if ``strict``, and otherwise produces a row with an ``error``. Spark loads
    files of up to ``whole_file_bytes``; larger ones are streamed through Arrow's file systems.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
        .load(path)
    )
    small_files = files.where(col("length") <= whole_file_bytes).select(
        "path", "content"
    )
    large_files = files.where(col("length") > whole_file_bytes).select(
        "path", lit(None).cast("binary")
    )
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(_RECORD_SCHEMA)
            if payloads or field.name != "payload"
        ]
    )
    records = small_files.union(large_files).mapInArrow(
        partial(_read_files, schema=to_arrow_schema(schema)), schema
    )
    error_message = format_string("%s at byte %d: %s", "path", "offset", "error")
    return (
        records.where(isnull(assert_true(isnull("error"), error_message)))
        if strict
        else records
    )


def page_index(records: DataFrame) -> DataFrame:
    """Index records written by ``write_archives`` by page, with the size and digest of the full payload."""
    headers = col("headers")
    page_id, refers_to = (
        extract_first_group(headers[name], rf"{_PAGE_URN}(-?\d+)").cast("long")
        for name in ("warc-record-id", "warc-refers-to")
    )
    content_length = extract_first_group(
        "http_head", r"(?i)\nContent-Length: *(\d+)"
    ).cast("long")
    is_revisit = headers["warc-type"] == "revisit"
    return records.select(
        page_id.alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(col("payload_bytes"))
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        refers_to.alias("refers_to"),
    )
