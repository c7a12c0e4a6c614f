"""Read and write WARC archives, storing duplicate payloads as revisit records.

Tasks stream records directly to and from a shared folder on any filesystem that Arrow supports.
Each task attempt writes to unique file names, and only files in the manifest committed by Spark
belong to the archive, so retries after an executor failure cannot duplicate records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reeltally.llm.corpus import join_with_auto_broadcast, limit_arrow_batches
from reeltally.llm.warc_format import (
    Fetch,
    Record,
    encode_record,
    payload_digest,
    read_records,
)
from reeltally.llm.words import SLICE_BYTES, slice_bounds
from reeltally.sources.files import make_folder, qualified_uri, raise_if_exists
from reeltally.sources.scratch import materialize

ARCHIVE_BYTES = 256 * 2**20
MANIFEST = "manifest"

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the highest id become
    responses and the rest become revisits; null ids sort lowest. Null HTML becomes an empty
    payload, a null URL becomes ``about:blank``, and a missing timestamp defaults to the Unix epoch.
    Payloads are never truncated, extra columns are ignored, and empty input produces an empty
    manifest.
    """
    spark = pages.sparkSession
    limit_arrow_batches(spark)
    raise_if_exists(spark, folder)
    make_folder(spark, folder)
    seconds = coalesce(unix_seconds(time_column), lit(0)) if time_column else lit(0)
    fetch = struct(
        "page_id", make_valid_utf8("url").alias("url"), seconds.alias("seconds")
    )
    payload = coalesce("html", lit("")).cast("binary")
    fetches = pages.select(fetch.alias("fetch"), payload.alias("payload"))
    fetches = fetches.withColumn("content", unhex(sha2("payload", 256)))

    originals = (
        fetches.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("fetch").alias("original"), count("*").alias("fetches"))
        .where(col("fetches") > 1)
    )
    joined = join_with_auto_broadcast(
        fetches, materialize(originals, "originals"), "content", "left"
    )
    is_revisit = ~col("fetch.page_id").eqNullSafe(col("original.page_id"))
    original = when(is_revisit, col("original")).alias("original")
    records = joined.select("fetch", "payload", original)
    write_partition = partial(_write_files, qualified_uri(spark, folder), archive_bytes)
    records.mapInArrow(write_partition, "file string").write.parquet(
        f"{folder}/{MANIFEST}"
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the responses and revisits written by :func:`write_archives` as ``CAPTURE_SCHEMA``.

    The size and digest describe the full payload, even for revisits. Each response is validated
    against its digest. ``payload`` is null for revisits, and for all rows if ``payloads`` is false.
    """
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    read_partition = partial(_read_files, qualified_uri(spark, folder), payloads)
    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return partitioned_by_file.mapInArrow(
        read_partition, from_arrow_schema(CAPTURE_SCHEMA)
    )


def _write_files(
    uri: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    slices = (
        batch[bounds] for batch in batches for bounds in slice_bounds(batch["payload"])
    )
    records = (_encode(**row) for rows in slices for row in rows.to_pylist())
    for chunk in _chunk_by_size(
        ((len(record), record) for record in records), archive_bytes
    ):
        name = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(f"{folder}/{name}", None, SLICE_BYTES) as stream:
            stream.writelines(chunk)
        yield pa.record_batch([[name]], names=["file"])


def _encode(fetch: dict, payload: bytes, original: dict | None) -> bytes:
    return encode_record(Fetch(**fetch), payload, original and Fetch(**original))


def _read_files(
    uri: str, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        with fs.open_input_stream(f"{folder}/{name}", None, SLICE_BYTES) as stream:
            captures = (
                (
                    record.stored_bytes + len(record.payload),
                    _to_capture_row(name, record, payloads),
                )
                for record in read_records(stream)
                if record.headers["warc-type"] in ("response", "revisit")
            )
            for rows in _chunk_by_size(captures, 16 * SLICE_BYTES):
                yield pa.RecordBatch.from_pylist(list(rows), CAPTURE_SCHEMA)


def _to_capture_row(file: str, record: Record, payloads: bool) -> dict[str, object]:
    headers = record.headers
    is_response = record.headers["warc-type"] == "response"
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if is_response and payload_digest(record.payload) != digest:
        raise ValueError(f"the payload at offset {record.offset} of {file} is damaged")
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "date": headers["warc-date"],
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": len(record.payload)
        or int(record.http_headers["content-length"]),
        "payload_digest": digest,
        "file": file,
        "offset": record.offset,
        "stored_bytes": record.stored_bytes,
        "payload": record.payload if payloads and is_response else None,
    }


def _chunk_by_size(
    sized_items: Iterable[tuple[int, object]], chunk_size: int
) -> Iterator[Iterator]:
    """Lazily split (size, item) pairs into chunks of items totaling about ``chunk_size`` each."""

    def assign_chunk_ids() -> Iterator[tuple[int, object]]:
        total = 0
        for size, item in sized_items:
            yield total // chunk_size, item
            total += size

    for _, pairs in groupby(assign_chunk_ids(), key=lambda pair: pair[0]):
        yield (item for _, item in pairs)
