"""Read and write WARC files compressed with Zstandard and a shared dictionary.

Each file starts with its dictionary in a skippable frame, followed by one frame per record.
Spark lists, distributes and commits the files, so an executor failure leaves no partial archive.
"""

import io
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from medalake.llm import warc_records
from medalake.llm.rows import null_to_empty
from medalake.llm.words import slice_by_size
from medalake.operators.joins import skew_join
from medalake.operators.skew import HotKeys
from medalake.sources import files
from medalake.workspace import materialize

Batches = Iterator[pa.RecordBatch]

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

_SPLIT_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "stop": pa.int64()}
)

_BATCH_BYTES = 8 * 2**20

# The dictionary is trained on a sample of truncated pages. It only affects the compression ratio.
_SAMPLE_PAGES = 500
_SAMPLE_CHARACTERS = 8192
_DICTIONARY_BYTES = 2**16

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _open_archive(path: str, content: pa.Buffer | None = None) -> io.BufferedReader:
    """Open an archive from ``content`` if Spark has already loaded it, otherwise from storage."""
    if content is not None:
        return io.BufferedReader(pa.BufferReader(content), 2**20)
    uri = quote(re.sub("^s3a:", "s3:", path), safe="/:@")
    filesystem, fs_path = pyarrow.fs.FileSystem.from_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _BATCH_BYTES)


def _plan_file_splits(batches: Batches, limit: int, part_bytes: int) -> Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_archive(path) as stream:
            byte_ranges = list(warc_records.compute_splits(stream, limit, part_bytes))
        splits = [
            {"path": path, "start": start, "stop": stop} for start, stop in byte_ranges
        ]
        yield pa.RecordBatch.from_pylist(splits, _SPLIT_SCHEMA)


def _read_splits(batches: Batches, limit: int) -> Batches:
    for split in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        path, start, stop = (split[name][0].as_py() for name in _SPLIT_SCHEMA.names)
        content = split["content"][0]
        rows, buffered_bytes = [], 0
        with _open_archive(
            path, content.as_buffer() if content.is_valid else None
        ) as stream:
            for row in warc_records.read_records(stream, limit, start, stop):
                if headers := row.get("headers"):
                    row["record_type"] = headers["warc-type"]
                    row["url"] = headers.get("warc-target-uri")
                    row["record_id"] = headers["warc-record-id"]
                    row["payload_digest"] = warc_records.sha1_base32(row["payload"])
                rows.append(row | {"path": path})
                buffered_bytes += len(row.get("payload", b"")) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession,
    path: str,
    stream_from: int = 2**26,
    max_record_bytes: int = 2**30,
    part_bytes: int = 2**26,
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files at a path, returning one row per record.

    The columns are ``path``, the frame's ``offset`` and ``length``, ``record_type``, ``record_id``,
    ``url``, ``headers`` (keyed by lowercase name), ``payload`` (without HTTP headers),
    ``payload_digest`` (base32 SHA-1) and ``error``. A record with an invalid frame, headers, length
    or digest, or that decompresses to more than ``max_record_bytes``, produces a row with only its
    location and the error. So does a byte range with no frame; later records are still read. An
    empty file or directory produces no rows.

    Spark reads the files from any storage it can access. Files of ``stream_from`` bytes or more
    are streamed through Arrow instead, so a task holds only a few of their records at a time. They
    are divided at frame boundaries into splits of ``part_bytes``, which are decoded in parallel.
    """
    reader = spark.read.format("binaryFile")
    files_df = reader.load(path, pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
    full_range_cols = F.lit(0).cast("bigint").alias("start"), F.col("length").alias(
        "stop"
    )
    splits_df = files_df.where(F.col("length") < stream_from).select(
        "path", *full_range_cols, "content"
    )
    large_files_df = files_df.where(F.col("length") >= stream_from)
    if total_large_bytes := large_files_df.agg(F.sum("length")).first()[0]:
        plan_splits = partial(
            _plan_file_splits, limit=max_record_bytes, part_bytes=part_bytes
        )
        large_splits_df = large_files_df.select("path").mapInArrow(
            plan_splits, from_arrow_schema(_SPLIT_SCHEMA)
        )
        large_splits_df = large_splits_df.repartition(
            math.ceil(total_large_bytes / part_bytes), "path", "start"
        )
        splits_df = splits_df.unionByName(large_splits_df, allowMissingColumns=True)
    read_splits = partial(_read_splits, limit=max_record_bytes)
    return splits_df.mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the response each revisit refers to, or null otherwise.

    The input requires ``record_id``, ``record_type`` and ``refers_to``. Every column is copied into
    the struct, so include only the other columns needed from the original.
    """
    originals_df = (
        records_df.where(F.col("record_type") == "response")
        .join(
            records_df.select(F.col("refers_to").alias("record_id")).distinct(),
            "record_id",
            "semi",
        )
        .dropDuplicates(["record_id"])
        .select(F.col("record_id").alias("refers_to"), F.struct("*").alias("original"))
    )
    revisits_df = records_df.where(F.col("refers_to").isNotNull())
    revisits_df = skew_join(
        revisits_df, materialize(originals_df), ["refers_to"], "left"
    )
    return revisits_df.unionByName(
        records_df.where(F.isnull("refers_to")), allowMissingColumns=True
    )


def _build_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response, or as a revisit if it duplicates another page's payload."""

    def make_record_id(page_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, page['sha256'] + str(page_id)).urn}>"

    def escape_header_value(value: object) -> str:
        return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), str(value))

    payload = page["payload"]
    is_revisit = page.get("first_id") not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": escape_header_value(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{warc_records.sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = escape_header_value(page["page_id"])
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(page["first_id"]),
        }
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    return warc_records.format_record(headers, block)


def _train_dictionary(pages_df: DataFrame, date: str) -> bytes:
    sample_df = pages_df.withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_CHARACTERS)
    )
    records = [
        _build_record(page.asDict(), date) for page in sample_df.take(_SAMPLE_PAGES)
    ]
    # Training fails with too few samples, so pad with blank records.
    blank_page = {"url": None, "payload": b"", "sha256": ""}
    records += [
        _build_record(blank_page | {"page_id": page_id}, date) for page_id in range(32)
    ]
    return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=256, d=8).as_bytes()


def _pack_archives(
    batches: Batches, dictionary: bytes, date: str, file_bytes: int
) -> Batches:
    """Compress pages into complete archives, yielding one archive per row."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    dictionary_frame = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary
    )
    header = (
        warc_records.skippable_header(warc_records.DICTIONARY, len(dictionary_frame))
        + dictionary_frame
    )
    # Spark's text writer appends a newline, which becomes the content of this final frame.
    trailer = warc_records.skippable_header(warc_records.SKIPPABLE, 1)
    frames, buffered_bytes = [], 0

    def build_archive() -> pa.RecordBatch:
        return pa.record_batch({"content": [b"".join([header, *frames, trailer])]})

    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["payload"])
    ):
        for page in chunk.to_pylist():
            frames.append(compressor.compress(_build_record(page, date)))
            buffered_bytes += len(frames[-1])
            if buffered_bytes >= file_bytes:
                yield build_archive()
                frames, buffered_bytes = [], 0
    if frames:
        yield build_archive()


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**25,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty directory.

    The payload is the full HTML in UTF-8, or empty if null. Payloads of ``min_revisit_bytes`` or
    more are deduplicated: the page with the smallest id is a response and the rest are revisits.
    Null ids sort last and get no ``Page-ID`` header, and rows tied on the smallest id are all
    responses. A missing URL becomes ``about:blank``. Other columns are ignored, and an empty input
    writes no records.
    """
    spark = pages_df.sparkSession
    if files.has_data(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary").alias("payload")
    pages_df = pages_df.select("page_id", "url", payload).withColumn(
        "sha256", F.sha2("payload", 256)
    )
    candidates_df = pages_df.where(F.octet_length("payload") >= min_revisit_bytes)
    digests_df = materialize(candidates_df.select("page_id", "sha256"))
    first_ids = digests_df.groupBy("sha256")
    first_ids = first_ids.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")
    )
    first_ids = materialize(first_ids.where("n > 1").drop("n"))

    dictionary = _train_dictionary(pages_df, date)
    pack_archives = partial(
        _pack_archives, dictionary=dictionary, date=date, file_bytes=file_bytes
    )
    joined_df = skew_join(
        pages_df, first_ids, ["sha256"], "left", hot=HotKeys(digests_df, ["sha256"])
    )
    archives_df = joined_df.mapInArrow(pack_archives, "content binary").select(
        F.col("content").cast("string")
    )
    archives_df.write.mode("append").option("maxRecordsPerFile", 1).text(
        output_dir, "none", "\n"
    )
    for name in files.list_names(spark, output_dir):
        filesystem, source_path = files.get_filesystem_and_path(
            spark, files.join(output_dir, name)
        )
        _, target_path = files.get_filesystem_and_path(
            spark, files.join(output_dir, name.removesuffix(".txt") + ".warc.zst")
        )
        if filesystem.getFileStatus(source_path).getLen() and not filesystem.rename(
            source_path, target_path
        ):
            raise OSError(f"Could not give {source_path} its final name.")
