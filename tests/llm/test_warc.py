import base64
import hashlib
import io
import random

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medalake.llm import warc_records
from medalake.llm.queries import archived_pages
from medalake.llm.warc import read_archives, write_archives
from tests.compare import assert_same_rows
from tests.llm.corpora import prose, text, with_clashing_columns

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2026-01-01",
}
VALID_RECORD = warc_records.format_record(HEADERS, b"hello")


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def read(archive, limit=2**20):
    records = warc_records.read_records(io.BytesIO(archive), limit)
    return [record.get("error") or record["payload"] for record in records]


@pytest.mark.parametrize("stream_from", [0, 2**26])
def test_round_trip_preserves_pages(spark, tmp_path, stream_from):
    bodies = [text(prose(i, 500)) for i in range(20)]
    bodies += [
        "é😀\x00\r\n\r\nWARC/1.1\r\n",
        text(prose("long", 400_000)),
        "a" * 500_000,
        "",
    ]
    rows = [(i, f"https://example.org/{i}", body) for i, body in enumerate(bodies)]
    write_archives(pages(spark, rows), str(tmp_path), file_bytes=5000)
    records_df = read_archives(spark, str(tmp_path), stream_from)
    assert_same_rows(
        records_df.select("url", "payload", "error"),
        [(url, body.encode(), None) for _, url, body in rows],
    )
    assert len(list(tmp_path.glob("*.warc.zst"))) > 2


def test_standard_zstd_decoder_reads_record_at_offset(spark, tmp_path):
    write_archives(
        pages(spark, [(7, "http://a/b\r\nX: y", "<p>hi</p>")]), str(tmp_path)
    )
    (archive,) = (path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    row = read_archives(spark, str(tmp_path)).first()
    assert (
        archive[:4] == bytes.fromhex("5d2a4d18") and row.url == "http://a/b%0D%0AX:%20y"
    )
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : row.offset])
    )
    frame = archive[row.offset : row.offset + row.length]
    assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
    assert (
        zstandard.ZstdDecompressor(dictionary)
        .decompress(frame)
        .endswith(b"<p>hi</p>\r\n\r\n")
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path))


def test_archived_pages_handles_duplicates_nulls_and_empty_values(
    spark, tmp_path, any_size
):
    rows = [
        (3, None, "é"),
        (2, "u", "é"),
        (2, "u", "é"),
        (None, "u", "é"),
        (None, "", "alone"),
    ]
    rows += [(5, "u", None), (4, "u", "")]
    with_clashing_columns(pages(spark, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_same_rows(
        archived_pages(spark, str(tmp_path)).drop("payload_digest"),
        [(3, 2, "revisit", 2), (None, 2, "revisit", 2), (5, 0, "revisit", 4)]
        + [(*page, "response", None) for page in [(2, 2), (2, 2), (None, 5), (4, 0)]],
    )


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "record, complaint",
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"HTTP/1.1"), "WARC header"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: 4"), "Content-Length"),
        (VALID_RECORD.replace(b"Length: 5", b"Length: five"), "Content-Length"),
        (VALID_RECORD.replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (VALID_RECORD.replace(b"WARC-Date:", b"WARC-Date"), "no name"),
        (VALID_RECORD[:-2], "Content-Length"),
        (VALID_RECORD + VALID_RECORD, "Content-Length"),
        (
            warc_records.format_record(
                HEADERS | {"WARC-Block-Digest": "sha1:AA"}, b"x"
            ),
            "digest",
        ),
        (warc_records.format_record(HEADERS, bytes(2000)), "expands"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_malformed_record_and_continues_reading(record, complaint):
    error, payload = read(
        zstandard.compress(record) + zstandard.compress(VALID_RECORD), limit=1000
    )
    assert complaint in error and payload == b"hello"


def test_reports_corrupt_frames():
    frame = zstandard.ZstdCompressor(
        write_checksum=True, write_content_size=False
    ).compress(VALID_RECORD)
    assert read(b"") == []
    assert read(frame + frame[:-6]) == [b"hello", "the file ends inside a frame"]
    assert read(frame + b"rubbish") == [b"hello", "no Zstandard frame starts here"]
    error, payload = read(frame[:-4] + bytes(4) + frame)
    assert "checksum" in error and payload == b"hello"


def test_reads_uncompressed_dictionary():
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(VALID_RECORD)
    )
    dict_frame = (
        warc_records.skippable_header(warc_records.DICTIONARY, len(VALID_RECORD))
        + VALID_RECORD
    )
    assert (
        read(dict_frame + compressor.compress(VALID_RECORD))
        == [b"hello"]
        != read(compressor.compress(VALID_RECORD))
    )


@pytest.mark.parametrize("gap", [1, 5, *range(2**16 - 3, 2**16 + 3), 200_000])
def test_resumes_after_invalid_bytes_between_frames(gap):
    frame = zstandard.compress(VALID_RECORD)
    records = list(
        warc_records.read_records(io.BytesIO(frame + b"?" * gap + frame), 1000)
    )
    assert [record.get("payload") for record in records] == [b"hello", None, b"hello"]
    assert (records[1]["offset"], records[1]["length"]) == (len(frame), gap)


def test_rejects_frames_over_size_limit():
    oversized_frame_header = warc_records.skippable_header(
        warc_records.SKIPPABLE, 2**32 - 1
    )
    for frame in (
        oversized_frame_header,
        zstandard.compress(random.Random(1).randbytes(2000)),
    ):
        error, payload = read(frame + zstandard.compress(VALID_RECORD), limit=1000)
        assert "longer than 1000" in error and payload == b"hello"


def test_reports_corrupt_dictionary_once():
    corrupt_dict = zstandard.FRAME_HEADER + b"\xff" * 20
    dict_frame = (
        warc_records.skippable_header(warc_records.DICTIONARY, len(corrupt_dict))
        + corrupt_dict
    )
    (error,) = read(dict_frame + zstandard.compress(VALID_RECORD))
    assert "dictionary" in error


@pytest.mark.parametrize(
    "encode", [base64.b16encode, base64.b32encode, base64.b64encode]
)
@pytest.mark.parametrize("algorithm", ["md5", "sha1", "SHA-256", "sha512"])
def test_verifies_block_digest_for_common_algorithms(algorithm, encode):
    digest = encode(
        hashlib.new(algorithm.lower().replace("-", ""), b"right").digest()
    ).decode()
    headers = HEADERS | {"WARC-Block-Digest": f"{algorithm}:{digest}"}
    records = (
        warc_records.format_record(headers, block) for block in (b"right", b"wrong")
    )
    actual = read(b"".join(map(zstandard.compress, records)))
    assert actual == [b"right", "the block does not match its digest"]


@given(
    st.lists(
        st.binary(max_size=9) | st.sampled_from([4, 9, 40, None, None]), max_size=12
    ),
    st.integers(1, 400),
)
def test_split_reads_match_full_read_despite_corruption(segments, split_bytes):
    frame = zstandard.compress(VALID_RECORD)
    stream = io.BytesIO(
        b"".join(v if isinstance(v, bytes) else frame[:v] for v in segments)
    )
    splits = list(warc_records.compute_splits(stream, 1000, split_bytes))
    split_records = [
        row
        for split in splits
        for row in warc_records.read_records(stream, 1000, *split)
    ]
    assert split_records == list(warc_records.read_records(stream, 1000))


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    # Random bytes are incompressible, so the nested record's frame appears verbatim in the file.
    random_prefixes = [random.Random(seed).randbytes(3000) for seed in range(60)]
    blocks = [prefix + zstandard.compress(VALID_RECORD) for prefix in random_prefixes]
    frames = (
        zstandard.compress(warc_records.format_record(HEADERS, block))
        for block in blocks
    )
    (tmp_path / "large one.warc.zst").write_bytes(b"".join(frames))
    (tmp_path / "small.warc.zst").write_bytes(zstandard.compress(VALID_RECORD))
    records_df = read_archives(
        spark, str(tmp_path), stream_from=10_000, part_bytes=20_000
    )
    rows = records_df.select("payload", F.spark_partition_id().alias("task")).collect()
    assert sorted(bytes(row.payload) for row in rows) == sorted([*blocks, b"hello"])
    assert len({row.task for row in rows}) > 3
