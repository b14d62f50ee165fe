"""Derive metadata and plain-text records from the responses in web archives (WARC, ISO 28500).

Records are parsed, validated and serialized with DataFrame functions. Only a payload's charset and markup
need Python. There is no shuffle, so a host with a large share of the pages does not cause skew.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    inline,
    least,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    trim,
    upper,
    when,
)

from sparecast.llm import web_pages
from sparecast.llm.corpus import CHUNK_BYTES, make_batch_builder, iter_chunks
from sparecast.session import apply_defaults

VERSION = "WARC/1.1"
CRLF = "\r\n"
HEADER_TERMINATOR = 2 * CRLF

# Precedes every record except the first. It may also occur inside a record.
CHUNK_DELIMITER = "\nWARC/"

# The base-32 alphabet used by Spark's `conv`, and the alphabet of the Base32 encoding.
RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

CONTENT_LENGTH_PATTERN = re.compile(rb"^Content-Length:[ \t]*(\d+)", re.I | re.M)
PAGE_SCHEMA = "struct<outcome: string, text: string, title: string, links: array<string>, segment: int, total_bytes: long>"


def format_warc_digest(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 to WARC format: `sha1:` followed by the Base32-encoded digest."""
    groups = (
        lpad(conv(substring(sha1, start + 1, 10), 16, 32), 8, "0")
        for start in range(0, 40, 10)
    )
    return concat(lit("sha1:"), translate(concat(*groups), RADIX_DIGITS, BASE32_DIGITS))


def record_id(*key_columns: Column) -> Column:
    """Derive a deterministic record ID from `key_columns`, so that a retried task writes the same ID."""
    digest = md5(concat_ws(" ", *key_columns))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def format_record(fields: dict[str, Column], block: Column) -> Column:
    """Serialize a record with a text block. Null fields are omitted, and line breaks in field values become spaces."""
    fields = fields | {"Content-Length": octet_length(block).cast("string")}
    lines = (
        concat(lit(f"{name}: "), regexp_replace(value, "[\r\n]+", " "))
        for name, value in fields.items()
    )
    return concat(concat_ws(CRLF, lit(VERSION), *lines), lit(HEADER_TERMINATOR), block)


class _ChunkReader(io.RawIOBase):
    """Stream that reassembles a file split into `pieces` on `CHUNK_DELIMITER`, buffering one chunk at a time."""

    def __init__(self, pieces: Iterator[bytes]):
        self.rest = memoryview(next(pieces))
        self.pieces = (CHUNK_DELIMITER.encode() + chunk for chunk in pieces)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self.rest = self.rest or memoryview(next(self.pieces, b""))
        size = min(len(buffer), len(self.rest))
        buffer[:size], self.rest = self.rest[:size], self.rest[size:]
        return size


def _split_archive(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Split one archive into records using their Content-Length headers."""
    stream = io.BufferedReader(_ChunkReader(pieces))
    if stream.peek().startswith(b"\x1f\x8b"):
        stream = gzip.open(stream)
    for line in stream:
        if line.startswith(b"WARC/"):
            parts = [line]
            while parts[-1].strip():
                parts.append(stream.readline())
            length_match = CONTENT_LENGTH_PATTERN.search(b"".join(parts))
            remaining_bytes = int(length_match[1]) if length_match else 0
            while part := stream.read(min(remaining_bytes, CHUNK_BYTES)):
                parts.append(part)
                remaining_bytes -= len(part)
            yield b"".join(parts)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into a DataFrame with one binary `record` per row.

    Files ending in `.gz` are streamed a few records at a time, so they can be any size. Other files are loaded fully
    into memory. A record whose declared length exceeds the remaining bytes is truncated at the end of the file.
    """

    def split_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["piece"])
        )
        records, n_bytes = [], 0
        for _, file_rows in groupby(rows, key=itemgetter(0)):
            for record in _split_archive(chunk.as_py() for _, chunk in file_rows):
                records.append(record)
                n_bytes += len(record)
                if n_bytes > CHUNK_BYTES:
                    yield pa.record_batch({"record": records})
                    records, n_bytes = [], 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})

    # Gzipped files are not splittable, so a file's chunks reach a single task, together and in order.
    file_path = col("_metadata.file_path")
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    gzip_chunks = (
        apply_defaults(spark)
        .read.text(path, lineSep=CHUNK_DELIMITER)
        .filter(is_gzipped)
    )
    whole_files = spark.read.format("binaryFile").load(path).filter(~is_gzipped)
    chunks = gzip_chunks.select(file_path, col("value").cast("binary")).union(
        whole_files.select(file_path, "content")
    )
    return chunks.toDF("file", "piece").mapInArrow(split_records, "record binary")


def write_archives(records: DataFrame, path: str) -> None:
    """Write the `record` column to a new directory, as one gzipped archive per task."""
    text = records.select(col("record").cast("string")).filter(
        col("record").isNotNull()
    )
    text.write.text(path, compression="gzip", lineSep=HEADER_TERMINATOR)


def _extract_headers(message_col: str) -> Column:
    """Extract the headers, up to the line feed before the first blank line. Some servers use LF instead of CRLF."""
    return substring_index(
        substring_index(col(message_col).cast("string"), "\n\r\n", 1), "\n\n", 1
    )


def _extract_body(message_col: str, headers_col: str, length: Column) -> Column:
    blank_line_pos = octet_length(headers_col) + 2
    start = blank_line_pos + when(
        substring(message_col, blank_line_pos, 1) == lit(b"\r"), 2
    ).otherwise(1)
    return substring(message_col, start, coalesce(length, octet_length(message_col)))


def _unfold_headers(headers_col: str) -> Column:
    return regexp_replace(
        rtrim(make_valid_utf8(headers_col), lit("\r")), "\r?\n[ \t]+", " "
    )


def _get_header_value(headers_col: str, name: str) -> Column:
    return nullif(
        trim(regexp_extract(headers_col, f"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)), lit("")
    )


def _parse_header_fields(headers_col: str) -> Column:
    """Parse all header fields into name/value structs, preserving order and duplicates."""
    pattern = lit("\n([^:\r\n]+):[ \t]*([^\r\n]*)")
    names, values = (
        regexp_extract_all(headers_col, pattern, group) for group in (1, 2)
    )
    return arrays_zip(names.alias("name"), values.alias("value"))


def _parse_responses(records: DataFrame) -> DataFrame:
    """Parse the response records into `warc_head`, `http_head` and `payload`, with block and payload SHA-1 digests."""
    df = records.select(col("record").cast("binary")).withColumn(
        "warc_head", _extract_headers("record")
    )
    df = df.filter(
        col("warc_head").rlike(r"(?is)\AWARC/.*?\nWARC-Type:[ \t]*response\b")
    )
    df = df.withColumn(
        "stated_length",
        _get_header_value("warc_head", "Content-Length").try_cast("int"),
    )
    df = df.withColumn(
        "block", _extract_body("record", "warc_head", col("stated_length"))
    )
    df = df.withColumn(
        "http_head",
        when(substring("block", 1, 5) == lit(b"HTTP/"), _extract_headers("block")),
    )
    df = df.withColumn("payload", _extract_body("block", "http_head", lit(None)))
    return df.select(
        _unfold_headers("warc_head").alias("warc_head"),
        _unfold_headers("http_head").alias("http_head"),
        "payload",
        octet_length("payload").alias("payload_length"),
        (octet_length("block") < col("stated_length")).alias("truncated"),
        F.sha1("block").alias("block_sha1"),
        F.sha1("payload").alias("payload_sha1"),
    )


def _convert_payloads(responses: DataFrame) -> DataFrame:
    """Replace each payload with its converted `page`, emitting one row per segment."""
    input_columns = ("payload", "content_type", "codings", "target_uri")
    codings = concat_ws(
        ",",
        _get_header_value("http_head", "Content-Encoding"),
        _get_header_value("http_head", "Transfer-Encoding"),
    )
    responses = responses.withColumns(
        {
            "content_type": _get_header_value("http_head", "Content-Type"),
            "codings": codings,
            "target_uri": btrim(
                _get_header_value("warc_head", "WARC-Target-URI"), lit("<>")
            ),
            "refers_to": _get_header_value("warc_head", "WARC-Record-ID"),
            "date": _get_header_value("warc_head", "WARC-Date"),
            "stated_block_digest": _get_header_value("warc_head", "WARC-Block-Digest"),
            "stated_payload_digest": _get_header_value(
                "warc_head", "WARC-Payload-Digest"
            ),
            "computed_block_digest": format_warc_digest(col("block_sha1")),
            "computed_payload_digest": format_warc_digest(col("payload_sha1")),
        }
    )

    passthrough_schema = responses.drop("payload", "codings").schema
    build_batch = make_batch_builder(f"page {PAGE_SCHEMA}")

    def with_pages(
        chunk: pa.RecordBatch, row_indices: list[int], pages: list[dict]
    ) -> pa.RecordBatch:
        return (
            chunk.select(passthrough_schema.names)
            .take(pa.array(row_indices, pa.int64()))
            .append_column("page", build_batch(pages)["page"])
        )

    def convert_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, by="payload"):
            row_indices, pages, text_length = [], [], 0
            for row_index, segments in enumerate(
                map(
                    web_pages.convert,
                    *(chunk[name].to_pylist() for name in input_columns),
                )
            ):
                for page in segments:
                    row_indices.append(row_index)
                    pages.append(page)
                    text_length += len(page.get("text", ""))
                    if text_length > CHUNK_BYTES:
                        yield with_pages(chunk, row_indices, pages)
                        row_indices, pages, text_length = [], [], 0
            yield with_pages(chunk, row_indices, pages)

    return responses.mapInArrow(
        convert_partition,
        f"{passthrough_schema.toNullable().toDDL()}, page {PAGE_SCHEMA}",
    )


def _digest_matches(part: str) -> Column:
    """Return whether the declared SHA-1 of `part` matches the computed one, or null if no SHA-1 is declared."""
    declared = upper(f"stated_{part}_digest")
    computed_digests = upper(f"computed_{part}_digest"), concat(
        lit("SHA1:"), upper(f"{part}_sha1")
    )
    return when(declared.startswith("SHA1:"), declared.isin(*computed_digests))


def _build_metadata_json() -> Column:
    def build_digest_struct(part: str) -> Column:
        digest_columns = (
            col(f"{origin}_{part}_digest").alias(origin)
            for origin in ("stated", "computed")
        )
        return struct(*digest_columns, _digest_matches(part).alias("intact")).alias(
            f"{part}_digest"
        )

    return to_json(
        struct(
            _parse_header_fields("warc_head").alias("warc_headers"),
            regexp_extract("http_head", "[^\r\n]*", 0).alias("http_status_line"),
            _parse_header_fields("http_head").alias("http_headers"),
            build_digest_struct("block"),
            build_digest_struct("payload"),
            "payload_length",
            "truncated",
            "page.outcome",
            "page.title",
            "page.links",
        )
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a `metadata` record for every response in the `record` column, and a `conversion` for each with text.

    The conversion holds the visible text. The metadata is JSON with all WARC and HTTP headers of the response, its
    declared and recomputed digests, and the page's title and links. Both reference the response by its ID, and the
    metadata also references the conversion. The result has `record_type`, `record_id`, `refers_to`, `concurrent_to`,
    `target_uri`, `date`, `source_payload_digest`, `source_intact`, `outcome`, `segment_number`, `block_digest`,
    `content_length` and the serialized `record`.

    There is no length limit: text beyond `web_pages.SEGMENT_LENGTH` goes into `continuation` records, of which only
    the last has an `outcome`. Null, empty and non-response records are skipped. Missing headers are null and omitted
    from the derived records. An empty page produces an empty conversion. A payload that is not text, or is cut off
    within its first segment, produces metadata only. Duplicate responses produce identical records with the same
    IDs, and there is no ranking that would need a tiebreaker. Other input columns are ignored.
    """
    apply_defaults(records.sparkSession)
    response_key = coalesce("refers_to", "warc_head"), col("block_sha1")
    responses = _convert_payloads(_parse_responses(records)).withColumns(
        {
            "conversion_id": when(
                col("page.text").isNotNull(),
                record_id(lit("conversion"), *response_key),
            ),
            "source_payload_digest": coalesce(
                "stated_payload_digest", "computed_payload_digest"
            ),
            "source_intact": least(
                _digest_matches("block"), _digest_matches("payload")
            ),
        }
    )

    page = col("page")
    conversion_id = col("conversion_id")
    is_continuation = page.segment > 1
    metadata = {
        "record_type": lit("metadata"),
        "record_id": record_id(lit("metadata"), *response_key),
        "concurrent_to": conversion_id,
        "media_type": lit("application/json"),
        "block": when(page.outcome.isNotNull(), _build_metadata_json()),
    }
    text = {
        "record_type": when(is_continuation, "continuation").otherwise("conversion"),
        "record_id": when(
            is_continuation, record_id(conversion_id, page.segment)
        ).otherwise(conversion_id),
        "media_type": when(is_continuation, None).otherwise(
            "text/plain; charset=utf-8"
        ),
        "block": page.text,
        "segment_number": page.segment,
        "segment_origin": when(is_continuation, conversion_id),
        "total_bytes": page.total_bytes,
    }
    derived_records = array(
        *(
            struct(
                *(record.get(name, lit(None)).alias(name) for name in metadata | text)
            )
            for record in (metadata, text)
        )
    )
    source_columns = "target_uri", "date", "source_payload_digest", "source_intact"
    df = responses.select(
        "refers_to", *source_columns, "page.outcome", inline(derived_records)
    )
    df = df.filter(col("block").isNotNull()).withColumn("sha1", F.sha1("block"))
    df = df.withColumn("block_digest", format_warc_digest(col("sha1")))
    header_columns = {
        "WARC-Type": "record_type",
        "WARC-Record-ID": "record_id",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to",
        "WARC-Target-URI": "target_uri",
        "WARC-Date": "date",
        "WARC-Block-Digest": "block_digest",
        "WARC-Segment-Number": "segment_number",
        "WARC-Segment-Origin-ID": "segment_origin",
        "WARC-Segment-Total-Length": "total_bytes",
        "Content-Type": "media_type",
    }
    return df.select(
        "record_type",
        "record_id",
        "refers_to",
        "concurrent_to",
        *source_columns,
        "outcome",
        "segment_number",
        "block_digest",
        octet_length("block").cast("long").alias("content_length"),
        format_record(
            {name: col(column) for name, column in header_columns.items()}, col("block")
        ).alias("record"),
    )
