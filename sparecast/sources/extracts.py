"""Read raw demand extracts: GB18030 CSV files with the `PART_DEMAND` schema that may contain malformed lines.

Spark's CSV reader repairs or drops what it cannot parse, but every malformed line must be accounted for.
Files are therefore read as binary lines and validated here. The line feed byte never occurs inside another
GB18030 character, so a large file can still be split across tasks.
"""

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    encode,
    endswith,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from sparecast.functions.numbers import finite
from sparecast.schemas import PART_DEMAND
from sparecast.session import coalesce_to_task_count, option_set
from sparecast.sources.csv_files import GB18030
from sparecast.sources.folders import decode_file_name
from sparecast.sources.whole_files import write_files

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

# A field is either unquoted, or double-quoted with embedded quotes escaped by doubling.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(PART_DEMAND) - 1}}}\z"
)

# Required formats for non-string fields; casting alone is too permissive.
_VALUE_PATTERNS = {
    "period_start": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "qty": r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?",
    "assembly": r"[+-]?\d++",
}


def _decode_lines(lines: DataFrame) -> DataFrame:
    """Decode each binary `line` into `text`, keeping the bytes in `undecodable` if they do not round-trip."""
    line, text = col("line"), col("text")
    n_bytes = octet_length(line) - endswith(line, lit(b"\r")).cast("int")
    spark = lines.sparkSession
    # Spark reads both options when the columns are created. They enable GB18030 and tolerate invalid bytes.
    with (
        option_set(spark, "spark.sql.legacy.javaCharsets", "true"),
        option_set(spark, "spark.sql.legacy.codingErrorAction", "true"),
    ):
        lines = lines.withColumn("line", substring(line, 1, n_bytes)).withColumn(
            "text", decode(line, GB18030)
        )
        return lines.withColumn(
            "undecodable", when(encode(text, GB18030) != line, line)
        ).drop("line")


def _mark_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag each file's first line as its header, and backslash-escape invalid bytes in undecodable lines.

    A task receives a split's lines contiguously and in order, which no SQL function can rely on in a stream.
    """
    current_split = None
    for batch in batches:
        splits, undecodable = batch["split"].to_numpy(), batch["undecodable"]
        is_first_in_split = np.append(
            splits[0] != current_split, splits[1:] != splits[:-1]
        )
        current_split = splits[-1]
        is_header = is_first_in_split & (batch["split_start"].to_numpy() == 0)
        escaped = [
            line.decode(GB18030, "backslashreplace")
            for line in undecodable.drop_null().to_pylist()
        ]
        text = pc.replace_with_mask(
            batch["text"], undecodable.is_valid(), pa.array(escaped, pa.string())
        )
        is_decoded = undecodable.is_null()
        yield pa.record_batch(
            {
                "uri": batch["uri"],
                "is_header": is_header,
                "text": text,
                "decoded": is_decoded,
            }
        )


def _with_parsed_record(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed `record` struct and add the validity flag `sound`."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(
            ~field.isin("", '""'),
            when(field.startswith('"'), unescaped).otherwise(field),
        )

    def cast_field(name: str) -> Column:
        if name not in _VALUE_PATTERNS:
            return col(name)
        value = col(name).try_cast(PART_DEMAND[name].dataType)
        return when(
            col(name).rlike(rf"\A{_VALUE_PATTERNS[name]}\z"),
            finite(value) if name == "qty" else value,
        )

    type_checks = (
        col(name).isNull() | col("record")[name].isNotNull() for name in _VALUE_PATTERNS
    )
    fields = regexp_extract_all(
        concat("text", lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    return (
        lines.withColumn("fields", transform(fields, unquote))
        .withColumns(
            {name: get("fields", index) for index, name in enumerate(PART_DEMAND.names)}
        )
        .withColumn(
            "record",
            struct(*(cast_field(name).alias(name) for name in PART_DEMAND.names)),
        )
        .withColumn(
            "sound",
            reduce(
                operator.and_,
                type_checks,
                col("decoded") & col("text").rlike(_LINE_PATTERN),
            ),
        )
    )


def read_extract_lines(
    reader: DataFrameReader | DataStreamReader, input_dir: str
) -> DataFrame:
    """Read every line of the files in `input_dir`, in batch or streaming mode, with its `file_name` and `status`.

    Accepted lines carry their typed fields, and rejected lines their `raw_text`. Headers and empty lines
    are marked as skipped.
    """
    raw_lines = (
        reader.option("lineSep", "\n")
        .text(input_dir)
        .select(
            col("_metadata.file_name").alias("uri"),
            xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
                "split"
            ),
            col("_metadata.file_block_start").alias("split_start"),
            col("value").cast("binary").alias("line"),
        )
    )
    marked_schema = "uri string, is_header boolean, text string, decoded boolean"
    lines = _decode_lines(coalesce_to_task_count(raw_lines)).mapInArrow(
        _mark_lines, marked_schema
    )
    status = when(col("is_header") | (col("text") == ""), SKIPPED).when(
        col("sound"), ACCEPTED
    )
    return (
        _with_parsed_record(lines)
        .withColumn("status", status.otherwise(REJECTED))
        .select(
            decode_file_name(col("uri")).alias("file_name"),
            "status",
            *(
                when(col("status") == ACCEPTED, col("record")[name]).alias(name)
                for name in PART_DEMAND.names
            ),
            when(col("status") == REJECTED, col("text")).alias("raw_text"),
        )
    )


def filter_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the file name and typed fields of each accepted line from `read_extract_lines`."""
    return lines.filter(col("status") == ACCEPTED).select(
        "file_name", *PART_DEMAND.names
    )


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the file name and raw text of each rejected line from `read_extract_lines`."""
    return lines.filter(col("status") == REJECTED).select("file_name", "raw_text")


def unpack_archive(archive: DataFrame, output_dir: str) -> None:
    """Unpack a table of `file_name` and `file_bytes` into `output_dir`.

    Names are percent-encoded to prevent path traversal and to keep files from looking hidden or compressed.
    """
    encoded_name = url_encode("file_name")
    for pattern, replacement in (
        (r"^\.|\.(?!csv$)", "%2E"),
        ("^_", "%5F"),
        (r"\*", "%2A"),
    ):
        encoded_name = regexp_replace(encoded_name, pattern, replacement)
    write_files(archive.withColumn("file_name", encoded_name), output_dir)


def restore_archived_name(encoded_name: Column) -> Column:
    """Decode a file name written by `unpack_archive` back to its original name in the archive table."""
    return url_decode(encoded_name)
