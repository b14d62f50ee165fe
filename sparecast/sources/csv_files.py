"""Read and write CSV files with a header so that every value round-trips losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    decode,
    endswith,
    from_csv,
    inline,
    length,
    lit,
    nullif,
    replace,
    substring,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from sparecast.session import option_set
from sparecast.sources.csv_records import (
    find_records,
    has_large_file,
    is_line_splittable,
)

UTF8 = "UTF-8"
GB18030 = "GB18030"
BOM = "\ufeff"

# Spark reads "" as null unless `nullValue` is set to something else. This sentinel is not expected in any file.
_NULL_SENTINEL = "\x00null\x00"

# Unless `charToEscapeQuoteEscaping` is also the quote, the parser uses NUL for it and drops some NULs from quoted text.
_STRICT_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": _NULL_SENTINEL,
    "mode": "FAILFAST",
}

# `from_csv` treats U+FFFF as the record terminator, so it is replaced with a placeholder during parsing.
_RECORD_END = "\uffff"
_UNUSED_END_TEXT = "\x00end\x00"


def _get_csv_options(spark: SparkSession, encoding: str) -> dict[str, str | bool]:
    if encoding != UTF8:
        # Without this, Spark accepts only a short list of Western and Unicode encodings.
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return {"header": True, "escape": '"', "encoding": encoding}


def write_csv(df: DataFrame, path: str, encoding: str = UTF8) -> None:
    """Write `df` as CSV to a new directory. Nulls are written as empty fields and empty strings as `""`."""
    df.select(*(df[name].cast("string") for name in df.columns)).write.options(
        **_get_csv_options(df.sparkSession, encoding),
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)


def _parse_records(records: DataFrame, names: list[str], encoding: str) -> DataFrame:
    """Parse each binary `record` into string columns.

    As in Spark's multiline reader, invalid bytes are replaced with U+FFFD, and quoted line breaks that match the
    record's line ending are normalized to line feeds.
    """
    terminator = lit(_RECORD_END)
    placeholder = lit(_UNUSED_END_TEXT)
    text = col("text")
    endings = (
        when(endswith("record", lit(ending.encode())), ending)
        for ending in ("\r\n", "\r", "\n")
    )
    records = records.withColumn("line_end", coalesce(*endings))
    content = substring("record", 1, length("record") - length("line_end"))
    # Spark reads this option when the column is created.
    with option_set(records.sparkSession, "spark.sql.legacy.codingErrorAction", "true"):
        records = records.withColumn("text", decode(content, encoding))
    # Prepend an empty field so the parser does not strip a byte-order mark from the start of the first value.
    text = concat(
        lit(","), replace(replace(text, "line_end", lit("\n")), terminator, placeholder)
    )
    schema_ddl = ", ".join(f"field_{index} string" for index in range(len(names) + 1))
    parsed = records.select(
        inline(array(from_csv(text, schema_ddl, _STRICT_CSV_OPTIONS)))
    )
    return parsed.select(
        *(replace(field, placeholder, terminator) for field in parsed.columns[1:])
    ).toDF(*names)


def _read_text_fields(
    spark: SparkSession, path: str, names: list[str], encoding: str, split: bool
) -> DataFrame:
    """Read all fields as strings. With `split`, use the cheapest reader that splits large files across tasks."""
    string_schema = StructType([StructField(name, StringType()) for name in names])
    reader = spark.read.schema(string_schema).options(
        **_get_csv_options(spark, encoding) | _STRICT_CSV_OPTIONS
    )
    if not (split and has_large_file(spark, path)):
        return reader.csv(path, multiLine=True)
    bom = BOM.encode(encoding)
    if is_line_splittable(spark, path, bom):
        return reader.csv(path)
    return _parse_records(find_records(spark, path, bom), names, encoding)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    encoding: str = UTF8,
    split: bool = True,
) -> DataFrame:
    """Read CSV files by column position, so the header can be in any language.

    A line that doesn't match the schema fails the read; `sources.extracts` quarantines such lines instead.
    Small files are read once, each by a single task. With `split`, larger files are split across tasks: by
    Spark's built-in reader if every line is a record, otherwise by `sources.csv_records`, which handles any quoting.
    """
    raw_df = _read_text_fields(spark, path, schema.names, encoding, split)
    return raw_df.withColumns(
        {
            field.name: nullif(raw_df[field.name], lit("")).cast(field.dataType)
            for field in schema
            if field.dataType != StringType()
        }
    )
