"""Tests for parallel reads of large CSV files with quoted line breaks. All file contents are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from sparecast.sources import csv_files
from sparecast.sources.csv_files import BOM, GB18030, UTF8, read_csv
from tests.comparison import assert_rows_match

CSV_FRAGMENTS = [
    "a",
    "零件",
    "𠀀",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r",
    "\r\n",
    '",\n"',
    "\\",
    "#",
    BOM,
    "\uffff",
    "\x00",
]


def field(value) -> str:
    if value is None or isinstance(value, int):
        return "" if value is None else str(value)
    return (
        '"' + value.replace('"', '""') + '"'
        if not value or set(value) & set('",\r\n')
        else value
    )


def format_csv(rows, line_end="\n", header='"first\nname",second,n') -> str:
    return line_end.join([header, *(",".join(map(field, row)) for row in rows)])


def generate_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)

    def random_text() -> str | None:
        return (
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(9)))
            if rng.random() < 0.9
            else None
        )

    return [(random_text(), random_text(), i) for i in range(count)]


@pytest.fixture
def read(spark, tmp_path, session_conf):
    session_conf("spark.sql.files.maxPartitionBytes", 4000)
    session_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 17)

    def write_and_read(*contents: str, encoding: str = UTF8, split: bool = True):
        for i, content in enumerate(contents):
            (tmp_path / f"part {i}.csv").write_bytes(content.encode(encoding))
        return read_csv(
            spark,
            str(tmp_path),
            StructType.fromDDL("first string, second string, n int"),
            encoding,
            split,
        )

    return write_and_read


@pytest.mark.parametrize(
    ("encoding", "line_end"), [(UTF8, "\n"), (UTF8, "\r\n"), (GB18030, "\r\n")]
)
def test_multiline_file_is_split_across_partitions(read, encoding, line_end):
    rows = generate_rows(len(line_end), 1500)
    content = format_csv(rows, line_end, header=f'"first{line_end}name",second,n')
    unsplit_table = read(content, encoding=encoding, split=False).toArrow()
    result_df = read(BOM + content, encoding=encoding)
    assert_rows_match(result_df, unsplit_table)
    assert_rows_match(
        result_df,
        [
            (*(text and text.replace(line_end, "\n") for text in texts), n)
            for *texts, n in rows
        ],
    )
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(rows) / 4
    )


def test_field_and_header_can_span_multiple_splits(read):
    rows = [
        ("line\n" * 3000, None, 1),
        *generate_rows(3, 200),
        ('""\n' * 3000, "x" * 9000, 2),
    ]
    assert_rows_match(
        read(format_csv(rows, header='"' + "head\n" * 2000 + '",b,c') + "\n"), rows
    )


def test_skips_header_and_blank_lines_in_each_file(read):
    large_rows = generate_rows(4, 400)
    small_rows = generate_rows(5, 3)
    files = (
        format_csv(large_rows, "\n\n"),
        "\n" + format_csv(small_rows),
        format_csv(small_rows, "\r"),
        format_csv([]),
        "",
    )
    assert_rows_match(read(*files), large_rows + small_rows + small_rows)


def test_reads_files_with_and_without_quotes_in_unquoted_fields(read):
    random_rows = generate_rows(6, 1000)
    simple_rows = [("a\nb", "c", i) for i in range(600)]
    unescaped_csv = (
        format_csv(simple_rows[:300])
        + '\n5" bolt,x,7\n'
        + format_csv(simple_rows[300:], header='6" bolt,x,8')
    )
    result_df = read(format_csv(random_rows), unescaped_csv)
    assert_rows_match(
        result_df,
        [*random_rows, *simple_rows, ('5" bolt', "x", 7), ('6" bolt', "x", 8)],
    )
    assert result_df.select(spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("encoding", [UTF8, GB18030])
def test_split_read_matches_unsplit_read_with_unescaped_quotes(read, encoding):
    raw_fields = [
        '5" bolt',
        '零件"',
        'a""b',
        ' "x',
        '"a"b',
        '"a" "b',
        '"a\nb"c"',
        '""c"',
    ]
    raw_fields += ['"a\n"', '"a,"', '"\n\n"', "x"]
    rng = random.Random(8)
    content = "\n".join(
        [
            "a,b,n",
            *(",".join([*rng.choices(raw_fields, k=2), str(n)]) for n in range(3000)),
        ]
    )
    unsplit_table = read(content, encoding=encoding, split=False).toArrow()
    result_df = read(content, encoding=encoding)
    assert unsplit_table["n"].to_pylist() == list(range(3000))
    assert_rows_match(result_df, unsplit_table)
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3000 / 4
    )


def test_even_quote_count_does_not_imply_record_boundary(spark, tmp_path, read):
    (tmp_path / "parts.csv").write_text(
        "a,b,c\n" + '5" bolt,"two\nlines",3" nut\n' * 400
    )
    result_df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("a string, b string, c string")
    )
    assert_rows_match(result_df, [('5" bolt', "two\nlines", '3" nut')] * 400)


def test_reads_splits_with_ambiguous_initial_quote_state(read):
    rows = [("a,b,1\n" * (i % 7) + ",", "\n", i) for i in range(600)]
    assert_rows_match(read(format_csv(rows, header="a,b,n")), rows)


def test_uses_line_reader_when_no_quoted_field_spans_lines(read, monkeypatch):
    monkeypatch.delattr(csv_files, "find_records")
    result_df = read("a,b,n\n" + '5" bolt,"a,",1\n"""",",""x",2\n' * 400)
    assert_rows_match(result_df, [('5" bolt', "a,", 1), ('"', ',"x', 2)] * 400)


@pytest.mark.parametrize("broken", ["a,b", "a,b,1,2", 'a,"never closed,1'])
def test_split_read_fails_on_malformed_record(read, broken):
    with pytest.raises(Exception, match="MALFORMED"):
        read(format_csv(generate_rows(7, 400)) + f"\n{broken}\n").collect()


def test_small_files_are_not_scanned_for_quotes(read, monkeypatch):
    monkeypatch.delattr(csv_files, "find_records")
    assert_rows_match(read(format_csv([("a\nb", "", 1)])), [("a\nb", "", 1)])
