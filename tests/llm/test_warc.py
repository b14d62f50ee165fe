"""Tests for derived WARC records. All test records, including the corrupted ones, are synthetic."""

import base64
import gzip
import hashlib
import json

import pyarrow.parquet as pq
import pytest

from sparecast.llm import warc, web_pages
from tests.llm.made_up import with_clashing_columns
from tests.llm.test_web_pages import ReferencePageParser

PAGE = (
    "<!DOCTYPE html><title>Caf&eacute; </title><script>var t='</p>';</script><!-- <a href=x> -->"
    "<p title='a>b'>Grü<b>ße</b>\n&amp; 1 < 2<br><A HREF='../b?x=1&amp;y'>link</A></p>"
)


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(
    name: str,
    payload: bytes,
    http_headers: str = "Content-Type: text/html",
    kind: str = "response",
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode("latin-1") + payload
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Date: 2031-05-06T07:08:09Z\r\n"
        f"WARC-Target-URI: <http://example.org/a/{name}>\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(payload)}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def parse_record(record: str) -> tuple[dict[str, str], str]:
    header, block = record.split("\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in header.split("\r\n")[1:])
    assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
        str(len(block.encode())),
        sha1(block.encode()),
    )
    return fields, block


def derived(spark, records):
    records_df = spark.createDataFrame(
        [(record, "unrelated") for record in records], "record binary, payload string"
    )
    return warc.derive_records(with_clashing_columns(records_df))


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    payload = PAGE.encode("latin-1")
    http_headers = "Content-Type: text/html;\r\n charset=latin-1\r\nVia: a\r\nVia: b"
    rows = (
        derived(spark, [make_response_record("one", payload, http_headers)])
        .orderBy("record_type")
        .collect()
    )
    (conversion_fields, text), (metadata_fields, metadata) = (
        parse_record(row.record) for row in rows
    )
    assert text == "Grüße & 1 < 2\nlink"
    assert (
        metadata_fields["WARC-Concurrent-To"]
        == conversion_fields["WARC-Record-ID"]
        != metadata_fields["WARC-Record-ID"]
    )
    for fields in (conversion_fields, metadata_fields):
        source_values = [
            fields[f"WARC-{name}"] for name in ("Refers-To", "Target-URI", "Date")
        ]
        assert source_values == [
            "<urn:one>",
            "http://example.org/a/one",
            "2031-05-06T07:08:09Z",
        ]
    metadata = json.loads(metadata)
    assert [field["value"] for field in metadata["http_headers"]] == [
        "text/html; charset=latin-1",
        "a",
        "b",
    ]
    assert len(metadata["warc_headers"]) == 7
    assert metadata["payload_digest"] == {
        "stated": sha1(payload),
        "computed": sha1(payload),
        "intact": True,
    }
    assert (metadata["title"], metadata["links"]) == (
        "Café",
        ["http://example.org/b?x=1&y"],
    )


def test_edge_case_records_have_defined_outcomes(spark):
    compressed = gzip.compress(b"<p>packed")
    chunked = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    records = [
        *[
            None,
            b"",
            b"\xff not a record",
            make_response_record("asked", b"", kind="request"),
        ],
        *[make_response_record("twice", b"a\r\n\r\nb")] * 2,
        make_response_record("empty", b""),
        make_response_record("long", b"<p>word" * 200_000),
        make_response_record("image", b"\x89PNG\xff\x00", "Content-Type: image/png"),
        make_response_record(
            "coded", chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        make_response_record("broken", compressed[:-9], "Content-Encoding: gzip"),
        make_response_record("altered", b"right").replace(b"right", b"wrong"),
        make_response_record(
            "latin",
            b"\xfc",
            "Server: caf\xe9\r\nContent-Type: text/plain; charset=n\xf6ne",
        ),
        b"WARC/1.1\r\nWARC-Type: response\r\n\r\nno HTTP",
    ]
    rows = derived(spark, records).collect()
    texts = {
        row.refers_to[5:-1]: parse_record(row.record)[1]
        for row in rows
        if row.record_type == "conversion"
    }
    assert texts.pop("long") == "\n".join(["word"] * 200_000)
    assert texts == {
        "twice": "a b",
        "empty": "",
        "coded": "packed",
        "altered": "wrong",
        "latin": "\ufffd",
    }
    unconverted = {
        (row.refers_to, row.outcome, row.concurrent_to)
        for row in rows
        if row.outcome != "converted"
    }
    expected_outcomes = {
        "<urn:image>": "not_text",
        "<urn:broken>": "undecodable",
        None: "not_text",
    }
    assert unconverted == {(*outcome, None) for outcome in expected_outcomes.items()}
    unverified = {
        row.refers_to: row.source_intact for row in rows if not row.source_intact
    }
    assert unverified == {"<urn:altered>": False, None: None}
    assert (len(rows), len({row.record_id for row in rows})) == (17, 15)


@pytest.mark.parametrize(
    "opening", ["<", "<a ", "<!--", "<script", "<title", "<a b='", "<a href= ", "&#"]
)
def test_parses_unclosed_markup_in_single_pass(opening):
    [page] = web_pages.convert((opening * 100_000).encode(), None, "", None)
    assert page["outcome"] == "converted"


def test_accepts_headers_with_bare_lf_line_endings(spark):
    headers = (
        f"HTTP/1.0 200 OK\nContent-Type:\n text/plain{terminator}"
        for terminator in ("\n\n", "\r\n\n", "\n\r\n")
    )
    records = [
        f"WARC/1.0\r\nWARC-Type: response\r\n\r\n{header}a\r\n\r\nb".encode()
        for header in headers
    ]
    blocks = [
        parse_record(row.record)[1]
        for row in derived(spark, records).orderBy("record_type").collect()
    ]
    assert blocks[:3] == ["a\r\n\r\nb"] * 3
    assert [json.loads(block)["http_status_line"] for block in blocks[3:]] == [
        "HTTP/1.0 200 OK"
    ] * 3


def test_splits_long_text_into_continuation_records(spark):
    text = "é" + "long text " * (web_pages.SEGMENT_LENGTH // 5) + "the end"
    record = make_response_record(
        "long", gzip.compress(f"<p>{text}".encode()), "Content-Encoding: gzip"
    )
    metadata, *segments = (
        parse_record(row.record)
        for row in derived(spark, [record]).orderBy("segment_number").collect()
    )
    assert "".join(block for _, block in segments) == text
    origin, *continuations = (fields for fields, _ in segments)
    assert (origin["WARC-Type"], origin["WARC-Segment-Number"]) == ("conversion", "1")
    assert metadata[0]["WARC-Concurrent-To"] == origin["WARC-Record-ID"]
    field_names = "Type", "Segment-Number", "Segment-Origin-ID", "Segment-Total-Length"
    assert [
        tuple(fields.get(f"WARC-{name}") for name in field_names)
        for fields in continuations
    ] == [
        ("continuation", "2", origin["WARC-Record-ID"], None),
        ("continuation", "3", origin["WARC-Record-ID"], str(len(text.encode()))),
    ]


def test_sample_page_records_match_reference_parser(spark, larger_dir):
    pages = {
        str(page["page_id"]): page["html"]
        for page in pq.read_table(f"{larger_dir}/pages.parquet").to_pylist()
    }
    rows = derived(
        spark,
        [
            make_response_record(page_id, page.encode())
            for page_id, page in pages.items()
        ],
    ).collect()
    blocks = {
        (row.refers_to, row.record_type): parse_record(row.record)[1] for row in rows
    }
    assert len(rows) == len(blocks) == 2 * len(pages)
    for page_id, page in pages.items():
        expected = ReferencePageParser(page, f"http://example.org/a/{page_id}")
        metadata = json.loads(blocks[f"<urn:{page_id}>", "metadata"])
        assert blocks[f"<urn:{page_id}>", "conversion"] == expected.text
        assert (metadata.get("title"), metadata["links"]) == (
            expected.title,
            expected.links,
        )
        assert metadata["payload_digest"]["computed"] == sha1(page.encode())


def test_archive_read_derive_write_round_trip(spark, tmp_path):
    records = [
        make_response_record(name, b"<p>WARC/1.0\r\n\r\n" + name.encode())
        for name in "abc"
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:2]))
    )
    (tmp_path / "in" / "plain.warc").write_bytes(records[2])
    warc.write_archives(
        warc.derive_records(warc.read_archives(spark, f"{tmp_path}/in")),
        f"{tmp_path}/out",
    )
    written_records = [
        row.record.decode()
        for row in warc.read_archives(spark, f"{tmp_path}/out").collect()
    ]
    assert sorted(written_records) == sorted(
        row.record for row in derived(spark, records).collect()
    )
    assert len(written_records) == 6


def test_reads_records_byte_for_byte_regardless_of_compression_or_extension(
    spark, tmp_path, session_conf
):
    session_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    payloads = [
        bytes(range(256)) * 999,
        make_response_record("inner", b"quoted") * 3,
        b"",
        b"\nWARC/\nWARC/",
    ]
    records = [
        make_response_record(str(index), payload)
        for index, payload in enumerate(payloads)
    ]
    bad_length_record = b"WARC/1.1\r\nContent-Length: " + b"9" * 30 + b"\r\n\r\nshort"
    compressed = b"".join(map(gzip.compress, [*records, bad_length_record]))
    files = {
        "a.warc.gz": compressed,
        "b.warc.gz": compressed,
        "misnamed.warc": compressed,
        "plain.warc": gzip.decompress(compressed),
    }
    for name, content in (
        files | {"empty.warc.gz": gzip.compress(b""), "empty.warc": b""}
    ).items():
        (tmp_path / name).write_bytes(content)
    actual = [
        bytes(row.record) for row in warc.read_archives(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual) == sorted(
        [*(record[:-4] for record in records), bad_length_record] * len(files)
    )


def test_empty_input_returns_no_rows(spark):
    assert derived(spark, []).isEmpty()
