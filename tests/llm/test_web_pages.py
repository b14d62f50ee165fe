"""Tests for HTTP payload charsets and content encodings. All pages, including corrupted ones, are synthetic."""

import gzip
import random
import tracemalloc
import zlib
from html.parser import HTMLParser
from urllib.parse import urljoin

import pytest
import zstandard

from sparecast.llm import web_pages
from tests.llm.made_up import generate_text

TEXT = generate_text(1, 5000)
BODY = TEXT.encode()
ENCODED_PAYLOADS = {
    "gzip": ("gzip", gzip.compress(BODY)),
    "two gzip members": (
        "gzip",
        gzip.compress(BODY[:9000]) + gzip.compress(BODY[9000:]),
    ),
    "zlib": ("deflate", zlib.compress(BODY)),
    "bare deflate": ("deflate", zlib.compress(BODY, wbits=-zlib.MAX_WBITS)),
    "zstd": ("zstd", zstandard.compress(BODY)),
    "two zstd frames": (
        "zstd",
        zstandard.compress(BODY[:9000]) + zstandard.compress(BODY[9000:]),
    ),
}


class ReferencePageParser(HTMLParser):
    """Extract a page's text, title and links with the standard library parser. Does not support `pre` elements."""

    def __init__(self, page: str, url: str = ""):
        super().__init__()
        self.url = url
        self.lines = [""]
        self.title = None
        self.links = []
        self.hidden_by = None
        self.feed(page)
        self.close()
        self.text = "\n".join(
            " ".join(line.split()) for line in self.lines if line.strip()
        )

    def handle_starttag(self, tag, attrs):
        self.handle_endtag(tag)
        if tag in ("script", "style", "template", "title"):
            self.hidden_by = tag
        if tag == "a" and "href" in dict(attrs):
            self.links.append(urljoin(self.url, dict(attrs)["href"].strip()))

    def handle_endtag(self, tag):
        if tag == self.hidden_by:
            self.hidden_by = None
        if tag in web_pages.BLOCK_TAGS:
            self.lines.append("")

    def handle_data(self, data):
        if not self.hidden_by:
            self.lines[-1] += data
        elif self.hidden_by == "title" and self.title is None:
            self.title = " ".join(data.split())


def convert_payload(
    payload: bytes, content_type: str = "text/html", encodings: str = ""
) -> dict:
    [page] = web_pages.convert(payload, content_type, encodings, None)
    return page


@pytest.mark.parametrize(
    ("coding", "payload"), ENCODED_PAYLOADS.values(), ids=ENCODED_PAYLOADS
)
def test_decompresses_payload_of_any_size_unless_truncated(
    coding, payload, monkeypatch
):
    assert convert_payload(payload, "text/plain", coding)["text"] == TEXT
    for truncated in (payload[:-9], b""):
        assert convert_payload(truncated, "text/plain", coding) == {
            "outcome": "undecodable"
        }
    monkeypatch.setattr(web_pages, "SEGMENT_LENGTH", 1000)
    assert (
        "".join(
            page["text"]
            for page in web_pages.convert(payload, "text/plain", coding, None)
        )
        == TEXT
    )


def test_decompresses_160_mib_with_bounded_memory():
    payload = gzip.compress(b"0123456789abcdef" * 2**20, 1) * 10
    tracemalloc.start()
    length = sum(
        len(page["text"])
        for page in web_pages.convert(payload, "text/html", "gzip", None)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert length == 160 * 2**20 > 3 * peak_bytes


@pytest.mark.parametrize("piece_bytes", [2**20, 47, 5])
def test_parsing_matches_reference_regardless_of_chunk_size(monkeypatch, piece_bytes):
    monkeypatch.setattr(web_pages, "PIECE_BYTES", piece_bytes)
    fragments = [
        "<p>",
        "</p>",
        "<br/>",
        "<b>",
        " ",
        "\n",
        "wörd",
        "漢字",
        "&amp;",
        "&hellip;",
        "&#x1F600;",
        "1 < 2",
    ]
    fragments += [
        "<!-- <p> -->",
        "<script>a = '<p>' && b</script >",
        "<STYLE>p {}</STYLE>",
        "<style-guide>",
        "<title-bar>",
    ]
    fragments += [
        "<title> A &lt; B </title>",
        "<a class='x>y' href=\"b?c&amp;d\">",
        "<!DOCTYPE html>",
        "x" * 50,
    ]
    rng = random.Random(piece_bytes)
    for _ in range(300):
        page = "".join(rng.choices(fragments, k=rng.randrange(40)))
        actual = convert_payload(page.encode())
        expected = ReferencePageParser(page)
        assert (actual["text"], actual["title"], actual["links"]) == (
            expected.text,
            expected.title,
            expected.links,
        )


def test_self_closing_script_tag_is_recognised_only_in_xhtml():
    page = b'<script src="a.js"/><p>rest of page</p>'
    assert [
        convert_payload(page, content_type)["text"]
        for content_type in (web_pages.XHTML_TYPE, "text/html")
    ] == ["rest of page", ""]


def test_preformatted_text_preserves_line_breaks_and_indentation():
    assert (
        convert_payload(b"a\nb<pre>if x:\r\n  <b>y</b>\n\n\tz</pre>c\nd")["text"]
        == "a b\nif x:\n  y\n\n\tz\nc d"
    )


@pytest.mark.parametrize(
    "declaration",
    ['<meta charset="windows-1251">', '<?xml version="1.0" encoding="cp1251"?>'],
)
def test_detects_charset_declaration_at_any_offset(declaration):
    page = f"<!-- <meta charset=utf-8> {'long ' * 500_000}-->{declaration}<p>Привет"
    assert convert_payload(page.encode("cp1251"))["text"] == "Привет"


@pytest.mark.parametrize(
    ("text", "written_in", "label"),
    [
        ("“5 €” café", "cp1252", "ISO-8859-1"),
        ("镕𠀀", "gb18030", "GB2312"),
        ("①番", "cp932", "Shift_JIS"),
        ("café", "utf-16", "utf-8"),
        ("café", "utf-8-sig", "latin1"),
        ("café", "utf-8", "no-such-charset"),
        ("café", "utf-8", "base64"),
        ("\\ud800", "utf-8", "unicode-escape"),
    ],
)
def test_charset_decoding_matches_browser_behaviour(text, written_in, label):
    page = f"<p>{text}</p>".encode(written_in)
    assert convert_payload(page, f"text/html; charset={label}")["text"] == text
