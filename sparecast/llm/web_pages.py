"""Extract the visible text, title and links from an HTTP response payload.

Payloads are decompressed, decoded and parsed incrementally, so there is no limit on the decompressed size. Only a
single tag, the title and the list of links are buffered in full.
"""

import codecs
import html
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from urllib.parse import urljoin

import zstandard

# Number of bytes decoded and parsed at a time.
PIECE_BYTES = 2**20

# Maximum segment length in characters. Longer texts are split into multiple segments.
SEGMENT_LENGTH = 8 * 2**20

# Compressed bytes consumed per step. A step expands to at most 4 MiB with deflate and 32 MiB with Zstandard.
DEFLATE_STEP_BYTES, ZSTD_STEP_BYTES = 4096, 1024

BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Maps declared charsets to the supersets that browsers use to decode them.
CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "shift_jis": "cp932",
    "utf-16": "utf-16-le",
    "utf-32": "utf-32-le",
}

# Python codecs that browsers don't support. Some of them can produce lone surrogates.
EXCLUDED_CODECS = ("punycode", "raw-unicode-escape", "unicode-escape", "utf-7")

XHTML_TYPE = "application/xhtml+xml"
HTML_TYPES = ("", "text/html", XHTML_TYPE)

# Elements that browsers render on separate lines.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol p pre section table td th tr ul".split()
)

# An unterminated tag matches to the end of the page, which keeps parsing of malformed markup linear in time.
ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
MARKUP_PATTERN = re.compile(
    rf"<(?:(!)(?=--)|(/?[a-zA-Z][^\s/>]*+|[!?])({ATTRIBUTES_PATTERN})(>)?)"
)
HREF_PATTERN = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.I)
CHARSET_PATTERN = re.compile(r"""(?:charset|encoding)\s*=\s*["']?([\w-]+)""", re.I)
CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")

# Closing delimiters for comments and for elements whose content is neither markup nor visible text.
COMMENT_TAG = "!--"
CLOSING_PATTERNS = {
    COMMENT_TAG: re.compile("-->"),
    **{
        name: re.compile(rf"(?=</{name}[\s/>])", re.I)
        for name in ("script", "style", "template", "title")
    },
}

# Characters carried over to the next piece. Long enough for any closing delimiter or named HTML entity.
LOOKAHEAD_CHARS = 40

# Lone surrogates never occur in decoded text, so they are safe placeholders while whitespace is collapsed. One
# represents text in adjacent pieces, and the others protect whitespace inside `pre`.
OTHER_TEXT_MARKER = "\ud800"
WHITESPACE_PLACEHOLDERS = {"\n": "\ud801", " ": "\ud802", "\t": "\ud803"}
WHITESPACE_ESCAPE_TABLE = str.maketrans(WHITESPACE_PLACEHOLDERS | {"\r": None})


def _decode_chunked(pieces: Iterable[bytes]) -> Iterator[bytes]:
    payload, pos = b"".join(pieces), 0
    while (header := CHUNK_SIZE_PATTERN.match(payload, pos)) and (
        size := int(header[1], 16)
    ):
        pos = min(header.end() + size, len(payload))
        yield payload[header.end() : pos]
    if not header:
        raise ValueError("the last chunk is missing")


def _rechunk(pieces: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Regroup a byte stream into pieces of `size` bytes, followed by the possibly empty remainder."""
    buffer = b""
    for piece in pieces:
        buffer += piece
        end = len(buffer) - len(buffer) % size
        yield from (buffer[start : start + size] for start in range(0, end, size))
        buffer = buffer[end:]
    yield buffer


def _inflate(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress gzip members, a zlib stream, or the raw deflate stream that some servers send instead."""
    decompressor = None
    for piece in _rechunk(pieces, DEFLATE_STEP_BYTES):
        while piece:
            is_gzip = piece.startswith(b"\x1f")
            if decompressor and decompressor.eof and not is_gzip:
                return
            if not decompressor or decompressor.eof:
                has_header = is_gzip or piece[0] & 0x0F == zlib.DEFLATED
                decompressor = zlib.decompressobj(
                    zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
                )
            yield decompressor.decompress(piece)
            piece = decompressor.unused_data
    if not (decompressor and decompressor.eof):
        raise ValueError("the compressed stream is cut short")


def _decompress_zstd(pieces: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zstandard.ZstdDecompressor().decompressobj()
    for piece in _rechunk(pieces, ZSTD_STEP_BYTES):
        while piece:
            if decompressor.eof:
                decompressor = zstandard.ZstdDecompressor().decompressobj()
            yield decompressor.decompress(piece)
            piece = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("the compressed stream is cut short")


HTTP_DECODERS = {
    "chunked": _decode_chunked,
    "deflate": _inflate,
    "gzip": _inflate,
    "identity": iter,
    "x-gzip": _inflate,
    "zstd": _decompress_zstd,
}


def _decode_payload(payload: bytes, codings: str) -> Iterator[bytes]:
    """Decode the content and transfer encodings. `codings` lists them in the order they were applied."""
    pieces = [payload]
    for coding in reversed(re.findall(r"[\w-]+", codings.lower())):
        if coding not in HTTP_DECODERS:
            raise ValueError(f"unknown coding {coding}")
        pieces = HTTP_DECODERS[coding](pieces)
    return _rechunk(pieces, PIECE_BYTES)


def _tokenize_html(
    pieces: Iterator[str], is_xml: bool
) -> Iterator[list[tuple[str, str, str]]]:
    """Yield a list of (tag name, attributes, following text) tokens for each piece.

    Text continued from the previous piece has an empty tag name. Title text is always emitted under `title`, while
    the content of comments and the other elements in `CLOSING_PATTERNS` is dropped.
    """
    buffer = ""
    raw_text_tag = None
    next_piece = next(pieces)
    while next_piece is not None:
        buffer = buffer + next_piece
        next_piece = next(filter(None, pieces), None)
        safe_end = (
            len(buffer) if next_piece is None else max(len(buffer) - LOOKAHEAD_CHARS, 0)
        )
        tokens, pos, name, attributes = [], 0, "", ""
        while True:
            if raw_text_tag:
                closing = CLOSING_PATTERNS[raw_text_tag].search(buffer, pos)
                end = closing.end() if closing else max(safe_end, pos)
                tokens.append(
                    (
                        raw_text_tag,
                        "",
                        buffer[pos:end] if raw_text_tag == "title" else "",
                    )
                )
                pos, name = end, ""
                if not closing:
                    break
                raw_text_tag = None
            tag = MARKUP_PATTERN.search(buffer, pos)
            if not tag or (next_piece is not None and not (tag[1] or tag[4])):
                end = tag.start() if tag else max(safe_end, pos)
                if (
                    not tag
                    and next_piece is not None
                    and (
                        entity_start := buffer.rfind(
                            "&", max(end - LOOKAHEAD_CHARS, pos)
                        )
                    )
                    >= 0
                ):
                    end = entity_start
                tokens.append((name, attributes, buffer[pos:end]))
                pos = end
                break
            tokens.append((name, attributes, buffer[pos : tag.start()]))
            name = COMMENT_TAG if tag[1] else tag[2].lower()
            attributes = tag[3] or ""
            pos = tag.end()
            if name in CLOSING_PATTERNS and not (is_xml and attributes.endswith("/")):
                raw_text_tag = name
        yield tokens
        buffer = buffer[pos:]


def _find_declared_charsets(
    read_body: Callable[[], Iterator[bytes]], is_xml: bool
) -> Iterator[str]:
    for name, attributes, _ in chain.from_iterable(
        _tokenize_html((piece.decode("latin-1") for piece in read_body()), is_xml)
    ):
        if name in ("meta", "?"):
            # Ignore UTF-16 declarations: a page that parses this far as single-byte text cannot be UTF-16.
            yield from (
                label
                for label in CHARSET_PATTERN.findall(attributes)
                if not label.lower().startswith("utf-16")
            )


def _resolve_charset(label: str) -> str | None:
    try:
        name = codecs.lookup(label).name
        b"a".decode(name, "replace")
    except (LookupError, UnicodeError):
        return None
    return None if name in EXCLUDED_CODECS else CHARSET_SUPERSETS.get(name, name)


def _decode_text(pieces: Iterator[bytes], labels: Iterable[str]) -> Iterator[str]:
    """Decode using the byte-order mark's charset, falling back to the first supported one in `labels`, then UTF-8."""
    first_piece = next(pieces)
    bom_charsets = (
        charset
        for bom, charset in BYTE_ORDER_MARKS.items()
        if first_piece.startswith(bom)
    )
    charset = next(
        chain(bom_charsets, filter(None, map(_resolve_charset, labels))), "utf-8"
    )
    decoder = codecs.getincrementaldecoder(charset)("replace")
    yield from map(decoder.decode, chain([first_piece], pieces))
    yield decoder.decode(b"", final=True)


def _resolve_url(base_url: str, link: str) -> str:
    try:
        return urljoin(base_url, link)
    except ValueError:
        return link


def _extract_visible_text(
    pieces: Iterable[list[tuple[str, str, str]]], url: str, description: dict
) -> Iterator[str]:
    """Yield the visible text of each piece from `_tokenize_html`, then set `title` and `links` in `description`."""
    title_parts = []
    has_title = False
    links = []
    pre_depth = 0
    carryover = ""
    for tokens in pieces:
        parts = [carryover]
        for name, attributes, text in tokens:
            if name == "title":
                title_parts += [] if has_title else [text]
                continue
            if name.lstrip("/") in BLOCK_TAGS:
                parts.append("\n")
                pre_depth = max(pre_depth + (name == "pre") - (name == "/pre"), 0)
            elif name == "/title":
                has_title = bool(title_parts)
            elif name == "a" and (href_match := HREF_PATTERN.search(attributes)):
                links.append(
                    _resolve_url(
                        url, html.unescape(href_match[href_match.lastindex]).strip()
                    )
                )
            if text:
                text = html.unescape(text)
                parts.append(
                    text.translate(WHITESPACE_ESCAPE_TABLE)
                    if pre_depth
                    else text.replace("\n", " ")
                )
        lines = (
            " ".join(line.split())
            for line in "".join([*parts, OTHER_TEXT_MARKER]).split("\n")
        )
        collapsed = "\n".join(filter(None, lines)).replace(OTHER_TEXT_MARKER, "")
        text = collapsed.rstrip(" \n")
        carryover = (
            OTHER_TEXT_MARKER + collapsed[len(text) :] if text or carryover else ""
        )
        for whitespace, placeholder in WHITESPACE_PLACEHOLDERS.items():
            text = text.replace(placeholder, whitespace)
        yield text
    description.update(
        title=(
            " ".join(html.unescape("".join(title_parts)).split())
            if title_parts
            else None
        ),
        links=links,
    )


def convert(
    payload: bytes | None, content_type: str | None, codings: str, url: str | None
) -> Iterator[dict]:
    """Extract a payload's `text` and yield one record per segment. Nearly all pages fit in a single segment.

    The final record also has the `outcome` (`converted`, `not_text` or `undecodable`), and any `title` and `links`.
    If there are multiple records, `segment` numbers them from 1 and the final record has their `total_bytes`.
    """
    media_type = (content_type or "").partition(";")[0].strip().lower()
    if payload is None or media_type not in (*HTML_TYPES, "text/plain"):
        yield {"outcome": "not_text"}
        return
    is_html = media_type in HTML_TYPES
    is_xml = media_type == XHTML_TYPE
    labels = CHARSET_PATTERN.findall(content_type or "")
    if is_html:
        labels = chain(
            labels,
            _find_declared_charsets(lambda: _decode_payload(payload, codings), is_xml),
        )
    final_record = {"outcome": "converted"}
    text = ""
    segment_number = 1
    n_bytes = 0
    try:
        pieces = _decode_text(_decode_payload(payload, codings), labels)
        for piece in (
            _extract_visible_text(
                _tokenize_html(pieces, is_xml), url or "", final_record
            )
            if is_html
            else pieces
        ):
            text += piece
            while len(text) > SEGMENT_LENGTH:
                segment_text, text = text[:SEGMENT_LENGTH], text[SEGMENT_LENGTH:]
                yield {"text": segment_text, "segment": segment_number}
                segment_number, n_bytes = segment_number + 1, n_bytes + len(
                    segment_text.encode()
                )
    except (ValueError, zlib.error, zstandard.ZstdError):
        final_record, text = {"outcome": "undecodable"}, (
            text if segment_number > 1 else None
        )
    if segment_number > 1:
        final_record.update(
            segment=segment_number, total_bytes=n_bytes + len(text.encode())
        )
    yield final_record if text is None else final_record | {"text": text}
