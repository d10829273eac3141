"""Default page text extractor for simple PDFs, such as machine-generated statements.

Supports uncompressed objects, unfiltered or FlateDecode content streams, and strings in WinAnsi
fonts. Files with text in any other form are rejected rather than decoded incorrectly. For those
files, pass an extractor built on a full PDF library.
"""

import re
import zlib

_OBJECT_PATTERN = re.compile(
    rb"(?<!\d)(\d+)\s+\d+\s+obj\b(.*?)(endobj|stream\r?\n|\Z)", re.DOTALL
)
_OBJECT_REF_PATTERN = re.compile(rb"(\d+)\s+\d+\s+R")
_DIRECT_LENGTH_PATTERN = re.compile(rb"/Length\s+(\d+)\s*[/>]")
_STRING_TOKEN_PATTERN = re.compile(rb"\\(?:[0-7]{1,3}|\r\n|.)|[()]|[^\\()]+", re.DOTALL)
# Comments, names, dictionary delimiters and inline images are matched only so they can be skipped.
_CONTENT_TOKEN_PATTERN = re.compile(
    rb"%[^\r\n]*|/[^\s()<>\[\]/%]*|<<|ID\s.*?\sEI\b"
    rb"|\(|<(?P<hex>[^>]*)>|(?P<operator>[A-Za-z]+\*?|['\"])",
    re.DOTALL,
)
_UNSUPPORTED_ENCODING_PATTERN = re.compile(
    rb"/(Type0|Type3|Differences|MacRomanEncoding|MacExpertEncoding)\b"
)
# Content stream operators that display text, and those that start a new line.
_SHOW_TEXT_OPERATORS = {b"Tj", b"TJ", b"'", b'"'}
_NEWLINE_OPERATORS = {b"T*", b"Td", b"TD", b"Tm", b"ET", b"'", b'"'}

# Escape sequences in PDF literal strings. A backslash before a line break is a line continuation.
_ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}


def plain_pdf_pages(content: bytes) -> list[str]:
    """Extract the text of each page in page order. Raise `ValueError` if the PDF is unreadable."""
    if not content.startswith(b"%PDF-"):
        raise ValueError("the file does not start with %PDF-")
    if content.rfind(b"%%EOF") <= content.rfind(b"endobj"):
        raise ValueError("the file lacks the closing %%EOF")
    try:
        return _extract_page_texts(content)
    except (LookupError, zlib.error) as exc:
        raise ValueError("the page list or a content stream is damaged") from exc


def _extract_page_texts(content: bytes) -> list[str]:
    objects = _parse_objects(content)
    for entries, stream in objects.values():
        if _UNSUPPORTED_ENCODING_PATTERN.search(entries):
            raise ValueError("a font has an encoding other than WinAnsi")
        if re.search(rb"/Subtype\s*/Form\b", entries) and _extract_stream_text(
            _decode_stream(entries, stream)
        ):
            raise ValueError("text is shown by a form")
    catalog_id = _get_object_refs(content[content.rfind(b"/Root") :], b"Root")[0]
    stack = [_get_object_refs(objects[catalog_id][0], b"Pages")[0]]
    pages = []
    while stack:
        object_id = stack.pop()
        entries = objects[object_id][0]
        if b"/Kids" in entries:
            # Remove visited nodes so that a cyclic page tree raises instead of looping forever.
            del objects[object_id]
            stack += reversed(_get_object_refs(entries, b"Kids"))
        else:
            streams = [
                _decode_stream(*objects[ref])
                for ref in _get_object_refs(entries, b"Contents")
            ]
            pages.append(_extract_stream_text(b"\n".join(streams)))
    return pages


def _parse_objects(content: bytes) -> dict[int, tuple[bytes, bytes]]:
    """Return each object's dictionary and raw stream, keyed by object number."""
    objects, position = {}, 0
    while match := _OBJECT_PATTERN.search(content, position):
        object_id, entries, terminator = match.groups()
        start = position = match.end()
        if terminator.startswith(b"stream"):
            length_match = _DIRECT_LENGTH_PATTERN.search(entries)
            position = (
                start + int(length_match[1])
                if length_match
                else content.index(b"endstream", start)
            )
        objects[int(object_id)] = (entries, content[start:position])
    return objects


def _get_object_refs(entries: bytes, name: bytes) -> list[int]:
    """Return the object numbers in a dictionary entry holding one reference or an array of them."""
    match = re.search(rb"/" + name + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", entries)
    return (
        [int(object_id) for object_id in _OBJECT_REF_PATTERN.findall(match[1])]
        if match
        else []
    )


def _decode_stream(entries: bytes, stream: bytes) -> bytes:
    filters = re.findall(rb"/(\w+Decode)\b", entries)
    if filters not in ([], [b"FlateDecode"]):
        raise ValueError("a content stream has a filter other than FlateDecode")
    return zlib.decompress(stream) if filters else stream


def _extract_stream_text(stream: bytes) -> str:
    """Extract the text displayed by a content stream, with lines separated by newlines."""
    text = bytearray()
    operands = []
    pending_newline = False
    position = 0
    while match := _CONTENT_TOKEN_PATTERN.search(stream, position):
        position = match.end()
        operator = match["operator"]
        if match[0] == b"(":
            string, position = _parse_literal_string(stream, position)
            operands.append(string)
        elif match["hex"] is not None:
            digits = b"".join(match["hex"].split()).decode()
            operands.append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
        elif operator:
            pending_newline |= operator in _NEWLINE_OPERATORS
            if operator in _SHOW_TEXT_OPERATORS:
                text += b"\n" * bool(pending_newline and text) + b"".join(operands)
                pending_newline = False
            operands = []
    return text.decode("cp1252")


def _parse_literal_string(stream: bytes, position: int) -> tuple[bytes, int]:
    """Parse a literal string from `position`, just after its `(`. Return it and its end offset."""
    string, depth = bytearray(), 1
    for match in _STRING_TOKEN_PATTERN.finditer(stream, position):
        token = match[0]
        depth += (token == b"(") - (token == b")")
        if not depth:
            return bytes(string), match.end()
        string += _unescape(token[1:]) if token.startswith(b"\\") else token
    raise ValueError("a string is not closed")


def _unescape(code: bytes) -> bytes:
    return (
        bytes([int(code, 8) % 256])
        if code[0] in b"01234567"
        else _ESCAPES.get(code, code)
    )
