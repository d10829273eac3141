"""Build minimal PDF files with known text for tests."""

import zlib


def make_pdf(pages, compressed=False):
    """Build a PDF from `pages`, each a list of lines. Page objects are stored in reverse order."""
    object_ids = [4 + 2 * index for index in reversed(range(len(pages)))]
    page_refs = b" ".join(b"%d 0 R" % object_id for object_id in object_ids)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] /Count %d >>" % (page_refs, len(pages)),
        3: b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>",
    }
    for object_id, lines in zip(object_ids, pages):
        stream = b"BT /F1 10 Tf\n%sET" % b"".join(
            b"(%s) Tj T*\n" % _escape_pdf_text(line) for line in lines
        )
        stream, filter_entry = (
            (zlib.compress(stream), b" /Filter /FlateDecode")
            if compressed
            else (stream, b"")
        )
        objects[object_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            object_id + 1
        )
        objects[object_id + 1] = b"<< /Length %d%s >>\nstream\n%s\nendstream" % (
            len(stream),
            filter_entry,
            stream,
        )
    body = b"".join(
        b"%d 0 obj\n%s\nendobj\n" % entry for entry in sorted(objects.items())
    )
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def _escape_pdf_text(line):
    if isinstance(line, bytes):
        return line
    return (
        line.replace("\\", "\\\\")
        .replace("(", "\\(")
        .replace(")", "\\)")
        .encode("cp1252")
    )
