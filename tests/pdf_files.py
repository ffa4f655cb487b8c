"""Builders for small synthetic PDF files."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence


def from_streams(streams: Sequence[bytes], compressed: bool = False) -> bytes:
    """Build a PDF with one page per content stream.

    Objects are written in reverse, so parsers must use the page tree to determine page order.
    """
    page_refs = b" ".join(
        b"%d 0 R" % (3 + 2 * page_index) for page_index in range(len(streams))
    )
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Count %d /Kids [%s] >>" % (len(streams), page_refs),
    ]
    for page_index, stream in enumerate(streams):
        data, filters = (
            (zlib.compress(stream), b"/Filter /FlateDecode ")
            if compressed
            else (stream, b"")
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (4 + 2 * page_index)
        )
        objects.append(
            b"<< /Length %d %s>>\nstream\n%s\nendstream" % (len(data), filters, data)
        )
    return from_objects(objects)


def from_objects(objects: Sequence[bytes]) -> bytes:
    """Build a PDF from objects numbered from 1. The first object must be the catalog."""
    content, offsets = b"%PDF-1.4\n", {}
    for object_number, body in reversed(list(enumerate(objects, 1))):
        offsets[object_number] = len(content)
        content += b"%d 0 obj\n%s\nendobj\n" % (object_number, body)
    xref_entries = b"".join(
        b"%010d 00000 n \n" % offsets[object_number]
        for object_number in sorted(offsets)
    )
    xref_size = len(objects) + 1
    footer_template = b"xref\n0 %d\n0000000000 65535 f \n%strailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n"
    return content + footer_template % (
        xref_size,
        xref_entries,
        xref_size,
        len(content),
    )


def from_pages(pages: Sequence[str], compressed: bool = False) -> bytes:
    def build_content_stream(page: str) -> bytes:
        lines = [
            re.sub(rb"[()\\]", rb"\\\g<0>", line.encode("cp1252"))
            for line in page.split("\n")
        ]
        return (
            b"BT /F1 10 Tf 56 790 Td "
            + b" T* ".join(b"(%s) Tj" % line for line in lines)
            + b" ET"
        )

    return from_streams(
        [
            build_content_stream(page) if page else b"0.9 g 56 56 480 730 re f"
            for page in pages
        ],
        compressed,
    )
