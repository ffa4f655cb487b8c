import importlib.util
import sys
import types

import pytest
from hypothesis import settings
from askframe.operators.parsing import parse_documents, parse_errors, pdf_extractor
from tests import pdf_files
from tests.helpers import create_df, collect_sorted_rows

VALID_PDF = pdf_files.from_pages(["first page", "second page"], compressed=True)
MAC_FONT = b"<< /Type /Font /BaseFont /Geneva /Encoding /MacRomanEncoding >>"


def make_single_page_pdf(stream, resource):
    catalog = b"<< /Type /Catalog /Pages 2 0 R >>"
    pages = b"<< /Type /Pages /Kids [3 0 R] >>"
    content = b"<< /Length %d >>\nstream\n%s\nendstream" % (len(stream), stream)
    return pdf_files.from_objects(
        [catalog, pages, b"<< /Type /Page /Contents 4 0 R >>", content, resource]
    )


def test_pdf_extractor_fails_fast_when_pypdf_is_missing(monkeypatch):
    monkeypatch.setattr(importlib.util, "find_spec", lambda name: None)
    with pytest.raises(ImportError, match="pypdf"):
        pdf_extractor("pypdf")


def test_parse_documents_selects_extractor_and_reports_status_per_file(spark):
    files = [("a.pdf", VALID_PDF), ("b.txt", b"one\f\ftwo")]
    files += [("c.txt", b"\xff"), ("d.pdf", None), ("e.png", b"x"), ("f.pdf", b"x")]
    parsed_df = parse_documents(create_df(spark, files, "path string, content binary"))
    contents = dict(parsed_df.select("path", "parsing.doc_parsed_contents").collect())
    assert contents["a.pdf"] == {
        "num_pages": "2",
        "parsed_content": "first page\nsecond page",
    }
    assert contents["b.txt"] == {"num_pages": "3", "parsed_content": "one\n\ntwo"}
    assert contents["c.txt"] == {"num_pages": "", "parsed_content": ""}
    assert collect_sorted_rows(parse_errors(parsed_df), "path", "parser_status") == [
        ("c.txt", "ERROR: the file is not valid UTF-8"),
        ("d.pdf", "ERROR: the file could not be read"),
        ("e.png", "ERROR: no extractor for this file ending"),
        ("f.pdf", "ERROR: not a PDF file"),
    ]
