"""Built-in extractors: plugins whose factory returns a function that extracts text from a file's bytes."""

import io
import zipfile
from collections.abc import Callable
from xml.etree import ElementTree


def pdf_pages(content: bytes) -> dict:
    """Extract per-page text and metadata from a PDF. Requires the optional ``pypdf`` package."""
    from pypdf import PdfReader

    document = PdfReader(io.BytesIO(content))
    metadata = {
        name.lstrip("/").lower(): str(value)
        for name, value in (document.metadata or {}).items()
    }
    return {
        "page_texts": [page.extract_text() for page in document.pages],
        "pdf_info": metadata,
    }


def docx_pages(content: bytes) -> dict:
    """Extract a Word document's paragraphs as a single page, since the format has no fixed pagination."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        body = ElementTree.fromstring(archive.read("word/document.xml"))
    paragraphs = (
        "".join(run.text or "" for run in para.iterfind(".//{*}t"))
        for para in body.iterfind(".//{*}p")
    )
    return {"page_texts": ["\n".join(paragraphs)]}


def page_reader() -> Callable[[str, bytes | None], dict | None]:
    """Return a PDF and Word reader that dispatches on file suffix and skips files with null content."""
    readers = {".pdf": pdf_pages, ".docx": docx_pages}
    return lambda suffix, content: None if content is None else readers[suffix](content)


def text_extractor(encoding: str = "utf-8") -> Callable[[bytes], str]:
    """Return an extractor for source code and other plain text. It raises on bytes invalid in ``encoding``."""
    return lambda content: content.decode(encoding)


EXTRACTORS = {"text": text_extractor}
