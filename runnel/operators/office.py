"""Text and pictures from Word (.docx) files held as binary rows (path, content).

A .docx is a zip archive; ``word/document.xml`` holds the paragraphs and ``word/media/``
the embedded pictures. Unpacking runs in ``mapInPandas`` tasks with the standard zip and
XML modules, one file at a time, so files are spread over the cluster like any rows.
Each file's unpacked size is capped, and a file that cannot be read gives one error row
instead of failing the job.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

W_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"
DOCUMENT_PART = "word/document.xml"
MEDIA_PREFIX = "word/media/"
DEFAULT_MAX_UNPACKED = 256 * 1024 * 1024

TEXT_SCHEMA = "path string, paragraph int, text string, error string"
IMAGE_SCHEMA = "path string, name string, ext string, bytes binary, error string"


class UnreadableFile(Exception):
    """The file is not a complete .docx archive within the size limit."""


def _open(content: bytes, max_unpacked: int, part: str = "") -> zipfile.ZipFile:
    """The archive, if its entries that start with ``part`` stay within the size limit."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except Exception as exc:
        raise UnreadableFile(f"not a zip archive: {exc}") from exc
    infos = archive.infolist()
    if DOCUMENT_PART not in {i.filename for i in infos}:
        raise UnreadableFile(f"missing {DOCUMENT_PART}")
    if sum(i.file_size for i in infos if i.filename.startswith(part)) > max_unpacked:
        raise UnreadableFile(f"unpacked size exceeds {max_unpacked} bytes")
    return archive


def _read(archive: zipfile.ZipFile, name: str) -> bytes:
    try:
        return archive.read(name)
    except Exception as exc:
        # bad CRC, truncated data, encryption, an unsupported compression method: the
        # file is reported, the job goes on
        raise UnreadableFile(f"cannot read {name}: {type(exc).__name__}: {exc}") from exc


def paragraphs(content: bytes, max_unpacked: int = DEFAULT_MAX_UNPACKED) -> list[str]:
    """Non-empty paragraph texts of a .docx in document order; raises UnreadableFile."""
    archive = _open(content, max_unpacked, DOCUMENT_PART)
    try:
        root = ElementTree.fromstring(_read(archive, DOCUMENT_PART))
    except (ElementTree.ParseError, ValueError) as exc:
        raise UnreadableFile(f"bad document XML: {exc}") from exc
    body = root.find(f"{W_NS}body")
    if body is None:
        raise UnreadableFile("document has no body")
    # runs by the paragraph right around them; a text box holds paragraphs of its own and is
    # stored a second time for older programs, which is passed over
    texts: list[list[str]] = []
    todo: list[tuple] = [(body, [])]
    while todo:
        element, own = todo.pop()
        if element.tag == f"{W_NS}p":
            own = []
            texts.append(own)
        elif element.tag == f"{W_NS}t":
            own.append(element.text or "")
        todo.extend((child, own) for child in reversed(element) if not child.tag.endswith("}Fallback"))
    return [text for own in texts if (text := "".join(own))]


def pictures(content: bytes, max_unpacked: int = DEFAULT_MAX_UNPACKED) -> list[tuple[str, str, bytes]]:
    """(name, ext, bytes) of every entry under word/media/; the name is the SHA-256 of the
    bytes plus the extension, so equal pictures share one name. Raises UnreadableFile."""
    archive = _open(content, max_unpacked)
    _read(archive, DOCUMENT_PART)
    out = []
    for info in archive.infolist():
        if info.filename.startswith(MEDIA_PREFIX) and not info.is_dir():
            data = _read(archive, info.filename)
            base = info.filename.rsplit("/", 1)[-1]
            ext = base.rsplit(".", 1)[-1] if "." in base else ""
            out.append((f"{hashlib.sha256(data).hexdigest()}.{ext}", ext, data))
    return out


def _text_batches(batches: Iterator[pd.DataFrame], max_unpacked: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                for i, text in enumerate(paragraphs(bytes(content), max_unpacked)):
                    rows.append((path, i, text, None))
            except UnreadableFile as exc:
                rows.append((path, None, None, str(exc)))
        out = pd.DataFrame(rows, columns=["path", "paragraph", "text", "error"])
        out["paragraph"] = out["paragraph"].astype("Int32")
        yield out


def _image_batches(batches: Iterator[pd.DataFrame], max_unpacked: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = []
            try:
                for name, ext, data in pictures(bytes(content), max_unpacked):
                    rows.append((path, name, ext, data, None))
            except UnreadableFile as exc:
                rows.append((path, None, None, None, str(exc)))
            yield pd.DataFrame(rows, columns=["path", "name", "ext", "bytes", "error"])


def extract_text(files: DataFrame, max_unpacked: int = DEFAULT_MAX_UNPACKED) -> DataFrame:
    """(path, paragraph, text, error): one row per non-empty paragraph, or one error row."""
    return files.select("path", "content").mapInPandas(lambda it: _text_batches(it, max_unpacked), TEXT_SCHEMA)


def extract_images(files: DataFrame, max_unpacked: int = DEFAULT_MAX_UNPACKED) -> DataFrame:
    """(path, name, ext, bytes, error): one row per embedded picture, or one error row."""
    return files.select("path", "content").mapInPandas(lambda it: _image_batches(it, max_unpacked), IMAGE_SCHEMA)


def read_binary_files(spark: SparkSession, path: str, glob: str = "*.doc*") -> DataFrame:
    """Files below ``path`` as rows (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(path)
