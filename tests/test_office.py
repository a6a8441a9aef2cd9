"""Word file extraction: paragraphs, pictures and error rows."""

from __future__ import annotations

import hashlib
import io
import zipfile

from runnel.operators import office
from runnel.plans import office as office_jobs

PNG = b"\x89PNG\r\n\x1a\n" + b"\x00" * 20
DOC_XML = (
    '<?xml version="1.0" encoding="UTF-8"?>'
    '<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"><w:body>'
    '<w:p><w:r><w:t xml:space="preserve">Hello </w:t></w:r><w:r><w:t>A &amp; B &lt;c&gt;</w:t></w:r></w:p>'
    "<w:p><w:r><w:drawing/></w:r></w:p>"
    "<w:p><w:r><w:t>second</w:t></w:r></w:p>"
    "</w:body></w:document>"
)


def make_docx(with_picture: bool = True) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("word/document.xml", DOC_XML)
        if with_picture:
            z.writestr("word/media/image1.png", PNG)
    return buf.getvalue()


def files_df(spark):
    good = make_docx()
    rows = [
        ("/f/a.docx", bytearray(good)),
        ("/f/copy.docx", bytearray(good)),
        ("/f/broken.docx", bytearray(good[: len(good) // 2])),
        ("/f/old.doc", bytearray(b"\xd0\xcf\x11\xe0legacy")),
        ("/f/notes.txt", bytearray(b"plain text")),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_text_rows(spark):
    rows = sorted(tuple(r) for r in office.extract_text(files_df(spark)).collect() if r.error is None)
    assert rows == [
        ("/f/a.docx", 0, "Hello A & B <c>", None),
        ("/f/a.docx", 1, "second", None),
        ("/f/copy.docx", 0, "Hello A & B <c>", None),
        ("/f/copy.docx", 1, "second", None),
    ]
    errors = {r.path for r in office.extract_text(files_df(spark)).collect() if r.error is not None}
    assert errors == {"/f/broken.docx", "/f/old.doc", "/f/notes.txt"}


def test_image_rows(spark):
    rows = office.extract_images(files_df(spark)).collect()
    good = [r for r in rows if r.error is None]
    name = hashlib.sha256(PNG).hexdigest() + ".png"
    assert sorted((r.path, r.name, r.ext, bytes(r.bytes)) for r in good) == [
        ("/f/a.docx", name, "png", PNG),
        ("/f/copy.docx", name, "png", PNG),
    ]
    bad = [r for r in rows if r.error is not None]
    assert sorted(r.path for r in bad) == ["/f/broken.docx", "/f/notes.txt", "/f/old.doc"]
    assert all(r.name is None and r.bytes is None for r in bad)


def test_size_cap_flags_file(spark):
    df = spark.createDataFrame([("/f/a.docx", bytearray(make_docx()))], "path string, content binary")
    rows = office.extract_text(df, max_unpacked=10).collect()
    assert len(rows) == 1 and "exceeds" in rows[0].error


def test_table_jobs(spark, sf01):
    text = office_jobs.extract_docx_text(spark, sf01)
    files = spark.read.parquet(f"{sf01}/word_files.parquet").collect()
    seen = {r.path for r in text.select("path").distinct().collect()}
    for f in files:
        if f.path not in seen:
            # a readable file whose paragraphs are all empty gives no rows
            assert office.paragraphs(bytes(f.content)) == []
    images = office_jobs.extract_docx_images(spark, sf01)
    assert images.where("error is null").count() > 0
    # every readable file of the text job is readable for the image job too
    bad_text = {r.path for r in text.where("error is not null").collect()}
    bad_img = {r.path for r in images.where("error is not null").collect()}
    assert bad_text == bad_img


def test_unsupported_entry_gives_error_row(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_BZIP2) as z:
        z.writestr("word/document.xml", DOC_XML)
    data = bytearray(buf.getvalue())
    # made up for the test: mark the entry as compressed with a method zipfile lacks
    for sig in (b"PK\x03\x04", b"PK\x01\x02"):
        i = data.find(sig)
        off = 8 if sig == b"PK\x03\x04" else 10
        data[i + off : i + off + 2] = (99).to_bytes(2, "little")
    df = spark.createDataFrame([("/f/odd.docx", data)], "path string, content binary")
    rows = office.extract_text(df).collect()
    assert len(rows) == 1 and rows[0].error is not None


def test_text_box_is_read_once_and_pictures_do_not_count(spark):
    box = "<w:txbxContent><w:p><w:r><w:t>boxed</w:t></w:r></w:p></w:txbxContent>"
    xml = DOC_XML.replace(
        "<w:drawing/>",
        f'<w:t>around</w:t><mc:AlternateContent xmlns:mc="mc"><mc:Choice>{box}</mc:Choice><mc:Fallback>{box}</mc:Fallback></mc:AlternateContent>',
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
        z.writestr("word/media/big.png", PNG + bytes(100_000))
    assert office.paragraphs(buf.getvalue(), max_unpacked=10_000) == ["Hello A & B <c>", "around", "boxed", "second"]
