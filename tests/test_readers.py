"""Readers and small helpers: JSON lines, ORC and Parquet folders, literal tables, binary files."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from runnel.functions.text import null_to_empty
from runnel.operators import office
from runnel.operators.relational import cut_lineage
from runnel.sources.csv import field_count
from runnel.sources.tables import scan_json, table_from_rows


def test_json_lines_with_inferred_schema(spark, scratch):
    with open(f"{scratch}/docs.json", "w") as out:
        out.write('{"name": "ann","age": 20}\n')
    df = scan_json(spark, f"{scratch}/docs.json")
    assert df.dtypes == [("age", "bigint"), ("name", "string")]
    assert [tuple(r) for r in df.collect()] == [(20, "ann")]


def test_timestamps_read_with_the_pattern(spark, scratch):
    with open(f"{scratch}/t.json", "w") as out:
        out.write('{"created": "2023-09-23 18:29:11"}\n{"created": "2023-06-25 05:57:44"}\n')
    df = scan_json(spark, f"{scratch}/t.json", "yyyy-MM-dd HH:mm:ss")
    assert df.dtypes == [("created", "timestamp")]


def test_null_to_empty(spark):
    df = spark.createDataFrame([(None,), (5,), (-1,)], "v int")
    assert [r[0] for r in df.select(null_to_empty("v")).collect()] == ["", "5", "-1"]


def test_cut_lineage_reads_the_saved_copy(spark, sf001):
    df = spark.read.parquet(f"{sf001}/staff.parquet").where(F.col("age") > 30)
    saved = cut_lineage(df)
    assert "staff.parquet" not in saved._jdf.queryExecution().optimizedPlan().toString()
    assert saved.count() == df.count()


def test_word_files_from_a_folder(spark, scratch):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "word/document.xml",
            '<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main">'
            "<w:body><w:p><w:r><w:t>one</w:t></w:r></w:p></w:body></w:document>",
        )
    with open(f"{scratch}/a.docx", "wb") as out:
        out.write(buf.getvalue())
    with open(f"{scratch}/b.txt", "wb") as out:
        out.write(b"plain")
    listed = office.read_binary_files(spark, scratch, "*.docx")
    rows = office.extract_text(listed).collect()
    assert [(r.paragraph, r.text, r.error) for r in rows] == [(0, "one", None)]


def test_an_open_quote_runs_to_the_end_of_the_line(spark):
    lines = table_from_rows(spark, [('1,"a,b',), ('1,"a,b",c',), ("1,a,",)], "line string")
    assert [r[0] for r in lines.select(field_count(F.col("line"))).collect()] == [2, 3, 3]
