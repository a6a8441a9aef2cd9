"""Word counts over document prose."""

from __future__ import annotations

from oracle import assert_same
from pyspark.sql import functions as F

from runnel.plans import texts


def test_lines_like_a_text_reader(spark):
    df = spark.createDataFrame(
        [("a\nb\n",), ("a\r\n\r\nb",), ("",), (None,), ("x\ry",), ("\n",), ("a\n\n",), ("a\r\n",)], "t string"
    )
    got = [r[0] for r in df.select(texts.text_lines(F.col("t"))).collect()]
    assert got == [["a", "b"], ["a", "", "b"], [], [], ["x", "y"], [""], ["a", ""], ["a"]]


def test_document_word_count_matches_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(texts.document_word_count(spark, d), d, texts.DOCUMENT_WORD_COUNT_SQL)


def test_command_line_runs_a_job(spark, sf001, scratch):
    from runnel.__main__ import available_jobs, main

    jobs = available_jobs()
    assert {"word_count", "doc_upsert", "identity_components", "topic_relay"} <= set(jobs)
    assert main(["count_rows", sf001, scratch + "/out"]) == 0
    assert spark.read.parquet(scratch + "/out").first().rows == spark.read.parquet(f"{sf001}/log_lines.parquet").count()
