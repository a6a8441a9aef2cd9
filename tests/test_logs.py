"""Word counts and folder counts over landed log lines."""

from __future__ import annotations

from oracle import assert_same
from pyspark.sql import functions as F

from runnel.functions.text import split_space, split_whitespace
from runnel.operators import text as text_ops
from runnel.plans import logs
from runnel.sources.tables import read_table, scan_text


def test_split_space_follows_java_rules(spark):
    df = spark.createDataFrame([("a  b",), (" a",), ("a  ",), ("",), ("  ",), ("a\tb ",)], "line string")
    got = [r[0] for r in df.select(split_space("line")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"]]


def test_split_whitespace_each_character_delimits(spark):
    df = spark.createDataFrame([("a\t\tb\r",), ("\x0bx",), ("\n",)], "line string")
    got = [r[0] for r in df.select(split_whitespace("line")).collect()]
    assert got == [["a", "", "b"], ["", "x"], []]


def test_word_count_stored_fixture(spark):
    lines = spark.createDataFrame([("a b c",), ("1 2 3",), ("1 b a",)], "line string")
    got = {r.word: r["count"] for r in text_ops.word_count(lines).collect()}
    assert got == {"1": 2, "2": 1, "3": 1, "a": 2, "b": 2, "c": 1}


def test_word_count_matches_sql(spark, sf01):
    assert_same(logs.word_count(spark, sf01), sf01, logs.WORD_COUNT_SQL)


def test_word_count_odd_rows(spark, odd):
    assert_same(logs.word_count(spark, odd), odd, logs.WORD_COUNT_SQL)


def test_word_count_sum_is_token_total(spark, sf01):
    counts = logs.word_count(spark, sf01)
    total = counts.agg(F.sum("count")).first()[0]
    tokens = read_table(spark, sf01, "log_lines").select(F.size(split_space("line")).alias("n")).agg(F.sum("n")).first()[0]
    assert total == tokens


def test_top_words(spark, sf01):
    assert_same(logs.top_words(spark, sf01), sf01, logs.TOP_WORDS_SQL)


def test_by_day_and_folder(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(logs.log_word_count_by_day(spark, d), d, logs.LOG_WORD_COUNT_BY_DAY_SQL)
        assert_same(logs.log_lines_by_folder(spark, d), d, logs.LOG_LINES_BY_FOLDER_SQL)


def test_count_and_rebalance(spark, sf01):
    assert_same(logs.count_rows(spark, sf01), sf01, logs.COUNT_ROWS_SQL)
    out = logs.rebalance(spark, sf01)
    assert out.rdd.getNumPartitions() == 5
    assert_same(out, sf01, logs.REBALANCE_SQL)


def test_approx_distinct_words_within_bound(spark, sf01):
    est = logs.approx_distinct_words(spark, sf01).first()[0]
    exact = logs.word_count(spark, sf01).count()
    assert abs(est - exact) <= 0.05 * exact
    # the estimate does not depend on partitioning
    lines = read_table(spark, sf01, "log_lines").repartition(3)
    est3 = text_ops.approx_distinct_tokens(lines).first()[0]
    assert abs(est3 - exact) <= 0.05 * exact


def test_landed_text_folders_round_trip(spark, sf001, scratch):
    lines = read_table(spark, sf001, "log_lines")
    lines.select("line").write.text(f"{scratch}/2024/03/01/00")
    back = scan_text(spark, scratch)
    assert back.count() == lines.count()
    a = text_ops.word_count(back).exceptAll(text_ops.word_count(lines))
    assert a.count() == 0
