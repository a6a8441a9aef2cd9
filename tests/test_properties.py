"""Property tests: tokenising against a model of Java's split, and laws that must not
depend on how rows are partitioned."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runnel.functions.text import split_space, split_whitespace
from runnel.operators import documents as docs
from runnel.operators import text as text_ops


def java_split(s: str, delimiters: str) -> list[str]:
    """Model of Java's String.split with a one-character class and limit 0."""
    parts, cur = [], ""
    for ch in s:
        if ch in delimiters:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINES = st.lists(st.text(alphabet="ab \t\r\né", max_size=12), min_size=1, max_size=40)


@settings(max_examples=6, deadline=None)
@given(LINES)
def test_split_matches_java_model(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = df.select(split_space("line").alias("s"), split_whitespace("line").alias("w")).collect()
    for line, row in zip(lines, got):
        assert row.s == java_split(line, " ")
        assert row.w == java_split(line, " \t\n\x0b\f\r")


@settings(max_examples=4, deadline=None)
@given(LINES, st.integers(min_value=1, max_value=7))
def test_word_count_independent_of_partitions(spark, lines, parts):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    one = {r.word: r["count"] for r in text_ops.word_count(df.coalesce(1)).collect()}
    many = {r.word: r["count"] for r in text_ops.word_count(df.repartition(parts)).collect()}
    expect: dict = {}
    for line in lines:
        for tok in java_split(line, " "):
            expect[tok] = expect.get(tok, 0) + 1
    assert one == many == expect


WRITES = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from(['{"v": 1}', '{"v": 2}', "[1]", "{"])),
    min_size=1,
    max_size=15,
)


@settings(max_examples=4, deadline=None)
@given(WRITES, st.integers(min_value=1, max_value=5))
def test_upsert_is_order_free_and_idempotent(spark, writes, parts):
    rows = [(i, "idx", d, b) for i, (d, b) in enumerate(writes)]
    df = spark.createDataFrame(rows, "write_id long, index_name string, doc_id string, body string")
    state, _ = docs.upsert_state(df)
    again, _ = docs.upsert_state(df.unionByName(df).repartition(parts))
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, again.collect()))
    expect = {}
    for i, d, b in [(r[0], r[2], r[3]) for r in rows]:
        if d is not None and b.startswith("{") and b != "{":
            expect[d] = (i, b)
    assert {r._id: (r.write_id, r.body) for r in state.collect()} == expect
    assert state.where(F.col("_id").isNull()).count() == 0
