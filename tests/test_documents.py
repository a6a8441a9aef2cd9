"""Search-index and document-store jobs."""

from __future__ import annotations

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from runnel.functions import json as J
from runnel.operators import documents as docs
from runnel.plans import index, members


@pytest.mark.parametrize(
    "mod,name",
    [
        (index, "doc_upsert"),
        (index, "doc_route"),
        (index, "export_index_csv"),
        (index, "filter_term"),
        (index, "write_kv_text"),
        (index, "assign_ids"),
        (members, "distinct_rows"),
        (members, "export_member_docs"),
        (members, "member_role_names"),
        (members, "parse_timestamp"),
        (members, "intersect_rows"),
    ],
)
def test_matches_sql(spark, sf01, odd, mod, name):
    sql = getattr(mod, name.upper() + "_SQL")
    for d in (sf01, odd):
        assert_same(getattr(mod, name)(spark, d), d, sql)


def writes_df(spark, rows):
    return spark.createDataFrame(rows, "write_id long, index_name string, doc_id string, body string")


def test_upsert_replaces_whole_document(spark):
    rows = [
        (1, "idx", "a", '{"id": 1, "one": 4, "two": 3}'),
        (2, "idx", "a", '{"id": 1, "one": 9}'),
        (3, "idx", None, '{"x": 1}'),
        (4, "idx", "b", '{"broken": '),
        (5, "idx", "b", "[1, 2]"),
        (6, "IDX", "a", '{"other": true}'),
    ]
    state, rejects = docs.upsert_state(writes_df(spark, rows))
    got = sorted(tuple(r) for r in state.collect())
    assert got == [("IDX", "a", 6, '{"other": true}'), ("idx", "a", 2, '{"id": 1, "one": 9}')]
    assert sorted(r.write_id for r in rejects.collect()) == [3, 4, 5]
    # applying the same writes twice, in any order, changes nothing
    again, _ = docs.upsert_state(writes_df(spark, rows + rows[::-1]))
    assert sorted(tuple(r) for r in again.collect()) == got


def test_doc_append_fresh_ids_per_send(spark, sf01):
    a = index.doc_append(spark, sf01)
    b = index.doc_append(spark, sf01)
    n = a.count()
    assert n == b.count() > 0
    assert a.select("_id").distinct().count() == n
    assert a.join(b, "_id").count() == 0


def test_scan_index_json(spark, sf01):
    trips = index.scan_index_json(spark, sf01)
    assert trips.columns == ["_id", "json"]
    assert trips.select("_id").distinct().count() == trips.count() > 0
    assert index.scan_index_json(spark, sf01, "nope").count() == 0
    assert index.scan_index_json(spark, sf01, "Trips").count() == 0


def test_filter_text_whole_words_any_case(spark):
    rows = [
        (1, "i", "a", '{"t": "A Field day", "n": 5}'),
        (2, "i", "b", '{"t": "fields of gold"}'),
        (3, "i", "c", '{"field": "x", "v": 7}'),
        (4, "i", "d", '{"t": "über-FIELD!"}'),
        (5, "i", "e", '{"t": ["field"]}'),
    ]
    state, _ = docs.upsert_state(writes_df(spark, rows))
    parsed = docs.with_object(state)
    got = sorted(r._id for r in parsed.where(docs.holds_word(F.col("doc"), "FiElD")).collect())
    assert got == ["a", "d"]


def test_json_typing(spark):
    df = spark.createDataFrame([('{"s": "x", "i": 5, "d": 5.5, "n": null, "o": {"a": 1}}',), ("[1]",), ("{",)], "b string")
    v = J.parse_object(F.col("b"))
    rows = df.select(
        J.string_field(v, "s"), J.string_field(v, "i"), J.integer_field(v, "i"), J.integer_field(v, "d"),
    ).collect()
    assert tuple(rows[0]) == ("x", None, 5, None)
    assert all(x is None for x in rows[1]) and all(x is None for x in rows[2])


def test_assign_ids_laws(spark, sf01):
    ids = index.assign_ids(spark, sf01)
    assert ids.select("id").distinct().count() == ids.count()
    w = spark.read.parquet(f"{sf01}/index_writes.parquet").select("write_id", F.unix_millis("written_at").alias("ms"))
    j = ids.join(w, "write_id").collect()
    by_ms = sorted(j, key=lambda r: (r.ms, r.id))
    assert all(a.id < b.id for a, b in zip(by_ms, by_ms[1:]) if a.ms < b.ms)


def test_id_fixture_and_failures(spark):
    import datetime as dt

    df = spark.createDataFrame([(3, dt.datetime(2024, 1, 1))], "k long, ts timestamp")
    out = index.stamp_ids(df, "ts", "k", datacenter=1).first().id
    ms = 1704067200000
    assert out == ((ms - index.ID_EPOCH_MS) << 22) | (1 << 17) | (3 << 12)
    with pytest.raises(ValueError):
        index.stamp_ids(df, "ts", "k", datacenter=32)
    crowd = spark.range(4097).select((F.col("id") * 32).alias("k"), F.lit(dt.datetime(2024, 1, 1)).alias("ts"))
    with pytest.raises(Exception):
        index.stamp_ids(crowd, "ts", "k").collect()
    early = spark.createDataFrame([(1, dt.datetime(2019, 1, 1))], "k long, ts timestamp")
    with pytest.raises(Exception):
        index.stamp_ids(early, "ts", "k").collect()


def test_export_member_docs_case_sensitive(spark, sf01):
    a = members.export_member_docs(spark, sf01, "ORLA").count()
    b = members.export_member_docs(spark, sf01, "orla").count()
    assert a > 0 and a != b
    with pytest.raises(ValueError):
        members.validate_export_options({"collection": "users", "field": "name", "value": "", "target": "/x"})


def test_scan_json_infers_schema(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/member_docs.parquet").select("body").write.text(scratch + "/docs")
    df = members.scan_json_documents(spark, scratch + "/docs")
    assert {"_id", "name", "roles", "code"} <= set(df.columns)
    assert df.count() == spark.read.parquet(f"{sf001}/member_docs.parquet").count()


def test_field_names_in_code_point_order(spark):
    rows = [(1, "i", None, '{"title": "a", "Title": "b"}'), (2, "i", None, '{"year": 1, "é": 2}'), (3, "i", None, "[1]")]
    assert docs.field_names(writes_df(spark, rows)) == ["Title", "title", "year", "é"]


def test_connector_options_checked_first(spark):
    from runnel.sources import connectors

    with pytest.raises(ValueError):
        connectors.read_collection(spark, "", "db", "users")
    with pytest.raises(ValueError):
        connectors.write_index(spark.range(1), "", "idx")


def test_scan_index_table_brute_force(spark, sf01, odd):
    import json as pyjson

    for d in (sf01, odd):
        got = index.scan_index_table(spark, d)
        rows = spark.read.parquet(f"{d}/index_writes.parquet").where("index_name = 'airports'").orderBy("write_id").collect()
        current = {}
        for r in rows:
            try:
                body = pyjson.loads(r.body)
            except ValueError:
                continue
            if not isinstance(body, dict):
                continue
            current[r.doc_id if r.doc_id is not None else ("auto", r.write_id)] = body
        fields = sorted({k for b in current.values() for k in b}, key=lambda k: k.encode())
        assert got.columns == ["_id", *fields]
        assert got.count() == len(current)
        keyed = {r._id: r for r in got.collect()}
        for key, body in current.items():
            if isinstance(key, tuple):
                continue
            row = keyed[key]
            for f in fields:
                v = body.get(f)
                expect = None if v is None else (v if isinstance(v, str) else pyjson.dumps(v, separators=(",", ":")))
                assert row[f] == expect, (key, f)


def test_only_one_whole_json_object_counts(spark):
    whole = ['{"a": 1}', ' {"a": 1} ', '{"a": 1, "a": 2}', "{}"]
    broken = ['{"a": 1} junk', '{"a": 1} ]', '{"a": 1}, {"b": 2}', '{"a": 1} {"b": 2}', "[1]", "5", "", "{", None]
    df = spark.createDataFrame([(t,) for t in whole + broken], "t string")
    found = [r.t for r in df.where(J.parse_object("t").isNotNull()).collect()]
    assert found == whole


def test_field_texts_stay_as_written(spark):
    body = '{"a": 1.50, "b": 1994.0, "c": 1e3, "d": "x\\ny", "e": null, "f": {"g": [1, 2]}, "_id": "own"}'
    df = spark.createDataFrame([(body,)], "body string")
    row = docs.flatten_fields(df, ["a", "b", "c", "d", "e", "f", "missing"]).first()
    assert tuple(row)[:5] == ("1.50", "1994.0", "1e3", "x\ny", None)
    assert row[5].replace(" ", "") == '{"g":[1,2]}' and row[6] is None


def test_a_term_is_one_word(spark):
    doc = J.parse_object(F.lit('{"t": "A Field day!"}'))
    hits = spark.range(1).select(*[docs.holds_word(doc, t).alias(str(i)) for i, t in enumerate(["field", "DAY", "field day", "", "fiel"])])
    assert tuple(hits.first()) == (True, True, False, False, False)


def test_words_match_whatever_their_lower_case(spark):
    df = spark.createDataFrame([('{"note": "visit İstanbul now"}',), ('{"note": "visit istanbul"}',)], "body string")
    found = df.where(docs.holds_word(J.parse_object("body"), "İSTANBUL"))
    assert [r.body for r in found.collect()] == ['{"note": "visit İstanbul now"}']


def test_fields_that_differ_only_by_case_can_be_stored(spark, scratch):
    from runnel.plans.index import export_index_csv

    rows = [(1, "media", "a", '{"Title": "A", "title": "b", "year": 1994}'), (2, "media", None, '{"title": ""}')]
    spark.createDataFrame(rows, "write_id long, index_name string, doc_id string, body string").write.parquet(f"{scratch}/index_writes.parquet")
    export_index_csv(spark, scratch).write.parquet(f"{scratch}/out")
    back = spark.read.parquet(f"{scratch}/out")
    assert back.columns == ["Title", "media_type", "title", "year"]
    assert sorted(map(tuple, back.collect()), key=str) == [("A", None, "b", "1994"), (None, None, "", None)]
