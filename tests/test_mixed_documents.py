"""Documents whose fields differ in type, and tables stored for joins without a shuffle."""

from __future__ import annotations

from runnel.functions.json import value_paths
from runnel.plans import accounts, members


def test_value_paths():
    assert value_paths('{"age": 5, "tags": [1, "a", 2, [null, 1.0]], "at": {"x.y": 1e2, "on": true}, "none": []}') == [
        ("age", "integer"), ("at", "object"), ("at.on", "boolean"), ("at.x.y", "double"), ("none", "array"), ("tags", "array"),
        ("tags[]", "array"), ("tags[]", "integer"), ("tags[]", "string"), ("tags[][]", "double"), ("tags[][]", "null"),
    ]
    assert value_paths('{"a": "x", "a": 1}') == [("a", "integer")]
    assert [value_paths(text) for text in ("", "[1]", '{"a": NaN}', '{"a": 1} 2', "{", "[" * 100_000)] == [None] * 6


def test_whole_collection_keeps_values_of_any_type(spark):
    bodies = ['{"n": 1, "same": "a", "at": {"zip": "x"}}', '{"n": "one", "at": {"zip": 7}, "it\'s": null}', '{"same": "b"}', "broken"]
    docs = spark.createDataFrame([(str(i), "c", b) for i, b in enumerate(bodies)], "oid string, collection string, body string")
    table = members.whole_collection(docs, "c")
    assert dict(table.dtypes)["same"] == "string" and dict(table.dtypes)["n"] == "variant" and "it's" in table.columns
    got = {r.oid: (r.n, r.z, r.same) for r in table.selectExpr("oid", "to_json(n) AS n", "to_json(at.zip) AS z", "same").collect()}
    assert got == {"0": ("1", '"x"', "a"), "1": ('"one"', "7", None), "2": (None, None, "b")}
    assert members.whole_collection(docs, "none").count() == 0


def test_tables_saved_by_id_join_without_a_shuffle(spark):
    people = accounts.save_by_id(spark.range(100).selectExpr("id % 30 AS id", "id % 3 AS dept_id", "1L AS people"), "people_of_test", 4)
    owners = accounts.save_by_id(spark.range(50).selectExpr("id", "'x' AS name"), "accounts_of_test", 4)
    departments = spark.range(3).selectExpr("id", "'d' AS name")
    try:
        joined = accounts.people_of_accounts(owners, people, departments)
        assert joined.count() == 50
        assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.sql("DROP TABLE people_of_test")
        spark.sql("DROP TABLE accounts_of_test")
