"""Identity-link graph jobs and the checked CSV loader."""

from __future__ import annotations

import csv

import pytest
from oracle import assert_same

from runnel.operators import graph
from runnel.plans import csv_files, identity
from runnel.sources.csv import checked_csv


@pytest.mark.parametrize("name", ["multi_hop_resolve", "identity_closure"])
def test_matches_sql(spark, sf01, odd, name):
    sql = getattr(identity, name.upper() + "_SQL")
    for d in (sf01, odd):
        assert_same(getattr(identity, name)(spark, d), d, sql)


def brute_components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for sk, sv, dk, dv in rows:
        a = (sk.strip().lower(), sv.strip(" "))
        find(a)
        if dv is not None:
            b = (dk.strip().lower(), dv.strip(" "))
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        label = min(f"{k}:{v}" for k, v in members)
        for k, v in members:
            out[(k, v)] = label
    return out


def test_components_brute_force(spark, sf01, odd):
    for d in (sf01, odd):
        got = {(r.kind, r.value): r.component for r in identity.identity_components(spark, d).collect()}
        rows = [tuple(r) for r in spark.read.parquet(f"{d}/identity_links.parquet").select("src_kind", "src_value", "dst_kind", "dst_value").collect()]
        assert got == brute_components(rows)


def test_components_long_chain(spark):
    ids = [f"n:{i:03d}" for i in range(40)]
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    edges = spark.createDataFrame([(ids[i + 1], ids[i]) for i in range(39)] + [("x:1", "x:2")], "a string, b string")
    nodes = nodes.unionByName(spark.createDataFrame([("x:1",), ("x:2",)], "id string"))
    got = {r.id: r.label for r in graph.connected_components(nodes, edges).collect()}
    assert set(got.values()) == {"n:000", "x:1"}


def test_resolve_paths_fixture(spark):
    rows = [
        ("account", "a1", "person", "p1"),
        ("person", "p1", "phone", "ph1"),
        ("phone", "ph1", "imsi", "i1"),
        ("account", "a1", "phone", "ph1"),
        ("account", "a2", "person", "p2"),
    ]
    edges = spark.createDataFrame(rows, "src_kind string, src_value string, dst_kind string, dst_value string")
    got = [tuple(r) for r in graph.resolve_paths(edges, identity.RESOLVE_PATHS).collect()]
    assert got == [("a1", "i1")]


def python_checked(lines):
    kept, rejected = [], []
    for path, line in lines:
        line = line[:-1] if line.endswith("\r") else line
        line = line[1:] if line.startswith("\ufeff") else line
        if line == "id,name,note":
            continue
        fields = next(csv.reader([line])) if line != "" else [""]
        unquoted_width = len(line.replace('""', "").split(",")) if '"' not in line else None
        if len(fields) == 3 and (unquoted_width is None or unquoted_width == 3):
            kept.append((path, *[f if f != "" else None for f in fields]))
        else:
            rejected.append((path, line))
    return kept, rejected


def test_checked_csv_fixture(spark):
    lines = ['1,"x,y",ok', "2,b", "3,c,d,e", "4,d,", "5,,z", "6,e,f,,", "id,name,note", "\ufeffid,name,note", "", '7,"a ""q"" b",n\r', " 8 ,n,"]
    df = spark.createDataFrame([("f", l) for l in lines], "file_path string, line string")
    rows, rejects = checked_csv(df, "id,name,note", keep=["file_path"])
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("f", " 8 ", "n", None),
        ("f", "1", "x,y", "ok"),
        ("f", "4", "d", None),
        ("f", "5", None, "z"),
        ("f", "7", 'a "q" b', "n"),
    ]
    assert sorted(r.line for r in rejects.collect()) == ["", "2,b", "3,c,d,e", "6,e,f,,"]


def test_checked_csv_brute_force(spark, sf01, odd):
    for d in (sf01, odd):
        lines = [tuple(r) for r in spark.read.parquet(f"{d}/csv_lines.parquet").collect()]
        kept, _ = python_checked(lines)
        got = sorted(tuple(r) for r in csv_files.checked_csv_load(spark, d).collect())
        assert got == sorted(kept)


def test_only_the_final_carriage_return_is_removed(spark):
    lines = ["9,a,b\r\r", "10,a,b \r"]
    df = spark.createDataFrame([("f", l) for l in lines], "file_path string, line string")
    rows, _ = checked_csv(df, "id,name,note", keep=["file_path"])
    assert sorted(tuple(r) for r in rows.collect()) == [("f", "10", "a", "b "), ("f", "9", "a", "b\r")]


def test_components_of_a_chain_over_several_rounds(spark):
    links = spark.range(500).selectExpr("concat('n', id) AS a", "concat('n', id + 1) AS b")
    links = links.where("NOT a IN ('n100', 'n200', 'n300', 'n400')")
    roots = graph.component_roots(links, at_once=20)
    assert roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 40  # estimates don't multiply from round to round
    groups = {}
    for row in roots.collect():
        groups.setdefault(row.root, set()).add(int(row.id[1:]))
    expected, top = {}, {}
    for row in links.collect():
        a, b = int(row.a[1:]), int(row.b[1:])
        top[b] = top.setdefault(a, a)
    for vertex, first in top.items():
        expected.setdefault(first, set()).add(vertex)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values())) and len(expected) > 1
