"""Jobs that bring landed files and partial updates into tables."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from oracle import assert_same

from runnel.functions.json import written_fields
from runnel.plans import csv_files, logs, streams
from runnel.sources.tables import read_table


def test_log_files_become_typed_rows(spark, scratch):
    # made-up log lines
    folder = f"{scratch}/a b+c/landing/applogs/2024/03/09/07"
    os.makedirs(folder)
    with open(f"{folder}/x+y %1.log", "w", newline="") as file:
        file.write("2024-03-09 07:00:01.250\twarn  [w 1]  disk  full  \r\n\n\tat a.b(C:1)\n\n2024-02-30 07:00:01.250 INFO [w] no such day\nlast")
    rows = logs.ingest_landed_logs(spark, f"{scratch}/a b+c").collect()
    assert {r.file_path for r in rows} == {"/landing/applogs/2024/03/09/07/x+y %1.log"}
    assert {r.day for r in rows} == {dt.date(2024, 3, 9)}
    got = sorted(((r.logged_at, r.level, r.worker, r.message) for r in rows), key=lambda r: r[3])
    assert got == [
        (None, None, None, ""), (None, None, None, ""), (None, None, None, "\tat a.b(C:1)"),
        (None, None, None, "2024-02-30 07:00:01.250 INFO [w] no such day"),
        (dt.datetime(2024, 3, 9, 7, 0, 1, 250000), "WARN", "w 1", "disk  full  "), (None, None, None, "last"),
    ]


def test_log_entries_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same(logs.log_entries(read_table(spark, folder, "log_lines")), folder, logs.INGEST_LANDED_LOGS_SQL)


def _merged(accounts: list, lines: list) -> dict:
    """The merge, line by line."""
    last = {}
    for path, line in lines:
        line = line.removesuffix("\r").removeprefix("\ufeff")
        fields = next(csv.reader([line]), [])
        if line == csv_files.ACCOUNT_CSV_HEADER or len(fields) != 3 or not re.fullmatch(" *-?[0-9]+ *", fields[0]):
            continue
        key = int(fields[0])
        if -(2**63) <= key < 2**63:
            last[key] = max(last.get(key, ("",)), (path, fields[1], fields[2]))
    old = {a[0]: a[1:] for a in accounts}
    return {
        key: (*([f or None for f in last[key][1:]] if key in last else old[key][:2]), *old.get(key, (None,) * 4)[2:])
        for key in old.keys() | last.keys()
    }


@pytest.mark.parametrize("small", [True, False])
def test_deliveries_update_accounts(spark, scratch, sf01, small):
    folder = sf01
    if small:  # made-up accounts and deliveries
        folder, opened = scratch, dt.datetime(2020, 1, 1)
        spark.createDataFrame(
            [(7, "Ann", "old", 1.5, opened), (8, "Bo", None, None, None)], "id long, name string, note string, balance double, opened_at timestamp"
        ).write.parquet(f"{folder}/db_accounts.parquet")
        lines = ["7,,x", "id,name,note", " 9 ,New, n ", "9,New,", "+7,a,b", "1.0,a,b", "99999999999999999999,a,b", "8,only two", "", '10,"a,b",c', ",a,b"]
        rows = [("/csv/2024-01-02", line) for line in lines] + [("/csv/2024-01-01", "7,Zoe,z")]
        spark.createDataFrame(rows, "file_path string, line string").write.parquet(f"{folder}/csv_lines.parquet")
    got = csv_files.merge_csv_deliveries(spark, folder, rejects_path=f"{scratch}/rejects").collect()
    accounts = read_table(spark, folder, "db_accounts").select("id", "name", "note", "balance", "opened_at").collect()
    lines = read_table(spark, folder, "csv_lines").select("file_path", "line").collect()
    assert {r.id: tuple(r)[1:] for r in got} == _merged([tuple(a) for a in accounts], [tuple(r) for r in lines])
    assert len({r.id for r in got}) == len(got)
    if small:
        rejects = spark.read.parquet(f"{scratch}/rejects").collect()
        assert sorted((r.reason, r.line) for r in rejects) == [
            ("id", "+7,a,b"), ("id", ",a,b"), ("id", "1.0,a,b"), ("id", "99999999999999999999,a,b"), ("width", ""), ("width", "8,only two")
        ]


def test_fields_keep_the_text_they_were_written_in():
    text = ' {"id": 5 , "n":1.50,"o": {"a": [1.0 ,2]}, "s":"q\\n\\u00e9", "x":null,"r":1,"r":"two", "t" :true, "y":2, "y":null}\n'
    assert written_fields(text) == {
        "id": b"5", "n": b"1.50", "o": b'{"a": [1.0 ,2]}', "s": "q\né".encode(), "r": b"two", "t": b"true"
    }
    assert written_fields("{ }") == {}


def test_partial_updates_change_only_their_fields(spark, scratch):
    # made-up trip updates
    at = lambda second: dt.datetime(2024, 3, 1, 0, 0, second, 1500)
    values = [(1, '{"id": 5, "reason": "a", "n": 2.0}'), (2, '{"id": 5, "reason": "b", "n": null}'), (3, '{"id": "5"}'), (4, "no"), (5, None)]
    rows = [(None, v and v.encode(), "trip-updates", 0, s, at(s), 0) for s, v in values]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{scratch}/topic_records.parquet")
    got = streams.stream_wide_put(spark, scratch).orderBy("qualifier").collect()
    assert [(r.row_key, r.family, r.qualifier, r.ts % 60000, bytes(r.value)) for r in got] == [
        ("5", "B", "n", 1001, b"2.0"), ("5", "B", "reason", 2001, b"b")
    ]


def test_trip_cells_match_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same(streams.stream_wide_put(spark, folder), folder, streams.STREAM_WIDE_PUT_SQL)


def test_words_of_landed_text_files(spark, scratch):
    for day, text in (("2024/03/01/00", "a b\na  a \n"), ("2024/03/02/07", "b A\n")):
        os.makedirs(f"{scratch}/logs/{day}")
        with open(f"{scratch}/logs/{day}/x.log", "w") as file:
            file.write(text)
    assert {r.word: r["count"] for r in logs.landed_word_count(spark, f"{scratch}/logs").collect()} == {"a": 3, "b": 2, "A": 1, "": 1}
