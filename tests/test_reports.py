"""Reports over several documents or observations equal their SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same

from runnel.plans import identity, index, texts


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (index.trip_routes, index.TRIP_ROUTES_SQL),
        (identity.phone_sim_history, identity.PHONE_SIM_HISTORY_SQL),
        (texts.search_ranked, texts.SEARCH_RANKED_SQL),
    ],
)
def test_matches_sql(spark, sf01, odd, job, sql):
    for folder in (sf01, odd):
        assert_same(job(spark, folder), folder, sql)


def test_a_sim_that_returns_starts_a_new_period(spark, scratch):
    # made-up observations: SIM a on two days, then b, then a again
    days = [("a", 1), ("a", 2), ("b", 3), ("a", 4)]
    rows = [(i, "Phone", " 1 ", "imsi", sim, "carrier", dt.datetime(2024, 3, day)) for i, (sim, day) in enumerate(days)]
    schema = "link_id long, src_kind string, src_value string, dst_kind string, dst_value string, source string, observed_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/identity_links.parquet")
    periods = identity.phone_sim_history(spark, scratch).orderBy("first_seen").collect()
    assert [(p.phone, p.imsi, p.observations, p.is_current) for p in periods] == [
        ("1", "a", 2, False), ("1", "b", 1, False), ("1", "a", 1, True)
    ]


def test_search_ignores_case_order_and_repeats(spark, sf01):
    once = texts.search_ranked(spark, sf01, "the license")
    again = texts.search_ranked(spark, sf01, "LICENSE, the; License")
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
    assert texts.search_ranked(spark, sf01, " ... ").isEmpty()
