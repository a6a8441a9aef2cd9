"""Identity groups kept up to date day by day against components of all links so far."""

from __future__ import annotations

import datetime as dt

import pytest

from runnel.plans import identity

LINK = "link_id long, src_kind string, src_value string, dst_kind string, dst_value string, source string, observed_at timestamp"


def plain_changes(links: list[tuple]) -> set[tuple]:
    """Every label that is new or changed, with all components found anew each day."""
    clean = lambda kind, value: (kind.strip().lower(), value.strip())
    by_day: dict[dt.date, list] = {}
    for _, src_kind, src, dst_kind, dst, _, seen in links:
        by_day.setdefault(seen.date(), []).append((clean(src_kind, src), clean(dst_kind, dst) if dst is not None else None))
    top: dict[tuple, tuple] = {}

    def root(node):
        while top[node] != node:
            node = top[node]
        return node

    before, changes = {}, set()
    for day, pairs in sorted(by_day.items()):
        for pair in pairs:
            for node in filter(None, pair):
                top.setdefault(node, node)
            if pair[1]:
                top[root(pair[1])] = root(pair[0])
        smallest: dict[tuple, str] = {}
        for node in top:
            smallest[root(node)] = min(smallest.get(root(node), "\U0010ffff"), ":".join(node))
        now = {node: smallest[root(node)] for node in top}
        changes |= {(day, *node, label) for node, label in now.items() if before.get(node) != label}
        before = now
    return changes


@pytest.mark.parametrize("folder", ["made up", "sf001"])
def test_daily_changes(spark, sf001, scratch, folder):
    if folder == "made up":
        day = lambda n: dt.datetime(2024, 3, n)
        rows = [(1, "phone", "b", "phone", "c", "x", day(1)), (2, "Phone ", "a", "phone", " b", "x", day(2)), (3, "phone", "a", "phone", "b", "x", day(3)),
                (4, "phone", "z", "imsi", None, "x", day(4)), (5, "account", "q:1", "phone", "z", "x", day(5)), (6, "phone", "c", "phone", "z", "x", day(6))]
        spark.createDataFrame(rows, LINK).write.parquet(f"{scratch}/identity_links.parquet")
        sf001 = scratch
    links = [tuple(r) for r in spark.read.parquet(f"{sf001}/identity_links.parquet").select(*[c.split()[0] for c in LINK.split(", ")]).collect()]
    got = list(map(tuple, identity.identity_groups_daily(spark, sf001, fan_in=3).collect()))
    assert len(got) == len(set(got)) and set(got) == plain_changes(links)
