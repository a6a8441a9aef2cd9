"""Identity-link graphs: multi-hop resolution, reachability and connected components.

Nodes are (kind, value) with kind trimmed and lower-cased and value trimmed. The
iterative algorithms run one DataFrame join + aggregate per round and save the result of
each round below ``spark.checkpoint.dir``, so a lost executor recomputes at most one round.
Per-round convergence tests are counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.session import stored

LINKS_AT_ONCE = 250_000  # so many are solved within a task


def normalized_edges(links: DataFrame) -> DataFrame:
    """Distinct directed edges (src_kind, src_value, dst_kind, dst_value); links without a
    destination value are left out."""
    return (
        links.where(F.col("dst_value").isNotNull())
        .select(
            F.lower(F.trim("src_kind")).alias("src_kind"),
            F.trim("src_value").alias("src_value"),
            F.lower(F.trim("dst_kind")).alias("dst_kind"),
            F.trim("dst_value").alias("dst_value"),
        )
        .distinct()
    )


def hop(edges: DataFrame, src_kind: str, dst_kind: str) -> DataFrame:
    """Edges of one kind pair as (src, dst) value pairs."""
    return edges.where((F.col("src_kind") == src_kind) & (F.col("dst_kind") == dst_kind)).select(
        F.col("src_value").alias("src"), F.col("dst_value").alias("dst")
    )


def compose(first: DataFrame, second: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs reachable by ``first`` then ``second``."""
    a = first.withColumnRenamed("dst", "mid")
    b = second.withColumnRenamed("src", "mid")
    return a.join(b, "mid").select("src", "dst").distinct()


def resolve_paths(edges: DataFrame, paths: list[list[str]]) -> DataFrame:
    """Distinct (first, last) value pairs over any of ``paths`` (lists of kinds).

    Each path is folded from its end, so the short tail (phone -> SIM id) is joined first
    and later joins meet already-deduplicated pairs.
    """
    result = None
    for kinds in paths:
        if len(kinds) < 2:
            raise ValueError("a path needs at least two kinds")
        steps = [hop(edges, a, b) for a, b in zip(kinds, kinds[1:])]
        acc = steps[-1]
        for step in reversed(steps[:-1]):
            acc = compose(step, acc)
        result = acc if result is None else result.unionByName(acc)
    return result.distinct()


def reachable(edges: DataFrame, start_kind: str) -> DataFrame:
    """Every node reachable along directed edges from each ``start_kind`` node, with the
    fewest hops: (start, kind, value, hops). The start node itself is not listed.

    Breadth-first and semi-naive: each round extends only the nodes first reached in the
    previous round and keeps those not reached before, until a round finds nothing new.
    """
    step = edges.select("src_kind", "src_value", "dst_kind", "dst_value")
    frontier = (
        step.where(F.col("src_kind") == start_kind)
        .select(
            F.col("src_value").alias("start"),
            F.col("dst_kind").alias("kind"),
            F.col("dst_value").alias("value"),
            F.lit(1).alias("hops"),
        )
        .where(~((F.col("kind") == start_kind) & (F.col("value") == F.col("start"))))
        .distinct()
        .checkpoint()
    )
    reached = frontier
    while True:
        nxt = (
            frontier.join(step, (frontier["kind"] == step["src_kind"]) & (frontier["value"] == step["src_value"]))
            .select(
                "start",
                F.col("dst_kind").alias("kind"),
                F.col("dst_value").alias("value"),
                (F.col("hops") + 1).alias("hops"),
            )
            .where(~((F.col("kind") == start_kind) & (F.col("value") == F.col("start"))))
            .distinct()
            .join(reached.select("start", "kind", "value"), ["start", "kind", "value"], "left_anti")
            .checkpoint()
        )
        if nxt.isEmpty():
            return reached
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt


def node_id(kind, value):
    return F.concat(kind, F.lit(":"), value)


def _tops(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` numbered vertices the smallest that the links ``a`` - ``b`` lead to."""
    top = np.arange(size)
    while a.size:
        np.minimum.at(top, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(higher := top[top], top):
            top = higher
        a, b = top[a], top[b]
        a, b = a[a != b], b[a != b]
    return top


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, root) for the vertices of the links (a, b) of a task."""
    if links := list(batches):
        ends = pa.chunked_array([batch.column(i) for i in (0, 1) for batch in links]).combine_chunks().dictionary_encode()
        a, b = np.split(ends.indices.to_numpy(), 2)
        yield pa.RecordBatch.from_arrays([ends.dictionary, ends.dictionary.take(pa.array(_tops(a, b, len(ends.dictionary))))], ["id", "root"])


def component_roots(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """(id, root) for every vertex that has a link; the vertices of one connected component
    share a root, which is one of them.

    ``links`` has columns ``a`` and ``b`` of one type; direction, repeats, loops and nulls
    are ignored. Each round every vertex picks the vertex with the smallest hash among
    itself and its neighbours, with a new hash each round, and links are redrawn between
    the picks. That shrinks the graph by a constant factor a round, whatever its shape, until
    no more than ``at_once`` links are left, which one task solves. The picks of all rounds,
    followed from the last to the first, give the roots.
    """
    between = lambda rows, a, b: rows.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    edges = stored(between(links, "a", "b"), "links")
    picks: list[DataFrame] = []
    while edges.count() > at_once:
        turn = F.lit(len(picks))
        pick = (
            edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .groupBy(F.col("a").alias("id"))
            .agg(F.min(F.struct(F.xxhash64("b", turn).alias("h"), F.col("b").alias("v"))).alias("other"))
            .select("id", F.least("other", F.struct(F.xxhash64("id", turn).alias("h"), F.col("id").alias("v")))["v"].alias("root"))
        )
        picks.append(stored(pick, "picks"))
        side = lambda name: picks[-1].select(F.col("id").alias(name), F.col("root").alias(f"new_{name}"))
        edges = stored(between(edges.join(side("a"), "a").join(side("b"), "b"), "new_a", "new_b"), "links")
    kind = edges.schema["a"].dataType.simpleString()
    roots = stored(edges.coalesce(1).mapInArrow(_solved, f"id {kind}, root {kind}"), "roots")
    for pick in reversed(picks):
        later = roots.select(F.col("id").alias("root"), F.col("root").alias("last"))
        roots = pick.join(later, "root", "left").select("id", F.coalesce("last", "root").alias("root"))
    return stored(roots, "roots") if picks else roots


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label of every node: the smallest node id in its connected component.

    ``nodes`` has column ``id``; ``edges`` has ``a`` and ``b`` (direction ignored).
    """
    roots = component_roots(edges)
    smallest = roots.groupBy("root").agg(F.min("id").alias("label"))
    labels = roots.join(smallest, "root").select("id", "label")
    return nodes.select("id").distinct().join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def regrouped(groups: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The labels (id, label) that are new or changed when ``nodes`` and ``edges`` are added to
    stored components ``groups`` (id, label), labelled by their smallest node.

    Only the new links are read: they join groups, not nodes, so the graph to solve has a vertex
    for each group they touch.
    """
    found = nodes.select("id").distinct().join(groups, "id", "left")
    touched = stored(found.select("id", F.coalesce("label", "id").alias("group"), F.col("label").isNull().alias("is_new")), "touched")
    side = lambda name: touched.select(F.col("id").alias(name), F.col("group").alias(f"{name}_group"))
    joined = edges.select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b")
    merged = connected_components(touched.select(F.col("group").alias("id")), joined.select(F.col("a_group").alias("a"), F.col("b_group").alias("b")))
    merged = stored(merged.select(F.col("id").alias("group"), F.col("label").alias("new_label")), "merged")
    new = touched.where("is_new").join(merged, "group").select("id", F.col("new_label").alias("label"))
    moved = groups.join(merged.where("group != new_label"), groups["label"] == merged["group"]).select("id", F.col("new_label").alias("label"))
    return new.unionByName(moved)
