"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; it holds the vectors whose angle to it is small. Directions come in
randomly turned product codes: each is put together from one random unit vector per half of the
turned dimensions, so many directions need few dot products, and the filters of a vector are
listed by combining the best halves only. Similar vectors share filters; vectors that meet in a
filter are compared exactly in double precision. Since the codes are turned at random, the chance
that two vectors meet depends on their angle alone: it is measured on random pairs, and codes are
added until nearly all pairs meet. Where filters would save nothing, as in few
dimensions, all vectors are compared.

Equal vectors are compared once. A pair is counted in the first filter it shares, so no list
of pairs is ever written, and very full filters are split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.links import Forest
from runnel.operators.graph import component_roots
from runnel.session import ensure_checkpoint_dir, stored

PART = 8_192  # vectors of one filter that a task holds on either side
ROWS = 1_024
TURNS = 16


@lru_cache(maxsize=8)
def _directions(codes: int, size: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each turn, ``codes`` random unit vectors in either of two orthogonal halves of the space."""
    draw, out = np.random.default_rng([seed, size]), []
    for _ in range(TURNS):
        turn = np.linalg.qr(draw.normal(size=(size, size)))[0]
        halves = [half @ draw.normal(size=(half.shape[1], codes)) for half in np.split(turn, [size - size // 2], axis=1)]
        out.append(tuple((h / np.linalg.norm(h, axis=0)).astype(np.float32) for h in halves))
    return out


@dataclass(frozen=True)
class CapFilters:
    """Filters for vectors of ``size`` dimensions, from ``codes`` unit vectors for each half and
    turn; a vector is in those whose direction it meets with a cosine of ``least`` or more.
    Without codes there is one filter, which holds every vector."""

    size: int
    codes: int = 0
    least: float = 0.0
    seed: int = 11

    @classmethod
    def for_size(cls, vectors: int, size: int, similarity: float, members: int = 200, recall: float = 0.99) -> CapFilters:
        """Filters with about ``members`` of ``vectors`` random vectors each (a fiftieth of few), or as many as are
        similar to one vector if that is more, such that a share ``recall`` of the pairs of
        cosine ``similarity`` have a filter in common."""
        if size < 4:
            return cls(size)
        similarity = min(similarity, 1.0)
        angles = np.linspace(0, np.pi, 100_001)
        within = np.cumsum(np.sin(angles) ** (size - 2))  # share of the sphere within an angle of a direction
        within /= within[-1]
        angle = max(np.interp(min(members / vectors, 0.02), within, angles), np.arccos(similarity))
        part = np.interp(angle, angles, within)
        draw = np.random.default_rng(size)
        one, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in draw.normal(size=(2, ROWS, size)))
        other -= (one * other).sum(axis=1, keepdims=True) * one
        other *= (1 - similarity**2) ** 0.5 / np.linalg.norm(other, axis=1, keepdims=True)
        codes = int(np.ceil((4 / part / TURNS) ** 0.5))
        while TURNS * (codes * part) ** 2 < 1:  # else the filters take more comparisons than all pairs
            caps = cls(size, codes, float(np.cos(angle)))
            if caps.shared(one, similarity * one + other).mean() >= recall:
                return caps
            codes += codes // 8 + 1
        return cls(size)

    def of(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, filter) numbers for unit vectors in rows, in ascending order."""
        if not self.codes:
            return np.arange(len(unit)), np.zeros(len(unit), dtype=np.int64)
        unit, least, rows, numbers = unit.astype(np.float32), np.float32(self.least * 2**0.5), [], []
        for turn, (one, two) in enumerate(_directions(self.codes, self.size, self.seed)):
            first, second = unit @ one, unit @ two
            # only first halves that some second half can lift over the limit are combined
            row, i = np.nonzero(first >= least - second.max(axis=1, keepdims=True))
            pair, j = np.nonzero(second[row] >= (least - first[row, i])[:, None])
            rows.append(row[pair])
            numbers.append((turn * self.codes + i[pair]) * self.codes + j)
        row = np.concatenate(rows)
        order = np.argsort(row, kind="stable")
        return row[order], np.concatenate(numbers)[order]

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether unit vectors in the same row of ``a`` and ``b`` have a filter in common."""
        filters = TURNS * self.codes**2 + 1
        both = np.intersect1d(*(row * filters + number for row, number in (self.of(a), self.of(b))))
        return np.isin(np.arange(len(a)), both // filters)


def _unit_vectors(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of tiny and huge values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _in_columns(lists: pa.ListArray) -> np.ndarray:
    """A column for each list, filled up with -1."""
    lengths = lists.value_lengths().to_numpy()
    out = np.full((len(lists), lengths.max(initial=0)), -1)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return np.ascontiguousarray(out.T)


def _none_shared(earlier: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions of the pairs of ``a`` and ``b`` whose columns of ``earlier`` have no filter in common.

    Similar vectors share many filters, so most pairs drop out after the first few."""
    left = np.arange(a.size)
    for filters in earlier:
        own = filters[a[left]]
        shared = (own == earlier[:, b[left]]).any(axis=0) & (own >= 0)
        left = left[~shared]
    return left


def _compared(cell: pa.Table, low: int, high: int, similarity: float) -> pa.Table:
    """For the vectors of one filter: how many rows each is linked to, and a spanning link."""
    ids, copies, part = (cell[c].to_numpy() for c in ("id", "copies", "part"))
    unit = _unit_vectors(cell["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1))
    earlier = _in_columns(cell["earlier"].combine_chunks())
    left = np.flatnonzero(part == low)
    right = left if low == high else np.flatnonzero(part == high)
    links, forest = np.zeros(len(ids), dtype=np.int64), Forest(len(ids))
    for at in range(0, left.size, ROWS):
        near = unit[left[at : at + ROWS]] @ unit[right].T >= similarity
        a, b = np.nonzero(near)
        a, b = left[a + at], right[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        for start in range(0, a.size, 500_000):
            x, y = a[start : start + 500_000], b[start : start + 500_000]
            first = _none_shared(earlier, x, y)
            x, y = x[first], y[first]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            forest.link(x, y)
    some = np.flatnonzero(links)
    return pa.table({"id": ids[some], "links": links[some], "other": ids[forest.top[some]]})


def embedding_components(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Rows link at a cosine of ``similarity`` or more; ``n_links`` counts other rows linked
    directly, ``component_id`` is the smallest vec_id reachable. Null, empty and zero vectors,
    and those with null or non-finite parts, link with nothing; vectors of different lengths
    never link. Filters may miss about one in a hundred links of cosine ``similarity``, fewer of
    closer vectors, and never add any.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "embedding")
    distinct = (
        rows.where(usable)
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    distinct = stored(distinct, "embeddings")
    sizes = distinct.groupBy(F.size("embedding").alias("size")).count().collect()
    caps = {r["size"]: CapFilters.for_size(r["count"], r["size"], similarity) for r in sizes}

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["embedding"].map(len)):
                for at in range(0, len(same), ROWS):
                    part = same.iloc[at : at + ROWS]
                    row, number = caps[size].of(_unit_vectors(np.stack(part["embedding"].to_list())))
                    ends = np.cumsum(np.bincount(row, minlength=len(part)))[:-1]
                    yield part.assign(size=size, filters=np.split(number, ends))

    schema = f"id long, copies long, embedding {distinct.schema['embedding'].dataType.simpleString()}, size int, filters array<bigint>"
    members = distinct.select("id", "copies", "embedding").mapInPandas(listed, schema)
    members = stored(members, "embeddings").select("*", F.posexplode("filters").alias("place", "filter"))
    full = members.groupBy("size", "filter").agg(F.ceil(F.count("*") / PART).alias("parts")).where("parts > 1")
    dealt = members.join(stored(full, "embeddings"), ["size", "filter"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    earlier = F.slice("filters", F.lit(1), F.col("place"))
    cells = dealt.withColumns({"low": F.least("part", "partner"), "high": F.greatest("part", "partner"), "earlier": earlier})
    cells = cells.drop("filters", "place", "parts", "partner")

    def compare(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        return _compared(cell, key[2].as_py(), key[3].as_py(), similarity)

    found = cells.groupBy("size", "filter", "low", "high").applyInArrow(compare, "id long, links long, other long")
    found = stored(found, "embeddings")

    roots = component_roots(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    # a vector that is neither linked nor repeated stands for itself and needs no join
    classes = distinct.join(links, "id", "left").where("links IS NOT NULL OR copies > 1")
    classes = classes.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "root").select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )
