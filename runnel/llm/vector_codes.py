"""Vectors as short codes of one byte for each of a few parts, with codebooks learned over all rows.

Vectors become integers first, so that sums and distances are exact and a lost task that runs
again gives the same codebooks. Each part of a vector is a member of the codebook entry nearest
to it. Members live in the partition of their entry for as long as they belong to it: a round
adds them up where they are, and only those that another entry has come nearer to move in the
next shuffle. An entry with very many members is spread over many partitions by a salt, which a
member keeps for life.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 1 << 15
LARGEST = 1 << 26  # of an integer component; squared distances of long parts then fit 64 bits


@dataclass
class Codebooks:
    """``entries[p, e]`` is entry ``e`` for part ``p``, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @property
    def size(self) -> int:
        """Components of a vector that these codebooks fit."""
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: str | Column) -> Column:
    """True for a vector without null, infinite or NaN components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def _integers(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """The vectors as rows of ``floor(scale * x)``."""
    whole = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if whole.size and np.abs(whole).max() >= LARGEST:
        raise ValueError(f"vector components must lie within +-{LARGEST / scale}")
    return whole.astype(np.int64).reshape(-1, size)


def _nearest(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The index of the entry nearest to each part, the lowest of several."""
    return ((entries**2).sum(axis=1) - 2 * parts @ entries.T).argmin(axis=1)


def _groups(entry: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(entry, kind="stable")
    found, starts = np.unique(entry[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


@dataclass
class _Owners:
    """Numbers for the groups (position, entry, salt) that own members."""

    entries: int
    salts: int

    def number(self, position: int, entry: int, salt: int) -> int:
        return (position * self.entries + entry) * self.salts + salt

    def of(self, number: int) -> tuple[int, int, int]:
        group, salt = divmod(number, self.salts)
        return *divmod(group, self.entries), salt


def _first_members(vectors: DataFrame, books: Codebooks, owners: _Owners) -> RDD:
    """(owner, members) for the nearest entries of all parts."""
    entries, scale, size = books.entries, books.scale, books.size

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() % owners.salts
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = _integers(batch.column(0).slice(start, ROWS_AT_ONCE), size, scale).reshape(-1, *entries.shape[::2])
                found = [
                    (owners.number(position, entry, salt), rows[chosen, position].astype(np.int32).tobytes())
                    for position in range(len(entries))
                    for entry, chosen in _groups(_nearest(rows[:, position], entries[position]))
                ]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], ["owner", "members"])

    return vectors.mapInArrow(assigned, "owner long, members binary").rdd.map(tuple)


def _reassigned(members: RDD, entries: np.ndarray, owners: _Owners, partitions: int) -> RDD:
    """The members at the owners of their nearest entries. Only those that change owner move."""

    def split(blocks: Iterator[tuple[int, bytes]], staying: bool) -> Iterator[tuple[int, bytes]]:
        for owner, block in blocks:
            position, entry, salt = owners.of(owner)
            parts = np.frombuffer(block, np.int32).reshape(-1, entries.shape[2])
            for nearest, chosen in _groups(_nearest(parts.astype(np.int64), entries[position])):
                if (nearest == entry) == staying:
                    yield owners.number(position, nearest, salt), parts[chosen].tobytes()

    stay = members.mapPartitions(lambda blocks: split(blocks, True), preservesPartitioning=True)
    move = members.mapPartitions(lambda blocks: split(blocks, False)).partitionBy(partitions, int)
    return stay.union(move)


def _sums(members: RDD, shape: tuple[int, int, int], owners: _Owners) -> np.ndarray:
    """For each entry the sum of its members, and behind it their number."""

    def added(blocks: Iterator[tuple[int, bytes]]) -> Iterator[np.ndarray]:
        sums = np.zeros((shape[0], shape[1], shape[2] + 1), np.int64)
        for owner, block in blocks:
            position, entry, _ = owners.of(owner)
            parts = np.frombuffer(block, np.int32).reshape(-1, shape[2])
            sums[position, entry, :-1] += parts.sum(axis=0, dtype=np.int64)
            sums[position, entry, -1] += len(parts)
        yield sums

    return members.mapPartitions(added).treeReduce(np.add)


def learn(
    vectors: DataFrame, vector: str, order: str, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> Codebooks | None:
    """Codebooks for the column ``vector``, improved in ``rounds`` rounds over all rows.

    They start as the parts of the first ``entries`` vectors by ``order`` (fewer if there are
    fewer); of equal vectors, and of equal distances, the first counts. An entry nothing is
    nearest to stays as it is. Rows that are not :func:`usable`, or whose length is not that of
    the first, are not learned from. None without any usable row.
    """
    found = vectors.where(usable(vector) & (F.size(vector) > 0)).select(F.col(order).alias("order"), F.col(vector).alias("vector"))
    seeds = [row.vector for row in found.orderBy("order", "vector").limit(entries).collect()]
    if not seeds:
        return None
    size = len(seeds[0])
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    first = _integers(pa.array([seed for seed in seeds if len(seed) == size], pa.list_(pa.float64())), size, scale)
    books = Codebooks(first.reshape(len(first), parts, size // parts).swapaxes(0, 1).copy(), scale)

    rows = found.where(F.size("vector") == size).select("vector")
    partitions = rows.rdd.getNumPartitions()
    owners = _Owners(len(first), partitions)
    members = _first_members(rows, books, owners).partitionBy(partitions, int)
    held: RDD | None = None
    for turn in range(rounds):
        if turn:
            members = _reassigned(members, books.entries, owners, partitions)
        members.persist(StorageLevel.MEMORY_AND_DISK)
        sums = _sums(members, books.entries.shape, owners)
        used = sums[:, :, -1] > 0
        books.entries[used] = sums[used][:, :-1] // sums[used][:, -1:]
        if held is not None:
            held.unpersist()
        held = members
    if held is not None:
        held.unpersist()
    return books


def with_codes(vectors: DataFrame, books: Codebooks, vector: str, name: str = "codes") -> DataFrame:
    """The rows that ``books`` fit, with a struct ``name`` of ``code``, two hex digits for each
    part, and ``error``, the squared distance between the vector and what its code stands for.
    A column of that name is replaced."""
    entries, scale, size = books.entries, books.scale, books.size

    @F.arrow_udf("code string, error long")
    def encoded(column: pa.Array) -> pa.Array:
        codes, errors = [], []
        for start in range(0, len(column), ROWS_AT_ONCE):
            rows = _integers(column.slice(start, ROWS_AT_ONCE), size, scale).reshape(-1, *entries.shape[::2])
            code = np.stack([_nearest(rows[:, p], entries[p]) for p in range(len(entries))], axis=1)
            errors.append(((rows - entries[np.arange(len(entries)), code]) ** 2).sum(axis=(1, 2)))
            digits, width = code.astype(np.uint8).tobytes().hex(), 2 * len(entries)
            codes += [digits[i : i + width] for i in range(0, len(digits), width)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate(errors or [[]]), pa.int64())], ["code", "error"])

    return vectors.where(usable(vector) & (F.size(vector) == size)).withColumn(name, encoded(F.col(vector)))
