"""Packing tokenised documents into sequences of a fixed length, with few sequences.

The plan is made from the number of pieces of each length, which is small however many
documents there are. Long pieces are rounded up within groups of equal size (linear
grouping), so only a few sizes remain; sequences are filled with combinations of these sizes
that come closest to full; the real pieces then take the places of the rounded ones, and
short pieces go where they fit best. Each piece finds its place by its number among the
pieces of its length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runnel.session import stored

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE file in the format of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    # the format writes bytes as characters: printable ones as themselves, others from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte_of[c] for c in token): number for token, number in saved["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _whole_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The ids of ``text``. The fast encoder gives up on runs of about a million white spaces;
    such texts go through the slower library the file is made for."""
    try:
        return byte_bpe(path).encode(text, allowed_special="all")
    except ValueError:
        return _whole_tokenizer(path).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, task, number) for the pieces of each document.

    A document is the ids of ``text`` and ``end_id``; a null text is empty. Documents over
    ``capacity`` ids are cut into pieces of that length, of which the first may be shorter.
    ``number`` counts the pieces of a length within a task from 0.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            owner, rows = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*(token_ids(text, tokenizer_path) if text else ()), end_id], dtype="<u4")
                at, end = 0, (ids.size - 1) % capacity + 1
                piece = 0
                while at < ids.size:
                    owner.append(i)
                    rows.append((piece, at, end - at, zlib.crc32(ids[at:end].tobytes()), task, seen[end - at]))
                    seen[end - at] += 1
                    piece, at, end = piece + 1, end, end + capacity
            columns = np.array(rows, dtype=np.int64).reshape(-1, 6).T
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner, pa.int64())), *(pa.array(c).cast(t) for c, t in zip(columns, types))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, number long")


@dataclass(frozen=True)
class Fill:
    """``count`` sequences that all hold the same lengths, as (length, times) in order."""

    count: int
    holds: tuple[tuple[int, int], ...]

    @property
    def used(self) -> int:
        return sum(length * times for length, times in self.holds)


def _fullest(room: int, sizes: list[int], left: dict[int, int]) -> list[int]:
    """Sizes out of those left whose sum is as large as ``room`` allows, long ones first."""
    reached, last = np.zeros(room + 1, dtype=bool), np.zeros(room + 1, dtype=np.int64)
    reached[0] = True
    for size in sizes:
        for _ in range(min(left[size], room // size)):
            new = reached[:-size] & ~reached[size:]
            if not new.any():
                break
            last[size:][new] = size
            reached[size:] |= new
        if reached[room]:
            break
    total, picked = int(np.flatnonzero(reached)[-1]), []
    while total:
        picked.append(int(last[total]))
        total -= picked[-1]
    return picked


def _large_fills(counts: dict[int, int], capacity: int, groups: int) -> list[Fill]:
    """Sequences for the long pieces, planned on lengths rounded up within equal groups."""
    lengths = sorted(counts, reverse=True)
    total = sum(counts.values())
    members: dict[int, list[list[int]]] = {}  # rounded length: [length, how many], long ones first
    seen, size, group = 0, 0, -1
    for length in lengths:
        if seen * groups // total != group:  # the first length of a group rounds up the others
            group, size = seen * groups // total, length
        members.setdefault(size, []).append([length, counts[length]])
        seen += counts[length]
    left = {size: sum(n for _, n in group) for size, group in members.items()}
    fills = []
    for size in list(left):
        while left[size]:
            left[size] -= 1
            rest = _fullest(capacity - size, [s for s in left if left[s] and s <= capacity - size], left)
            left[size] += 1
            uses = {s: [size, *rest].count(s) for s in {size, *rest}}
            copies = min(left[s] // n for s, n in uses.items())
            for s, n in uses.items():
                left[s] -= n * copies
            # the real pieces: as many sequences at a time as share the same real lengths
            while copies:
                taken, same = [], copies
                for s, n in uses.items():
                    while members[s][-1][1] == 0:
                        members[s].pop()
                    length, have = members[s][-1]
                    if have >= n:
                        taken.append([(members[s][-1], n)])
                        same = min(same, have // n)
                    else:  # the last of this length share a sequence with the next lengths
                        mixed, need = [], n
                        for member in reversed(members[s]):
                            part = min(need, member[1])
                            mixed += [(member, part)] if part else []
                            need -= part
                        taken.append(mixed)
                        same = 1
                holds = []
                for member, n in (x for part in taken for x in part):
                    member[1] -= n * same
                    holds.append((member[0], n))
                fills.append(Fill(same, tuple(holds)))
                copies -= same
    return fills


def plan(counts: dict[int, int], capacity: int, groups: int = 512, small: float = 1 / 8) -> list[Fill]:
    """Sequences that hold ``counts[length]`` pieces of each length."""
    large = {n: c for n, c in counts.items() if n > small * capacity}
    by_room: dict[int, list[Fill]] = {}
    for fill in _large_fills(large, capacity, groups) if large else []:
        by_room.setdefault(capacity - fill.used, []).append(fill)
    for length in sorted(set(counts) - set(large), reverse=True):
        todo = counts[length]
        while todo:
            room = next((r for r in range(length, capacity + 1) if by_room.get(r)), capacity)
            fill = by_room[room].pop() if by_room.get(room) else Fill(todo, ())
            each = min(room // length, todo)
            filled = min(fill.count, todo // each)
            todo -= filled * each
            by_room.setdefault(room - length * each, []).append(Fill(filled, (*fill.holds, (length, each))))
            if fill.count > filled and fill.holds:
                by_room.setdefault(room, []).append(Fill(fill.count - filled, fill.holds))
    return [fill for fills in by_room.values() for fill in fills]


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for each piece of ``docs``.

    Pieces are those of ``token_pieces``; ``offset`` is a piece's place in its sequence, and
    the pieces of a sequence follow each other without gaps. No documents give no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id), "packing")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # ``capacity`` rows at most

    # for each length, in the order of piece numbers: which sequences take them, and where
    places, next_number, sequence = [], dict.fromkeys(counts, 0), 0
    for fill in plan(counts, capacity):
        at = 0
        for length, times in fill.holds:
            places.append((length, next_number[length], times, sequence, at))
            next_number[length] += fill.count * times
            at += length * times
        sequence += fill.count
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 5).T
    shared = docs.sparkSession.sparkContext.broadcast((table[0] << 48 | table[1], table))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, (_, first, times, sequence, at) = shared.value
        row = np.searchsorted(keys, length.to_numpy() << 48 | number.to_numpy(), side="right") - 1
        which, turn = np.divmod(number.to_numpy() - first[row], times[row])
        return pd.DataFrame({"sequence_id": sequence[row] + which, "offset": at[row] + turn * length.to_numpy()})

    numbered = pieces.join(before, ["length", "task"]).withColumn("place", placed("length", F.col("before") + F.col("number")))
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
