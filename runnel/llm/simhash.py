"""Near-duplicate texts by SimHash: fingerprints at a small bit distance are linked.

The comparison is exact. Distinct fingerprints are dealt into blocks in the order of their
population counts. Two fingerprints within ``radius`` bits have population counts within
``radius`` of each other, so a block meets only the blocks of close counts. A task compares
two blocks tile by tile with exclusive-or and bit counts. A tile holds the fingerprints with
the same population count in each quarter; pairs of tiles whose counts differ by more than
the radius in all are passed over.
The work grows with the square of the number of distinct fingerprints; what is sent and
kept per task does not depend on how many copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.columns import unused
from runnel.llm.links import Forest
from runnel.operators.graph import component_roots
from runnel.session import ensure_checkpoint_dir, stored

BLOCK = 65_536  # distinct fingerprints of a block; a task holds two blocks
PAIRS = 1 << 17  # compared at once, few enough for the cache of a core


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Repeated
    shingles count each time. A text of fewer words than ``shingle`` has one shingle, a text
    without words (or null) has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int32) > len(hashes) // 2
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a 64-bit fingerprint column (see ``text_fingerprint``)."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprints(F.col(text)))


def _tiles(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions by tile, the fingerprints in that order, and the quarter counts and size of every tile."""
    counts = np.bitwise_count(prints.view("<u2").reshape(-1, 4))
    order = np.lexsort(counts.T)
    counts = counts[order].astype(np.int16)
    starts = np.flatnonzero(np.diff(counts, axis=0, prepend=-1).any(axis=1))
    return order, prints[order], counts[starts], np.diff(starts, append=prints.size)


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in left, in right) of the fingerprints at most ``radius`` bits apart."""
    if not (left.size and right.size):
        return
    l_order, l_prints, l_counts, l_sizes = _tiles(left)
    r_order, r_prints, r_counts, r_sizes = _tiles(right)
    for counts, stop, size in zip(l_counts, np.cumsum(l_sizes), l_sizes):
        close = np.abs(r_counts - counts).sum(axis=1) <= radius
        others = np.flatnonzero(np.repeat(close, r_sizes))
        if not others.size:
            continue
        step = max(PAIRS // others.size, 1)
        for start in range(stop - size, stop, step):
            own = slice(start, min(start + step, stop))
            apart = np.bitwise_count(l_prints[own, None] ^ r_prints[others])
            a, b = np.divmod(np.flatnonzero(apart <= radius), others.size)
            if a.size:
                yield l_order[own][a], r_order[others[b]]


def linked_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within ``radius`` bits.

    ``prints`` has distinct values in column ``fingerprint``.
    """
    ones = F.bit_count("fingerprint").cast("int")
    found = {r.ones: r.n for r in prints.groupBy(ones.alias("ones")).agg(F.count("*").alias("n")).collect()}  # 65 rows at most
    parts = [-(-found.get(n, 0) // BLOCK) for n in range(65)]
    first = [0, *accumulate(parts)]
    per_count = lambda values: F.element_at(F.array(*[F.lit(v) for v in values]), ones + 1)
    blocks = (
        prints.select(
            "fingerprint",
            (per_count(first[:65]) + F.pmod(F.xxhash64("fingerprint"), F.greatest(per_count(parts), F.lit(1)))).cast("int").alias("block"),
            per_count([first[max(0, n - radius)] for n in range(65)]).alias("least"),
            per_count([first[min(65, n + radius + 1)] for n in range(65)]).alias("beyond"),
        )
        .groupBy("block", "least", "beyond")
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    pairs = blocks.withColumn("partner", F.explode(F.sequence("least", F.col("beyond") - 1))).select(
        F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "block", "prints"
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("block")
        sides = [np.asarray(p, dtype=np.int64).view(np.uint64) for p in cell["prints"]]
        every = np.concatenate(sides)
        if cell["low"].iloc[0] != cell["high"].iloc[0] and len(sides) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")  # the partner block is empty
        forest, start = Forest(every.size), sides[0].size if len(sides) > 1 else 0
        for a, b in near_pairs(sides[0], sides[-1], radius):
            forest.link(a, b + start)
        a, b = forest.links()
        return pd.DataFrame({"a": every[a].view(np.int64), "b": every[b].view(np.int64)})

    return pairs.groupBy("low", "high").applyInPandas(compare, "a long, b long")


def near_duplicate_classes(prints: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, first_id, root, component_id, first_print) for each fingerprint.

    ``prints`` has columns ``fingerprint`` and ``doc_id``, one row per document. Fingerprints
    reachable from each other over links share ``root``; ``component_id`` is their smallest
    document id and ``first_print`` the fingerprint of that document. Null ids are passed over
    unless a component has no other.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = component_roots(linked_prints(distinct.select("fingerprint"), radius)).withColumnRenamed("id", "fingerprint")
    classes = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = classes.groupBy("root").agg(
        F.min(F.struct(F.isnull("first_id").alias("no_id"), "first_id", "fingerprint")).alias("first")
    )
    return classes.join(smallest, "root").select(
        "fingerprint", "root", F.col("first.first_id").alias("component_id"), F.col("first.fingerprint").alias("first_print")
    )


def simhash_components(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest doc_id reachable over
    links of at most ``radius`` differing bits. Texts without words share fingerprint zero.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"), "simhash")
    classes = near_duplicate_classes(prints, radius).select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_component(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the row with the
    smallest doc_id stays, and one of them when several rows share that id and fingerprint.
    """
    columns = docs.columns
    print_column = unused(docs, "fingerprint")
    marked = stored(with_fingerprint(docs, shingle, name=print_column), "simhash")
    prints = marked.select("doc_id", F.col(print_column).alias("fingerprint"))
    # the row that stands for a component, and how many rows answer to that description
    firsts = near_duplicate_classes(prints, radius).where(F.col("fingerprint") == F.col("first_print")).select("fingerprint", "component_id")
    rows = prints.groupBy("fingerprint", "doc_id").agg(F.count("*").alias("rows"))
    wanted = firsts.join(rows, (firsts["fingerprint"] == rows["fingerprint"]) & firsts["component_id"].eqNullSafe(rows["doc_id"])).select(
        firsts["fingerprint"], firsts["component_id"], "rows"
    )
    wanted = stored(wanted, "simhash")
    same = (marked[print_column] == wanted["fingerprint"]) & marked["doc_id"].eqNullSafe(wanted["component_id"])
    single = marked.join(wanted.where("rows = 1"), same, "left_semi")
    several = marked.join(wanted.where("rows > 1"), same, "left_semi").dropDuplicates([print_column, "doc_id"])
    return single.unionByName(several).select(*columns)
