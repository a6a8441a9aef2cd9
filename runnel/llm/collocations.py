"""Phrases whose words occur together far more often than apart, by dynamic itemset counting.

The documents are dealt into shards, which are scanned one after another and then again from the
first. Counting starts with single words. As soon as both a phrase's beginning and its end (each
a word shorter) have been seen often enough, the phrase itself is counted from the next scan on,
for as many scans as there are shards: so phrases of all lengths are counted side by side, each
in every shard once.

Which phrases were seen often enough, and since when, is kept in a table of one byte for each of
a fixed number of slots, two for a phrase, which every task gets. Phrases that share slots only
cause more to be counted: a phrase is still counted in every shard once, so no count is ever wrong or missing.
Counts travel as packed arrays by ranges of the phrases' hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.fs import remove
from runnel.llm.words import Words, from_bytes, in_slices, mixed, summed, to_bytes, words
from runnel.session import new_work_path, stored

BREAKS = b".,;:!?\n\x0b\x0c\r"
CHUNK_BYTES = 8 << 20
PARTS = 15  # folders the texts are dealt into; shards are made of them
NEVER = 255
COUNTS = "size long, since long, slice long, keys binary, counts binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (text, lang) of about ``CHUNK_BYTES`` together, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + CHUNK_BYTES, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def _phrases(chunk: pa.RecordBatch, longest: int) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray]]:
    """For each size the hashes of the phrases that begin at each word, told apart by language,
    and whether a phrase of that size fits there."""
    found = words(chunk.column(0), b" \t" + BREAKS)
    langs = chunk.column(1).dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in langs.dictionary.to_pylist()]
    piece = found.piece(BREAKS)
    keys = mixed(found.keys ^ np.array(salts, np.uint64)[langs.indices.to_numpy()][found.text])
    yield 1, found, keys, np.ones(len(keys), bool)
    for size in range(2, longest + 1):
        if len(keys) < 2:
            return
        keys = mixed(keys[:-1] * np.uint64(3) + found.keys[size - 1 :])
        yield size, found, keys, piece[: len(keys)] == piece[size - 1 :]


def _places(keys: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each phrase."""
    return keys & np.uint64(slots - 1), (keys >> np.uint64(24)) & np.uint64(slots - 1)


def _since(keys: np.ndarray, frequent_since: np.ndarray) -> np.ndarray:
    """The scan since when both slots of a phrase are taken."""
    one, two = _places(keys, len(frequent_since))
    return np.maximum(frequent_since[one], frequent_since[two])


def _taken(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether both slots of a phrase are set in a table of one bit a slot."""
    bit = lambda place: (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
    one, two = _places(keys, 8 * len(bits))
    return bit(one) & bit(two)


def _counted(batches: Iterator[pa.RecordBatch], scan: int, shards: int, frequent_since: np.ndarray, longest: int, slices: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that a scan counts, with the scan since when they are counted."""
    for chunk in _chunks(batches):
        rows, shorter = [], None
        for size, _, keys, fits in _phrases(chunk, longest):
            if shorter is None:
                since = np.zeros(len(keys), np.uint8)
            else:
                since = np.maximum(shorter[:-1], shorter[1:])
            shorter = _since(keys, frequent_since)
            for start in range(max(scan - shards + 1, 0), scan + 1):
                found, counts = summed(chosen := keys[fits & (since == start)], np.ones(len(chosen), np.int64))
                rows += [(size, start, i, to_bytes(found[part]), to_bytes(counts[part])) for i, part in in_slices(found, slices)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["size", "since", "slice", "keys", "counts"])


def _merged(counts: pa.Table, scan: int, shards: int, least: int) -> pa.Table:
    """Counts of one range as one row. After its last scan a phrase stays only if frequent."""
    keys = np.concatenate([from_bytes(k) for k in counts["keys"].to_pylist()])
    keys, total = summed(keys, np.concatenate([from_bytes(c, np.int64) for c in counts["counts"].to_pylist()]))
    if counts["since"][0].as_py() + shards <= scan + 1:
        keys, total = keys[total >= least], total[total >= least]
    first = counts.slice(0, 1)
    return pa.table([first["size"], first["since"], first["slice"], [to_bytes(keys)], [to_bytes(total)]], counts.schema.names)


def _frequent(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for keys, counts in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist()):
            keys, counts = from_bytes(keys), from_bytes(counts, np.int64)
            yield keys[counts >= least], counts[counts >= least]


def _frequent_slots(batches: Iterator[pa.RecordBatch], least: int, slots: int) -> Iterator[pa.RecordBatch]:
    for keys, _ in _frequent(batches, least):
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(_places(keys, slots))).astype(np.int32))], ["slot"])


def _key_slots(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = _places(batch["key"].to_numpy().view(np.uint64), slots)
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(places)).astype(np.int32))], ["slot"])


def _table(slots: DataFrame, size: int) -> np.ndarray:
    """One bit for each of ``size`` slots, set for those in column ``slot``. Tasks set them: the
    driver gets 4096 bytes for every 32768 slots, however many are set."""
    number = F.col("slot").cast("long") + 1
    pages = slots.groupBy(F.bitmap_bucket_number(number).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    table = np.zeros(max(size // 8, 4096), np.uint8)
    for page in pages.collect():
        table[4096 * (page["page"] - 1) : 4096 * page["page"]] = np.frombuffer(page["bits"], np.uint8)
    return table[: size // 8]


def _frequent_rows(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for keys, counts in _frequent(batches, least):
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "f"])


def _named(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """The texts of phrases in the slots of ``frequent``, each once a chunk, and as size 0 the
    number of all words by language."""
    for chunk in _chunks(batches):
        langs, rows, parts = chunk.column(1).to_pylist(), [], None
        for size, found, keys, fits in _phrases(chunk, longest):
            if size == 1:
                total = pa.table([chunk.column(1), np.bincount(found.text, minlength=len(langs))], ["lang", "words"]).group_by("lang").aggregate([("words", "sum")])
                rows += [(row["lang"], 0, 0, "", row["words_sum"]) for row in total.to_pylist()]
            places = np.flatnonzero(fits & _taken(keys, frequent))
            different, first = np.unique(keys[places], return_index=True)
            rows += [(langs[found.text[i]], size, key, found.phrase(i, size), 0) for key, i in zip(different.view(np.int64).tolist(), places[first].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["lang", "size", "key", "phrase", "words"])


def _with_names(dealt: DataFrame, totals: DataFrame, longest: int, slots: int, share: float, base: str) -> DataFrame:
    """The phrases of ``totals`` (key, f) as (lang, size, phrase, f), and as size 0 all words.

    A frequent phrase stands in nearly any part of the corpus. So names are looked for in a
    ``share`` of it first and then in ever larger ones, each time for the phrases without one only:
    that takes one pass over all texts, and a few rows for each phrase.
    """
    spark, first, last, rounds = dealt.sparkSession, 0.0, min(share, 1.0), []
    at = F.col("part") + F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) / F.lit(1 << 20)
    while first < 1:
        taken = totals.select("key").mapInArrow(lambda batches: _key_slots(batches, 8 * slots), "slot int")
        table = spark.sparkContext.broadcast(_table(taken, 8 * slots))
        folders = F.col("part").between(int(first * PARTS), int(last * PARTS))
        part = dealt.where(folders & (at >= first * PARTS) & (at < last * PARTS)).select("text", "lang")
        named = part.mapInArrow(lambda batches: _named(batches, table.value, longest), "lang string, size long, key long, phrase string, words long")
        named = named.groupBy("lang", "size", "key", "phrase").agg(F.sum("words").alias("words")).join(totals, "key", "left")
        named.where("size = 0 OR f IS NOT NULL").write.parquet(f"{base}/named-{len(rounds)}")
        rounds.append(spark.read.schema("key long, lang string, size long, phrase string, words long, f long").parquet(f"{base}/named-{len(rounds)}"))
        table.destroy()
        if last < 1:
            totals.join(rounds[-1].where("size > 0").select("key"), "key", "left_anti").write.parquet(f"{base}/unnamed-{len(rounds)}")
            totals = spark.read.schema("key long, f long").parquet(f"{base}/unnamed-{len(rounds)}")
        first, last = last, min(4 * last, 1.0)
    names = reduce(DataFrame.unionByName, rounds)
    words = names.where("size = 0").groupBy("lang", "size", "phrase").agg(F.sum("words").alias("f"))
    return names.where("size > 0").select("lang", "size", "phrase", "f").unionByName(words)


def frequent_phrases(docs: DataFrame, least: int, longest: int = 5, shards: int = 2, slots: int = 1 << 22, text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in the texts of a
    language: (lang, size, phrase, f), and as size 0 the number ``f`` of all its words.

    Words are separated by spaces and tabs, A-Z count as a-z, and no phrase reaches across a line
    break or one of ``.,;:!?``. Occurrences may overlap. A null language counts as ``und``.
    With more ``shards`` longer phrases are counted sooner, in more and smaller scans. ``slots``, a
    power of two, is the size in bytes of the table of frequent phrases.
    """
    if not 0 < shards <= PARTS:
        raise ValueError(f"the number of shards must be from 1 to {PARTS}")
    spark = docs.sparkSession
    rows = docs.select(F.col(text).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang"))
    base = new_work_path(spark, "phrases")
    path = f"{base}/shards"
    rows.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(PARTS))).write.partitionBy("part").parquet(path)
    dealt = spark.read.schema("text string, lang string, part long").parquet(path)
    size = dealt.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    slices = size // CHUNK_BYTES + 1

    frequent_since = np.full(slots, NEVER, np.uint8)
    counts = spark.createDataFrame([], COUNTS)
    scan = last = 0
    while scan < last + shards:
        table = spark.sparkContext.broadcast(frequent_since)
        found = dealt.where(F.col("part") % shards == scan % shards).select("text", "lang").mapInArrow(
            lambda batches: _counted(batches, scan, shards, table.value, longest, slices), COUNTS
        )
        together = counts.unionByName(found).groupBy("size", "since", "slice")
        together.applyInArrow(lambda part: _merged(part, scan, shards, least), COUNTS).write.parquet(f"{base}/counts-{scan}")
        counts = spark.read.schema(COUNTS).parquet(f"{base}/counts-{scan}")
        if scan:
            remove(spark, f"{base}/counts-{scan - 1}")
        shorter = counts.where(F.col("size") < longest).select("keys", "counts")
        found = _table(shorter.mapInArrow(lambda batches: _frequent_slots(batches, least, slots), "slot int"), slots)
        new = np.unpackbits(found, count=slots, bitorder="little").view(bool) & (frequent_since == NEVER)
        frequent_since = np.where(new, np.uint8(scan + 1), frequent_since)
        last = scan + 1 if new.any() else last
        table.destroy()
        scan += 1

    totals = counts.select("keys", "counts").mapInArrow(lambda batches: _frequent_rows(batches, least), "key long, f long")
    result = stored(_with_names(dealt, totals, longest, slots, CHUNK_BYTES / max(size, 1), base), "frequent_phrases")
    remove(spark, base)
    return result


def _joined_words(first, length):
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, covered: int = 100, top: int = 2000, **scan: Any) -> DataFrame:
    """The ``top`` phrases of two or more words of each language by how much more often they occur
    than their parts would together by chance: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times among ``n`` words is cut in two where
    ``floor(1000 * a * n / (l * r))`` is lowest, ``l`` and ``r`` being the counts of the two parts.
    A phrase is left out where a longer one that holds it makes up ``covered`` hundredths of its
    occurrences. Ties go to the more frequent phrase, then by its text. ``scan`` holds further
    arguments of :func:`frequent_phrases`.
    """
    frequent = frequent_phrases(docs, least, longest, **scan)
    phrases = frequent.where("size > 1").select("lang", "size", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda name, f: frequent.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cut = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), (F.col("size") - 1).cast("int"))).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", _joined_words(F.lit(1), F.col("k")).alias("left"), _joined_words(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    all_words = frequent.where("size = 0").select("lang", F.col("f").alias("n"))
    cut = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(all_words, "lang")
    cut = cut.withColumn("score", F.expr("CAST(a AS DECIMAL(18,0)) * 1000 * CAST(n AS DECIMAL(18,0)) DIV (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))"))
    scored = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    inside = phrases.where("size > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {covered} * a"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
