"""Benchmark passages inside training texts: found by an FM-index of each shard of texts.

An item of a benchmark is searched as windows of consecutive words. Each task indexes the
texts it holds, leaving out runs of words too short or too foreign to hold any window, runs
all windows through the index together and merges the words they cover into spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.phrase_index import PhraseIndex
from runnel.session import stored

WINDOW = 10
# ASCII letters in lower case, digits, and every byte of other characters; the rest parts words
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
SHARD_WORDS = 4_000_000


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (in lower case), digits and any non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


@dataclass
class Phrases:
    """The distinct windows of a block of items, by length, and the items that hold them."""

    numbers: dict[bytes, int]
    windows: dict[int, np.ndarray]
    holders: dict[int, list[list[str]]]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], size: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        held: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, text in items:
            words = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
            length = min(size, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                held.setdefault(length, {}).setdefault(tuple(words[i : i + length]), set()).update([] if item is None else [item])
        return cls(numbers, {n: np.array(list(w), dtype=np.int64) for n, w in held.items()}, {n: [sorted(x) for x in w.values()] for n, w in held.items()})

    def occurrences(self, texts: list[list[bytes]]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(window length, window number, text number, first word) over tokenised texts."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        get = self.numbers.get
        words = np.fromiter((get(w, 0) for t in texts for w in t), dtype=np.int64, count=int(lengths.sum()))
        for length, windows in self.windows.items():
            used = np.zeros(len(self.numbers) + 1, dtype=bool)
            used[windows.ravel()] = True
            # runs of words that occur in windows of this length, cut where a text ends
            known = used[words]
            opens = known.copy()
            opens[1:] &= ~known[:-1]
            text_starts = starts[lengths > 0]
            opens[text_starts] = known[text_starts]
            first = np.flatnonzero(opens)
            stops = np.append(np.flatnonzero(~known), words.size)
            end = np.minimum(stops[np.searchsorted(stops, first)], np.append(first[1:], words.size))
            long_enough = end - first >= length
            first, size = first[long_enough], (end - first)[long_enough]
            if not first.size:
                continue
            # each run after a zero, with the place in the texts that each index position has
            offset = np.cumsum(size + 1) - size - 1
            place = np.arange(int((size + 1).sum())) - np.repeat(offset, size + 1) + np.repeat(first, size + 1) - 1
            runs = words[place]
            runs[offset] = 0
            window, at = PhraseIndex(runs, len(self.numbers)).find(windows)
            at = place[at]
            yield length, window, np.searchsorted(starts, at, side="right") - 1, at

    def hits(self, texts: list[list[bytes]]) -> tuple[list[list[list[int]]], list[list[str]]]:
        """For each text, merged spans [first word, end) and the sorted items found in it."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        edges = np.zeros(int(lengths.sum()) + 1, dtype=np.int64)
        items: list[set[str]] = [set() for _ in texts]
        for length, window, owner, at in self.occurrences(texts):
            np.add.at(edges, at, 1)
            np.add.at(edges, at + length, -1)
            for key in np.unique(owner * len(self.windows[length]) + window):
                text, number = divmod(int(key), len(self.windows[length]))
                items[text].update(self.holders[length][number])
        spans: list[list[list[int]]] = [[] for _ in texts]
        hit = np.concatenate([[0], (np.cumsum(edges[:-1]) > 0).astype(np.int8), [0]])
        for a, b in zip(np.flatnonzero(np.diff(hit) == 1), np.flatnonzero(np.diff(hit) == -1)):
            while a < b:  # a span that runs from one text into the next is cut between them
                text = int(np.searchsorted(starts, a, side="right")) - 1
                end = min(int(b), int(starts[text] + lengths[text]))
                spans[text].append([int(a - starts[text]), int(end - starts[text])])
                a = end
        return spans, [sorted(x) for x in items]


def _merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _shards(texts: list[str | None]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Tokenised texts in runs of about ``SHARD_WORDS`` words, with the number of the first."""
    start, held, shard = 0, 0, []
    for i, text in enumerate(texts):
        shard.append(words_of(text))
        held += len(shard[-1])
        if held >= SHARD_WORDS:
            yield start, shard
            start, held, shard = i + 1, 0, []
    if shard:
        yield start, shard


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of bounded size, one block at a time on the driver; one empty block
    without items."""
    block, held, first = [], 0, True
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1] or "")
        if held >= block_chars:
            yield block
            block, held, first = [], 0, False
    if block or first:
        yield block


def _each_block(docs: DataFrame, benchmark: DataFrame, window: int, block_chars: int, search: Callable[[DataFrame, Broadcast], DataFrame]) -> DataFrame:
    """``search`` over all texts for one block of items after the other; results are stored
    between blocks, so a task holds one block at a time."""
    for number, block in enumerate(_blocks(benchmark, block_chars)):
        docs = stored(docs, "decontaminate") if number else docs
        docs = search(docs, docs.sparkSession.sparkContext.broadcast(Phrases.of(block, window)))
    return docs


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = 20_000_000) -> DataFrame:
    """``docs`` with a column ``hits`` (n_words, spans, items); one of that name is replaced.

    ``spans`` are the merged ranges [first word, end) of ``text`` inside occurrences of item
    windows; ``items`` the ids, as sorted strings, of items with a window in the text. An item
    of fewer words than ``window`` is one window; items without words or a text match
    nothing, and those without an id give spans only. Null texts have no words. The benchmark goes over all texts in blocks of about
    ``block_chars`` characters.
    """

    def search(df: DataFrame, phrases: Broadcast) -> DataFrame:
        @F.pandas_udf("n_words long, spans array<array<bigint>>, items array<string>")
        def scan(text: pd.Series, known: pd.DataFrame) -> pd.DataFrame:
            counts, spans, names = [], [], []
            for start, texts in _shards(text.tolist()):
                new_spans, new_names = phrases.value.hits(texts)
                counts += map(len, texts)
                spans += [_merged([*map(list, old), *new]) for old, new in zip(known["spans"].iloc[start:], new_spans)]
                names += [sorted({*old, *new}) for old, new in zip(known["items"].iloc[start:], new_names)]
            return pd.DataFrame({"n_words": pd.Series(counts, dtype="int64"), "spans": spans, "items": names})

        return df.withColumn("hits", scan("text", "hits"))

    none = F.struct(
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<array<bigint>>").alias("spans"), F.array().cast("array<string>").alias("items")
    )
    return _each_block(docs.withColumn("hits", none), benchmark, window, block_chars, search)


_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _cut(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words of the spans and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at : places[first][0]].rstrip())
        at = places[end - 1][1]
    rest = text[at:].lstrip(" .,;:!?")
    return "\n".join(part for part in [*kept, rest] if part.strip())


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = 20_000_000) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; all other texts stay as they are.

    A text is searched again after a cut until no window is left, since a cut brings together
    words that stood apart. Windows that arise this way out of items of an earlier block
    (see ``benchmark_hits``) are not looked for again.
    """

    def search(df: DataFrame, phrases: Broadcast) -> DataFrame:
        @F.pandas_udf("string")
        def clean(text: pd.Series) -> pd.Series:
            texts = text.tolist()
            todo = list(range(len(texts)))
            while todo:
                found = []
                for start, words in _shards([texts[i] for i in todo]):
                    found += [(i, spans) for i, spans in zip(todo[start:], phrases.value.hits(words)[0]) if spans]
                for i, spans in found:
                    texts[i] = _cut(texts[i], spans)
                todo = [i for i, _ in found]
            return pd.Series(texts, dtype="object")

        return df.withColumn("text", clean("text"))

    return _each_block(docs, benchmark, window, block_chars, search)
