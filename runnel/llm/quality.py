"""Document quality from its lines: a conditional random field calls each line good or bad.

A line is described by its make-up (letters, capitals, symbols, repeated words, word and line
length) and by that of the lines around it. The probabilities that its lines are good, from
the forward-backward algorithm and weighted by line length, average to a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm import crf
from runnel.llm.chars import chunks, joined
from runnel.llm.samples import labelled_sample

BINS = 8
_UPPER, _LETTER, _DIGIT, _SPACE, _MARK = 1, 2, 4, 8, 16


def _character_classes() -> np.ndarray:
    """Bits per code point of the basic plane; later planes count as letters."""
    table = np.full(0x10001, _LETTER, dtype=np.uint8)
    for code in range(0x10000):
        c = chr(code)
        table[code] = (
            _LETTER | _UPPER * c.isupper() if c.isalpha() else _DIGIT if c.isdigit() else _SPACE if c.isspace() or code == 0 else 0 if c in ".,;:'\"?()-" else _MARK
        )
    return table


_CLASSES = _character_classes()


def _line_features(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number from 0 to BINS - 1 for each trait of the lines that begin at ``starts``."""
    kind = _CLASSES[np.minimum(codes, 0x10000)]
    count = lambda hit: np.add.reduceat(hit.astype(np.int64), starts)
    letters, size = count(kind & _LETTER > 0), count(codes != 10)
    # words: where they begin, which line they are in, and a hash of their characters
    inside = kind != _SPACE
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if begins.size:
        mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        place = np.arange(codes.size) - np.repeat(np.concatenate([[0], begins]), np.diff(np.concatenate([[0], begins, [codes.size]])))
        word = np.add.reduceat(np.where(inside, mixed * (2 * place.astype(np.uint64) + np.uint64(1)), np.uint64(0)), begins)
        line = np.searchsorted(starts, begins, side="right") - 1
        again = np.concatenate([[False], (word[1:] == word[:-1]) & (line[1:] == line[:-1])])
        words, repeats = np.bincount(line, minlength=starts.size), np.bincount(line, again, minlength=starts.size)
    else:
        words = repeats = np.zeros(starts.size)
    share = lambda part, whole: part / np.maximum(whole, 1)
    even = lambda x: np.minimum((x * BINS).astype(np.int64), BINS - 1)
    fine = lambda x: np.minimum(np.ceil(x * 40).astype(np.int64), BINS - 1)  # 0 is none, steps of 2.5 %
    return np.stack(
        [
            even(share(letters, size)),
            even(share(count(kind & _UPPER > 0), letters)),
            fine(share(count(kind == _MARK), size)),
            fine(share(count(kind == _DIGIT), size)),
            even(share(repeats, words)),
            np.minimum(share(size, words).astype(np.int64) // 2, BINS - 1),
            np.minimum(np.log2(size + 1).astype(np.int64), BINS - 1),
        ],
        axis=1,
    )


def _described(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every line (its own and its neighbours'), characters of every line
    (one at least), and lines per text. A text has one line at least."""
    codes, begins = joined([t + "\n" for t in texts], 0)
    starts = np.unique(np.concatenate([begins, np.flatnonzero(codes[:-1] == 10) + 1]))
    own = _line_features(codes, starts)
    first = np.isin(starts, begins)
    last = np.append(first[1:], True)
    outside = np.full_like(own[:1], BINS)
    before = np.where(first[:, None], outside, np.concatenate([outside, own[:-1]]))
    after = np.where(last[:, None], outside, np.concatenate([own[1:], outside]))
    traits = np.concatenate([own, before, after], axis=1)
    sizes = np.diff(starts, append=codes.size) - 1
    return (traits + np.arange(traits.shape[1]) * (BINS + 1)).astype(np.int16), np.maximum(sizes, 1), np.diff(np.flatnonzero(first), append=starts.size)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """The share of each text, by characters, in lines that are good."""
        texts, out = [t or "" for t in texts], []
        for start, stop in chunks(texts):
            features, sizes, lines = _described(texts[start:stop])
            good = crf.marginals(self.weights[features].sum(axis=1), lines, self.transitions)[:, 1]
            begins = np.cumsum(lines) - lines
            out.append(np.add.reduceat(good * sizes, begins) / np.add.reduceat(sizes, begins))
        return np.concatenate(out).clip(0, 1) if out else np.zeros(0)


def fit(texts: Sequence[str], good: Sequence[int], epochs: int = 60) -> QualityModel:
    """Train on texts whose lines all take the text's label."""
    size = 21 * (BINS + 1)
    if not len(texts):
        return QualityModel(np.zeros((size, 2)), np.zeros((2, 2)))
    parts = [_described(texts[start:stop]) for start, stop in chunks(texts)]
    features, lines = np.concatenate([p[0] for p in parts]), np.concatenate([p[2] for p in parts])

    def gather(by_item: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(features.ravel(), np.repeat(by_item[:, k], features.shape[1]), minlength=size) for k in (0, 1)], axis=1)

    batch = (lambda weights: weights[features].sum(axis=1), gather, lines, np.repeat(np.asarray(good, dtype=np.int64), lines))
    return QualityModel(*crf.fit([batch], size, 2, epochs))


def train(docs: DataFrame, labels: DataFrame, rows: int = 5_000, max_chars: int = 20_000) -> QualityModel:
    """Train on at most ``rows`` documents labelled in ``labels`` (doc_id, quality), and on at
    most ``max_chars`` characters of each."""
    sample = labelled_sample(docs, labels, "quality", rows, max_chars)
    return fit(sample["text"].tolist(), sample["label"].tolist())


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1. Null and empty texts count as one empty line."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()))

    return docs.withColumn(name, quality(F.col(text)))
