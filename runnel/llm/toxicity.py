"""Toxicity of texts: a linear classifier over character n-grams, scaled by naive Bayes.

Each hashed n-gram that occurs in a text counts once, with the value of its naive Bayes
log-count ratio between toxic and other texts; logistic regression learns how much of each
ratio to believe. N-grams whose counts do not differ clearly between the classes are left
out, so long clean texts do not gather noise. Scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.chars import chunks, gram_buckets, joined
from runnel.llm.samples import labelled_sample

SIZES = (3, 4, 5)
BITS = 20


def _folded(texts: Sequence[str | None]) -> list[str]:
    return [t.lower() if t else "" for t in texts]


def _present(texts: list[str], wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of the distinct n-grams of each text, for a chunk at a time;
    only of buckets where ``wanted`` is true, if given."""
    for start, stop in chunks(texts):
        codes, begins = joined(texts[start:stop], SIZES[-1])
        # an n-gram belongs to the text it starts in, or in whose leading gap it starts
        owner = np.repeat(np.arange(stop - start), np.diff(begins - SIZES[-1], append=codes.size))
        keys = []
        for buckets in gram_buckets(codes, SIZES, BITS):
            at = np.flatnonzero(wanted[buckets]) if wanted is not None else np.arange(buckets.size)
            keys.append((owner[at] << BITS) | buckets[at])
        found = np.concatenate(keys)
        found.sort()
        found = found[np.diff(found, prepend=-1) != 0]
        yield start + (found >> BITS), found & ((1 << BITS) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` by n-gram bucket and ``bias`` of the log odds that a text is toxic."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        texts = _folded(texts)
        odds = np.full(len(texts), self.bias)
        for owner, bucket in _present(texts, self.weights != 0):
            np.add.at(odds, owner, self.weights[bucket])
        return 1 / (1 + np.exp(-odds.clip(-50, 50)))


def fit(texts: Sequence[str], toxic: Sequence[int], smoothing: float = 0.5, least_chi2: float = 12.0, ridge: float = 1e-3) -> ToxicityModel:
    """Train on labelled texts. With one class only, every text scores that class's share; with no
    texts at all nothing is known to be toxic, and every text scores about 0."""
    if not len(texts):
        return ToxicityModel(np.zeros(1 << BITS, dtype=np.float32), -50.0)
    texts, toxic = _folded(texts), np.asarray(toxic, dtype=np.float64)
    size, n_toxic = 1 << BITS, toxic.sum()
    n_clean = len(texts) - n_toxic
    base = float(np.log((n_toxic + smoothing) / (n_clean + smoothing)))
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(size, dtype=np.float32), base)
    in_toxic, in_all = np.zeros(size), np.zeros(size)
    for owner, bucket in _present(texts):
        in_toxic += np.bincount(bucket, toxic[owner], minlength=size)
        in_all += np.bincount(bucket, minlength=size)
    in_clean = in_all - in_toxic
    ratio = np.log((in_toxic + smoothing) / (n_toxic + 2 * smoothing)) - np.log((in_clean + smoothing) / (n_clean + 2 * smoothing))
    cross = in_toxic * (n_clean - in_clean) - in_clean * (n_toxic - in_toxic)
    chi2 = cross**2 * len(texts) / np.maximum(n_toxic * n_clean * in_all * (len(texts) - in_all), 1)
    clear = (chi2 >= least_chi2) & (in_all >= 3)

    number, value = (np.cumsum(clear) - 1).astype(np.int32), ratio[clear]
    kept = [(owner.astype(np.int32), number[bucket]) for owner, bucket in _present(texts, clear)]
    owner, column = (np.concatenate(x) for x in zip(*kept))
    del kept
    trust, bias = np.zeros(int(clear.sum())), base
    # accelerated gradient descent on the mean logistic loss
    spread = np.bincount(owner, (value**2)[column], minlength=len(texts)).mean() + 1
    step, bias_step = 2 / spread, 2.0  # as if the bias had a feature as large as all others together
    ahead, ahead_bias, last, last_bias = trust, bias, trust, bias
    for turn in range(1, 401):
        odds = ahead_bias + np.bincount(owner, (value * ahead)[column], minlength=len(texts))
        error = 1 / (1 + np.exp(-odds.clip(-50, 50))) - toxic
        slope = value * np.bincount(column, error[owner], minlength=trust.size) / len(texts) + ridge * ahead
        trust, bias = ahead - step * slope, ahead_bias - bias_step * error.mean()
        pace = turn / (turn + 3)
        ahead, ahead_bias = trust + pace * (trust - last), bias + pace * (bias - last_bias)
        last, last_bias = trust, bias
    weights = np.zeros(size, dtype=np.float32)
    weights[clear] = trust * value
    return ToxicityModel(weights, float(bias))


def train(docs: DataFrame, labels: DataFrame, rows: int = 8_000, max_chars: int = 20_000) -> ToxicityModel:
    """Train on at most ``rows`` documents labelled in ``labels`` (doc_id, toxic), and on at most
    ``max_chars`` characters of each."""
    sample = labelled_sample(docs, labels, "toxic", rows, max_chars)
    return fit(sample["text"].tolist(), sample["label"].tolist())


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic. Null and empty texts score the
    probability of a text without known n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.tolist()))

    return docs.withColumn(name, toxicity(F.col(text)))
