"""The language of texts, and of each word in texts that switch between languages.

A linear-chain conditional random field labels every word. A word is described by its
character n-grams, which at its ends are its affixes, and by the word itself where training
met it (a lexicon). Transitions are learned on texts spliced from stretches of several
languages. The word probabilities, weighted by word length, add up to a text's language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm import crf
from runnel.llm.chars import chunks, joined
from runnel.llm.samples import labelled_sample

UNKNOWN = "und"
BITS = 16
SPLICED = 8  # stretches of a training sequence


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


@dataclass(frozen=True)
class Words:
    """The words (runs of letters) of some texts: buckets of the n-grams around each letter,
    the first letter of each word among all letters, and the bucket of each whole word."""

    grams: np.ndarray
    first: np.ndarray
    whole: np.ndarray
    at: np.ndarray  # where each word begins in the joined texts
    sizes: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> Words:
        letter = _letters()[codes]
        letter[[0, -1]] = False
        codes = np.where(letter, codes, np.uint32(32)).astype(np.uint32)
        place = np.flatnonzero(letter)
        first = np.flatnonzero(~letter[place - 1])
        mix = lambda h: ((h ^ (h >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        here, after = codes[place], codes[place + 1]
        pair = here * np.uint32(0x01000193) + after
        triple = (codes[place - 1] * np.uint32(0x01000193) + here) * np.uint32(0x01000193) + after
        grams = np.stack([mix(pair), mix(triple) + np.uint32(1 << BITS)], axis=1)
        sizes = np.diff(first, append=place.size)
        nth = (np.arange(place.size) - np.repeat(first, sizes)).astype(np.uint32)
        spelled = (here ^ (here << np.uint32(7))) * (nth * np.uint32(0x85EBCA6A) + np.uint32(0xC2B2AE35))
        whole = np.add.reduceat(spelled, first) if first.size else spelled
        return cls(grams, first, mix(whole.astype(np.uint32)) + np.uint32(2 << BITS), place[first], sizes)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        if not self.first.size:
            return np.zeros((0, weights.shape[1]))
        by_letter = weights[self.grams[:, 0]] + weights[self.grams[:, 1]]
        return np.add.reduceat(by_letter, self.first, axis=0) + weights[self.whole]

    def gather(self, by_word: np.ndarray) -> np.ndarray:
        """Sums over words of ``by_word`` for each feature: the slope of the feature weights."""
        out = np.empty((3 << BITS, by_word.shape[1]))
        for k, column in enumerate(by_word.T):
            by_letter = np.repeat(column, self.sizes)
            out[:, k] = np.bincount(self.whole, column, minlength=3 << BITS)
            for grams in self.grams.T:
                out[:, k] += np.bincount(grams, by_letter, minlength=3 << BITS)
        return out


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def _labelled(self, texts: list[str]) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray, np.ndarray]]:
        for start, stop in chunks(texts, 8_000_000 // max(len(self.languages), 4)):
            codes, begins = joined([t.lower() for t in texts[start:stop]], 1)
            words = Words.of(codes)
            owner = np.searchsorted(begins, words.at, side="right") - 1
            counts = np.bincount(owner, minlength=stop - start)
            yield start, words, owner, begins, crf.marginals(words.scores(self.weights), counts, self.transitions)

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The language with the largest share of each text's letters, and that share."""
        texts = [t or "" for t in texts]
        names, shares = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, shares
        for start, words, owner, begins, chance in self._labelled(texts):
            total = np.bincount(owner, words.sizes, minlength=begins.size)
            parts = np.stack([np.bincount(owner, words.sizes * c, minlength=begins.size) for c in chance.T], axis=1)
            best = parts.argmax(axis=1)
            for i in np.flatnonzero(total):
                names[start + i] = self.languages[best[i]]
                shares[start + i] = min(parts[i, best[i]] / total[i], 1.0)
        return names, shares

    def word_languages(self, text: str) -> list[str]:
        """The likeliest language of each word (run of letters) of one text, in order."""
        return [self.languages[k] for _, _, _, _, chance in self._labelled([text]) for k in chance.argmax(axis=1)]


def fit(texts: Sequence[str], languages: Sequence[str], epochs: int = 4, seed: int = 7) -> LanguageModel:
    """Train on texts of one known language each, spliced into texts that switch."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((3 << BITS, 0)), np.zeros((0, 0)))
    draw, stretches = np.random.default_rng(seed), []
    for text, language in zip(texts, languages):
        words, at = text.lower().split(), 0
        while at < len(words):
            size = int(draw.integers(3, 60))
            stretches.append((" ".join(words[at : at + size]), names.index(language)))
            at += size
    stretches = [stretches[i] for i in draw.permutation(len(stretches))]
    batches = []
    for start in range(0, len(stretches), SPLICED * 256):
        part = stretches[start : start + SPLICED * 256]
        codes, begins = joined([t for t, _ in part], 1)
        words = Words.of(codes)
        owner = np.searchsorted(begins, words.at, side="right") - 1
        if owner.size:
            labels = np.array([k for _, k in part])[owner]
            batches.append((words.scores, words.gather, np.bincount(owner // SPLICED), labels))
    weights, moves = crf.fit(batches, 3 << BITS, len(names), epochs)
    return LanguageModel(names, weights.astype(np.float32), moves)


def train(docs: DataFrame, labels: DataFrame, rows: int = 2_000, max_chars: int = 20_000) -> LanguageModel:
    """Train on at most ``rows`` documents with a language in ``labels`` (doc_id, lang), and
    on at most ``max_chars`` characters of each. Languages take turns, so rare ones are learned too."""
    sample = labelled_sample(docs, labels, "lang", rows, max_chars, balanced=True)
    return fit(sample["text"].tolist(), sample["label"].tolist())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with a struct (lang, score). Null texts and texts without letters are ``und``
    with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = shared.value.predict(texts.tolist())
            yield pd.DataFrame({"lang": names, "score": scores})

    return docs.withColumn(name, language(F.col(text)))
