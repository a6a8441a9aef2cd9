"""A word bigram model by deleted interpolation, over counts of a whole corpus.

The probability of a word after another mixes the shares seen in the corpus of the pair, of the
word alone, and of any word. How much each counts depends on how often the word before was seen.
These weights are learned by expectation-maximisation on documents whose own words are taken out
of the counts.

Documents are dealt into blocks. A block asks for the corpus counts of the words and pairs it
holds, each once; the tasks that own a range of the hashes add up and answer. So what crosses the
network are packed arrays, no task holds more than a block or a range, and a word that fills a
third of the corpus is one number a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.llm.words import from_bytes, in_slices, mixed, summed, to_bytes, words
from runnel.session import stored

BLOCK_BYTES = 8 << 20
STEPS = 8  # of a share's logarithm to base 2, when held-out counts are gathered
END = np.uint64(0x5851F42D4C957F2D)


@dataclass
class _Tokens:
    """The words of the documents of a block and an end after each document. The pair of a first
    word is with the end of a document."""

    word: np.ndarray
    pair: np.ndarray
    before: np.ndarray
    doc: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        found = words(texts)
        ends = np.searchsorted(found.text, np.arange(len(texts)), "right")
        word = np.insert(found.keys, ends, END)
        doc = np.insert(found.text, ends, np.arange(len(texts)))
        before = np.concatenate([word[:0], [END], word[:-1]]).astype(np.uint64)[: len(word)]
        return cls(word, mixed(before * np.uint64(3) + word), before, doc)


@dataclass
class _Counts:
    """Corpus counts for each token of a block: of its word, of its pair, and of the word before."""

    word: np.ndarray
    pair: np.ndarray
    before: np.ndarray


def _asked(block: pa.Table, slices: int) -> pa.Table:
    """A block's words and pairs with their counts in its documents that are learned from."""
    texts = block["text"].combine_chunks()
    tokens = _Tokens.of(texts)
    learned = block["learned"].to_numpy()[tokens.doc].astype(np.int64)
    rows = []
    for size, keys in ((1, tokens.word), (2, tokens.pair)):
        keys, counts = summed(keys, learned)
        rows += [(size, i, block["block"][0].as_py(), to_bytes(keys[part]), to_bytes(counts[part])) for i, part in in_slices(keys, slices)]
    return pa.table([pa.array(column) for column in zip(*rows)], ["size", "slice", "block", "keys", "counts"])


def _answered(asked: pa.Table) -> pa.Table:
    """For each block that asked, the sums over all blocks; with the first, what they come to."""
    keys = [from_bytes(k) for k in asked["keys"].to_pylist()]
    total_of, totals = summed(np.concatenate(keys), np.concatenate([from_bytes(c, np.int64) for c in asked["counts"].to_pylist()]))
    answers = [to_bytes(totals[np.searchsorted(total_of, k)]) for k in keys]
    rest = np.zeros(len(keys) - 1, np.int64)
    tokens, different = np.append(totals.sum(), rest), np.append((totals > 0).sum(), rest)
    return pa.table([asked["size"], asked["slice"], asked["block"], pa.array(answers), tokens, different], ["size", "slice", "block", "counts", "tokens", "different"])


def _with_counts(block: pa.Table, answers: pa.Table) -> tuple[_Tokens, _Counts]:
    tokens = _Tokens.of(block["text"].combine_chunks())
    answers = answers.sort_by([("size", "ascending"), ("slice", "ascending")])
    sizes = answers["size"].to_numpy()
    one, two = (np.concatenate([from_bytes(c, np.int64) for c in answers["counts"].filter(pa.array(sizes == size)).to_pylist()]) for size in (1, 2))
    word, place = np.unique(tokens.word, return_inverse=True)
    _, pair = np.unique(tokens.pair, return_inverse=True)
    before = np.concatenate([[np.searchsorted(word, END)], place[:-1]]).astype(np.int64)
    return tokens, _Counts(one[place], two[pair], one[before])


def _in_own_document(doc: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often the key of each token occurs in the token's own document."""
    both = mixed(keys + doc.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    _, place, counts = np.unique(both, return_inverse=True, return_counts=True)
    return counts[place]


def _rarity(count: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The share ``count / among`` as a small number: 0 for none, more for rarer."""
    share = np.log2(np.maximum(among, 1) / np.maximum(count, 1))
    return np.where(count > 0, 1 + np.rint(STEPS * share), 0).astype(np.int64)


def _held_out(block: pa.Table, answers: pa.Table, total: int) -> pa.Table:
    """Tokens of the documents that are learned from, counted by how often the word before was
    seen in other documents and by the shares there of the pair and of the word."""
    tokens, counts = _with_counts(block, answers)
    kept = block["learned"].to_numpy()[tokens.doc]
    doc, length = tokens.doc[kept], np.bincount(tokens.doc, minlength=block.num_rows)
    word = counts.word[kept] - _in_own_document(doc, tokens.word[kept])
    pair = counts.pair[kept] - _in_own_document(doc, tokens.pair[kept])
    own_before = _in_own_document(doc, tokens.before[kept])
    before = np.maximum(counts.before[kept] - own_before, pair)
    cells = pd.DataFrame({"bucket": _bucket(before), "pair": _rarity(pair, before), "word": _rarity(word, total - length[doc])})
    return pa.Table.from_pandas(cells.groupby(["bucket", "pair", "word"]).size().rename("tokens").reset_index(), preserve_index=False)


def _bucket(before: np.ndarray) -> np.ndarray:
    """A number for how often a word was seen: 0 for never, then one for each doubling."""
    return np.frexp(before.astype(np.float64))[1].astype(np.int64)


def fitted_weights(cells: pd.DataFrame, different: int, rounds: int = 200) -> np.ndarray:
    """For each bucket the weights of the pair's share, the word's share and any word.

    ``cells`` holds held-out tokens counted by (bucket, pair, word). A bucket that no held-out
    token fell into takes the weights of the one below. No weight is zero, so that nothing is
    impossible.
    """
    shares = np.stack([np.where(cells[c] > 0, 2.0 ** (-(cells[c] - 1) / STEPS), 0) for c in ("pair", "word")] + [np.full(len(cells), 1 / (different + 1))])
    bucket, tokens = cells["bucket"].to_numpy(), cells["tokens"].to_numpy(np.float64)
    weights = np.full((3, 65), 1 / 3)
    for _ in range(rounds):
        mixture = weights[:, bucket] * shares
        part = tokens * mixture / mixture.sum(axis=0)
        weights = np.stack([np.bincount(bucket, p, minlength=65) for p in part]) + 0.1
        weights /= weights.sum(axis=0)
    seen = np.isin(np.arange(65), bucket)
    below = np.maximum.accumulate(np.where(seen, np.arange(65), -1))
    return np.where(below >= 0, weights[:, below], 1 / 3)


def _scored(block: pa.Table, answers: pa.Table, weights: np.ndarray, total: int, different: int) -> pa.Table:
    tokens, counts = _with_counts(block, answers)
    chance = np.stack([counts.pair / np.maximum(counts.before, 1), counts.word / max(total, 1), np.full(len(tokens.doc), 1 / (different + 1))])
    model = np.log10((weights[:, _bucket(counts.before)] * chance).sum(axis=0))
    base = np.log10((counts.word + 1) / (total + different + 1))
    docs = lambda values=None: np.bincount(tokens.doc, values, minlength=block.num_rows)
    return pa.table(
        [block["id"], docs().astype(np.int64), docs(counts.word > 0).astype(np.int64), docs(base), docs(model)],
        ["id", "n_tokens", "n_known", "base_score", "score"],
    )


def word_scores(docs: DataFrame, learned: Column, doc_id: str = "doc_id", text: str = "text", held_out_share: int = 8) -> DataFrame:
    """log10 probabilities of all texts, by counts over the documents where ``learned`` is true.

    Returns a row per row of ``docs``: its ``doc_id``, n_tokens (words and one end), n_known
    (those that occur in the learned documents), train_tokens (tokens there), base_score (words
    on their own, with one added to each count) and score (the model's). Null texts count as
    empty, a null ``learned`` as false. Without learned documents every word is as likely.
    Weights are learned from one in ``held_out_share`` blocks of documents.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0)) + F.count("*")).first()[0]
    blocks = size // BLOCK_BYTES + 1
    rows = docs.select(
        F.col(doc_id).alias("id"),
        F.col(text).alias("text"),
        F.coalesce(learned, F.lit(False)).alias("learned"),
        F.pmod(F.xxhash64(F.col(doc_id).cast("string"), F.octet_length(text)), F.lit(blocks)).alias("block"),
    )
    asked = rows.groupBy("block").applyInArrow(lambda block: _asked(block, blocks), "size long, slice long, block long, keys binary, counts binary")
    answers = stored(asked.groupBy("size", "slice").applyInArrow(_answered, "size long, slice long, block long, counts binary, tokens long, different long"), "word_counts")
    total, different = answers.where("size = 1").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("different"), F.lit(0))).first()
    answers = answers.select("size", "slice", "block", "counts")

    together = lambda some: rows.where(some).groupBy("block").cogroup(answers.where(some).groupBy("block"))
    held_out = together(F.col("block") % held_out_share == 0).applyInArrow(
        lambda block, counts: _held_out(block, counts, total), "bucket long, pair long, word long, tokens long"
    )
    cells = held_out.groupBy("bucket", "pair", "word").agg(F.sum("tokens").alias("tokens")).toPandas()  # at most 65 buckets of shares in eighths
    weights = fitted_weights(cells.sort_values(["bucket", "pair", "word"]), different)
    id_type = docs.schema[doc_id].dataType.simpleString()
    scored = together(F.lit(True)).applyInArrow(
        lambda block, counts: _scored(block, counts, weights, total, different),
        f"id {id_type}, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select(F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
