"""Word models and phrases against counts in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from runnel.llm import collocations, word_model, words

ODD_TEXTS = [None, "", " \t\n", "One", "x" * 300_000, "été ÉTÉ \x0bend", "a\ta  a\na"]


def made_up_texts(count: int, seed: int) -> list[str | None]:
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Sea", "sea", "hill,", "road.", "corn!"]
    fixed = ["the quick red fox", "as soon as", "North Sea oil, gas"]
    texts = [" ".join(draw.choice(fixed) if draw.random() < 0.2 else vocabulary[int(draw.paretovariate(0.7)) % 65] for _ in range(40)) for _ in range(count)]
    return [*texts, texts[0], texts[0], *ODD_TEXTS]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_word_scores_match_plain_counts(spark):
    texts = made_up_texts(150, 1)
    rows = [(i, t, None if i == 3 else i % 4 > 0, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learned boolean, score string")
    got = {r.doc_id: r for r in word_model.word_scores(docs, F.col("learned")).collect()}
    assert len(got) == len(rows)

    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for i, t, _, _ in rows}
    pairs = {i: list(zip([None, *t], t)) for i, t in tokens.items()}
    learned = [i for i, _, chosen, _ in rows if chosen]
    one, two = (Counter(x for i in learned for x in of[i]) for of in (tokens, pairs))
    total, different = sum(one.values()), len(one)

    rarity = lambda count, among: 1 + round(word_model.STEPS * math.log2(among / count)) if count else 0
    cells = Counter()
    for i in learned:
        own, own_pairs = Counter(tokens[i]), Counter(pairs[i])
        for before, word in pairs[i]:
            pair = two[before, word] - own_pairs[before, word]
            seen = max(one[before] - own[before], pair)
            cells[seen.bit_length(), rarity(pair, seen), rarity(one[word] - own[word], total - len(tokens[i]))] += 1
    table = pd.DataFrame([(*cell, n) for cell, n in sorted(cells.items())], columns=["bucket", "pair", "word", "tokens"])
    weights = word_model.fitted_weights(table, different)
    for i, of in tokens.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(of), sum(one[w] > 0 for w in of), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((one[w] + 1) / (total + different + 1)) for w in of))
        shares = [(two[v, w] / max(one[v], 1), one[w] / total, 1 / (different + 1), one[v].bit_length()) for v, w in pairs[i]]
        assert got[i].score == pytest.approx(sum(math.log10(np.dot(s[:3], weights[:, s[3]])) for s in shares))


def test_word_scores_without_documents_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    scored = {r.doc_id: r for r in word_model.word_scores(docs, F.lit(False)).collect()}
    assert scored[1].train_tokens == 0 and scored[1].n_tokens == 3 and scored[None].n_tokens == 1 and math.isfinite(scored[1].score)
    assert word_model.word_scores(docs.limit(0), F.lit(True)).count() == 0


def plain_collocations(rows: list[tuple[str | None, str | None]], least: int, longest: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            of.update(tuple(found[i : i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    result = []
    for lang, of in sorted(counts.items()):
        n = sum(f for phrase, f in of.items() if len(phrase) == 1)
        often = {p: f for p, f in of.items() if len(p) > 1 and f >= least}
        covered = {long[i : i + k] for long, f in often.items() for k in range(2, len(long)) for i in range(len(long) - k + 1) if f >= often.get(long[i : i + k], 1 << 60)}
        scored = []
        for phrase, a in often.items():
            score, k = min((1000 * a * n // (of[phrase[:k]] * of[phrase[k:]]), k) for k in range(1, len(phrase)))
            if phrase not in covered:
                scored.append((-score, -a, " ".join(phrase).encode(), of[phrase[:k]], of[phrase[k:]]))
        result += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored), 1)]
    return result


@pytest.mark.parametrize("slots", [1 << 24, 64])  # with 64 slots nearly every phrase shares one
def test_collocations_match_plain_counts(spark, monkeypatch, slots):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 3_000)  # so that names are looked for in several rounds
    rows = [(t, lang) for seed, lang in ((1, "en"), (2, None), (3, "de")) for t in made_up_texts(120, seed)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, f int").repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, least=20, slots=slots).collect()))
    assert got == sorted(plain_collocations(rows, 20, 5)) and len(got) > 30


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_packed_numbers_come_back():
    keys = words.mixed(np.arange(1000, dtype=np.uint64))
    assert (words.from_bytes(words.to_bytes(keys)) == keys).all()
    assert {int(k) for _, part in words.in_slices(np.sort(keys), 7) for k in keys[np.argsort(keys)][part]} == set(keys.tolist())


def test_table_of_slots_reaches_the_driver_as_bits(spark):
    from runnel.llm.collocations import _table

    taken = [0, 1, 4095, 32767, 32768, 65535, 65536, (1 << 18) - 1]
    bits = _table(spark.createDataFrame([(slot,) for slot in taken * 2], "slot int"), 1 << 18)
    assert len(bits) == 1 << 15 and np.flatnonzero(np.unpackbits(bits, bitorder="little")).tolist() == taken
    assert np.flatnonzero(np.unpackbits(_table(spark.createDataFrame([(9,)], "slot int"), 1 << 10), bitorder="little")).tolist() == [9]


def test_words_of_a_long_text_take_little_memory():
    import tracemalloc

    from runnel.llm.words import words

    text = pa.array(["ab" * 1000 + " "]).take(pa.array([0] * 3000))
    tracemalloc.start()
    found = words(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found.keys) == 3000 and len(set(found.keys.tolist())) == 1
    assert peak < 80 << 20
