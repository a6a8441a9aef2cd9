"""Near-duplicate texts and embeddings against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import xxhash

from runnel.llm import embedding_dedup, simhash


def components(items, linked):
    label = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def made_up_texts() -> list[tuple[int, str | None]]:
    draw = random.Random(3)
    words = ["sea", "hill", "Corn", "river", "STONE", "bird", "été", "road"]
    base = [" ".join(draw.choices(words, k=60)) for _ in range(12)]
    near = [b + " end" for b in base]
    return list(enumerate([*base, *near, base[0], None, "", " \t\n", "one", "ONE", "one two three", "x" * 50_000]))


def test_components_match_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.simhash_components(docs).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in got.items()}
    assert prints == {i: simhash.text_fingerprint(t, 4) % 2**64 for i, t in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == components(prints, linked)
    kept = simhash.keep_one_per_component(docs.unionByName(docs)).collect()  # every row twice
    assert sorted(r.doc_id for r in kept) == sorted({r.component_id for r in got.values()})
    assert set(kept[0].asDict()) == {"doc_id", "text", "fingerprint"} and kept[0].fingerprint == "extra"


def test_rows_without_ids_keep_one_of_each(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (7, "other words"), (None, "other words")], "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_one_per_component(docs).collect()), key=str) == [(7, "other words"), (None, "a b c")]


def test_near_pairs_skip_no_tile_with_a_link():
    draw = np.random.default_rng(1)
    left = draw.integers(0, 2**63, 3_000, dtype=np.uint64)
    right = left[:2_500] ^ (np.uint64(1) << draw.integers(0, 64, 2_500, dtype=np.uint64))
    found = {(int(x), int(y)) for a, b in simhash.near_pairs(left, right, 4) for x, y in zip(a, b)}
    assert {(i, i) for i in range(2_500)} <= found


def test_only_fingerprints_of_close_bit_counts_are_compared(monkeypatch):
    draw = np.random.default_rng(2)
    left, right = (draw.integers(0, 2**64, 3_000, dtype=np.uint64) for _ in range(2))
    right[:900] = left[:900] ^ (np.uint64(7) << draw.integers(0, 62, 900, dtype=np.uint64))
    right[900:1_000], left[2_000:2_300] = left[0], left[1]  # many equal ones
    apart = np.bitwise_count(left[:, None] ^ right)
    compared, count = [], np.bitwise_count
    monkeypatch.setattr(np, "bitwise_count", lambda x: compared.append(x.size) or count(x))
    for radius in (0, 4, 64):
        compared.clear()
        found = [(int(x), int(y)) for a, b in simhash.near_pairs(left, right, radius) for x, y in zip(a, b)]
        assert len(found) == len(set(found)) and sorted(found) == list(map(tuple, np.argwhere(apart <= radius).tolist()))
        assert radius > 4 or sum(compared) < apart.size / 5


def test_fingerprint_is_the_majority_of_shingle_hashes():
    texts = ["a", "A b\tc", "a b c d", "a b c d e", " É  é\x1cx\nB\x0bC d\r\n", "w " * 9 + "v u", "\ud800 a b c d"]
    for text in texts:
        words = bytes(text, "utf-8", "surrogatepass").lower().split()
        for size in (1, 4):
            hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(max(len(words) - size, 0) + 1)]
            want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
            assert simhash.text_fingerprint(text, size) % 2**64 == want
    assert [simhash.text_fingerprint(text, 4) for text in (None, "", " \n")] == [0, 0, 0]


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(60, 32))
    vectors = np.concatenate([centres, centres[:20] + draw.normal(size=(20, 32)) * 0.1, centres[:5], centres[:5] * 3]).astype(np.float32)
    odd = [None, [], [0.0] * 32, [math.nan] * 32, [math.inf] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in embedding_dedup.embedding_components(df).collect()}
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    true = near.sum() - len(near)
    found = sum(r.n_links for r in got.values())
    assert 0.9 * true <= found <= true
    assert all(got[i].n_links <= near[i].sum() - 1 for i in range(len(vectors)))
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].component_id == 1000 + i for i in range(len(odd)))
    assert len(got) == len(rows)


def test_similar_embeddings_share_filters_at_any_table_size():
    draw = np.random.default_rng(8)
    for size in (5, 64):
        a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in draw.normal(size=(2, 1_000, size)))
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b = 0.9 * a + 0.19**0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
        for vectors in (500, 20_000, 200_000, 2_000_000, 20_000_000):
            caps = embedding_dedup.CapFilters.for_size(vectors, size, 0.9)
            assert caps.shared(a, b).mean() >= 0.97, (vectors, size)


def test_small_tables_are_joined_on_filters_too(spark):
    draw = np.random.default_rng(10)
    vectors = draw.normal(size=(500, 64))
    vectors[250:] = vectors[:250] + draw.normal(size=(250, 64)) * 0.3
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert embedding_dedup.CapFilters.for_size(500, 64, 0.9).codes > 0
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embedding_dedup.embedding_components(df).collect()}
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert all(got[i] <= want[i] for i in range(500)) and sum(got.values()) >= 0.98 * want.sum() > 200


def test_embeddings_of_few_dimensions_link(spark):
    vectors = np.random.default_rng(9).normal(size=(300, 3))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    got = {r.vec_id: r.n_links for r in embedding_dedup.embedding_components(df).collect()}
    assert [got[i] for i in range(300)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_a_pair_counts_in_the_first_filter_it_shares():
    earlier = embedding_dedup._in_columns(pa.array([[], [3], [1, 3, 5], [4, 5], [2, 6]], pa.list_(pa.int64())))
    a, b = np.array([0, 0, 1, 1, 2, 2, 3]), np.array([0, 4, 2, 3, 3, 4, 4])
    assert embedding_dedup._none_shared(earlier, a, b).tolist() == [0, 1, 3, 5, 6]
    unit = np.eye(64)[:50] * 0.8 + 0.075
    row, number = embedding_dedup.CapFilters.for_size(500, 64, 0.9).of(unit / np.linalg.norm(unit, axis=1, keepdims=True))
    assert len(row) > 50 and (np.diff(row * (number.max() + 1) + number) > 0).all()


def test_equal_embeddings_and_rows_without_ids(spark):
    one, near, other = [1.0, 0.0, 0.0, 0.0, 0.2], [1.0, 0.0, 0.0, 0.0, 0.21], [0.0, 1.0, -0.0, 0.0, 0.0]
    rows = [(4, one), (4, one), (None, one), (3, near), (None, other), (None, [-1.0] * 5), (9, [0.0, 1.0, 0.0, 0.0, 0.0]), (8, None), (None, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, embedding_dedup.embedding_components(df).collect()), key=str)
    want = [(4, 3, 3, False), (4, 3, 3, False), (None, 3, 3, True), (3, 3, 3, True), (None, 1, 9, True), (None, 0, None, True), (9, 1, 9, True), (8, 0, 8, True), (None, 0, None, True)]
    assert got == sorted(want, key=str)


def test_empty_tables(spark):
    assert simhash.simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert embedding_dedup.embedding_components(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
