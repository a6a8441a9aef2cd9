"""Vector codes against the same rounds in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest

from runnel.llm import queries, vector_codes


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int) -> tuple[list, dict[int, tuple[str, int]]]:
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else entry for m, entry in zip(members, book)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}


@pytest.mark.parametrize("rows, partitions", [(400, 5), (7, 3), (1, 1)])
def test_codes_match_plain_rounds(spark, rows, partitions):
    draw = np.random.default_rng(rows)
    vectors = {i: (draw.normal(size=16) * [3] * 16).astype(np.float32).tolist() for i in range(rows)}
    vectors |= {rows + i: vectors[0] for i in range(rows)}  # one vector makes up half the table
    odd = [None, [None] + [1.0] * 15, [math.nan] * 16, [-math.inf] + [0.0] * 15, []]
    table = [(i, v, "extra") for i, v in [*vectors.items(), *((-1 - i, v) for i, v in enumerate(odd))]]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, code string").repartition(partitions)
    books = vector_codes.learn(df, "embedding", "vec_id", parts=4, entries=8, rounds=5)
    want_books, want = plain_codes(vectors, 4, 8, 5)
    assert books.entries.tolist() == want_books
    coded = vector_codes.with_codes(df, books, "embedding").collect()
    assert {r.vec_id: tuple(r.codes) for r in coded} == want and len(coded) == len(want)
    assert {r.code for r in coded} == {"extra"}


def test_members_stay_in_as_many_partitions(spark):
    vectors = np.random.default_rng(4).normal(size=(300, 8))
    df = spark.createDataFrame([(v.tolist(),) for v in vectors], "vector array<double>").repartition(4)
    books = vector_codes.Codebooks(np.random.default_rng(5).integers(-4096, 4096, (2, 6, 4)), 4096)
    owners = vector_codes._Owners(6, 4)
    members = vector_codes._first_members(df, books, owners).partitionBy(4, int)
    moved = vector_codes._reassigned(members, books.entries + 500, owners, 4)
    assert moved.getNumPartitions() == 4
    assert all(owner % 4 == i for i, part in enumerate(moved.glom().collect()) for owner, _ in part)
    assert vector_codes._sums(moved, books.entries.shape, owners)[:, :, -1].sum(axis=1).tolist() == [300, 300]


def test_vectors_that_cannot_be_coded(spark):
    empty = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>")
    assert vector_codes.learn(empty, "embedding", "vec_id") is None
    assert vector_codes.learn(empty.limit(0), "embedding", "vec_id") is None
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.learn(spark.createDataFrame([(1, [1.0] * 6)], "vec_id long, embedding array<float>"), "embedding", "vec_id")


def test_errors_add_up_over_equal_labels(spark, scratch):
    rows = [(i, [float(i % 7 + j) for j in range(64)], None if i % 3 else i % 2) for i in range(60)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    got = {r.vec_id: r for r in queries.embedding_codes(spark, scratch).collect()}
    assert len(got) == 60
    for i, _, label in rows:
        assert got[i].label_error == sum(got[j].error for j, _, other in rows if other == label)
