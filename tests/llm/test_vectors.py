"""The vector operators against plain versions in whole numbers, over small rows made up for the test."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import clusters, codes, search
from ordermart.llm.groups import join_groups

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, near int, n int, cluster string, distance int, block int, rank int"
RNG = np.random.default_rng(5)
CENTRES = RNG.normal(0, 0.1, (6, 16))
VECTORS = [[float(np.float32(x)) for x in CENTRES[i % 6] + RNG.normal(0, 0.03, 16)] for i in range(240)]
VECTORS[30:60] = [VECTORS[3]] * 30  # many equal ones
VECTORS[100] = [-x for x in VECTORS[3]]
ODD = [None, [None, *VECTORS[0][1:]], [float("nan"), *VECTORS[0][1:]], [float("inf"), *VECTORS[0][1:]], [-float("inf"), *VECTORS[0][1:]]]


def whole(vector, scale):
    return [math.floor(x * scale) for x in vector]


@pytest.fixture(scope="module")
def frame(spark):
    label = lambda i: None if i % 7 == 0 else i % 3
    rows = [(i, vector, label(i), "x", 1, 2, "y", 3, 4, 5) for i, vector in enumerate([*VECTORS, *ODD])]
    return spark.createDataFrame([*rows, (None, VECTORS[0], *rows[0][2:])], SCHEMA).repartition(5)


@pytest.mark.parametrize("slices,block,pack", [(6, 16384, 4096), (2, 70, 3), (12, 1000, 5)])
def test_best_products_are_exact(frame, monkeypatch, slices, block, pack):
    monkeypatch.setattr(search, "SLICES", slices)
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "PACK", pack)
    values = [whole(v, 256) for v in VECTORS]
    expected = set()
    for query in range(0, len(values), 10):
        scores = sorted((-sum(a * b for a, b in zip(values[query], other)), i) for i, other in enumerate(values) if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    found = [tuple(row) for row in search.top_products(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_few_and_uneven_vectors_can_be_searched(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.5], 0), (1, [2.0], 0), (2, [], 0)], "vec_id long, embedding array<double>, label int")
    found = search.top_products(rows, F.col("vec_id") == 0, scale=2).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 8), (0, 2, 2, 0)]


def plain_codes(vectors, positions, size, rounds):
    width = len(vectors[0]) // positions
    parts = [[v[p * width : (p + 1) * width] for v in vectors] for p in range(positions)]
    books, codes_, errors = [], [], [0] * len(vectors)
    for own in parts:
        book = own[:size]
        for number in range(rounds + 1):
            near = [min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book)) for part in own]
            if number < rounds:
                for i in range(len(book)):
                    mine = [part for part, (_, at) in zip(own, near) if at == i]
                    if mine:
                        book = [*book[:i], [sum(c) // len(mine) for c in zip(*mine)], *book[i + 1 :]]
        books += [x for entry in book for x in entry]
        codes_.append([i for _, i in near])
        errors = [e + d for e, (d, _) in zip(errors, near)]
    return ["".join(f"{i:02x}" for i in code) for code in zip(*codes_)], errors, hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


@pytest.mark.parametrize("size,rounds", [(16, 6), (40, 9), (3, 1)])
def test_codes_equal_those_of_plain_rounds(frame, size, rounds):
    expected, errors, digest = plain_codes([whole(v, 4096) for v in VECTORS], 4, size, rounds)
    by_label = defaultdict(int)
    for i, error in enumerate(errors):
        by_label[None if i % 7 == 0 else i % 3] += error
    found = {row.vec_id: row for row in codes.compressed(frame, positions=4, size=size, rounds=rounds).collect()}
    assert len(found) == len(VECTORS)
    for i, row in found.items():
        assert (row.code, row.error, row.codebooks_sha256) == (expected[i], errors[i], digest)
        assert row.label_error == by_label[None if i % 7 == 0 else i % 3]


def test_bounds_spare_most_distances():
    """After entries move a little, most parts keep their entry without measuring, and none wrongly."""
    parts = RNG.integers(-400, 400, (3000, 8))
    book = parts[:16].copy()
    bounds = codes.unbounded(len(parts), 4)
    codes.tightened(parts, book, bounds)
    new = book + RNG.integers(-9, 9, book.shape)
    bounds = codes.loosened(bounds, np.sqrt(codes.squares(new, book)))
    spared = (bounds.lower[:, 0] > bounds.upper).mean()
    codes.tightened(parts, new, bounds)
    every = np.stack([codes.squares(parts, entry) for entry in new], 1)
    assert spared > 0.5 and (bounds.near[:, 0] == every.argmin(1)).all()
    assert (bounds.upper >= np.sqrt(every.min(1))).all()


@pytest.mark.parametrize("count,rounds", [(40, 5), (7, 9), (1, 2)])
def test_clusters_equal_those_of_plain_rounds(frame, count, rounds):
    values = [whole(v, 256) for v in VECTORS]
    order = sorted(range(len(values)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = [values[i] for i in order[:count]]
    for number in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, centre)), i) for i, centre in enumerate(centres)) for v in values]
        for i in range(len(centres) if number < rounds else 0):
            mine = [v for v, (_, at) in zip(values, near) if at == i]
            if mine:
                centres[i] = [sum(c) // len(mine) for c in zip(*mine)]
    inertia = defaultdict(int)
    for distance, cluster in near:
        inertia[cluster] += distance
    found = clusters.clustered(frame, clusters=count, rounds=rounds, length=16).collect()
    assert len(found) == len(values)
    for row in found:
        digest = hashlib.sha256(",".join(map(str, centres[row.cluster])).encode()).hexdigest()
        assert (row.distance, row.cluster) == near[row.vec_id] and row.centroid_sha256 == digest
        assert (row.cluster_inertia, row.inertia) == (inertia[row.cluster], sum(inertia.values()))


def test_repeated_rows_are_all_returned(frame):
    twice = frame.union(frame)
    assert codes.compressed(twice).count() == clusters.clustered(twice, length=16).count() == 2 * len(VECTORS)
    best = search.top_products(twice, F.col("vec_id") == 3, 40).collect()
    assert set(Counter(row.vec_id for row in best).values()) == {4}


def test_no_vectors_give_no_rows(frame):
    none = frame.where("embedding IS NULL")
    for found in (search.top_products(none, F.col("vec_id") % 50 == 0), codes.compressed(none), clusters.clustered(none)):
        assert found.count() == 0


def test_components_beyond_the_limit_stop_the_job(spark):
    rows = spark.createDataFrame([(1, [1e30], 0)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(Exception, match="component too large"):
        clusters.clustered(rows, length=1).count()


def test_large_groups_join_like_small_ones(spark):
    rows = spark.createDataFrame([(min(i // 3, 9), i) for i in range(300)], "key int, i int")
    found = join_groups(rows, rows.groupBy("key").agg(F.count("*").alias("n")), ["key"])
    assert sorted((row.i, row.n) for row in found.collect()) == [(i, 3 if i < 27 else 273) for i in range(300)]
