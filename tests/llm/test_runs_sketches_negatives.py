"""Periodic runs, hard negatives and set sketches against plain restatements, on rows made up for the tests."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from citypulse.llm import components, hard_negatives, periodic_runs, set_sketch
from pyspark.sql import functions as F


def plain_runs(words):
    """(start, length, period) of every run, by comparing words at each distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if length >= max(12, 2 * q):
                found.setdefault((start, length), q)
            i += 1
    return sorted(((*run, q) for run, q in found.items()), key=lambda run: (run[0], run[2]))


def without_repetitions(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_very_long_runs_take_little_time():
    long = ["x " * 200_000, "a b c " * 50_000 + "d", "word " * 3]
    found = [r for runs, _ in periodic_runs.runs_in_texts(pa.array(long)) for r in runs.to_pylist()]
    assert found == [[{"start": 0, "length": 200_000, "period": 1}], [{"start": 0, "length": 150_000, "period": 3}], []]


def test_transform_multiplies_polynomials():
    random = np.random.Generator(np.random.PCG64(3))
    a, b = random.integers(0, 1000, (2, 3, 64)).astype(np.float64)
    product = np.mod(periodic_runs.inverse(periodic_runs.reduced(periodic_runs.transform(a) * periodic_runs.transform(b))), periodic_runs.PRIME)
    for x, y, z in zip(a, b, product, strict=True):
        cyclic = [sum(int(x[i]) * int(y[(k - i) % 64]) for i in range(64)) for k in range(64)]
        assert [64 * c % periodic_runs.PRIME for c in cyclic] == z.astype(int).tolist()


@pytest.mark.parametrize("largest", [3, 200, 1 << 20])
def test_residues_give_exact_products(largest):
    random = np.random.Generator(np.random.PCG64(4))
    a, b = random.integers(-largest, largest + 1, (2, 5, 1500))
    assert (hard_negatives.exact_products(a, b) == a @ b.T).all()


def plain_negatives(rows, anchors):
    found = []
    for a, label, x in rows:
        if a % anchors:
            continue
        scores = sorted((-sum(p * q for p, q in zip(x, y, strict=False)), b, other) for b, other, y in rows if a != b)
        for s, b, _ in [s for s in scores if s[2] == label][:5]:
            close = [(t, c) for t, c, other in scores if other != label and -50 * s <= -100 * t <= -95 * s][:3]
            found += [(a, b, rank, c, -s, -t) for rank, (t, c) in enumerate(close, 1)]
    return sorted(found)


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 40)
    random = np.random.Generator(np.random.PCG64(5))
    rows = [(i, int(random.integers(0, 3)), [float(x) for x in random.integers(-2, 6, 4) / 256]) for i in range(150)]
    rows += [(i, i % 2, [5 / 256, 5 / 256]) for i in range(150, 230)]  # one vector again and again, and shorter
    odd = [(900, None, [1.0]), (910, 1, None), (920, 1, [1.0, None]), (930, 1, [float("nan")]), (940, 1, [float("inf")]), (None, 1, [1.0]), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, label int, embedding array<double>").withColumn("pair", F.lit("own"))
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    scaled = [(i, label, [round(256 * x) for x in v]) for i, label, v in rows]
    expected = plain_negatives(scaled, 10)
    assert expected and sorted(map(tuple, found.collect())) == expected
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_likeliest_similarity_is_close():
    random = np.random.Generator(np.random.PCG64(7))
    one, both, other = 300, 500, 60
    true = both / (one + both + other)
    sure = []
    for _ in range(60):
        hashes = random.integers(0, 1 << 63, (one + both + other, set_sketch.REGISTERS)).astype(np.uint64) * np.uint64(2)
        a, b = set_sketch.registers(hashes[:one + both].min(axis=0)), set_sketch.registers(hashes[one:].min(axis=0))
        assert (np.maximum(a, b) == set_sketch.registers(hashes.min(axis=0))).all()  # the union's sketch
        counts = [np.array([x]) for x in ((a > b).sum(), (a < b).sum(), one + both, both + other)]
        sure.append([bool(set_sketch.likely_at_least(true + d, *counts)[0]) for d in (-0.15, 0.15)])
    assert np.mean([x[0] for x in sure]) > 0.98 and np.mean([x[1] for x in sure]) < 0.02


def test_components_split_a_large_hub(spark, monkeypatch):
    monkeypatch.setattr(components, "PART_EDGES", 10)
    edges = [(5, i) for i in range(100, 400)] + [(399, 400), (400, 1), (1, 1), (None, 3), (7, 8)]
    rows = components.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {(r.node, r.root) for r in rows} == {(i, 1) for i in (1, 5, *range(100, 401))} | {(7, 7), (8, 7)}


def test_components_of_stars_take_no_further_steps(spark, monkeypatch):
    saved = []
    monkeypatch.setattr(components, "saved", lambda df, purpose, save=components.saved: saved.append(purpose) or save(df, purpose))
    edges = spark.createDataFrame([(i % 3, i) for i in range(3, 60)], "a bigint, b bigint").coalesce(1)
    assert {(r.node, r.root) for r in components.components(edges).collect()} == {(i, i % 3) for i in range(60)}
    assert len(saved) == 2
