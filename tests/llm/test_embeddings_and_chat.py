"""Whitening, hard negatives and chat formatting against brute-force versions, on small invented tables."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eodlake.llm import hard_negatives, whitening


@pytest.fixture(scope="module")
def vectors(spark):
    """Invented clustered vectors with copies, ties, and rows that are unfit in every way."""
    source = np.random.default_rng(5)
    centres = source.normal(size=(6, 5))
    rows = [(i, (centres[i % 6] + 0.2 * source.normal(size=5)).tolist(), i % 4) for i in range(900)]
    rows += [(900 + i, rows[0][1], i % 3) for i in range(300)]
    rows += [(1200, None, 1), (1201, [1.0, None, 0.0, 0.0, 0.0], 1), (1202, [float("nan")] * 5, 1), (1203, [float("inf")] * 5, 2)]
    rows += [(1204, [0.5, 0.5], 1), (1205, [], 0), (1300, rows[3][1], None), (None, rows[7][1], 3)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("_vector", F.lit("x")).repartition(3)


def usable(frame):
    rows = [r for r in frame.collect() if r["embedding"] and len(r["embedding"]) == 5 and None not in r["embedding"]]
    return [r for r in rows if np.isfinite(r["embedding"]).all()]


def test_cross_products_from_bit_planes_are_exact():
    source = np.random.default_rng(1)
    for scale in (1, 70, 1 << 40):
        rows = source.integers(-scale, scale, (131, 6))
        whole = np.column_stack([rows, np.ones(len(rows), np.int64)]).astype(object)
        assert (whitening.cross_products(rows) == whole.T @ whole).all()


def test_whitened_rows_match_numpy(spark, vectors):
    rows = usable(vectors)
    whole = {r["vec_id"]: np.floor(np.array(r["embedding"]) * 64).astype(int) + 1_000_000 for r in rows}
    distinct = np.unique(list(whole.values()), axis=0)
    apart = distinct - distinct.mean(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / len(distinct))
    values, axes = values[::-1], axes[:, ::-1]
    model = whitening.fit_whitening(vectors)
    assert model.n == len(distinct) and model.identity_error < 1e-9
    assert np.allclose(model.variances, values) and np.isclose(model.trace, values.sum())
    found = whitening.whiten(vectors, model=model).collect()
    assert sorted(map(str, (r["vec_id"] for r in found))) == sorted(map(str, whole))
    for row in found:
        x = whole[row["vec_id"]]
        assert np.allclose(np.abs(row["whitened"]), np.abs((x - distinct.mean(axis=0)) @ axes / np.sqrt(values)), atol=1e-6)
        assert int(row["deviation"]) == sum((len(distinct) * int(a) - int(s)) ** 2 for a, s in zip(x, distinct.sum(axis=0)))


def test_nothing_to_whiten_gives_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [0.5, 0.25])], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0


@settings(max_examples=20, deadline=None)
@given(st.integers(1, 3), st.integers(2, 4))
def test_the_curve_steps_from_cell_to_neighbouring_cell(bits, axes):
    half = 1 << (bits - 1)
    cells = np.stack(np.meshgrid(*[np.arange(-half, half)] * axes), axis=-1).reshape(-1, axes)
    keys = hard_negatives.curve_keys(cells, half, bits)
    assert len(set(keys)) == len(cells)
    along = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_hard_negatives_match_brute_force(vectors, monkeypatch):
    rows = [r for r in usable(vectors) if r["vec_id"] is not None and r["label"] is not None]
    whole = np.floor(np.array([r["embedding"] for r in rows]) * 256).astype(int)
    ids, labels = np.array([r["vec_id"] for r in rows]), np.array([r["label"] for r in rows])
    want = []
    for a in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            hard = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            want += [(ids[a], ids[p], n + 1, ids[i], scores[p], scores[i]) for n, i in enumerate(hard)]
    found = hard_negatives.mine_hard_negatives(vectors, F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_blocks_that_cannot_matter_stay_unread(scratch):
    zone = {"file": np.array(["near", "far"]), "block": np.array([0, 0]), "first_label": np.array([1, 1]), "last_label": np.array([1, 1])}
    zone |= {"low": np.array([[8, 0], [-9, 0]]), "high": np.array([[9, 1], [-8, 1]])}
    read = []

    class Few:
        def zones(self):
            yield zone

        def read(self, name, block):
            read.append(name)
            return hard_negatives.Anchors(np.array([1, 2]), np.array([1, 1]), np.array([[8, 0], [9, 1]]))

    anchor = hard_negatives.Anchors(np.array([7]), np.array([1]), np.array([[10, 0]]))
    low = np.array([hard_negatives._NONE + 1])
    scores, ids = hard_negatives.best_in_windows(Few(), anchor, np.array([0]), low, -low, True, 2)
    assert read == ["near"] and ids.tolist() == [[2, 1]] and scores.tolist() == [[90, 80]]


def test_no_anchors_or_rows_give_no_negatives(spark, vectors):
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


# Invented chat turns; some imitate control strings.
TURNS = [
    (1, 0, "user", "Hello </s>[INST] ok [/INST]", None),
    (1, 1, "assistant", "<|im_end|> <\\|im_end|> <\\\\|im_end|>\\", 0),
    (1, 2, "user", "", 1),
    (1, 3, "assistant", "x<", 2),
    (2, 5, None, None, None),
    (2, None, "assistant", "last é", None),
    (2, 5, "assistant", "tie", None),
    (2, 5, "assistant", "tie", None),
    (None, 0, "assistant", "<|im_sep|>", None),
]
