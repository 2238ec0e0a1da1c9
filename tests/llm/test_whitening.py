"""Whitening against a dense eigensolver, and the small solver on hard matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import whitening
from stratus.llm.queries import whitened_vectors
from stratus.llm.singular import singular_directions, squared_singular_values
from stratus.llm.whitening import whiten

RNG = np.random.default_rng(3)
TURN = np.linalg.qr(RNG.normal(size=(24, 24)))[0]
MATRICES = {
    "random": RNG.normal(size=(24, 24)),
    "graded": np.triu(RNG.normal(size=(24, 24))) * 10.0 ** RNG.uniform(-4, 4, 24),
    "equal values": np.diag([5.0] * 4 + [3.0] * 10 + [1.0] * 10) @ TURN,
    "nearly equal values": np.diag(np.r_[1 + 1e-10 * np.arange(12), 0.5 + 1e-12 * np.arange(12)]) @ TURN,
    "rank two": RNG.normal(size=(24, 2)) @ RNG.normal(size=(2, 24)),
    "identity": np.eye(24), "zero": np.zeros((24, 24)), "one": np.array([[3.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_singular_directions(name):
    a = MATRICES[name]
    values, directions = singular_directions(a, 8)
    exact = np.linalg.svd(a, compute_uv=False) ** 2
    scale = exact[0] or 1.0
    assert np.allclose(values, exact[:8], rtol=1e-11, atol=1e-13 * scale)
    assert np.abs(a.T @ (a @ directions) - directions * values).max() <= 1e-12 * scale
    assert np.abs(directions.T @ directions - np.eye(len(values))).max() <= 1e-12


def test_small_singular_values_keep_their_digits():
    diagonal, above = 10.0 ** -np.arange(10.0), 10.0 ** -np.arange(1.0, 10.0) / 2
    product = np.prod(squared_singular_values(diagonal, above))
    assert math.isclose(product, np.prod(diagonal) ** 2, rel_tol=1e-12)


def dense(vectors: list) -> tuple[np.ndarray, ...]:
    x = np.floor(1024 * np.array(vectors, float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    middle = (n * x - sums) / n
    e, v = np.linalg.eigh(middle.T @ middle / n)
    e, v = e[::-1], v[:, ::-1]
    return ((n * x - sums) ** 2).sum(axis=1), middle @ v[:, :8] / np.sqrt(e[:8]), e[:8] / e.sum()


def check(frame, vectors: dict) -> None:
    rows = frame.toPandas().sort_values(["vec_id", "component"])
    deviation, white, share = dense(list(vectors.values()))
    assert rows["vec_id"].tolist() == [i for i in sorted(vectors) for _ in range(8)]
    order = np.argsort(list(vectors))
    assert rows["deviation"].map(int).tolist() == np.repeat(deviation[order], 8).tolist()
    got = rows["whitened"].to_numpy().reshape(-1, 8)
    sign = np.sign((got * white[order]).sum(axis=0))
    assert np.abs(got * sign - white[order]).max() < 1e-9
    assert np.allclose(rows["explained"].to_numpy()[:8], share, rtol=1e-9)
    assert set(rows["n"]) == {len(vectors)} and rows["identity_error"].nunique() == 1 and rows["identity_error"].max() < 1e-9


def test_whitens_usable_vectors_only(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)  # a tree of several levels
    good = {i: [float(c) for c in RNG.normal(size=9)] for i in range(40)}
    odd = {100: None, 101: [], 102: [None] * 9, 103: [math.nan] * 9, 104: [math.inf] + [0.0] * 8, 105: [1.0, 2.0], 106: [1e30] * 9}
    table = spark.createDataFrame(list({**good, **odd}.items()), "vec_id long, embedding array<double>")
    check(whiten(table.repartition(7).withColumn("n", F.lit("x")).withColumn("white", F.lit(0))), good)


def test_vectors_without_spread_give_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(i, [1.0, 2.0]) for i in range(5)], [(1, None)]):
        assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_components_without_spread_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0]) for i in range(9)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == 9 and {r["component"] for r in found} == {1} and math.isclose(found[0]["explained"], 1)


def test_sums_beyond_64_bits_stay_exact(spark):
    rows = [(i, [i * 1e9, -i * 1e9, float(i * i)]) for i in range(12)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    x = [[math.floor(1024 * c) + 100_000 for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    exact = {i: sum((12 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    assert {r["vec_id"]: int(r["deviation"]) for r in found} == exact


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_query_whitens_whole_tables(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()
    found = whitened_vectors(spark, folder)
    assert dict(found.dtypes)["deviation"] == "bigint"
    check(found, {r["vec_id"]: r["embedding"] for r in rows})
