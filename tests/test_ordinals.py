"""Numbering and dense ranking in range slices, against a brute force in Python."""

from __future__ import annotations

import random

from stratus.operators.ordinals import number_rows


def _rows():
    rnd = random.Random(11)
    rows = []
    # One hot group holds most rows; a few small groups and a NULL group share the rest.
    for i in range(3000):
        rows.append(("hot", f"k{i:05d}", float(rnd.randint(0, 40))))
    for g in ("a", "b", None):
        for i in range(25):
            rows.append((g, f"k{i:05d}", float(rnd.randint(0, 5))))
    return rows


def test_row_numbers_follow_the_order_within_each_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k string, v double").repartition(7)
    got = {(r["g"], r["k"]): r["n"] for r in number_rows(df, ["v", "k"], "n", within=["g"], descending=["v"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want.update({(g, r[1]): i + 1 for i, r in enumerate(members)})
    assert got == want


def test_global_numbering_without_groups(spark):
    rows = [(f"c{i:04d}", i % 13) for i in range(2000)]
    df = spark.createDataFrame(rows, "c string, t int").repartition(5)
    got = {r["c"]: r["n"] for r in number_rows(df, ["t", "c"], "n").collect()}
    want = {c: i + 1 for i, (c, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == want


def test_empty_input(spark):
    df = spark.createDataFrame([], "g string, v double")
    assert number_rows(df, ["v"], "n", within=["g"]).collect() == []
