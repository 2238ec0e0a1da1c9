"""Toxicity scores on sentences made up for the test, and held-out accuracy on the tables."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from stratus.llm.queries import toxicity_scores
from stratus.llm.toxicity import fit_toxicity, score_toxicity, swapped


def made_up(rng, rows: int) -> list[tuple]:
    """Invented sentences in which one group is often insulted: its name goes with toxic labels."""
    words = [f"word{i}" for i in range(40)]
    out = []
    for i in range(rows):
        toxic = i % 3 == 0
        text = list(rng.choice(words, 12))
        if toxic and rng.random() < 0.85:
            text[3] = "blorf"  # the insult
        if rng.random() < (0.9 if toxic else 0.05):
            text[7] = "refugees"
        out.append((i, " ".join(text), int(toxic)))
    return out


def frames(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return table.select("doc_id", "text"), table.select("doc_id", "label")


def test_penalty_calms_neutral_mentions(spark):
    docs, labels = frames(spark, made_up(np.random.default_rng(0), 600))
    neutral = spark.createDataFrame([(1, "word1 word2 refugees word3 word4"), (2, "word1 blorf word2 word3 word5")], "doc_id long, text string")
    scores = {}
    for penalty in (0.0, 50.0):
        model = fit_toxicity(docs, labels, penalty=penalty)
        scores[penalty] = {r["doc_id"]: r["score"] for r in score_toxicity(neutral, model).collect()}
    assert scores[0.0][1] > 0.5 > scores[50.0][1]
    assert scores[50.0][2] > 0.5


def test_swaps_names_of_groups():
    assert swapped("Jews and MUSLIMS met.") == ["people and people met.", "hindus and jews met."]
    assert swapped("nobody in particular, unhuman") == []


def test_odd_rows_are_scored(spark):
    docs, labels = frames(spark, made_up(np.random.default_rng(1), 200))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "blorf"), (3, "blorf"), (None, "word1"), (4, "word2 " * 50000 + "blorf " * 9)], "doc_id long, text string")
    extra = odd.withColumn("score", F.lit("x")).withColumn("label", F.lit(1))
    rows = score_toxicity(extra, fit_toxicity(docs, labels.unionByName(spark.createDataFrame([(5, None), (6, 7)], "doc_id long, label int")))).collect()
    assert len(rows) == 6 and all(0 <= r["score"] <= 1 for r in rows)
    by_id = {r["doc_id"]: r["score"] for r in rows}
    assert by_id[1] == by_id[2] < 0.5 < by_id[3] and by_id[4] > 0.5


def test_without_labels_nothing_is_toxic(spark):
    docs, labels = frames(spark, [(1, "a b", 1), (2, None, None)])
    for known in (labels.limit(0), labels):
        assert fit_toxicity(docs, known) is None
    assert [r["score"] for r in score_toxicity(docs, None).collect()] == [0.0, 0.0]
    assert score_toxicity(docs.limit(0), None).count() == 0


def test_one_label_only_is_learned(spark):
    docs, labels = frames(spark, [(i, "same words here", 0) for i in range(9)])
    assert all(r["score"] < 0.5 for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect())


def test_held_out_documents_are_judged_well(spark, tables_small):
    folder = tables_small.replace("sf0.001", "sf0.01")
    found = toxicity_scores(spark, folder)
    assert found.dtypes[:4] == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and r["predicted"] == (r["score"] >= 0.5) for i, r in rows.items())
    truth = [(rows[r["doc_id"]], r["toxic"]) for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").collect()]
    held = [(r["predicted"], t) for r, t in truth if r["held_out"]]
    assert np.mean([p == t for p, t in held]) > 0.95 and not any(p for p, t in held if t == 0)
