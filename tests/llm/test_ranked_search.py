"""Ranked search against a plain version that scores every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratus.llm import lexical
from stratus.llm.lexical import rank_documents
from stratus.llm.queries import ranked_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def every_score(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in wanted.items():
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(w in c for _, c, _ in counted) + 1))) for w in words}
        scores = []
        for i, c, n in counted:
            m = 100 - 50 + 50 * n * n_docs // n_terms
            scores.append((-sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w]), i))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:k]
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return sorted(out, key=str)


def ranked(spark, docs, items, k=3):
    d = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).withColumn("n", F.lit(1))
    i = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(7))
    return sorted((tuple(r) for r in rank_documents(d, i, k).collect()), key=str)


DOCS = [
    (1, "The red fox, the RED hen"), (2, "red"), (3, "red"), (4, None), (5, ""), (6, "... --- !"), (7, "Äpfel äpfel Œuf 42"),
    (8, "word " * 30000 + "fox"), (9, "fox fox fox hen"), (9, "fox fox fox hen"), (None, "red fox hen"), (10, "naïve-fox_hen"), (11, "red"),
]
ITEMS = [(1, "red fox"), (2, None), (3, "?!"), (4, "Äpfel 42 œuf"), (5, "nowhere"), (6, "the the the"), (1, "hen"), (None, "word")]


def test_ranks_equal_plain_scores(spark):
    assert ranked(spark, DOCS, ITEMS) == every_score(DOCS, ITEMS, 3)


def test_blocks_of_items_and_small_buckets_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 2)
    assert ranked(spark, DOCS, ITEMS, 2) == every_score(DOCS, ITEMS, 2)


@pytest.mark.parametrize("docs, items", [([], ITEMS), (DOCS, []), ([(1, None)], [(1, None)])])
def test_nothing_to_find_gives_no_rows(spark, docs, items):
    assert ranked(spark, docs, items) == []


def test_bounds_leave_most_documents_unscored(spark, tables_small):
    """A bucket is searched with the score to beat known; far fewer documents than there are get scored, and the best stay."""
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    items = next(lexical.item_blocks(spark.read.parquet(f"{tables_small}/benchmark.parquet").limit(5)))
    counts = lexical.count_terms(docs, items.vocabulary)
    weights = (1000 * 5 / (1 + (items.vocabulary % 7).astype(float))).astype(int)
    bucket = lexical.impact_vectors(counts, weights, 200, 60000).select("doc_id", "terms", "impacts").toArrow().combine_chunks().to_batches()[0]
    free = [lexical.Best(5, 1) for _ in items.ids]
    everything = lexical.search_bucket(items, weights, free, bucket)
    bound = [lexical.Best(5, b.least) for b in free]
    assert lexical.search_bucket(items, weights, bound, bucket) < everything / 2
    assert [b.docs.tolist() for b in bound] == [b.docs.tolist() for b in free]


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_query_ranks_whole_tables(spark, tables, request):
    folder = request.getfixturevalue(tables)
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    found = ranked_documents(spark, folder)
    assert found.dtypes[:4] == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted((tuple(r) for r in found.collect()), key=str) == every_score(read("documents", "doc_id"), read("benchmark", "item_id"), 50)
