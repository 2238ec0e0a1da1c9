"""Text operators against brute-force versions and exact round trips, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from stratus.llm.bpe import decode, encode, read_tokenizer
from stratus.llm.components import components
from stratus.llm.digests import compare_edits, edited
from stratus.llm.language import UNKNOWN, fit_language, identify_languages
from stratus.llm.link_trust import judge_urls
from stratus.llm.mixing import mix_sources, source_targets
from stratus.llm.neighbours import nearest
from stratus.llm.ngram_join import similar_groups
from stratus.llm.quality import fit_quality, score_quality
from stratus.llm.repeats import remove_repeats
from stratus.llm.sharding import shard_documents
from stratus.llm.tables import may_be_in

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, root string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = {"en": "the of and stone river light walks under green hills".split(), "es": "el niño señal más río piedra camina verde luz año".split()}


def documents() -> list[tuple]:
    rng = random.Random(3)
    words = lambda n, lang="en": " ".join(rng.choice(VOCABULARY[lang]) + rng.choice(["", "", ".", str(rng.randrange(99))]) for _ in range(n))
    passage, rows = words(70), []
    for i in range(60):
        lang = "es" if i % 3 == 0 else "en"
        text = words(rng.randrange(1, 160), lang)
        rows.append((i, f"{text}\n{passage} {text}" if i % 7 == 0 else text, lang))
    base = words(120)
    for i in range(60, 75):  # near copies, each changed at another place
        copy = base.split(" ")
        copy[(i - 60) * 8] = f"changed{i}"
        rows.append((i, " ".join(copy), "en"))
    rows += [(75, base, "en"), (76, base.upper(), None), (77, base, "en"), (78, None, None), (79, "", "en"), (80, " \t\n", "en")]
    rows += [(81, "12 34 !!", None), (82, "One", "en"), (83, "one", "en"), (84, "a  b  c <|endoftext|> \x00 d'll\n\n ñandú 💡 ", "en")]
    rows += [(85, words(30_000), "en"), (86, "x" * 50_000, "en"), (5, *rows[5][1:]), (None, "no id here", "en")]
    return [(i, t, g, None if (i or 0) % 9 == 0 else f"s{(i or 0) % 4}", len(t or ""), 1, "x") for i, t, g in rows]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(documents(), SCHEMA).repartition(5).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def with_ids() -> list[tuple]:
    return [r for r in documents() if r[0] is not None]


def test_similar_groups_equal_all_pairs(docs, nothing):
    sets = {}
    for i, text, *_ in with_ids():
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[a] == group[group[a]] for a in group):
            break
    got = sorted(tuple(r) for r in similar_groups(docs).collect())
    assert got == sorted((i, len(sets[i]), group[i]) for i, *_ in with_ids())
    assert similar_groups(nothing).count() == 0


def test_repeated_passages_equal_all_windows(docs, nothing):
    words = {i: WORD.findall(t or "") for i, t, *_ in with_ids()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    want = []
    for i, *_ in with_ids():
        gone = set()
        for k in range(len(words[i]) - 49):
            if first[tuple(words[i][k : k + 50])] < i:
                gone.update(range(k, k + 50))
        want.append((i, len(words[i]), len(gone), " ".join(w for k, w in enumerate(words[i]) if k not in gone)))
    got = remove_repeats(docs)
    assert sorted(tuple(r) for r in got.select("doc_id", "n_words", "n_removed", "kept").collect()) == sorted(want)
    assert got.columns[:7] == docs.columns
    assert remove_repeats(nothing).count() == 0


def test_token_ids_equal_the_library_and_round_trip(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    content, library = read_tokenizer(path), Tokenizer.from_file(path)
    got = sorted((r["doc_id"], r["ids"], r["decoded"]) for r in decode(encode(docs, content), content).collect())
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, *_ in with_ids()}
    assert got == sorted((i, ids[i], t or "") for i, t, *_ in with_ids())
    assert encode(nothing, content).count() == 0


def test_digests_of_edited_texts(docs, nothing):
    rows = sorted(((i, t or "") for i, t, *_ in with_ids()), key=lambda r: (-r[0], r[1]))
    got = {r["doc_id"]: r for r in compare_edits(docs).collect()}
    by_text = defaultdict(set)
    for (i, text), (_, other) in zip(rows, rows[1:] + rows[:1]):
        assert got[i]["n_chars"] == len(text) and 0 <= got[i]["near_next"] <= 1
        if edited(text, other) == text:
            assert got[i]["near_edited"] == 1
        by_text[text].add(got[i]["fingerprint"])
    assert all(len(x) == 1 for x in by_text.values())
    assert compare_edits(nothing).count() == 0


def test_shards_are_gapless_and_even(docs, nothing):
    got = shard_documents(docs, 4).collect()
    assert len(got) == len(documents())
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(nothing, 4).count() == 0


def test_equal_texts_share_a_shard_unless_they_fill_half_of_one(spark):
    rows = [(i, f"{i} " * 50) for i in range(400)]
    rows += [(1000 + i, f"copied {i % 10} " * 20) for i in range(60)] + [(2000 + i, "most common " * 20) for i in range(300)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    shards, held = defaultdict(set), Counter()
    for r in got:
        shards[r["text_crc32"]].add(r["shard"])
        held[r["shard"]] += r["size"]
    assert sorted(map(len, shards.values()))[:-1] == [1] * 410 and max(map(len, shards.values())) > 1
    assert max(held.values()) < 1.05 * min(held.values())


def test_mix_meets_targets(docs, nothing):
    got = mix_sources(docs).collect()
    assert len(got) == len(documents()) and max(r["copies"] for r in got) <= 3
    taken, largest, target = Counter(), Counter(), {}
    for r in got:
        taken[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert sorted(got, key=str) == sorted(mix_sources(docs).collect(), key=str)
    assert mix_sources(nothing).count() == 0


def test_targets_are_capped_and_shared():
    assert source_targets({"a": 10, "b": 10, None: 10}) == {"a": 5.0, "b": 10.0, None: 15.0}
    assert source_targets({"a": 98, "b": 1, "c": 1}) == {"a": 94.0, "b": 3, "c": 3}


def test_languages_and_quality(docs, nothing):
    found = identify_languages(docs, fit_language(docs)).collect()
    known = [r for r in found if r["lang"] and r["text"] and len(r["text"]) > 200 and r["doc_id"] != 86]
    assert np.mean([r["lang"] == r["lang_pred"] for r in known]) > 0.95
    assert {r["lang_pred"] for r in found if r["doc_id"] in (78, 79, 80, 81)} == {UNKNOWN}
    assert identify_languages(nothing, fit_language(nothing)).count() == 0

    labels = docs.selectExpr("doc_id", "int(lang = 'es') as label")  # made up: Spanish texts count as good ones
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[3] > scores[61]
    assert score_quality(nothing, fit_quality(nothing, labels)).count() == 0


def test_a_rare_language_is_learned(spark):
    rows = [(i, " ".join(VOCABULARY["en"]), "en") for i in range(3000)] + [(3000 + i, " ".join(VOCABULARY["es"]), "es") for i in range(6)]
    assert fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 100).languages == ["en", "es"]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(400)]
    rows[7] = (7, rows[3][1])  # a tie
    rows += [(400, None), (401, [0.0] * 8), (402, [1.0, None] * 4), (403, [float("nan")] * 8), (404, []), rows[9]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    x = np.array([r[1] for r in rows[:400]], np.float32).astype(float)
    hits = 0
    for q in range(0, 400, 20):
        score = x @ x[q]
        best = [int(i) for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        own = [r for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q]
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and all(abs(r["score"] - score[r["vec_id"]]) < 1e-12 for r in own)
        hits += len({r["vec_id"] for r in own} & set(best))
    assert hits >= 0.9 * 5 * 20
    assert nearest(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_urls_follow_rules_then_links(spark):
    rules = {"good.example/": "allow", "bad.example/": "block", "www.bad.example/ok/": "allow"}
    link = '<a href="http://{}/x">x</a>'.format
    rows = [
        (1, "http://good.example/a", link("friend.test")), (2, "https://BAD.example/a?x", ""), (3, "http://www.bad.example/ok/1", None),
        (4, "http://friend.test/", ""), (5, "http://farm.test", link("bad.example")), (6, "http://alone.test/p#q", ""), (7, None, None), (8, "no scheme", ""),
    ]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got == {
        1: ("good.example", "/a", "good.example/", "allow"), 2: ("bad.example", "/a", "bad.example/", "block"),
        3: ("www.bad.example", "/ok/1", "www.bad.example/ok/", "allow"), 4: ("friend.test", "/", None, "allow"),
        5: ("farm.test", "", None, "block"), 6: ("alone.test", "/p", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
    }


def test_distrust_passes_domains_without_pages(spark):
    rows = [(1, "http://bad.example.test/", ""), (2, "http://a.b.example.test/", ""), (3, "http://linking.test/", '<a href="http://x.y.bad.example.test/">x</a>')]
    verdicts = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), {"bad.example.test/": "block"})
    assert {r["page_id"]: r["verdict"] for r in verdicts.collect()} == {1: "block", 2: "block", 3: "block"}


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    rows = [(0, "http://bad.test/", "")] + [(i, f"http://h{i}.test/", f'<a href="http://{f"h{i - 1}" if i > 1 else "bad"}.test/">x</a>') for i in range(1, 19)]
    verdicts = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), {"bad.test/": "block"})
    assert {r["verdict"] for r in verdicts.collect()} == {"block"}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (60, 60)], "a long, b long")
    assert {r["node"]: r["root"] for r in components(edges).collect()} == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_listed_rows_are_told_from_nearly_all_others(spark):
    rows, listed = spark.range(-5000, 5000), spark.range(-5000, 5000, 40)
    found = {r[0] for r in rows.where(may_be_in(listed, "id")).collect()}
    assert found >= set(range(-5000, 5000, 40)) and len(found) < 260


CLASHING = ["copy", "copies", "starts", "score", "lang_pred", "kept", "n_words", "n_removed", "share", "size", "row_id", "a b.c"]
