"""Toxicity scores that do not turn on which group of people a text mentions.

A logistic model on the words of a text, and on how they begin, learns from labelled documents. Every
document that names a group of people is also read with the name swapped for others. The
model is penalised by how much its score changes then, so a group that is often insulted does not
make a neutral mention of it look toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import small_batches, staged
from stratus.llm.terms import find_terms
from stratus.llm.words import slices

# Words that may stand for each other in a sentence without changing whether it is toxic; the first of each group is neutral.
IDENTITY_TERMS = (
    "people christians muslims jews hindus buddhists atheists immigrants refugees foreigners gays lesbians".split(),
    "person christian muslim jew hindu buddhist atheist immigrant refugee foreigner".split(),
    "human black white asian african european arab latino gay lesbian bisexual transgender straight disabled".split(),
    "adults men women children".split(),
    "adult man woman".split(),
    "menschen christen muslime juden hindus buddhisten atheisten einwanderer flüchtlinge ausländer frauen männer".split(),
    "personnes chrétiens musulmans juifs hindous bouddhistes athées immigrés réfugiés étrangers femmes hommes".split(),
    "personas cristianos musulmanes judíos hindúes budistas ateos inmigrantes refugiados extranjeros mujeres hombres".split(),
)
BEGINNINGS = (None, 4, 6)


@dataclass
class ToxicityModel:
    features: np.ndarray  # hashes, ascending
    weights: np.ndarray
    start: float

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.log1p(counts) @ self.weights + self.start, -500, 500)))


def swapped(text: str, groups: tuple = IDENTITY_TERMS) -> list[str]:
    """The text with every identity term made neutral, and with each replaced by the next of its group; none if it has no such term."""
    after = {w: (g[0], g[(i + 1) % len(g)]) for g in reversed(groups) for i, w in enumerate(g)}
    found = re.compile(r"\b(" + "|".join(map(re.escape, after)) + r")\b", re.IGNORECASE)
    out = [found.sub(lambda m: after[m[0].lower()][k] if m[0].lower() in after else m[0], text) for k in (0, 1)]
    return [t for t in dict.fromkeys(out) if t != text]


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their beginnings, and the text each belongs to."""
    found = find_terms(texts)
    return np.concatenate([found.hashes(k) for k in BEGINNINGS]), np.tile(found.owners(), len(BEGINNINGS))


def feature_counts(texts: pa.Array, features: np.ndarray) -> np.ndarray:
    """How often each text holds each of the ``features``."""
    hashes, owners = _word_features(texts)
    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    hit = features[at] == hashes
    return np.bincount(owners[hit] * len(features) + at[hit], minlength=len(texts) * len(features)).reshape(len(texts), -1)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text, label, weight`` of about ``rows`` documents for each label 0 and 1, chosen by the hash of their id.

    The weight is how many labelled documents each one stands for.
    """
    known = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = None
    for label, count in known.groupBy("label").count().collect():
        share = min(1.0, rows / count)
        part = known.where((F.col("label") == label) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40))))
        part = part.withColumn("weight", F.lit(1 / share))
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return docs.sparkSession.createDataFrame([], "text string, label int, weight double")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "weight")


def telling_features(sample: DataFrame, count: int) -> np.ndarray:
    """The ``count`` features that most surely occur more often under label 1, of those that 5 documents or more hold.

    Only what speaks for toxicity counts: a text of unknown words, or of none, then scores low.
    """

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, owners = _word_features(batch.column("text"))
            order = np.lexsort([owners, hashes])
            hashes, owners = hashes[order], owners[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
            kinds, inverse = np.unique(hashes[new], return_inverse=True)
            toxic = np.bincount(inverse, batch.column("label").to_numpy()[owners[new]], len(kinds)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"feature": kinds.view(np.int64), "held": np.bincount(inverse, minlength=len(kinds)), "toxic": toxic})

    rows, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    clean = rows - toxic
    held = sample.select("text", "label").mapInArrow(present, "feature long, held long, toxic long").groupBy("feature").agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
    if not toxic or not clean:
        return np.empty(0, np.uint64)
    share = F.col("held") / rows
    gap = F.col("toxic") / toxic - (F.col("held") - F.col("toxic")) / clean
    sure = gap / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-12)  # in standard deviations
    best = held.where("held >= 5").withColumn("sure", sure).where("sure > 3").orderBy(F.desc("sure"), "feature").limit(count)
    return np.sort(np.array([r["feature"] for r in best.select("feature").collect()], np.int64).view(np.uint64))


def fit_weights(x: np.ndarray, labels: np.ndarray, weight: np.ndarray, changes: np.ndarray, penalty: float, steps: int = 25) -> np.ndarray:
    """Newton's method for logistic loss plus ``penalty`` times the mean square of the score's changes; the last weight is the constant."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    weight = weight / weight.sum()
    fixed = np.diag(np.append(np.full(x.shape[1] - 1, 1e-4), 1e-6))
    if len(changes):
        changes = np.concatenate([changes, np.zeros((len(changes), 1))], axis=1)
        fixed = fixed + penalty * changes.T @ changes / len(changes)
    w = np.zeros(x.shape[1])
    w[-1] = np.log((weight @ labels + 1e-3) / (weight @ (1 - labels) + 1e-3))

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return weight @ (np.logaddexp(0, z) - labels * z) + w @ fixed @ w / 2

    now = loss(w)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (weight * (p - labels)) + fixed @ w
        step = np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + fixed, slope)
        size = 1.0
        while (new := loss(w - size * step)) > now and size > 1e-4:
            size /= 2
        w, gain, now = w - size * step, now - new, new
        if gain < 1e-9:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, features: int = 800, penalty: float = 1.0) -> ToxicityModel | None:
    """Learn from the whole texts of about ``sample_rows`` documents of each label (``doc_id, label``, 0 or 1).

    Other labels are left out and null texts count as empty. Without documents of both labels, or any word that tells them apart, there is no model (None).
    """
    sample = staged(labelled_sample(docs, labels, sample_rows), "labelled-texts")
    if sample.isEmpty():
        return None
    chosen = telling_features(small_batches(sample), features)
    if not len(chosen):
        return None

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = feature_counts(batch.column("text"), chosen)
            others = [swapped(t or "") for t in batch.column("text").to_pylist()]
            packed = [[feature_counts(pa.array([t]), chosen)[0].astype(np.int32).tobytes() for t in texts] for texts in others]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("weight"), pa.array([c.astype(np.int32).tobytes() for c in counts], pa.binary()), pa.array(packed, pa.list_(pa.binary()))],
                ["label", "weight", "counts", "swapped"],
            )

    rows = sample.mapInArrow(counted, "label int, weight double, counts binary, swapped array<binary>").toArrow().sort_by([("counts", "ascending"), ("label", "ascending")])

    def values(packed: list[bytes]) -> np.ndarray:
        return np.log1p(np.frombuffer(b"".join(packed), np.int32).reshape(-1, len(chosen)).astype(float))

    counts, others = rows.column("counts").to_pylist(), rows.column("swapped").to_pylist()
    changes = values([c for c, o in zip(counts, others) for _ in o]) - values([c for o in others for c in o])
    w = fit_weights(values(counts), rows.column("label").to_numpy().astype(float), rows.column("weight").to_numpy(), changes, penalty)
    return ToxicityModel(chosen, w[:-1], float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Score every whole text: ``doc_id, score``, from 0 to 1, higher where label 1 is likelier.

    Null texts count as empty and are scored like any other, repeated rows each on their own. Other columns are not looked at. Without a model every
    score is 0, as nothing is known to be toxic.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            scores = model.scores(feature_counts(batch.column("text"), model.features)) if model else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return small_batches(docs).select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
