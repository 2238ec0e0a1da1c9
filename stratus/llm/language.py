"""Language identification with a small convolutional network over bytes.

Filters two, three and four bytes wide run over fixed windows of a text, the strongest response
of each filter in a window is kept, and a softmax layer turns them into language
probabilities. The network is trained in numpy on a bounded sample of labelled texts and applied
to every window of every text; a text's score is the mean over its windows by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import small_batches
from stratus.llm.words import slices, text_bytes

WIDTHS = (2, 3, 4)
WINDOW = 192
LEAST_ROWS = 20
PASSAGES = 8
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, filters)
    output: np.ndarray  # (filters of all widths + 1, languages)

    def tables(self) -> list[list[tuple[int, np.ndarray]]]:
        """For each width, (offset, responses to the two bytes from there); an odd last byte goes with the one before it."""
        out = []
        for f in self.filters:
            pairs = [(o, (f[o][:, None] + f[o + 1][None]).reshape(65536, -1)) for o in range(0, len(f) - 1, 2)]
            if len(f) % 2:
                pairs.append((len(f) - 2, np.tile(f[-1], (256, 1))))
            out.append(pairs)
        return out

    def probabilities(self, windows: np.ndarray, tables: list) -> np.ndarray:
        """Language probabilities of zero-padded byte windows, one row each."""
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        best = []
        for width, parts in zip(WIDTHS, tables):
            places = windows.shape[1] - width + 1
            answer = sum(table.take(pairs[:, o : o + places], axis=0) for o, table in parts)
            best.append(np.maximum(answer.max(axis=1), 0))
        scores = np.concatenate(best, axis=1) @ self.output[:-1] + self.output[-1]
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def train_network(texts: list[str], labels: list[str], filters: int = 8, steps: int = 500, seed: int = 1) -> ByteNetwork:
    """Fit the network by stochastic gradient steps with per-weight step sizes."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        languages, [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.1, (len(WIDTHS) * filters + 1, len(languages))).astype(np.float32),
    )
    raw = [t.encode() for t in texts]
    truth = np.array([languages.index(x) for x in labels])
    # Every language is drawn equally often.
    members = [np.flatnonzero(truth == i) for i in range(len(languages))]
    seen = [np.full_like(f, 1e-6) for f in net.filters], np.full_like(net.output, 1e-6)
    for _ in range(steps):
        chosen = np.array([rng.choice(members[i]) for i in rng.integers(0, len(languages), 64)])
        x = np.zeros((len(chosen), WINDOW), np.uint8)
        for row, i in zip(x, chosen):
            at = rng.integers(0, max(1, len(raw[i]) - WINDOW + 1))
            part = np.frombuffer(raw[i][at : at + (WINDOW if rng.random() < 0.7 else int(rng.integers(8, WINDOW)))], np.uint8)
            row[: len(part)] = part
        best, where = [], []
        for f in net.filters:
            places = WINDOW - len(f) + 1
            answer = sum(f[o][x[:, o : o + places]] for o in range(len(f)))
            where.append(answer.argmax(axis=1))
            best.append(np.take_along_axis(answer, where[-1][:, None], 1)[:, 0])
        pooled = np.concatenate(best, axis=1)
        hidden = np.concatenate([np.maximum(pooled, 0), np.ones((len(x), 1), np.float32)], axis=1)
        scores = hidden @ net.output
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(x)), truth[chosen]] -= 1
        back = (p @ net.output[:-1].T) * (pooled > 0) / len(x)
        grads = []
        for k, f in enumerate(net.filters):
            g = np.zeros_like(f)
            b = back[:, k * filters : (k + 1) * filters]
            for o in range(len(f)):
                np.add.at(g[o], (np.take_along_axis(x, where[k] + o, 1), np.arange(filters)[None]), b)
            grads.append(g)
        for weight, g, s in [*zip(net.filters, grads, seen[0]), (net.output, hidden.T @ p / len(x), seen[1])]:
            s += g * g
            weight -= 0.1 * g / np.sqrt(s)
    return net


def fit_language(labelled: DataFrame, sample_rows: int = 4000) -> ByteNetwork | None:
    """Train on about ``sample_rows`` rows of ``doc_id, text, lang``, chosen by the hash of their id.

    Every language gives equally many, or all it has if those are fewer, so that a rare one is learned too;
    none gives less than about ``LEAST_ROWS`` of its rows, however many languages there are. The network trains on windows: ``PASSAGES``
    passages as long as a window are drawn from the whole of each text, one from each of as many equal parts. Rows without text or
    language are left out; without any row there is no network (None).
    """
    labelled = labelled.where("lang is not null and length(trim(text)) > 0")
    counts = sorted(labelled.groupBy("lang").count().collect(), key=lambda r: r[1])
    if not counts:
        return None
    bounds, left = [], sample_rows
    for i, (lang, n) in enumerate(counts):
        taken = min(n, max(LEAST_ROWS, left // (len(counts) - i)))
        left -= taken
        bounds.append((lang, (1 << 40) * taken // n))
    bounds = labelled.sparkSession.createDataFrame(bounds, "lang string, bound long")
    part = F.length("text") / PASSAGES
    starts = F.transform(F.sequence(F.lit(0), F.lit(PASSAGES - 1)), lambda i: F.least(
        F.floor(part * (i + F.pmod(F.xxhash64("doc_id", i), F.lit(1000)) / 1000)), F.greatest(F.length("text") - WINDOW, F.lit(0))
    ).cast("int") + 1)
    rows = (
        labelled.join(F.broadcast(bounds), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("bound"))
        .select(F.explode(F.array_distinct(F.transform(starts, lambda at: F.col("text").substr(at, F.lit(WINDOW))))).alias("text"), "lang")
        .toPandas().sort_values(["lang", "text"])
    )
    return train_network(rows["text"].tolist(), rows["lang"].tolist()) if len(rows) else None


def identify_languages(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1) to every row; other columns stay, earlier ones of these names are replaced.

    Texts that are null or hold no letter are ``und`` with score 0, as is every text when there is no network.
    """

    docs = small_batches(docs).drop("lang_pred", "score")

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = net.tables() if net else []
        for batch in slices(batches, limit=1 << 18):
            texts = batch.column("text")
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.array([UNKNOWN] * len(batch), object), np.zeros(len(batch))
            if net and letters.any():
                data, at = text_bytes(texts)
                sizes = np.diff(at)
                count = -(-sizes // WINDOW)
                owner = np.repeat(np.arange(len(batch)), count)
                begin = at[:-1][owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
                length = np.minimum(at[1:][owner] - begin, WINDOW)
                windows = np.append(data, np.zeros(WINDOW, np.uint8))[begin[:, None] + np.arange(WINDOW)]
                windows[np.arange(WINDOW)[None] >= length[:, None]] = 0
                p = np.concatenate([net.probabilities(windows[i : i + 128], tables) for i in range(0, len(windows), 128)])
                total = np.stack([np.bincount(owner, p[:, k] * length, len(batch)) for k in range(p.shape[1])], axis=1)
                total /= np.maximum(sizes, 1)[:, None]
                best[letters] = np.array(net.languages, object)[total.argmax(axis=1)[letters]]
                score[letters] = np.minimum(total.max(axis=1)[letters], 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"]
            )

    return docs.mapInArrow(applied, docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of a row by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
