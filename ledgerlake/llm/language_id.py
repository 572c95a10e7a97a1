"""Language identification with averaged subword embeddings.

A text is the mean of the embeddings of its subwords (byte n-grams inside words, hashed
into a fixed number of buckets), followed by a linear softmax. The model is small, is
trained by stochastic gradient descent on a bounded sample of labelled rows, and is sent
to every task. A temperature fitted on rows kept out of training makes its scores
honest, and the score below which a text counts as no known language is taken from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm import words
from ledgerlake.llm.frames import pick, sized, stored

BUCKETS = 1 << 15
WIDTH = 16
NGRAMS = (2, 3, 4)
UNKNOWN = "und"
_STRIDE = 1 << 17  # subwords whose embeddings are looked up at once

_BLANK = 0x20
_FOLD = np.full(256, _BLANK, np.uint8)  # everything but letters separates words
_FOLD[0x80:] = np.arange(0x80, 0x100)
_FOLD[ord("a") : ord("z") + 1] = _FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass
class LanguageModel:
    """Subword embeddings, softmax weights and what calibration found."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: buckets of all subwords, and the text that each is from."""
    data, offsets = words.text_bytes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets) + 1)
    spaced = np.full(len(owner) + max(NGRAMS), _BLANK, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(len(texts)), np.diff(offsets)) + 1] = _FOLD[data]
    blank = spaced == _BLANK
    for n in NGRAMS:
        size = len(owner)
        # A subword may begin or end with a blank (the edge of a word), not contain one.
        keep = ~(blank[:size] & blank[n - 1 : n - 1 + size])
        for i in range(1, n - 1):
            keep &= ~blank[i : i + size]
        at = np.flatnonzero(keep)
        code = np.full(len(at), n, np.uint32)
        for i in range(n):
            code = code * np.uint32(0x01000193) ^ spaced[at + i]
        code ^= code >> np.uint32(15)
        yield (code * np.uint32(0x2C1B3C6D) >> np.uint32(17)).astype(np.int64) % BUCKETS, owner[at]


def mean_embeddings(texts: pa.Array, embeddings: np.ndarray) -> np.ndarray:
    total, count = np.zeros((len(texts), embeddings.shape[1])), np.zeros(len(texts))
    for buckets, owner in subwords(texts):
        count += np.bincount(owner, minlength=len(texts))
        for i in range(0, len(buckets), _STRIDE):
            own = owner[i : i + _STRIDE]
            starts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            total[own[starts]] += np.add.reduceat(embeddings[buckets[i : i + _STRIDE]], starts)
    return total / np.maximum(count, 1)[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(
    texts: list[str],
    labels: list[str],
    passes: int = 6,
    batch: int = 32,
    rate: float = 2.0,
    most_rejected: float = 0.001,
) -> LanguageModel:
    """Fit a model; every fifth text is kept out and calibrates it.

    A text is rejected if it scores below the middle between a blind guess and the score
    that only the share ``most_rejected`` of the kept-out texts falls short of.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(0)
    model = LanguageModel(
        languages, rng.uniform(-1, 1, (BUCKETS, WIDTH)).astype(np.float32) / WIDTH, np.zeros((WIDTH, len(languages)))
    )
    if not texts:
        return model
    wanted = np.searchsorted(languages, labels)
    order = rng.permutation(len(texts))
    check, learn = (order[::5], order[np.arange(len(order)) % 5 > 0]) if len(order) >= 50 else (order, order)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for i in range(len(texts)):
        own, n = np.unique(np.concatenate([b for b, _ in subwords(pa.array([texts[i]]))]), return_counts=True)
        rows.append((own, (n / max(n.sum(), 1)).astype(np.float32)))
    steps, total = 0, passes * (len(learn) // batch + 1)
    for _ in range(passes):
        for group in np.array_split(rng.permutation(learn), len(learn) // batch + 1):
            group = [i for i in group if len(rows[i][0])]
            if not group:
                continue
            speed = rate * (1 - steps / total)
            steps += 1
            own = np.concatenate([rows[i][0] for i in group])
            share = np.concatenate([rows[i][1] for i in group])[:, None]
            of = np.repeat(np.arange(len(group)), [len(rows[i][0]) for i in group])
            starts = np.searchsorted(of, np.arange(len(group)))
            hidden = np.add.reduceat(model.embeddings[own] * share, starts)
            error = _softmax(hidden @ model.weights)
            error[np.arange(len(group)), wanted[group]] -= 1
            back = (error @ model.weights.T).astype(np.float32)
            model.weights -= speed * hidden.T @ error
            np.add.at(model.embeddings, own, -speed * share * back[of])
    logits = mean_embeddings(pa.array([texts[i] for i in check]), model.embeddings) @ model.weights
    right = wanted[check]
    loss = {
        t: -np.log(_softmax(logits / t)[np.arange(len(check)), right] + 1e-12).mean() for t in np.geomspace(0.2, 20, 41)
    }
    model.temperature = float(min(loss, key=loss.get))
    best = _softmax(logits / model.temperature).max(axis=1)
    model.least_score = float(np.quantile(best, most_rejected, method="lower") + 1 / len(languages)) / 2
    return model


def labelled_sample(
    docs: DataFrame, text_col: str = "text", label_col: str = "lang", per_language: int = 1000, longest: int = 2000
) -> tuple[list[str], list[str]]:
    """Texts and labels for training: at most ``per_language`` different texts of each language,
    chosen by hash, each with at most ``longest`` characters from a place also chosen by
    hash. Half of them are short pieces, so that short texts are learned and calibrated too."""
    rows = pick(docs, text=text_col, label=label_col).where("label is not null and text rlike '\\\\p{L}'")
    rows = rows.withColumn("place", F.xxhash64("text"))
    # Thin each language out to about twice the rows wanted before any are brought together.
    sizes = stored(docs.sparkSession, rows.groupBy("label").agg(F.approx_count_distinct("place").alias("texts")), "languages")
    drawn = F.abs(F.col("place") / 2.0**63) * F.col("texts") <= 2 * per_language
    length = F.when(F.col("place") % 2 == 0, F.lit(longest)).otherwise(F.pmod("place", F.lit(180)) + 20).cast("int")
    room = F.greatest(F.length("text") - length, F.lit(0)) + 1
    top = Window.partitionBy("label").orderBy("place")
    rows = (
        rows.join(sized(sizes), "label")
        .where(drawn)
        .withColumn("text", F.substring("text", (F.pmod(F.xxhash64("place"), room) + 1).cast("int"), length))
        .groupBy("label", "place")
        .agg(F.min("text").alias("text"))
        .withColumn("nth", F.row_number().over(top))
        .where(F.col("nth") <= per_language)
        .select("text", "label")
        .collect()
    )
    rows.sort()
    return [r[0] for r in rows], [r[1] for r in rows]


def _identify(shared, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            texts, known = batch.column(text_at), batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            for start, stop in words.slices(texts):
                logits = mean_embeddings(texts.slice(start, stop - start), model.embeddings) @ model.weights
                score = _softmax(logits / model.temperature)
                some = known[start:stop]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c.slice(start, stop - start) for c in batch.columns[:-1]),
                        pa.array(np.where(some, names[score.argmax(axis=1)], UNKNOWN), pa.string()),
                        pa.array(np.where(some, score.max(axis=1), 0.0)),
                    ],
                    names=[*batch.schema.names[:-1], "language", "score"],
                )

    return run


def identify_language(spark: SparkSession, docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``language`` (most likely one), ``score`` (its probability, 0 to 1) and
    ``rejected`` (the text is in no known language) appended.

    A null text or one without a letter is ``und`` with score 0 and is rejected; so is
    every text if the model knows no language. Columns of ``docs`` that have one of these
    three names are replaced. The whole text counts.
    """
    own = [c for c in docs.columns if c not in ("language", "score", "rejected")]
    known = F.coalesce(F.col(f"`{text_col}`").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*(F.col(f"`{c}`") for c in own), known.alias("score"))
    if model.languages:
        schema = T.StructType([*rows.schema.fields[:-1], T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())])
        rows = rows.mapInArrow(_identify(spark.sparkContext.broadcast(model), own.index(text_col)), schema)
    else:
        rows = rows.select(*(F.col(f"`{c}`") for c in own), F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    return rows.withColumn("rejected", (F.col("language") == UNKNOWN) | (F.col("score") < model.least_score))
