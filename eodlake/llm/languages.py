"""Language identification by nearest centroid.

A text is a TF-IDF vector of its letter n-grams (single bytes and runs of three, ASCII case folded, everything
that is no letter taken as a gap), hashed to a fixed width and scaled to length one. Each language has several
centroids, found by clustering, and a text gets the language of the centroid with the largest cosine. It is
marked as rejected when it lies further from that centroid than nearly all texts the centroid was made from.

Document frequencies cover all training texts; only the clustering works on a hash-drawn sample of about
SAMPLE_PER_LANGUAGE distinct texts per language (all, if it has no more), and each language is clustered in a task of its own.

Texts that are null or have no letter are ``und`` with score 0, as is everything if nothing is labelled;
repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.functions.joins import broadcast_if_bounded
from eodlake.llm.words import Words, chunks

WIDTH = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
# A text is rejected beyond this quantile of its centroid's own distances, with some slack.
REJECT_QUANTILE = 0.99
REJECT_SLACK = 1.25
LANGUAGES_MAX = 10_000

# Texts whose n-grams are counted at once; each takes a row of WIDTH counts.
TEXTS = 512
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 0


def portions(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """(number of the first text, words) of consecutive texts, few enough for one table of counts."""
    for begin in range(0, len(texts), TEXTS):
        for at, words in chunks(texts.slice(begin, TEXTS)):
            yield begin + at, words


def gram_counts(words: Words) -> np.ndarray:
    """How often each hashed n-gram occurs in each text of a chunk."""
    texts = len(words.bounds) - 1
    letters = _FOLD[words.data]
    text = np.repeat(np.arange(texts), np.diff(words.bounds))
    single = text[letters > 0] * WIDTH + letters[letters > 0]
    # The first bytes of a text end no run of three.
    inside = (text[2:] == text[:-2]) & ((letters[2:] > 0) | (letters[1:-1] > 0))
    run = (letters[2:] * np.uint32(0x9E3779B1) + letters[1:-1]) * np.uint32(0x85EBCA77) + letters[:-2]
    run = (run * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    cells = np.concatenate([single, text[2:][inside] * WIDTH + run[inside]])
    return np.bincount(cells, minlength=texts * WIDTH).reshape(texts, WIDTH)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without n-grams stays zero."""
    weighted = np.log1p(counts.astype(np.float32)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def cluster(points: np.ndarray, k: int = CENTROIDS, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one, and how far from each its texts may lie."""
    chosen = [int(np.argmax(points @ points.sum(axis=0)))]
    while len(chosen) < min(k, len(points)):
        chosen.append(int(np.argmin((points @ points[chosen].T).max(axis=1))))
    centres = points[chosen]
    for _ in range(steps):
        own = (points @ centres.T).argmax(axis=1)
        sums = np.stack([points[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    near = points @ centres.T
    own, away = near.argmax(axis=1), 1 - near.max(axis=1)
    limits = [np.quantile(away[own == c], REJECT_QUANTILE) * REJECT_SLACK if (own == c).any() else 0.0 for c in range(len(centres))]
    return centres, np.array(limits)


def _frequency_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the task each n-gram occurs; the last row counts the texts."""
    found = np.zeros(WIDTH + 1, np.int64)
    for batch in batches:
        for _, words in portions(batch.column("text")):
            found[:-1] += (gram_counts(words) > 0).sum(axis=0)
            found[-1] += len(words.bounds) - 1
    yield pa.RecordBatch.from_pydict({"gram": np.arange(WIDTH + 1), "texts": found})


def _vector_rows(idf: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, words in portions(batch.column("text")):
            points = vectors(gram_counts(words), idf).astype(np.float32)
            lang = batch.column("lang").slice(at, len(points))
            yield pa.RecordBatch.from_arrays([lang, pa.array([p.tobytes() for p in points], pa.binary())], ["lang", "vector"])


def _centroid_rows(group: pd.DataFrame) -> pd.DataFrame:
    points = np.stack([np.frombuffer(v, np.float32) for v in sorted(group["vector"])])
    centres, limits = cluster(points)
    return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [c.astype(np.float32).tobytes() for c in centres], "reach": limits})


def _predict_rows(idf: np.ndarray, names: list[str], centres: np.ndarray, reach: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("_text")
        known = np.array([bool(names) and x.is_valid and any(map(str.isalpha, x.as_py())) for x in texts], bool)
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        if names:
            for at, words in portions(texts):
                near = vectors(gram_counts(words), idf) @ centres.T
                best[at : at + len(near)], score[at : at + len(near)] = near.argmax(axis=1), near.max(axis=1)
        score = np.where(known, np.clip(score, 0, 1), 0.0)
        found = [names[b] if k else UNKNOWN for b, k in zip(best, known)]
        rejected = ~known | (1 - score > (reach[best] if names else 0))
        keep = [i for i, name in enumerate(batch.schema.names) if name != "_text"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(i) for i in keep] + [pa.array(found, pa.string()), pa.array(score), pa.array(rejected)],
            [batch.schema.names[i] for i in keep] + ["lang_pred", "score", "rejected"],
        )


def identify_languages(docs: DataFrame, labelled: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The carried columns of ``docs`` with lang_pred, score and rejected, learned from ``labelled`` (text, lang)."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    seen = labelled.select("text").mapInArrow(_frequency_rows, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    frequency = np.zeros(WIDTH + 1)
    for row in seen.collect():
        frequency[row["gram"]] = row["texts"]
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])).astype(np.float32) + np.float32(1)

    distinct = labelled.select(F.col("lang").alias("_lang"), F.xxhash64("text")).distinct()
    sizes = distinct.groupBy("_lang").agg(F.count(F.lit(1)).alias("_size"))
    chance = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    sample = labelled.join(broadcast_if_bounded(sizes, LANGUAGES_MAX), F.col("lang") == F.col("_lang"))
    sample = sample.where((F.col("_size") <= SAMPLE_PER_LANGUAGE) | (chance * F.col("_size") < SAMPLE_PER_LANGUAGE)).dropDuplicates(["lang", "text"])
    points = sample.select("text", "lang").mapInArrow(partial(_vector_rows, idf), "lang string, vector binary")
    learned = points.groupBy("lang").applyInPandas(_centroid_rows, "lang string, centre binary, reach double").collect()
    learned.sort(key=lambda r: (r["lang"], bytes(r["centre"])))
    centres = np.stack([np.frombuffer(r["centre"], np.float32) for r in learned]) if learned else np.zeros((0, WIDTH), np.float32)
    predict = partial(_predict_rows, idf, [r["lang"] for r in learned], centres, np.array([r["reach"] for r in learned]))
    source = docs.select(*carry, F.col(text).alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_text"]
    return source.mapInArrow(predict, ", ".join([*fields, "lang_pred string", "score double", "rejected boolean"]))
