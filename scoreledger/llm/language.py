"""Language identification by nearest centroid.

A text becomes a TF-IDF vector over hashed letter n-grams, scaled to length one. Each language is described
by a few centroids, found by clustering its training vectors, so that short texts, lists or shouted text can
have a centre of their own. A text gets the language of the centroid with the highest cosine; if even that
one is further away than nearly all training texts were from theirs, the text is rejected.

The model is fitted on a bounded sample: at most ``SAMPLE`` texts a language, picked by a hash of their id.
It is a few hundred kilobytes and travels to the tasks with the function that uses it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import in_parts, joined_in_place, saved

SAMPLE = 512
CENTROIDS = 4
BUCKETS = 8192
# A text is rejected if its cosine is below this share of what is typical for the centroid's own texts.
REJECT_SHARE = 0.35
# A text with fewer different n-grams than this has a smaller cosine with any centroid, by about the root of
# its share of this number; the least cosine shrinks with it.
SHORT = 400
_PIECE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    weights: np.ndarray  # inverse document frequency of each bucket
    centroids: np.ndarray  # one row each, of length one
    languages: list[str]  # language of each centroid
    least: np.ndarray  # smallest cosine accepted for each centroid


class NgramCounter:
    """Counts of hashed letter pairs and triples. Runs of anything but letters count as one gap."""

    def __init__(self):
        self.letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)

    def __call__(self, text: str | None) -> np.ndarray:
        """Counts per bucket, all zero for a text without letters. Long texts are read in pieces."""
        out = np.zeros(BUCKETS, np.float32)
        for at in range(0, len(text or ""), _PIECE):
            piece = text[at : at + _PIECE + 2].lower()
            c = np.frombuffer(f" {piece} ".encode("utf-32-le", "surrogatepass"), np.uint32)
            c = np.where(self.letter[np.minimum(c, 0x10FFFF)], c, np.uint32(32))
            c = c[(c != 32) | np.concatenate([[True], c[:-1] != 32])]
            if len(c) < 3:
                continue
            pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)
            triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + c[2:] * np.uint32(0x27D4EB2F)
            both = np.concatenate([pairs, triples])
            out += np.bincount((both ^ (both >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(19), minlength=BUCKETS)
        return out


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * weights
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _cluster(x: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from mutually distant starting rows. Returns centroids and each row's cosine."""
    first = [int(np.argmax(x @ x.mean(axis=0)))]
    while len(first) < min(k, len(x)):
        first.append(int(np.argmin((x @ x[first].T).max(axis=1))))
    centres = x[first]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        centres = np.stack([x[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres, x @ centres.T


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from all rows with a language and a letter in their text, up to ``SAMPLE`` rows a language.

    A key that repeats with several languages counts for the first of them in code point order. Without any such row,
    the model knows no language and rejects every text.
    """
    docs = docs.select(key, text, language)
    usable = docs.where(F.col(language).isNotNull() & F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    picked = usable.groupBy(language, F.pmod(F.xxhash64(key), F.lit(SAMPLE)).alias("slot")).agg(F.min(key).alias("picked"))
    picked = saved(picked.groupBy("picked").agg(F.min(language).alias("known")), "picked")
    picked = picked.withColumnRenamed("picked", key)

    @F.pandas_udf("binary")
    def profile(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = NgramCounter()
        for texts in in_parts(batches):
            yield pd.Series([np.minimum(count(t), 65_535).astype(np.uint16).tobytes() for t in texts], dtype=object)

    # A text of any length is reduced to its counts before it leaves its task.
    sampled = joined_in_place(docs.select(key, text).where(F.col(text).isNotNull()), picked, key)
    sample = saved(sampled.select("known", profile(text).alias("counts")), "language-sample")

    def frequencies(group: pd.DataFrame) -> pd.DataFrame:
        found = sum((np.frombuffer(c, np.uint16) > 0).astype(np.int64) for c in group["counts"])
        return pd.DataFrame({"rows": [len(group)], "found": [found.tobytes()]})

    counted = sample.groupBy("known").applyInPandas(frequencies, "rows bigint, found binary").collect()
    if not counted:
        return LanguageModel(np.ones(BUCKETS, np.float32), np.zeros((1, BUCKETS), np.float32), ["und"], np.array([2.0]))
    rows = sum(r["rows"] for r in counted)
    found = sum(np.frombuffer(r["found"], np.int64) for r in counted)
    weights = np.log((1 + rows) / (1 + found)).astype(np.float32) + np.float32(0.1)

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        x = _vectors(np.stack([np.frombuffer(c, np.uint16) for c in group["counts"]]).astype(np.float32), weights)
        c, cosine = _cluster(x, CENTROIDS)
        typical = [float(np.median(cosine[cosine.argmax(axis=1) == i, i])) if (cosine.argmax(axis=1) == i).any() else 1.0 for i in range(len(c))]
        return pd.DataFrame({"known": group["known"].iloc[0], "centre": [v.astype(np.float32).tobytes() for v in c], "typical": typical})

    learned = sorted(sample.groupBy("known").applyInPandas(centres, "known string, centre binary, typical double").collect())
    return LanguageModel(
        weights,
        np.stack([np.frombuffer(r["centre"], np.float32) for r in learned]),
        [r["known"] for r in learned],
        np.array([r["typical"] * REJECT_SHARE for r in learned]),
    )


def identify(text: str | Column, model: LanguageModel) -> Column:
    """Struct of ``language``, ``score`` (cosine, 0 to 1) and ``rejected`` for a text column.

    A null text or one without letters is ``und`` with score 0, and rejected. Ties go to the language that
    comes first in code point order. The whole text counts, whatever its length.
    """

    @F.pandas_udf("language string, score double, rejected boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = NgramCounter()
        for texts in in_parts(batches):
            counts = np.stack([count(t) for t in texts])
            cosine = _vectors(counts, model.weights) @ model.centroids.T
            best = cosine.argmax(axis=1)
            score = cosine[np.arange(len(best)), best].astype(np.float64).clip(0, 1)
            different = (counts > 0).sum(axis=1)
            blank = different == 0
            least = model.least[best] * np.sqrt(np.minimum(1, different / SHORT))
            yield pd.DataFrame({
                "language": np.where(blank, "und", np.array(model.languages, object)[best]),
                "score": np.where(blank, 0.0, score),
                "rejected": blank | (score < least),
            })

    return nearest(text)
