"""Quality score of a text from how well good and bad examples help to compress it.

Two zstandard dictionaries are built from labelled text, one of good and one of
bad quality.  A text is compressed with both, block by block, so that long texts
are judged by the dictionaries and not by their own beginning.  The difference of
the compressed sizes, normalised by their sum, is turned into the probability of
good quality by a logistic calibration that also sees how far the text shrinks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattcast.llm.corpus import built_once, only, utf8

#: Labelled documents of each class from which the dictionaries are built, and what is taken of each.
EXAMPLES = 1_500
EXCERPT_CHARS = 1_500
#: Labelled documents on which the score is calibrated.
CALIBRATION_ROWS = 6_000
DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 2_048
KEPT_FROM = 0.3

_LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the calibration of their size difference."""

    good: bytes
    bad: bytes
    centre: tuple[float, ...] = ()
    scale: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()


def build_dictionary(examples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A trained zstandard dictionary; with too few examples to train on, their last bytes."""
    try:
        return zstandard.train_dictionary(size, examples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(examples)[-size:]


class Compressor:
    """Compressed sizes of texts with both dictionaries of a model."""

    def __init__(self, model: QualityModel):
        self.compressors = []
        for data in (model.good, model.bad):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=_LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False))
        # How repetitive a text is must not depend on whether a dictionary happens to hold it.
        self.compressors.append(zstandard.ZstdCompressor(level=_LEVEL, write_content_size=False, write_checksum=False))

    def sizes(self, text: bytes) -> tuple[int, int, int, int]:
        """Compressed with the good, the bad and no dictionary, and as it is."""
        blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)] or [b""]
        good, bad, alone = (sum(len(c.compress(b)) for b in blocks) for c in self.compressors)
        return good, bad, alone, len(text)


def features(sizes: np.ndarray) -> np.ndarray:
    """What the calibration sees of (good, bad, alone, plain) sizes: difference, shrinkage and length."""
    good, bad, alone, plain = sizes.astype(float).T
    difference = (bad - good) / (bad + good)
    shrinkage = np.log((alone + 1) / (plain + 1))
    return np.stack([np.clip(difference, -0.05, 0.05), difference, np.maximum(shrinkage, -2.5), shrinkage, 1 / np.sqrt(plain + 20)], axis=1)


def calibrate(sizes: np.ndarray, good: np.ndarray, passes: int = 50, penalty: float = 1e-3) -> tuple[tuple[float, ...], ...]:
    """Centre, scale and weights of a logistic regression of ``good`` (0 or 1) on the features."""
    x = features(sizes)
    centre, scale = x.mean(0), x.std(0) + 1e-9
    x = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    # At least 1, so that a few well separated rows don't drive the weights apart.
    shrink = max(1.0, penalty * len(x)) * np.append(np.ones(x.shape[1] - 1), 1e-3)
    weights = np.zeros(x.shape[1])
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(shrink), x.T @ (p - good) + shrink * weights)
    return tuple(centre.tolist()), tuple(scale.tolist()), tuple(weights.tolist())


def _sizes_of(model: QualityModel) -> Callable[[Column], Column]:
    key = uuid.uuid4().hex

    @F.pandas_udf("array<bigint>")
    def sizes(text: pd.Series) -> pd.Series:
        compressor = built_once(key, lambda: Compressor(model))
        return text.map(lambda t: list(compressor.sizes(t)))

    return lambda text: sizes(utf8(text))


def quality_score(model: QualityModel) -> Callable[[str], Column]:
    """Column function of a text column: probability (0 to 1) that a text is of good quality.

    The whole text counts; NULL is the empty text, which has a score like any other.
    """
    key = uuid.uuid4().hex

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        compressor = built_once(key, lambda: Compressor(model))
        x = features(np.array([compressor.sizes(t) for t in text]).reshape(-1, 4))
        x = (x - np.array(model.centre)) / np.array(model.scale)
        z = x @ np.array(model.weights[:-1]) + model.weights[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return lambda text: score(utf8(text))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    examples: int = EXAMPLES,
    calibration_rows: int = CALIBRATION_ROWS,
) -> QualityModel:
    """Learn from a bounded sample of the labelled documents.

    Labels other than 0 and 1, and ids with both, are left out.  A class without
    examples has an empty dictionary; without any labelled document every score is 0.5.
    """
    known = (
        only(labels, id=id_column, good=label_column).where("id is not null and good in (0, 1)")
        .groupBy("id").agg(F.min("good").alias("good"), F.max("good").alias("most")).where("good = most")
        .select("id", "good", F.xxhash64("id").alias("draw"))
    )
    texts = only(documents, id=id_column, text=text_column)
    first = [known.where((F.col("draw") % 2 == 0) & (F.col("good") == g)).orderBy("draw", "id").limit(examples) for g in (0, 1)]
    start = F.pmod(F.col("draw"), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1) + 1
    # Both samples are bounded by their parameters, so they are sent to the documents.
    excerpts = (
        texts.join(F.broadcast(first[0].union(first[1])), "id")
        .select("id", "good", F.substring("text", start.cast("int"), F.lit(EXCERPT_CHARS)).alias("text"))
        .groupBy("id", "good").agg(F.min("text").alias("text")).orderBy("id").collect()
    )
    good, bad = (build_dictionary([r.text.encode() for r in excerpts if r.good == g and r.text]) for g in (1, 0))
    model = QualityModel(good, bad)
    rest = known.where(F.col("draw") % 2 != 0).orderBy("draw", "id").limit(calibration_rows)
    rows = (
        texts.join(F.broadcast(rest), "id").select("id", "good", _sizes_of(model)("text").alias("sizes"))
        .groupBy("id", "good").agg(F.min("sizes").alias("sizes")).orderBy("id").collect()
    )
    sizes = np.array([r.sizes for r in rows] or [[1, 1, 1, 0]])
    return QualityModel(good, bad, *calibrate(sizes, np.array([r.good for r in rows] or [0.5], float)))
