"""A quality classifier that compares a text's compressed size under dictionaries trained on good and on bad text.

The two Zstandard dictionaries are trained on half of a bounded sample of labeled documents. The other half calibrates
the score, because a dictionary overfits its training texts. Texts are compressed in fixed-size passages: compressed
whole, a long text would soon back-reference itself instead of the dictionary. Scoring is one scan without a shuffle.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from sigsift.functions.arrays import (
    column_values,
    expand_counts,
    to_list_array,
    list_matrix,
    logistic,
)
from sigsift.llm.sampling import sample_per_label
from sigsift.llm.texts import (
    column,
    chunk_slices,
    text_bytes,
    text_metrics_struct,
    with_text_metrics,
)
from sigsift.runtime import map_batches, stored

PASSAGE_BYTES = 1024
COMPRESSION_LEVEL = 3
# Zstandard frame overhead per compressed passage.
FRAME_OVERHEAD_BYTES = 9
# Smoothing term added to the text length when normalizing sizes, since very short texts give a weak signal.
PRIOR_BYTES = 200
RIDGE_PENALTY = 0.1
# Floor on a feature's standard deviation, in bytes per byte, so standardization does not amplify near-constant features.
MIN_SPREAD = 0.05


def _chunk_text(text: bytes) -> list[bytes]:
    return [
        text[start : start + PASSAGE_BYTES]
        for start in range(0, len(text), PASSAGE_BYTES)
    ]


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_kwargs = (
        {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    )
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, write_content_size=False, write_dict_id=False, **dict_kwargs
    )


def compute_compression_features(
    dictionaries: tuple[bytes, bytes], texts: list[bytes]
) -> np.ndarray:
    """Return three length-normalized features per text: the saving, the smaller compressed size, and the prior.

    The saving of the good dictionary over the bad one is the main signal. The other two let the calibration adjust the
    expected saving, since a dictionary saves little on repetitive or very short texts.
    """
    compressors = list(map(_make_compressor, dictionaries))
    sizes = np.empty((len(texts), 3))
    for row, text in enumerate(texts):
        passages = _chunk_text(text)
        bad_size, good_size = (
            sum(map(len, map(compressor.compress, passages)))
            - FRAME_OVERHEAD_BYTES * len(passages)
            for compressor in compressors
        )
        sizes[row] = bad_size - good_size, min(bad_size, good_size), PRIOR_BYTES
    return sizes / np.array([len(text) + PRIOR_BYTES for text in texts]).reshape(-1, 1)


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) compression dictionaries and the logistic calibration of their features.

    Features are clipped to the ``limits`` seen in calibration, so that an outlier length cannot outweigh the saving.
    """

    dictionaries: tuple[bytes, bytes]
    limits: tuple[np.ndarray, np.ndarray]
    slopes: np.ndarray
    intercept: float

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        contents = texts.to_pylist()
        features = compute_compression_features(self.dictionaries, contents)
        probs = logistic(
            (features.clip(*self.limits) * self.slopes).sum(axis=1) + self.intercept
        )
        return features[:, 0], np.where(list(map(bool, contents)), probs, 0.0)


QUALITY_FIELDS = "compression_saving double, quality_score double"


def fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression by Newton's method on smoothed labels (Platt 1999); return the slopes and intercept."""
    if not len(labels):
        return np.zeros(features.shape[1]), 0.0
    n_good = labels.sum()
    targets = np.where(
        labels == 1, (n_good + 1) / (n_good + 2), 1 / (len(labels) - n_good + 2)
    )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), MIN_SPREAD)
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    penalty = np.diag([RIDGE_PENALTY] * features.shape[1] + [0])
    for _ in range(50):
        probs = logistic(design @ weights)
        hessian = (design.T * probs * (1 - probs)) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (probs - targets) + penalty @ weights
        )
        weights -= step / max(1, np.abs(step).max())
    slopes = weights[:-1] / std
    return slopes, float(weights[-1] - slopes @ mean)


def _split_into_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct passages with ``turn``, their rank within the text by hash rather than position."""
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"])
    ):
        passages_by_text = [
            sorted(dict.fromkeys(_chunk_text(text)), key=zlib.crc32)
            for text in texts.to_pylist()
        ]
        passages = pa.array(
            [
                passage
                for text_passages in passages_by_text
                for passage in text_passages
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "passage": passages,
                "turn": expand_counts(np.array(list(map(len, passages_by_text))))[1],
            }
        )


def _train_dictionary(examples: DataFrame, size: int, limit: int | None) -> bytes:
    """Train a dictionary on distinct passages sampled round-robin across texts, or concatenate them if too few."""
    passages = map_batches(
        examples.select("text"), _split_into_passages, "passage binary, turn long"
    )
    deduped = (
        passages.groupBy("passage")
        .agg(F.min("turn").alias("turn"))
        .withColumn("draw", xxhash64("passage"))
    )
    sampled = deduped if limit is None else deduped.orderBy("turn", "draw").limit(limit)
    training_passages = sampled.toArrow().sort_by("draw")["passage"].to_pylist()
    try:
        return zstandard.train_dictionary(
            size, training_passages, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(training_passages)[:size]


def _compression_features_column(
    dictionaries: tuple[bytes, bytes], texts: pa.Array
) -> tuple[pa.Array]:
    return (
        to_list_array(compute_compression_features(dictionaries, texts.to_pylist())),
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 4000,
    dictionary_bytes: int = 1 << 16,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    passages_per_dictionary: int | None = 8192,
) -> QualityModel:
    """Fit the model on at most ``examples_per_label`` good (1) and as many bad (0) documents, joined to ``labels`` by id.

    Each label's dictionary is trained on the driver, on at most ``passages_per_dictionary`` distinct 1 KB passages
    from half of its examples, or on all of them with ``None``. Passages are sampled round-robin across texts, so long
    texts cannot dominate the sample. Raise this limit along with ``examples_per_label`` to train on more text.

    Scores are calibrated to the class balance of all labeled documents, not that of the sample. Labels that are null
    or neither 0 nor 1, or whose id is null or matches no document, are ignored. Duplicate labels count once, and if
    several texts share an id, the last in byte order is used. Without labels every score is 0.5, and with only one
    class the score is constant.
    """
    if passages_per_dictionary is not None and passages_per_dictionary < 1:
        raise ValueError("passages_per_dictionary must be positive or None")
    valid_labels = labels.select(
        column(doc_id).alias("id"), column(label).alias("label")
    ).filter(col("label").isin(0, 1))
    texts = docs.select(column(doc_id).alias("id"), text_bytes(text).alias("text"))
    valid_labels = stored(
        valid_labels.distinct()
        .join(texts.select("id").distinct(), "id")
        .withColumn("key", xxhash64("id"))
    )
    sampled_texts = texts.join(sample_per_label(valid_labels, examples_per_label), "id")
    sample = stored(
        sampled_texts.groupBy("key", "label").agg(F.max("text").alias("text"))
    )

    # Split on the text hash so that duplicates cannot leak between the training and calibration sets.
    is_calibration = pmod(xxhash64("text"), lit(2)) == 0
    train_sets = (
        sample.filter(~is_calibration & (col("label") == value)) for value in (0, 1)
    )
    bad_dict, good_dict = (
        _train_dictionary(train_set, dictionary_bytes, passages_per_dictionary)
        for train_set in train_sets
    )
    features_col = text_metrics_struct(
        docs.sparkSession,
        "text",
        partial(_compression_features_column, (bad_dict, good_dict)),
        "all array<double>",
    )
    calibration_set = (
        sample.filter(is_calibration)
        .select("key", "label", features_col["all"].alias("evidence"))
        .toArrow()
    )
    calibration_set = calibration_set.sort_by(
        [("key", "ascending"), ("label", "ascending")]
    )
    features = list_matrix(calibration_set["evidence"].combine_chunks(), 3)
    limits = features.min(axis=0, initial=1), features.max(axis=0, initial=-1)
    slopes, intercept = fit_platt_scaling(
        features, column_values(calibration_set, "label").astype(int)
    )

    total_counts, sample_counts = (
        dict(df.groupBy("label").count().collect()) for df in (valid_labels, sample)
    )
    bad_weight, good_weight = (
        total_counts.get(value, 1) / sample_counts.get(value, 1) for value in (0, 1)
    )
    return QualityModel(
        (bad_dict, good_dict),
        limits,
        slopes,
        intercept + float(np.log(good_weight / bad_weight)),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``compression_saving`` (normalized size difference) and ``quality_score`` (probability of a good label).

    The score depends only on the full, untruncated text, so identical texts score the same. A null or empty text scores
    0. All rows are kept, including duplicates, and empty input gives empty output. Existing columns with the output
    names are replaced; all others pass through unchanged, including nulls.
    """
    return with_text_metrics(docs, text, model.measure, QUALITY_FIELDS)


def quality_score(
    spark: SparkSession, model: QualityModel, text: str = "text"
) -> Column:
    """Return the ``quality_score`` of ``score_quality`` as a column expression."""
    return text_metrics_struct(spark, text, model.measure, QUALITY_FIELDS)[
        "quality_score"
    ]


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Keep the rows whose quality score is at least ``threshold``, with all columns unchanged."""
    return docs.filter(quality_score(docs.sparkSession, model, text) >= threshold)
