"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all training texts. The weights are fitted on a bounded sample by FTRL-Proximal
with L1 and L2 penalties (McMahan et al. 2013): shards of the sample train in parallel, and their accumulators are
averaged after each epoch. A fifth of the sample is held out to calibrate the probabilities by temperature scaling.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from sigsift.functions.arrays import column_values, to_list_array, list_matrix, mixed
from sigsift.llm.sampling import sample_per_label
from sigsift.llm.texts import column, chunk_slices, text_bytes, with_text_metrics
from sigsift.runtime import collect_bounded, map_batches, stored

UNDETERMINED = "und"
HASH_BITS = 18
CHARACTERS_PER_STEP = 1 << 21
EXAMPLES_PER_SHARD = 1000

_HASH_MASK = (1 << HASH_BITS) - 1
_MULTIPLIER = np.uint32(0x9E3779B1)
_BLANK = ord(" ")


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    folded = (
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in map(chr, range(0x110000))
    )
    return np.frombuffer("".join(folded).encode("utf-32-le"), np.uint32)


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def count_ngrams(
    texts: list[str], longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash bucket and count of each distinct n-gram in a chunk of texts, sorted by text index.

    N-grams that are a single space or contain consecutive spaces are skipped, so none spans two padded texts.
    """
    joined = "".join(f" {text} " for text in texts) + " " * longest
    offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])
    text_prefixes = np.arange(len(texts), dtype=np.uint32) << HASH_BITS
    keys = np.zeros(0, np.uint32)
    counts = np.zeros(0, np.int64)
    for start in range(0, offsets[-1], CHARACTERS_PER_STEP):
        size = min(CHARACTERS_PER_STEP, offsets[-1] - start)
        code_points = _case_fold_table().take(
            np.frombuffer(
                joined[start : start + size + longest].encode("utf-32-le"), np.uint32
            )
        )
        prefixes = np.repeat(text_prefixes, np.diff(offsets.clip(start, start + size)))
        non_space = code_points != _BLANK
        hashes = code_points[:size] * _MULTIPLIER
        is_valid = True
        ngram_keys = [(prefixes | hashes >> (32 - HASH_BITS))[non_space[:size]]]
        for shift in range(1, longest):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[shift : shift + size]
            ) * _MULTIPLIER
            is_valid &= (
                non_space[shift - 1 : shift - 1 + size]
                | non_space[shift : shift + size]
            )
            ngram_keys.append((prefixes | hashes >> (32 - HASH_BITS))[is_valid])
        new_keys, new_counts = np.unique(np.concatenate(ngram_keys), return_counts=True)
        if start:
            new_keys, inverse = np.unique(
                np.append(keys, new_keys), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts))
        keys, counts = new_keys, new_counts
    return (
        (keys >> HASH_BITS).astype(np.intp),
        (keys & _HASH_MASK).astype(np.intp),
        counts,
    )


@dataclass(frozen=True)
class Vocabulary:
    """Hashed n-gram vocabulary. ``feature_of`` maps buckets to feature indices (-1 if unused); ``idf`` is per feature."""

    longest: int
    feature_of: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse L2-normalized TF-IDF vectors with sublinear TF, as text index, feature and value arrays."""
        text_idx, bucket, counts = count_ngrams(texts, self.longest)
        feature = self.feature_of[bucket]
        text_idx, counts, feature = (
            values[feature >= 0] for values in (text_idx, counts, feature)
        )
        tfidf = (1 + np.log(counts)) * self.idf[feature]
        return (
            text_idx,
            feature,
            tfidf / np.sqrt(np.bincount(text_idx, tfidf * tfidf))[text_idx],
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has shape (features, languages); the L1 penalty leaves many entries at 0."""

    languages: tuple[str, ...]
    vocabulary: Vocabulary
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        text_idx, feature, tfidf = self.vocabulary.vectors(texts)
        return np.stack(
            [
                np.bincount(text_idx, tfidf * coef[feature], len(texts))
                for coef in self.weights.T
            ],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = _decode_texts(texts)
        if not self.languages:
            return np.full(len(strings), UNDETERMINED), np.zeros(len(strings))
        has_letters = np.array([any(map(str.isalpha, string)) for string in strings])
        probabilities = _softmax(self.logits(strings) / self.temperature)
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        return np.where(
            has_letters, predictions, UNDETERMINED
        ), has_letters * probabilities.max(axis=1)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. Its state stacks the accumulators ``z`` (adjusted gradients) and ``n`` (squared gradients)."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, feature: np.ndarray, value: np.ndarray, label: int
    ) -> None:
        """Update the state in place from one example, touching only that example's features."""
        z, n = active_state = state[:, feature]
        weights = self.weights(active_state)
        error = _softmax(value @ weights)
        error[label] -= 1
        gradient = value[:, None] * error
        new_n = n + gradient**2
        state[:, feature] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


def _count_document_frequencies(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each bucket's document frequency in a partition. An extra final bucket holds the total document count."""
    counts = np.zeros(_HASH_MASK + 2, np.int64)
    for batch in batches:
        counts[-1] += batch.num_rows
        for chunk in chunk_slices(batch["text"]):
            counts += np.bincount(
                count_ngrams(_decode_texts(batch["text"][chunk]), longest)[1],
                minlength=len(counts),
            )
    buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": buckets, "documents": counts[buckets]})


def _build_vocabulary(
    examples: DataFrame, longest: int, max_features: int
) -> Vocabulary:
    partial_counts = map_batches(
        examples.select("text"),
        partial(_count_document_frequencies, longest),
        "bucket long, documents long",
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.bincount(
        column_values(totals, "bucket"),
        column_values(totals, "documents"),
        _HASH_MASK + 2,
    )
    buckets = np.argsort(-counts[:-1], kind="stable")[
        : min(max_features, np.count_nonzero(counts[:-1]))
    ]
    bucket_to_feature = np.full(_HASH_MASK + 1, -1, np.int32)
    bucket_to_feature[buckets] = np.arange(len(buckets))
    return Vocabulary(
        longest, bucket_to_feature, 1 + np.log((1 + counts[-1]) / (1 + counts[buckets]))
    )


@dataclass(frozen=True)
class _Epoch:
    """One training epoch, in which every shard starts from the same optimizer state."""

    model: LanguageModel
    ftrl: Ftrl
    state: np.ndarray
    number: int

    def learn(self, shard: pa.Table) -> pa.Table:
        """Train on a shard in shuffled order and return the flat indices and deltas of the changed state entries."""
        shard = shard.sort_by("label")
        shard = shard.take(
            np.argsort(mixed(column_values(shard, "key"), self.number), kind="stable")
        )
        state = self.state.astype(float)
        texts = shard["text"].combine_chunks()
        for chunk in chunk_slices(texts):
            text_idx, feature, tfidf = self.model.vocabulary.vectors(
                _decode_texts(texts[chunk])
            )
            for i, label in enumerate(shard["label"][chunk].to_pylist()):
                row_slice = slice(*text_idx.searchsorted([i, i + 1]))
                self.ftrl.learn(
                    state,
                    feature[row_slice],
                    tfidf[row_slice],
                    self.model.languages.index(label),
                )
        changed_idx = np.flatnonzero(state != self.state)
        return pa.table(
            {
                "cell": changed_idx,
                "change": state.take(changed_idx) - self.state.take(changed_idx),
            }
        )


def _train_weights(
    model: LanguageModel, sample: DataFrame, ftrl: Ftrl, epochs: int
) -> np.ndarray:
    n_shards = max(1, math.ceil(sample.count() / EXAMPLES_PER_SHARD))
    shards = sample.withColumn("shard", pmod(xxhash64("key"), lit(n_shards)))
    shards = shards.repartition(2 * n_shards, "shard").groupBy("shard")
    state = np.zeros((2, *model.weights.shape), np.float32)
    for epoch_idx in range(epochs):
        epoch = _Epoch(model, ftrl, state, epoch_idx)
        deltas = shards.applyInArrow(
            lambda shard: epoch.learn(shard), "cell long, change double"
        )
        # Decimal sums are order-independent, so the model does not depend on which shard finishes first.
        delta_sum = (
            F.sum(col("change").cast("decimal(28, 12)")).cast("double").alias("change")
        )
        totals = deltas.groupBy("cell").agg(delta_sum).toArrow()
        state.ravel()[column_values(totals, "cell")] += (
            column_values(totals, "change") / n_shards
        )
    return ftrl.weights(state)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes cross-entropy. Label smoothing by one pseudo-count keeps it above 0."""
    n_examples = len(labels)
    if not n_examples:
        return 1.0
    target_logit_sum = (
        n_examples * logits[np.arange(n_examples), labels] + logits.mean(axis=1)
    ).sum() / (n_examples + 1)
    # The loss is convex in the inverse temperature, and minimal where the expected logit equals the target logit.
    low, high = 1e-3, 1e3
    for _ in range(40):
        mid = math.sqrt(low * high)
        low, high = (
            (mid, high)
            if (_softmax(logits / mid) * logits).sum() > target_logit_sum
            else (low, mid)
        )
    return high


def _compute_labeled_logits(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            labels = [
                model.languages.index(label)
                for label in batch["label"][chunk].to_pylist()
            ]
            logits = model.logits(_decode_texts(batch["text"][chunk])).astype(
                np.float32
            )
            yield pa.record_batch({"label": labels, "logits": to_list_array(logits)})


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 2000,
    longest_ngram: int = 3,
    max_features: int = 1 << 15,
    ftrl: Ftrl = Ftrl(),
    epochs: int = 3,
    text: str = "text",
    language: str = "lang",
    max_model_bytes: int = 32 << 20,
) -> LanguageModel:
    """Train a language classifier on labeled rows, using at most ``examples_per_language`` distinct texts per language.

    The features are the ``max_features`` hashed n-grams of 1 to ``longest_ngram`` characters with the highest document
    frequency. Rows with a null language or a text without letters are ignored, and duplicate texts count as one
    example. If no training examples remain, the model has no languages.

    Any number of languages is supported. ``max_model_bytes`` bounds both the weights, by reducing the number of
    features, and the calibration logits, by holding out less than a fifth of the examples.
    """
    examples = docs.filter(
        column(language).isNotNull() & column(text).rlike(r"\p{L}")
    ).select(
        column(language).cast("string").alias("label"),
        xxhash64(column(text)).alias("key"),
        text_bytes(text).alias("text"),
    )
    sampled_keys = sample_per_label(
        examples.select("label", "key"), examples_per_language
    )
    max_floats = max_model_bytes // np.dtype(np.float32).itemsize
    label_counts = dict(
        collect_bounded(
            sampled_keys.groupBy("label").count(),
            max_floats,
            "languages; raise max_model_bytes",
        )
    )
    vocabulary = _build_vocabulary(
        examples,
        longest_ngram,
        min(max_features, max_floats // max(1, len(label_counts))),
    )
    model = LanguageModel(
        tuple(sorted(label_counts)),
        vocabulary,
        np.zeros((len(vocabulary.idf), len(label_counts)), np.float32),
    )
    if not label_counts:
        return model

    sample = stored(
        examples.join(sampled_keys, ["label", "key"], "left_semi").dropDuplicates(
            ["label", "key"]
        )
    )
    # Exclude languages with few examples from the holdout set, since they need all of them for training.
    has_enough_examples = col("label").isin(
        [label for label in label_counts if label_counts[label] >= 10]
    )
    holdout_modulus = max(
        5, math.ceil(sum(label_counts.values()) * len(label_counts) / max_floats)
    )
    is_holdout = (pmod("key", lit(holdout_modulus)) == 0) & has_enough_examples
    model = replace(
        model, weights=_train_weights(model, sample.filter(~is_holdout), ftrl, epochs)
    )
    scored = map_batches(
        sample.filter(is_holdout),
        partial(_compute_labeled_logits, model),
        "label long, logits array<float>",
    )
    scored = scored.toArrow()
    logits = list_matrix(scored["logits"].combine_chunks(), len(label_counts)).astype(
        float
    )
    return replace(
        model,
        temperature=round(fit_temperature(logits, column_values(scored, "label")), 6),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each untruncated text, and ``lang_score``, its probability.

    A text that is null, empty or without letters gets ``und`` and 0, as does every text if the model has no languages.
    Ties resolve to the first language in code point order. All rows are preserved, including duplicates, and empty
    input gives empty output. Existing columns with the output names are overwritten; all others pass through unchanged.
    """
    return with_text_metrics(
        docs, text, model.predict, "lang_pred string, lang_score double"
    )
