"""License detection using a positional inverted index of rare words.

The first pass computes the document frequency of each template word. Every template is then indexed by the words with
the highest inverse document frequency (IDF) in its rarest key phrase. The second pass looks up each text's words in the
index, and each posting votes for a template at a start position. Where all of a template's postings agree, its key
phrases are verified and its other words are scored. Key phrases are mandatory, so the index causes no false negatives.
The text column is never shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigsift.functions.arrays import expand_counts
from sigsift.llm.license_templates import TEMPLATES, Template
from sigsift.llm.texts import (
    binary_array,
    flat_bytes,
    chunk_slices,
    text_bytes,
    with_text_metrics,
)
from sigsift.runtime import map_batches

INDEXED_WORDS = 3
# Maximum offset in words between part of a template and its expected position, to allow for inserted names or numbering.
ALIGNMENT_SLACK = 12
CANDIDATES_PER_STEP = 2048

_WORD_REGEX = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Lowercases A-Z and maps every word separator byte to zero.
_CASE_FOLD_TABLE = bytes(
    byte if _WORD_REGEX.match(bytes([byte])) else 0
    for byte in bytes(range(256)).lower()
)
_POSITION_BITS = 40

LICENSE_FIELDS = "n_words long, licenses array<struct<label: string, template: string, start: long, end: long, score: double>>"


def _words(text: str) -> list[bytes]:
    return _WORD_REGEX.findall(text.encode().lower())


def _find_license_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the word count of each text, plus the text index, position and word ID of every in-vocabulary word."""
    content, offsets = flat_bytes(texts)
    folded = np.frombuffer(
        content.tobytes().translate(_CASE_FOLD_TABLE) + b"\0", np.uint8
    )
    in_word = folded > 0
    continues_word = in_word & np.roll(in_word, 1)
    continues_word[offsets] = False
    starts_word = in_word & ~continues_word
    word_bytes = folded[in_word]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(starts_word[in_word]), len(word_bytes))
    )
    word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
    word_offsets = np.flatnonzero(starts_word).searchsorted(offsets)
    hit_idx = np.flatnonzero(word_ids >= 0)
    text_idx = word_offsets.searchsorted(hit_idx, "right") - 1
    return (
        np.diff(word_offsets),
        text_idx,
        hit_idx - word_offsets[text_idx],
        word_ids[hit_idx].astype(np.int64),
    )


def _count_document_frequencies(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each word's document frequency in a partition. An extra final entry holds the total document count."""
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in batches:
        counts[-1] += batch.num_rows
        for chunk in chunk_slices(batch["text"]):
            _, text_idx, _, word_ids = _find_license_words(
                batch["text"][chunk], vocabulary
            )
            counts += np.bincount(
                np.unique(word_ids << _POSITION_BITS | text_idx) >> _POSITION_BITS,
                minlength=len(counts),
            )
    nonzero_ids = np.flatnonzero(counts)
    yield pa.record_batch({"word": nonzero_ids, "documents": counts[nonzero_ids]})


def _inverse_document_frequencies(
    docs: DataFrame, text: str, vocabulary: pa.Array
) -> np.ndarray:
    texts = docs.select(text_bytes(text).alias("text"))
    partial_counts = map_batches(
        texts,
        partial(_count_document_frequencies, vocabulary),
        "word long, documents long",
    )
    counts = np.zeros(len(vocabulary) + 1)
    for word_id, doc_freq in (
        partial_counts.groupBy("word").agg(F.sum("documents")).collect()
    ):
        counts[word_id] = doc_freq
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


class _Pattern(NamedTuple):
    """A template encoded as word IDs, with each word's IDF and the positions of the key phrases, rarest first."""

    template: Template
    words: np.ndarray
    weights: np.ndarray
    phrases: list[np.ndarray]

    @classmethod
    def of(
        cls, template: Template, word_to_id: dict[bytes, int], idf: np.ndarray
    ) -> "_Pattern":
        parts = [_words(part) for part in re.split("[{}]", template.text)]
        word_ids = np.array(
            [word_to_id[word] for part in parts for word in part], np.int64
        )
        phrases = np.split(
            np.arange(len(word_ids)),
            np.cumsum([len(part) for part in parts[:-1]], dtype=int),
        )[1::2]
        if not phrases or not all(map(len, phrases)):
            raise ValueError(f"Template {template.name} needs a key phrase in braces")
        return cls(
            template,
            word_ids,
            idf[word_ids],
            sorted(phrases, key=lambda phrase: -idf[word_ids[phrase]].sum()),
        )

    def indexed_positions(self) -> np.ndarray:
        rarest_phrase = self.phrases[0]
        return rarest_phrase[
            np.argsort(-self.weights[rarest_phrase], kind="stable")[:INDEXED_WORDS]
        ]

    def scores(self, word_keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the IDF-weighted fraction of words matched at each start position, or 0 if a key phrase is missing."""

        def is_present(keys, slack=0):
            return word_keys.searchsorted(keys - slack) < word_keys.searchsorted(
                keys + slack, "right"
            )

        expected = (
            (self.words << _POSITION_BITS)
            + np.arange(len(self.words))
            + starts[:, None]
        )
        verified = is_present(expected[:, self.phrases[0]]).all(axis=1)
        shifts = np.arange(-ALIGNMENT_SLACK, ALIGNMENT_SLACK + 1)[:, None, None]
        for phrase in self.phrases[1:]:
            verified &= is_present(expected[:, phrase] + shifts).all(axis=2).any(axis=0)
        return verified * (
            1
            - ~is_present(expected, ALIGNMENT_SLACK) @ self.weights / self.weights.sum()
        )


class _InvertedIndex:
    """Inverted index of (word, template, position in template) postings, sorted by word."""

    def __init__(
        self,
        templates: Sequence[Template],
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_score: float,
    ):
        word_to_id = {
            word: word_id for word_id, word in enumerate(vocabulary.to_pylist())
        }
        self.vocabulary = vocabulary
        self.min_score = min_score
        self.patterns = [
            _Pattern.of(template, word_to_id, idf) for template in templates
        ]
        postings = sorted(
            (pattern.words[position], pattern_id, position)
            for pattern_id, pattern in enumerate(self.patterns)
            for position in pattern.indexed_positions()
        )
        word_ids, self.pattern_no, self.position = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        self.first_posting = word_ids.searchsorted(np.arange(len(vocabulary) + 1))
        self.votes_needed = np.bincount(self.pattern_no)
        self.reach = (
            max((len(pattern.words) for pattern in self.patterns), default=0)
            + ALIGNMENT_SLACK
        )

    def match(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        n_words, text_idx, position, word_ids = _find_license_words(
            texts, self.vocabulary
        )
        # Map all texts into one position space, with enough padding that no match can span two texts.
        stride = n_words.max() + 2 * self.reach
        global_pos = text_idx * stride + self.reach + position
        word_keys = np.sort(word_ids << _POSITION_BITS | global_pos)

        hit_idx, posting_offset = expand_counts(np.diff(self.first_posting)[word_ids])
        posting_idx = self.first_posting[word_ids[hit_idx]] + posting_offset
        candidates = self.pattern_no[posting_idx] << _POSITION_BITS | (
            global_pos[hit_idx] - self.position[posting_idx]
        )
        candidates, votes = np.unique(candidates, return_counts=True)
        pattern_ids, starts = np.divmod(
            candidates[votes == self.votes_needed[candidates >> _POSITION_BITS]],
            1 << _POSITION_BITS,
        )

        matches = [[] for _ in range(len(texts))]
        for pattern_id in np.unique(pattern_ids):
            pattern, pattern_starts = (
                self.patterns[pattern_id],
                starts[pattern_ids == pattern_id],
            )
            chunks = np.split(
                pattern_starts,
                range(CANDIDATES_PER_STEP, len(pattern_starts), CANDIDATES_PER_STEP),
            )
            scores = np.concatenate(
                [pattern.scores(word_keys, chunk) for chunk in chunks]
            )
            is_match = (scores > 0) & (scores >= self.min_score)
            for row, start, score in zip(
                pattern_starts[is_match] // stride,
                pattern_starts[is_match] % stride - self.reach,
                scores[is_match],
            ):
                span = max(start, 0), min(start + len(pattern.words), n_words[row])
                matches[row].append(
                    (pattern.template.label, pattern.template.name, *span, score)
                )
        return n_words, [
            sorted(row_matches, key=lambda match: match[2]) for row_matches in matches
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches ordered by position in the text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match has the template's
    ``label`` and name, zero-based ``start`` and exclusive ``end`` word offsets, and a ``score``: the IDF-weighted
    fraction of the template's words found near their expected positions. Matches may overlap, and ties are ordered as
    in ``templates``.

    A null or empty text has no words and no matches, and long texts are never truncated. All rows are preserved,
    including duplicates, and empty input gives empty output. Existing columns with the output names are overwritten;
    all others pass through unchanged.
    """
    vocabulary = pa.array(
        sorted({word for template in templates for word in _words(template.text)}),
        pa.binary(),
    )
    index = _InvertedIndex(
        templates,
        vocabulary,
        _inverse_document_frequencies(docs, text, vocabulary),
        min_score,
    )
    return with_text_metrics(docs, text, index.match, LICENSE_FIELDS)
