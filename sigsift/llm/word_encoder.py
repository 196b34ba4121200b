"""Encode text to token ids with a ``tokenizers`` file, tokenizing each distinct word only once."""

import json
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sigsift.llm.texts import binary_array, flat_bytes

MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 64

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte positions where the byte-level regex always splits, regardless of context.

    These are a space or line feed after a non-whitespace character (printable ASCII, U+00C0 to U+0FFF, or U+4000 to
    U+FFFF), and a digit or one of ``,-./:;`` after an ASCII letter.
    """
    is_start = np.zeros(len(content), bool)
    after_non_space = (content[:-1] > 0x20) & (content[:-1] < 0x7F)
    after_non_space[1:] |= (content[:-2] >= 0xC3) & (content[:-2] <= 0xDF)
    after_non_space[2:] |= (content[:-3] == 0xE0) | (content[:-3] >= 0xE4)
    is_start[1:] = after_non_space & (
        (content[1:] == ord(" ")) | (content[1:] == ord("\n"))
    )
    before_digit_or_punct = np.flatnonzero(
        (content[1:] >= ord(",")) & (content[1:] <= ord(";"))
    )
    is_start[before_digit_or_punct + 1] = _IS_LETTER[content[before_digit_or_punct]]
    return is_start


def _may_span_words(token: dict) -> bool:
    prefixed_bytes = np.frombuffer(f"a{token['content']}".encode(), np.uint8)
    return token["lstrip"] or token["rstrip"] or word_starts(prefixed_bytes).any()


def _supports_word_level_encoding(config: dict) -> bool:
    """Check that a tokenizer splits at all ``word_starts`` and maps every input byte to exactly one token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    modifies_text = (
        config["normalizer"]
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
    )
    covers_all_bytes = model.get("type") == "BPE" and model["vocab"].keys() >= set(
        ByteLevel.alphabet()
    )
    return bool(
        is_byte_level
        and covers_all_bytes
        and not modifies_text
        and not any(map(_may_span_words, config["added_tokens"]))
    )


class WordEncoder:
    """Encoder that matches ``tokenizers`` without special tokens. Only byte-level tokenizers are run per word."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_level_encoding(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self.id_type = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of valid UTF-8 texts, with ``eos_id`` after each, and the text offsets."""
        content, offsets = flat_bytes(texts)
        is_start = np.append(
            word_starts(content) if self._by_word else np.zeros(len(content), bool),
            True,
        )
        is_start[offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = binary_array(content, word_offsets).dictionary_encode()
        id_bytes, id_offsets = flat_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        text_offsets = (
            id_offsets[word_offsets.searchsorted(offsets)] // self.id_type.itemsize
        )
        ids = np.insert(id_bytes.view(self.id_type), text_offsets[1:], eos_id)
        return ids, text_offsets + np.arange(len(text_offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words. The cache keeps the first words seen, as frequent ones occur early."""
        cached_positions = (
            pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        )
        lookup_indices = np.full(len(words) + 1, -1)
        lookup_indices[cached_positions] = np.arange(len(cached_positions))
        cache_misses = np.flatnonzero(lookup_indices[:-1] < 0)
        lookup_indices[cache_misses] = len(cached_positions) + np.arange(
            len(cache_misses)
        )
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays([self._ids, self._ask(new_words)])
        if self._by_word and len(cached_positions) < MAX_CACHED_WORDS:
            cacheable = np.flatnonzero(
                np.diff(flat_bytes(new_words)[1]) <= MAX_CACHED_WORD_BYTES
            )
            self._words = pa.concat_arrays([self._words, new_words.take(cacheable)])
            self._ids = pa.concat_arrays(
                [self._ids, ids.take(len(cached_positions) + cacheable)]
            )
        return ids.take(lookup_indices[:-1])

    def _ask(self, words: pa.Array) -> pa.Array:
        """Tokenize words, batching those that still split when concatenated into one text to halve tokenizer time."""
        content, offsets = flat_bytes(words)
        can_concat = np.append(word_starts(content), False)[offsets] & (
            np.arange(len(offsets)) % WORDS_PER_CALL > 0
        )
        texts = binary_array(
            content, offsets[~(can_concat & self._by_word)]
        ).to_pylist()
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids_per_text = [encode([text.decode()])[0].ids for text in texts]
        ids = np.fromiter(chain.from_iterable(ids_per_text), self.id_type)
        if self._by_word:
            return binary_array(
                ids, self._token_bytes[ids].cumsum().searchsorted(offsets, "right")
            )
        return binary_array(ids, np.cumsum([0, *map(len, ids_per_text)]))
