"""Token counting with a SentencePiece BPE vocabulary compiled into a deterministic finite-state transducer.

A state is the pending suffix of the text, whose tokenization still depends on later input. A transition consumes one
character, moves to the new suffix and emits the number of finalized tokens. Most possible states are never reached,
so transitions are compiled lazily on first use.

Texts are split into chunks, which run through the transition table as one vectorized batch. This yields a state map
per chunk, from each possible entry state to its exit state and token count. A prefix scan then composes the maps.
"""

from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
from sentencepiece import SentencePieceProcessor

from sigsift.functions.arrays import expand_counts

CHUNK_SIZE = 256
CHUNKS_PER_SCAN = 8192
LOOKBACK = 32
# The transition table is reset once it exceeds this many transitions (six bytes each).
MAX_TRANSITIONS = 1 << 25

# A symbol below FIRST_LETTER represents any character that never merges; its value is that character's token count.
END, FIRST_LETTER = 0, 5
START_STATE = 0


def compose_state_maps(
    successor: np.ndarray, token_counts: np.ndarray, n_chunks: int
) -> np.ndarray:
    """Return the number of tokens emitted before each entry, or -1 if the entry is unreachable.

    An entry is a (chunk, state) pair that emits tokens and points to an entry of the next chunk. The text starts at
    the first entry and ends at the last, which points to itself. The prefix scan uses recursive doubling: each
    iteration composes the maps with themselves.
    """
    prefix_counts = np.full(len(successor), -1)
    prefix_counts[0] = 0
    for _ in range(n_chunks.bit_length()):
        reached = np.flatnonzero(prefix_counts >= 0)
        prefix_counts[successor[reached]] = (
            prefix_counts[reached] + token_counts[reached]
        )
        successor, token_counts = (
            successor[successor],
            token_counts + token_counts[successor],
        )
    return prefix_counts


class CountingTransducer:
    """Token counter for a serialized SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        normal_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        self._scores = dict(
            zip(processor.id_to_piece(normal_ids), processor.get_score(normal_ids))
        )
        self._unfinished = {
            piece[:end] for piece in self._scores for end in range(len(piece))
        }
        self._neighbours = {pair for piece in self._scores for pair in pairwise(piece)}
        self._boundaries = lru_cache(1 << 16)(self._merge)

        # Byte fallback: an out-of-vocabulary character produces one token per UTF-8 byte.
        self._symbol_of = np.digitize(
            np.arange(0x110000), [0, 0x80, 0x800, 0x10000]
        ).astype(np.uint16)
        self._symbol_of[[ord(piece) for piece in self._scores if len(piece) == 1]] = 1
        self._symbol_of[[ord(char) for pair in self._neighbours for char in pair]] = END
        self._letters = [""] * FIRST_LETTER
        self._joinable = np.zeros((FIRST_LETTER, FIRST_LETTER), bool)
        self._forget_states()

    def agrees_with_library(self) -> bool:
        """Check counts against SentencePiece on texts built from the vocabulary. Non-BPE models (e.g. unigram) fail."""
        pieces = list(self._scores)
        samples = [
            "".join(pieces[start :: len(pieces) // 8 + 1]).encode()
            for start in range(64)
        ]
        samples.append("\U0010fffd\U0010fffc".encode())
        return self.count(samples).tolist() == [
            len(self._library.encode(sample)) for sample in samples
        ]

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        normalized = [
            self._library.normalize(text).decode() if text else "" for text in texts
        ]
        chunk_offsets = np.cumsum(
            [0, *(len(text) // CHUNK_SIZE + 1 for text in normalized)]
        )
        symbols = np.full(chunk_offsets[-1] * CHUNK_SIZE, END, np.uint16)
        step = CHUNK_SIZE * CHUNKS_PER_SCAN
        for text, offset in zip(normalized, chunk_offsets * CHUNK_SIZE):
            for start in range(0, len(text), step):
                segment = self._symbols(text[start : start + step])
                symbols[offset + start : offset + start + len(segment)] = segment

        prefix_counts = np.zeros(chunk_offsets[-1] + 1, np.int64)
        suffix = ""
        for start in range(0, chunk_offsets[-1], CHUNKS_PER_SCAN):
            if len(self._tails) * len(self._letters) > MAX_TRANSITIONS:
                self._forget_states()
            chunks = np.arange(start, min(start + CHUNKS_PER_SCAN, chunk_offsets[-1]))
            cumulative_counts, suffix = self._scan(symbols, chunks, suffix, LOOKBACK)
            prefix_counts[chunks + 1] = prefix_counts[start] + cumulative_counts
        return np.diff(prefix_counts[chunk_offsets])

    def _scan(
        self, symbols: np.ndarray, chunks: np.ndarray, suffix: str, lookback: int
    ) -> tuple[np.ndarray, str]:
        """Scan from the pending ``suffix`` and return the cumulative token count per chunk and the final suffix."""
        entries = self._possible_entries(symbols, chunks, suffix, lookback)
        chunk_ids = entries >> 32
        exit_states, token_counts = self._run(
            entries & 0xFFFFFFFF, symbols.reshape(-1, CHUNK_SIZE)[chunk_ids]
        )
        next_entries = (chunk_ids + 1) << 32 | exit_states
        if not np.isin(next_entries[chunk_ids < chunks[-1]], entries).all():
            return self._scan(symbols, chunks, suffix, 2 * lookback)
        successor = np.append(entries.searchsorted(next_entries), len(entries))
        prefix_counts = compose_state_maps(
            successor, np.append(token_counts, 0), len(chunks)
        )
        path = np.flatnonzero(prefix_counts >= 0)
        return prefix_counts[path[1:]], self._tails[exit_states[path[-2]]]

    def _possible_entries(
        self, symbols: np.ndarray, chunks: np.ndarray, suffix: str, lookback: int
    ) -> np.ndarray:
        """Return the sorted candidate (chunk, entry state) pairs, packed with the chunk in the upper 32 bits.

        After two characters that are not adjacent in any piece, the state is independent of earlier text, so most
        chunks have one entry. Within a run such as ``aaaa...``, the last token boundary could be at any earlier character.
        """
        context = symbols[
            np.maximum(chunks[:, None] * CHUNK_SIZE + np.arange(-lookback, 0), -1)
        ]
        is_ambiguous = self._joinable[context[:, :-1], context[:, 1:]].all(axis=1)
        is_ambiguous[0] = False
        row_idx, boundary = expand_counts(np.where(is_ambiguous, lookback, 1))
        masked_context = np.where(
            np.arange(lookback) < boundary[:, None], END, context[row_idx]
        )
        states, _ = self._run(np.full(len(row_idx), START_STATE), masked_context)
        states[0] = self._state(suffix)
        return np.unique(chunks[row_idx] << 32 | states)

    def _run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of symbols from its entry state and return the exit states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        n_symbols = len(self._letters)
        for symbol in np.ascontiguousarray(symbols.T, np.intp):
            transitions = states * n_symbols + symbol
            states = self._target.take(transitions)
            if states.min() < 0:
                self._compile(np.unique(transitions[states < 0]))
                states = self._target.take(transitions)
            token_counts += self._emitted.take(transitions)
        return states, token_counts

    def _compile(self, transitions: np.ndarray) -> None:
        pairs = (
            divmod(transition, len(self._letters))
            for transition in transitions.tolist()
        )
        suffixes, token_counts = zip(
            *(self._step(self._tails[state], symbol) for state, symbol in pairs)
        )
        targets = [self._state(suffix) for suffix in suffixes]
        self._target.put(transitions, targets)
        self._emitted.put(transitions, token_counts)

    def _step(self, suffix: str, symbol: int) -> tuple[str, int]:
        """Consume one symbol and return the new pending suffix and the number of finalized tokens.

        A token that extends past the current text must start where the remainder is a proper prefix of a piece, and
        the text before a token is merged independently. Boundaries shared by all such starts are therefore final.
        """
        if symbol < FIRST_LETTER:
            return "", self._boundaries(suffix).bit_count() - 1 + symbol
        text = suffix + self._letters[symbol]
        final_mask = -1
        for start in range(len(text) + 1):
            if text[start:] in self._unfinished:
                final_mask &= self._boundaries(text[:start])
                if final_mask == 1:
                    break
        return text[final_mask.bit_length() - 1 :], final_mask.bit_count() - 1

    def _merge(self, text: str) -> int:
        """Apply BPE merges (highest score, then leftmost) and return a bitmask of token boundaries, including both ends."""
        get_score, tokens = self._scores.get, list(text)
        pair_scores = [get_score(left + right, -inf) for left, right in pairwise(text)]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            idx = pair_scores.index(best_score)
            tokens[idx] += tokens.pop(idx + 1)
            del pair_scores[idx]
            if idx:
                pair_scores[idx - 1] = get_score(tokens[idx - 1] + tokens[idx], -inf)
            if idx < len(pair_scores):
                pair_scores[idx] = get_score(tokens[idx] + tokens[idx + 1], -inf)
        boundaries = 1
        for token in reversed(tokens):
            boundaries = boundaries << len(token) | 1
        return boundaries

    def _state(self, suffix: str) -> int:
        state = self._state_of.setdefault(suffix, len(self._tails))
        if state == len(self._tails):
            self._tails.append(suffix)
            if state == len(self._target):
                self._resize(state + state // 2)
        return state

    def _symbols(self, text: str) -> np.ndarray:
        """Convert text to symbols. Mergeable characters are assigned a symbol and a table column on first use."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbols = self._symbol_of.take(code_points)
        if symbols.all():
            return symbols
        for code_point in np.unique(code_points[symbols == END]):
            self._symbol_of[code_point] = len(self._letters)
            self._letters.append(chr(code_point))
        self._resize(len(self._target))
        self._joinable = np.zeros((len(self._letters),) * 2, bool)
        symbol_pairs = self._symbol_of[
            [[ord(left), ord(right)] for left, right in self._neighbours]
        ]
        self._joinable[*symbol_pairs[symbol_pairs.all(axis=1)].T] = True
        return self._symbol_of.take(code_points)

    def _resize(self, n_states: int) -> None:
        padding = (
            (0, n_states - len(self._target)),
            (0, len(self._letters) - self._target.shape[1]),
        )
        self._target = np.pad(self._target, padding, constant_values=-1)
        self._emitted = np.pad(self._emitted, padding)

    def _forget_states(self) -> None:
        self._tails, self._state_of = [""], {"": START_STATE}
        self._target = np.full((1024, len(self._letters)), -1, np.int32)
        self._emitted = np.zeros(self._target.shape, np.uint16)
