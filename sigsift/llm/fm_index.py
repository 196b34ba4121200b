"""Per-shard FM-index over a sequence of symbols (Ferragina and Manzini 2000).

The Burrows-Wheeler transform is held in a wavelet tree, stored level by level as a wavelet matrix. Searches are
batched so that every step is a vectorized array operation.
"""

from collections.abc import Sequence

import numpy as np

from sigsift.functions.arrays import expand_counts

SAMPLE_STEP = 8
INDEX_FIELDS = (
    "struct<size: long, levels: array<binary>, sampled: binary, samples: binary>"
)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Symbols must be smaller than the length of the text, and the last symbol must be unique.
    """
    order = np.arange(len(text))
    tied = np.arange(len(text))
    rank = text.astype(np.int64)
    prefix_len = 1
    while tied.size:
        suffix = order.take(tied)
        key = rank.take(suffix) * len(text) + rank.take(
            suffix + prefix_len, mode="wrap"
        )
        key_order = key.argsort()
        suffix = suffix.take(key_order)
        is_group_start = np.diff(key.take(key_order), prepend=-1, append=-1) != 0
        order[tied], rank[suffix] = suffix, np.maximum.accumulate(
            tied * is_group_start[:-1]
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_len = 2 * prefix_len
    return order


def _pack_bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags, bitorder="little").tobytes()


class _RankBitVector:
    """A bit vector stored as 64-bit words, with a cumulative popcount before each word for rank queries."""

    def __init__(self, packed: bytes, size: int):
        self.packed = packed
        self._words = np.frombuffer(packed.ljust(size // 64 * 8 + 8, b"\0"), "<u8")
        self._before = np.append(
            0, np.bitwise_count(self._words).cumsum(dtype=np.int64)
        )
        self.n_zeros = size - self._before[-1]

    def rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of set bits before each position, and whether the bit at that position is set."""
        word = self._words.take(positions >> 6)
        bit = np.uint64(1) << (positions & 63).astype(np.uint64)
        return (
            self._before.take(positions >> 6) + np.bitwise_count(word & (bit - 1)),
            (word & bit) > 0,
        )


class FmIndex:
    """Phrase search over a text that is valid input to ``suffix_array``. A row is an index into the suffix array."""

    def __init__(
        self, size: int, levels: Sequence[bytes], sampled: bytes, samples: bytes
    ):
        self._size = size
        self._levels = [_RankBitVector(level, size) for level in levels]
        self._sampled = _RankBitVector(sampled, size)
        self._samples = np.frombuffer(samples, "<i4")

    @classmethod
    def of(cls, text: np.ndarray, sample_step: int = SAMPLE_STEP) -> "FmIndex":
        suffix_starts = suffix_array(text)
        levels = []
        symbols = text.take(suffix_starts - 1)
        sampled = suffix_starts % sample_step == 0
        for level in range(int(text.max()).bit_length()):
            is_set = (symbols & (1 << level)) > 0
            levels.append(_pack_bits(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        return cls(
            len(text),
            levels,
            _pack_bits(sampled),
            suffix_starts[sampled].astype("<i4").tobytes(),
        )

    def fields(self) -> dict:
        """Serialize the index to a dict matching ``INDEX_FIELDS``, from which the constructor can restore it."""
        levels = [bits.packed for bits in self._levels]
        samples = self._samples.tobytes()
        return {
            "size": self._size,
            "levels": levels,
            "sampled": self._sampled.packed,
            "samples": samples,
        }

    def _back(self, rows: np.ndarray, symbols: np.ndarray | None = None) -> np.ndarray:
        """Apply the LF mapping: return each suffix's row after prepending a symbol, by default the one preceding it.

        The levels sort from the least to the most significant bit, so the rank queries end exactly at that row.
        """
        for level, bits in enumerate(self._levels):
            n_ones, is_set = bits.rank(rows)
            rows = np.where(
                is_set if symbols is None else symbols >> level & 1,
                bits.n_zeros + n_ones,
                rows - n_ones,
            )
        return rows

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each phrase (a slice of ``symbols``) and return its row range ``[low, high)``."""
        ranges = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            low, high = ranges[:, active] = self._back(
                ranges[:, active], symbols[starts[active] + lengths[active] - step]
            )
            active = active[(low < high) & (lengths[active] > step)]
        return ranges

    def locate(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and text position of every row in the given ``[low, high)`` ranges."""
        range_idx, offset = expand_counts(high - low)
        rows = low[range_idx] + offset
        positions = np.empty_like(range_idx)
        active = np.arange(len(range_idx))
        steps = 0
        while active.size:
            sample_idx, is_sampled = self._sampled.rank(rows)
            positions[active[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            rows = self._back(rows[~is_sampled])
            active = active[~is_sampled]
            steps = steps + 1
        return range_idx, positions
