"""Deficit round-robin scheduling of token queues, computed for any round without simulating the earlier ones.

In each round every queue is credited a quantum, its share of one window, sends as many whole packets as its deficit
counter allows, and carries the remainder over (Shreedhar and Varghese 1996). Once a queue's credit covers all its
tokens, its share is redistributed to the others. A queue's credit is thus its weight times a shared virtual clock, and
the tokens it has sent by any round follow from that clock and its total, weight and initial deficit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from sigsift.functions.arrays import expand_counts


class Queues(NamedTuple):
    """Queue parameters per document: the queue's token ``total``, ``weight`` and initial ``deficit``."""

    total: np.ndarray
    weight: np.ndarray
    deficit: np.ndarray

    def take(self, indices: np.ndarray) -> "Queues":
        return Queues(*(values[indices] for values in self))


class Pieces(NamedTuple):
    """Document segments: the ``document`` index, ``start`` offset within it, ``length`` and output ``position``."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray


class WeightedRoundRobin:
    """A schedule that fills windows from queues with the given token totals and positive weights.

    Queues whose weights are proportional to their totals are exhausted together, so they can be passed as one queue
    with the summed total and weight.
    """

    def __init__(
        self,
        totals: Sequence[int],
        weights: Sequence[float],
        window: int,
        packet: int = 1,
    ):
        self.window, self.packet = window, packet
        weights = np.array(weights, float)
        finish_times = np.array(totals) / weights
        order = finish_times.argsort(kind="stable")
        # The virtual clock advances at a constant rate within a phase, which ends when a queue is exhausted.
        first_rounds, clocks, rates = [0], [0.0], []
        for finish_time, rate in zip(
            finish_times[order], window / weights[order][::-1].cumsum()[::-1]
        ):
            if (n_rounds := int(np.ceil((finish_time - clocks[-1]) / rate))) > 0:
                first_rounds.append(first_rounds[-1] + n_rounds)
                clocks.append(clocks[-1] + n_rounds * rate)
                rates.append(rate)
        self.first_rounds = np.array(first_rounds[:-1], np.int64)
        self.clocks = np.array(clocks[:-1])
        self.paces = np.array(rates)

    def sent(self, queues: Queues, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before the given round."""
        phase = self.first_rounds.searchsorted(rounds, "right") - 1
        clock = (
            self.clocks[phase] + (rounds - self.first_rounds[phase]) * self.paces[phase]
        )
        credit = np.minimum(
            queues.deficit + queues.weight * clock, queues.total
        ).astype(np.int64)
        return np.where(
            credit == queues.total, credit, credit - credit % self.packet
        ) * (rounds > 0)

    def round_of(self, queues: Queues, offsets: np.ndarray) -> np.ndarray:
        """Return the round in which each queue sends the token at the given offset."""
        required_credit = np.minimum(
            (offsets // self.packet + 1) * self.packet, queues.total
        )
        clock = np.maximum(required_credit - queues.deficit, 0) / queues.weight
        phase = self.clocks.searchsorted(clock, "right") - 1
        rounds = self.first_rounds[phase] + (
            (clock - self.clocks[phase]) / self.paces[phase]
        ).astype(np.int64)
        # Rounding error can give an adjacent round, so adjust the estimate until it agrees with ``sent``.
        while (too_late := self.sent(queues, rounds) > offsets).any():
            rounds -= too_late
        while (too_early := self.sent(queues, rounds + 1) <= offsets).any():
            rounds += too_early
        return rounds

    def split(
        self,
        queues: Queues,
        starts: np.ndarray,
        sizes: np.ndarray,
        rounds_per_band: int,
    ) -> tuple[np.ndarray, ...]:
        """Split documents, given by their queue offsets, into bands of ``rounds_per_band`` consecutive rounds.

        Returns each segment's document index, start offset within the document, length and band.
        """
        ends = starts + sizes
        first_band = self.round_of(queues, starts) // rounds_per_band
        last_band = self.round_of(queues, ends - 1) // rounds_per_band
        # A low-weight queue sends nothing in most bands, so its documents are expanded per token instead of per band.
        by_token = last_band - first_band >= sizes
        doc_idx, step = expand_counts(
            np.where(by_token, sizes, last_band - first_band + 1)
        )
        segment_queues = queues.take(doc_idx)
        band = first_band[doc_idx] + step
        token_mask = by_token[doc_idx]
        band[token_mask] = (
            self.round_of(
                segment_queues.take(token_mask), (starts[doc_idx] + step)[token_mask]
            )
            // rounds_per_band
        )
        segment_start = np.maximum(
            self.sent(segment_queues, band * rounds_per_band), starts[doc_idx]
        )
        length = (
            np.minimum(
                self.sent(segment_queues, (band + 1) * rounds_per_band), ends[doc_idx]
            )
            - segment_start
        )
        keep_mask = (length > 0) & ((step == 0) | (band != np.roll(band, 1)))
        return (
            doc_idx[keep_mask],
            (segment_start - starts[doc_idx])[keep_mask],
            length[keep_mask],
            band[keep_mask],
        )

    def cut(
        self, queues: Queues, starts: np.ndarray, sizes: np.ndarray, band_offset: int
    ) -> Pieces:
        """Split all segments of one band, given in queue order, at round and window boundaries.

        ``band_offset`` is the number of tokens in earlier bands.
        """
        doc_idx, start, length, rounds = self.split(queues, starts, sizes, 1)
        order = rounds.argsort(kind="stable")
        position = np.empty_like(length)
        position[order] = band_offset + length[order].cumsum() - length[order]

        segment_idx, step = expand_counts(
            (position + length - 1) // self.window - position // self.window + 1
        )
        window_start = (position[segment_idx] // self.window + step) * self.window
        begin = np.maximum(position[segment_idx], window_start)
        end = np.minimum((position + length)[segment_idx], window_start + self.window)
        return Pieces(
            doc_idx[segment_idx],
            (start - position)[segment_idx] + begin,
            end - begin,
            begin,
        )
