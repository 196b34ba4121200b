"""Test sequence packing against a reference deficit round-robin scheduler and the tokenizers library."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sigsift.llm import packing, queries
from sigsift.llm.packing import assemble_sequences, pack_documents
from sigsift.llm.round_robin import Queues, WeightedRoundRobin
from sigsift.llm.texts import resolve_tokenizer_path
from sigsift.llm.word_encoder import WordEncoder
from tests.llm.documents import EDGE_CASE_ROWS, documents, read_rows

FRAGMENTS = [*"a' \n\t.,-7é×\xa0\u2003\u3000क漢😀", "It", "'s", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text("utf-8")
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_encoder_matches_tokenizers_library(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]), 0)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def reference_round_robin(totals, weights, deficits, window, packet_size):
    """Yield ``(queue, offset)`` for each token in deficit round-robin order."""
    sent = [0] * len(totals)
    credits = [0] * len(totals)
    deficits = list(deficits)
    while active_queues := [
        queue for queue, total in enumerate(totals) if credits[queue] < total
    ]:
        total_weight = sum(weights[queue] for queue in active_queues)
        for queue in active_queues:
            quantum = window * weights[queue] / total_weight
            credits[queue], deficits[queue] = (
                credits[queue] + quantum,
                deficits[queue] + quantum,
            )
            while (
                0
                < (size := min(packet_size, totals[queue] - sent[queue]))
                <= deficits[queue]
            ):
                yield from (
                    (queue, offset) for offset in range(sent[queue], sent[queue] + size)
                )
                deficits[queue], sent[queue] = (
                    deficits[queue] - size,
                    sent[queue] + size,
                )


@pytest.mark.parametrize("repeats", [1, 60])
@pytest.mark.parametrize("packet", [1, 3, 16])
def test_document_splits_match_reference_round_robin(packet, repeats):
    rng = np.random.default_rng(packet)
    sizes = [rng.integers(1, 40, size=count) for count in (30, 9, 0, 25, 3) * repeats]
    totals = [int(doc_sizes.sum()) for doc_sizes in sizes]
    weights = [5, 4, 1, 1.5, 0.05] * repeats
    deficits = rng.random(len(sizes)) * packet
    queue_ids = np.repeat(range(len(sizes)), list(map(len, sizes)))
    queues = Queues(np.array(totals), np.array(weights), deficits).take(queue_ids)
    starts = np.concatenate([doc_sizes.cumsum() - doc_sizes for doc_sizes in sizes])
    scheduler, schedule = WeightedRoundRobin(totals, weights, 16, packet), {}
    doc_indices, doc_offsets, lengths, bands = scheduler.split(
        queues, starts, np.concatenate(sizes), 7
    )
    for band in np.unique(bands):
        band_docs, segment_lengths = doc_indices[bands == band], lengths[bands == band]
        queue_offsets = starts[band_docs] + doc_offsets[bands == band]
        for segment, start, length, position in zip(
            *scheduler.cut(
                queues.take(band_docs), queue_offsets, segment_lengths, len(schedule)
            )
        ):
            assert (
                position % 16 + length <= 16
                and start + length <= segment_lengths[segment]
            )
            schedule |= {
                position
                + i: (queue_ids[band_docs[segment]], queue_offsets[segment] + start + i)
                for i in range(length)
            }
    expected = list(reference_round_robin(totals, weights, deficits, 16, packet))
    assert [schedule[position] for position in range(sum(totals))] == expected


def assert_contiguous(pieces, window):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            divmod(position, window) == (piece.sequence_id, piece.offset)
            and piece.offset + piece.length <= window
        )
        position += piece.length


def reassemble_documents(pieces):
    """Rebuild documents from their packed pieces and return a Counter of ``(doc_id, token_ids)``."""
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_doc[
            piece.doc_id, piece.source, piece.queue_start, piece.doc_tokens
        ]
        assert len(ids) == piece.start and len(piece.ids) == 4 * piece.length > 0
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(len(ids) == key[-1] for key, ids in ids_by_doc.items())
    return Counter((key[0], tuple(ids)) for key, ids in ids_by_doc.items())


def test_edge_case_rows_round_trip_through_packing(odd_docs, no_docs, path, ids_of):
    pieces = pack_documents(odd_docs, path).collect()
    assert_contiguous(pieces, 1024)
    assert reassemble_documents(pieces) == Counter(
        (doc_id, ids_of(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert pack_documents(no_docs, path).collect() == []


def test_invalid_utf8_is_packed_as_replacement_characters(spark, path, ids_of):
    # The invalid byte (0xFF) is synthetic test data.
    docs = spark.sql(
        "SELECT 1L AS doc_id, string(X'6120FF2062') AS text, 'web' AS source"
    )
    assert reassemble_documents(pack_documents(docs, path).collect()) == {
        (1, ids_of("a \ufffd b")): 1
    }


def test_windows_respect_weights_regardless_of_partitioning(
    spark, path, setting, monkeypatch
):
    rows = [
        (i, f"word {i} " * (i % 17), None, ["a", "b", None][i % 3]) for i in range(240)
    ]
    options = {"window": 64, "weights": {"a": 5, None: 2, "b": 1}}
    packed = pack_documents(documents(spark, rows), path, **options)
    pieces = packed.collect()
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.sequence_id, piece.source] += piece.length
    assert {
        (token_counts[n, "a"], token_counts[n, None], token_counts[n, "b"])
        for n in range(30)
    } == {(40, 16, 8)}

    sequences = sorted(assemble_sequences(packed, 64, pad_id=9).collect())
    stream = b"".join(
        piece.ids
        for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    )
    assert b"".join(row.ids for row in sequences) == stream + b"\t\0\0\0" * (
        64 - sequences[-1].n_tokens
    )

    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(packing, "BAND_TOKENS", 200)
    monkeypatch.setattr(packing, "BANDS_PER_RANGE", 4)
    assert Counter(
        pack_documents(documents(spark, rows[::-1]), path, **options).collect()
    ) == Counter(pieces)


def count_tokens_by_window(pieces, window):
    """Return each source's token count in each full sequence."""
    n_full = sum(piece.length for piece in pieces) // window
    counts_by_source = defaultdict(lambda: np.zeros(n_full + 1, int))
    for piece in pieces:
        counts_by_source[piece.source][piece.sequence_id] += piece.length
    return {source: counts[:n_full] for source, counts in counts_by_source.items()}


@pytest.mark.parametrize(("n_sites", "words"), [(64, 200), (400, 31), (3200, 3)])
def test_preserves_source_proportions_with_many_sources(
    spark, path, ids_of, n_sites, words
):
    rows = [
        (i, " word" * words, None, f"site {i % n_sites}") for i in range(3 * n_sites)
    ]
    rows += [
        (-1, " tale" * 9600, None, "novels"),
        (-2, " fact" * 9600, None, "textbooks"),
    ]
    pieces = pack_documents(documents(spark, rows), path).collect()
    assert_contiguous(pieces, 1024)
    assert reassemble_documents(pieces) == Counter(
        (doc_id, ids_of(text)) for doc_id, text, *_ in rows
    )
    totals = Counter()
    window_counts = count_tokens_by_window(pieces, 1024)
    for _, text, _, source in rows:
        totals[source] += len(ids_of(text))
    for source, total in totals.most_common():
        share = 1024 * total / totals.total()
        assert np.abs(window_counts[source] - share).max() <= 3 + share / 5 + min(
            share, 11
        )
        assert np.abs((window_counts[source] - share).cumsum()).max() <= 2 + share


def test_respects_hundreds_of_weights_and_queues_unweighted_sources_separately(
    spark, path
):
    rows = [(i, " word" * 29, None, f"site {i}") for i in range(300)]
    rows += [(-1, " tale" * 19, None, "novels"), (-2, " fact" * 9, None, None)]
    pieces = pack_documents(
        documents(spark, rows), path, 903, {f"site {i}": 3 for i in range(300)}
    ).collect()
    window_counts = {
        source: counts.tolist()
        for source, counts in count_tokens_by_window(pieces, 903).items()
    }
    assert window_counts == {f"site {i}": [3] * 10 for i in range(300)} | {
        "novels": [2] * 10,
        None: [1] * 10,
    }


def test_query_packs_every_token_once_and_preserves_source_proportions(
    spark, tiny_dir, ids_of
):
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    assert_contiguous(pieces, 1024)
    ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in read_rows(tiny_dir)
    }
    doc_counts = Counter()
    totals = Counter()
    sequence_counts = Counter()
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        for counter, key in (
            (doc_counts, piece.doc_id),
            (totals, piece.source),
            (sequence_counts, (piece.sequence_id, piece.source)),
        ):
            counter[key] += piece.length
    assert doc_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for source, total in totals.items():
        counts = [
            sequence_counts[sequence, source]
            for sequence in range(totals.total() // 1024 - 1)
        ]
        assert counts == pytest.approx(
            [1024 * total / totals.total()] * len(counts), abs=len(totals)
        )


def test_sequences_query_contains_every_token_once_and_pads_only_last_sequence(
    spark, tiny_dir
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [row["text"] for row in read_rows(tiny_dir)], add_special_tokens=False
    )
    *full, last = rows = sorted(queries.packed_sequences(spark, tiny_dir).collect())
    token_counts = Counter(token for row in rows for token in row.ids[: row.n_tokens])
    assert token_counts == Counter(
        token for encoding in encodings for token in (*encoding.ids, 0)
    )
    assert {row.n_tokens for row in full} == {len(row.ids) for row in rows} == {1024}
    assert not any(last.ids[last.n_tokens :])
