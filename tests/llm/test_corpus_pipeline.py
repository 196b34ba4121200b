"""Test that each pipeline stage consumes the previous stage's output and applies its transformation."""

from collections import Counter
from itertools import combinations, pairwise
from statistics import mean, median

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sigsift.llm import queries
from sigsift.llm.quality import score_quality
from sigsift.llm.texts import resolve_tokenizer_path
from sigsift.runtime import stored
from sigsift.sources import files
from tests.llm.documents import read_rows
from tests.llm.test_packing import assert_contiguous, reassemble_documents
from tests.llm.test_simhash import reference_fingerprint


def test_pipeline_produces_packed_sequences(spark, small_dir, tmp_path, monkeypatch):
    docs = {row["doc_id"]: row for row in read_rows(small_dir)}
    # Add synthetic near-duplicates of the longest documents.
    for row in sorted(docs.values(), key=lambda row: -len(row["text"]))[:20]:
        docs[-1 - row["doc_id"]] = row | {
            "doc_id": -1 - row["doc_id"],
            "text": row["text"] + " again",
        }
    pq.write_table(
        pa.Table.from_pylist(list(docs.values())), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{small_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )

    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df: stage_dfs.append(stored(df)) or stage_dfs[-1],
    )
    segments = corpus_pipeline.run(spark, str(tmp_path)).collect()
    filtered, exact_deduped, near_deduped, mixed = stage_outputs = [
        df.collect() for df in stage_dfs
    ]
    assert all(
        row.asDict() == docs[row.doc_id] for rows in stage_outputs for row in rows
    )
    assert len(docs) > len(filtered) and set(filtered) > set(exact_deduped) > set(
        near_deduped
    ) > set(mixed)

    passed_ids = {row.doc_id for row in filtered}
    confusion = Counter(
        (row["quality"], row["doc_id"] in passed_ids)
        for row in read_rows(small_dir, "labels")
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.15 * confusion[0, False]
    )
    assert set(exact_deduped) == set(
        {row.text.encode().lower(): row for row in sorted(filtered)}.values()
    )
    assert all(
        (a ^ b).bit_count() > 2
        for a, b in combinations(
            [reference_fingerprint(row.text) for row in near_deduped], 2
        )
    )
    assert max(Counter(mixed).values()) in (2, 3)
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (mixed, near_deduped)
    ]
    assert word_counts[0] == pytest.approx(word_counts[1], rel=0.03)

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [row.text for row in mixed], add_special_tokens=False
    )
    assert reassemble_documents(segments) == Counter(
        (row.doc_id, (*encoding.ids, 0)) for row, encoding in zip(mixed, encodings)
    )
    assert_contiguous(segments, 1024)

    assert median(row.length for row in segments) > queries.PACKET_TOKENS / 2
    rows = sorted({(row.doc_id, row.queue_start, row.doc_tokens) for row in segments})
    is_adjacent = [
        start + size == next_start
        for (doc_id, start, size), (next_id, next_start, _) in pairwise(rows)
        if doc_id == next_id
    ]
    assert len(is_adjacent) > 100 and mean(is_adjacent) < 0.1


def test_failed_build_resumes_after_last_completed_stage(
    spark, tiny_dir, small_dir, out, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter("raise_error(concat('stopped at ', doc_id)) IS NULL")

    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped at"):
        corpus_pipeline.build(spark, tiny_dir, out)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main([tiny_dir, out])
    monkeypatch.undo()

    segments = files.read_published(spark, f"{out}/packing").collect()
    assert Counter(segments) == Counter(corpus_pipeline.run(spark, tiny_dir).collect())
    sequences = sorted(files.read_published(spark, f"{out}/sequences").collect())
    expected_bytes = b"".join(
        row.ids
        for row in sorted(segments, key=lambda row: (row.sequence_id, row.offset))
    )
    assert b"".join(row.ids for row in sequences) == expected_bytes.ljust(
        len(sequences) * 1024 * 4, b"\0"
    )

    report = corpus_pipeline.build(spark, tiny_dir, out).collect()
    stage_inputs = {
        "quality": read_rows(tiny_dir),
        "packing": files.read_published(spark, f"{out}/mixing").collect(),
    }
    for stage, docs in stage_inputs.items():
        assert {
            row.source: row.n_docs for row in report if row.stage == stage
        } == Counter(d["source"] for d in docs)
    with pytest.raises(ValueError, match="holds a build of"):
        corpus_pipeline.build(spark, small_dir, out)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, tiny_dir, name, stage
):
    result_df = stage(spark, odd_docs, tiny_dir)
    assert stage(spark, no_docs, tiny_dir).collect() == []
    if name == "packing":
        assert reassemble_documents(result_df.collect()).total() == odd_docs.count()
        return
    # For mixing, the long text contains nearly all the words. The small sources are capped at three epochs, so the
    # remaining budget goes to the long text's source.
    expected_ids = {
        "exact_dedup": [1, 3, 4, 5, 7, 8, 8, None],
        "near_dedup": [1, 2, 5, 6, 8, 8, None],
        "mixing": [1, 3, 6, 6, 8, 8] * 3 + [5, 7, None],
    }.get(name)
    if name == "quality":
        scored_rows = score_quality(
            odd_docs, queries.quality_model(spark, odd_docs, tiny_dir)
        ).collect()
        expected_ids = [
            row.doc_id
            for row in scored_rows
            if row.text and row.quality_score >= queries.QUALITY_THRESHOLD
        ]
    rows = result_df.collect()
    assert result_df.columns == odd_docs.columns and set() < set(rows) <= set(
        odd_docs.collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(expected_ids)
