"""End-to-end CLI tests that chain commands through their output directories."""

import json
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sigsift.llm import cli, queries
from sigsift.llm.texts import resolve_tokenizer_path
from tests.llm.documents import documents_from_texts, read_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and returns its output directory."""

    def run_command(command, input_path, *options):
        cli.main(
            [command, str(input_path), str(tmp_path / command), *map(str, options)]
        )
        return tmp_path / command

    return run_command


def read_output_rows(output_dir):
    return pq.read_table(output_dir).to_pylist()


def test_commands_chain_from_documents_to_packed_sequences(run, tiny_dir):
    docs_path = f"{tiny_dir}/documents.parquet"
    model_dir = run("fit-quality", docs_path, "--labels", f"{tiny_dir}/labels.parquet")
    filtered_dir = run(
        "score-quality", docs_path, "--model", model_dir, "--keep-from", 0.5
    )
    deduped_dir = run("near-dedup", run("dedup", filtered_dir))
    token_counts_dir = run(
        "count-tokens",
        deduped_dir,
        "--tokenizer",
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER),
    )
    rows = read_output_rows(token_counts_dir)
    assert (
        len(read_rows(tiny_dir))
        > len(read_output_rows(filtered_dir))
        > len(rows)
        == len({row["text"] for row in rows})
    )
    assert min(row["quality_score"] for row in rows) >= 0.5

    ((source, _),) = Counter(row["source"] for row in rows).most_common(1)
    column_args = "--size", "n_tokens", "--quality", "quality_score"
    mixed_dir = run(
        "mix",
        token_counts_dir,
        "--weights",
        json.dumps({source: 1}),
        *column_args,
        "--budget",
        2,
        "--max-epochs",
        2,
    )
    texts = [row["text"] for row in read_output_rows(mixed_dir)]
    assert Counter(texts) == {row["text"]: 2 for row in rows if row["source"] == source}

    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    end_id = 50256
    sequences = read_output_rows(
        run(
            "pack",
            mixed_dir,
            "--tokenizer",
            tokenizer_path,
            "--window",
            256,
            "--end-id",
            end_id,
        )
    )
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    expected = [token for encoding in encodings for token in (*encoding.ids, end_id)]
    packed = np.stack([np.frombuffer(row["ids"], "<u4") for row in sequences])
    assert packed.shape[1] == 256 and sorted(packed.ravel()) == sorted(
        expected + [end_id] * (-len(expected) % 256)
    )


def test_identify_language_uses_fitted_model(run, tiny_dir):
    docs_path = f"{tiny_dir}/documents.parquet"
    rows = read_output_rows(
        run("identify-language", docs_path, "--model", run("fit-language", docs_path))
    )
    assert np.mean([row["lang"] == row["lang_pred"] for row in rows]) >= 0.95


def test_mask_removes_pii_from_all_columns(spark, run, out):
    # The email address is fictitious.
    documents_from_texts(
        spark, ["Under the MIT license. Write to ada@example.org today", "", None]
    ).write.parquet(out)
    rows = sorted(
        read_output_rows(run("scan-licenses", run("mask", out))),
        key=lambda row: row["doc_id"],
    )
    expected = [
        ("Under the MIT license. Write to <EMAIL> today", 1),
        ("", 0),
        (None, 0),
    ]
    assert [
        (row["text"], row["n_personal_spans"]) for row in rows
    ] == expected and "ada@" not in repr(rows)
    assert [{match["label"] for match in row["licenses"]} for row in rows] == [
        {"mit"},
        set(),
        set(),
    ]


def test_search_finds_nearest_neighbors_in_saved_index(run, tiny_dir):
    vectors_path = f"{tiny_dir}/embeddings.parquet"
    results = read_output_rows(
        run("search", vectors_path, "--index", run("index", vectors_path), "--k", 1)
    )
    ids, matrix = (
        np.array([row[name] for row in read_output_rows(vectors_path)])
        for name in ("vec_id", "embedding")
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest = dict(
        zip(ids, ids[(normalized @ normalized.T - 2 * np.eye(len(ids))).argmax(axis=1)])
    )
    assert (
        len(results) == len(ids)
        and np.mean([nearest[row["query_id"]] == row["vec_id"] for row in results])
        >= 0.97
    )


def test_does_not_overwrite_existing_output_dir(run, tmp_path, tiny_dir):
    (tmp_path / "dedup").mkdir()
    with pytest.raises(FileExistsError):
        run("dedup", f"{tiny_dir}/documents.parquet")
    assert not any((tmp_path / "dedup").iterdir())


def test_decontaminate_removes_all_benchmark_passages(run, tiny_dir, tmp_path):
    benchmark_args = ["--benchmark", f"{tiny_dir}/benchmark.parquet"]
    cleaned_dir = run("decontaminate", f"{tiny_dir}/documents.parquet", *benchmark_args)
    cli.main(
        [
            "decontaminate",
            str(cleaned_dir),
            str(tmp_path / "marked"),
            *benchmark_args,
            "--mark",
        ]
    )
    assert read_output_rows(cleaned_dir) != read_rows(tiny_dir) and {
        row["n_hit"] for row in read_output_rows(tmp_path / "marked")
    } == {0}
    audit_rows = read_output_rows(
        run("audit-filters", cleaned_dir, "--labels", f"{tiny_dir}/labels.parquet")
    )
    assert len(audit_rows) == 600 * len({row["source"] for row in read_rows(tiny_dir)})


def test_compression_round_trip_matches_reported_error(run, tiny_dir, tmp_path):
    codes_dir = run(
        "compress",
        f"{tiny_dir}/embeddings.parquet",
        "--codebooks",
        tmp_path / "books",
        "--rounds",
        1,
    )
    centroids = {
        (row["part"], row["entry"]): row["components"]
        for row in read_output_rows(tmp_path / "books")
    }
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(tiny_dir, "embeddings")
    }
    for row in read_output_rows(codes_dir):
        reconstructed = np.concatenate(
            [centroids[key] for key in enumerate(row["code"])]
        )
        assert np.linalg.norm(reconstructed - vectors[row["vec_id"]]) == pytest.approx(
            row["error"] ** 0.5 / 4096, abs=1e-3
        )
    reencoded_dir = run(
        "encode", f"{tiny_dir}/embeddings.parquet", "--codebooks", tmp_path / "books"
    )
    assert sorted(read_output_rows(reencoded_dir), key=repr) == sorted(
        read_output_rows(codes_dir), key=repr
    )
    for row in read_output_rows(
        run("decode", reencoded_dir, "--codebooks", tmp_path / "books")
    ):
        assert row["embedding"] == [
            value for key in enumerate(row["code"]) for value in centroids[key]
        ]


def test_index_lookup_matches_decontaminate_mark(run, tiny_dir):
    docs_path = f"{tiny_dir}/documents.parquet"
    benchmark_args = ["--benchmark", f"{tiny_dir}/benchmark.parquet"]
    results_by_id = {
        row["doc_id"]: row
        for row in read_output_rows(
            run("look-up", run("index-texts", docs_path), *benchmark_args)
        )
    }
    marked_rows = read_output_rows(
        run("decontaminate", docs_path, *benchmark_args, "--mark")
    )
    assert len(results_by_id) == len(marked_rows) and any(
        row["n_hit"] for row in marked_rows
    )
    assert all(row | results_by_id[row["doc_id"]] == row for row in marked_rows)


def test_audit_rules_accepts_sql_predicates(spark, run, out):
    documents_from_texts(
        spark, ["a", "b!", "long text!", "long text", None]
    ).write.parquet(out)
    filter_args = [
        "--fails",
        "short",
        "length(text) < 3",
        "--fails",
        "loud",
        "text LIKE '%!'",
    ]
    audit_rows = read_output_rows(
        run("audit-rules", out, *filter_args, "--loss", "plain_a", "text = 'a'")
    )
    steps = sorted(
        (
            row["filter_order"],
            row["step"],
            row["kept"],
            row["redundant"],
            row["plain_a"],
        )
        for row in audit_rows
    )
    assert steps[:2] == [("loud>short", 1, 3, 0, 0), ("loud>short", 2, 2, 1, 1)]
    assert steps[2:] == [("short>loud", 1, 3, 0, 1), ("short>loud", 2, 2, 1, 0)]
