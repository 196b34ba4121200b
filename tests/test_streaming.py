"""Tests that streaming results are unaffected by batching, arrival order, restarts and batch replays."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from sigsift.queries import streams
from sigsift.runtime import create_small_df
from sigsift.streaming import upserts
from sigsift.streaming.imports import start_import_stream, read_imported
from sigsift.streaming.upserts import EventTable
from tests.comparing import assert_matches_sql


def delete_last_commit(output_dir):
    """Simulate a crash after a batch wrote its output but before it was committed to the checkpoint."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("query", "sql", "source"),
    [
        (
            streams.stream_score_events,
            streams.STREAM_SCORE_EVENTS_SQL,
            "collision_feed",
        ),
        (
            streams.stream_upsert_events,
            streams.STREAM_UPSERT_EVENTS_SQL,
            "collision_feed",
        ),
        (streams.stream_data_check, streams.STREAM_DATA_CHECK_SQL, "collision_feed"),
        (
            streams.stream_feature_moments,
            streams.STREAM_FEATURE_MOMENTS_SQL,
            "collision_feed",
        ),
        (
            streams.stream_classification_metrics,
            streams.STREAM_CLASSIFICATION_METRICS_SQL,
            "event_scores",
        ),
    ],
    ids=["scores", "upserts", "data check", "moments", "metrics"],
)
def test_stream_resumes_after_a_crash(
    spark, tiny_dir, tmp_path, out, query, sql, source
):
    data_dir = tmp_path / "data"
    (landing_dir := data_dir / f"{source}.parquet").mkdir(parents=True)
    for name in ("collisions", "saved_models", "tree_nodes"):
        pq.write_table(
            pq.read_table(f"{tiny_dir}/{name}.parquet"), data_dir / f"{name}.parquet"
        )
    source_table = pq.read_table(f"{tiny_dir}/{source}.parquet")
    first_indices, second_indices = np.array_split(
        np.random.default_rng(0).permutation(len(source_table)), 2
    )

    pq.write_table(source_table.take(first_indices), landing_dir / "first.parquet")
    query(spark, str(data_dir), out)
    delete_last_commit(out)
    pq.write_table(source_table.take(second_indices), landing_dir / "second.parquet")
    assert_matches_sql(query(spark, str(data_dir), out), sql, tiny_dir)


def test_each_file_is_imported_exactly_once(spark, tmp_path, out):
    (landing_dir := tmp_path / "landing zone").mkdir()
    assert read_imported(spark, out, ["x"]).files.count() == 0
    # The malformed line and the placeholder file are synthetic test data.
    (landing_dir / "a [1]%41.csv").write_text("index,x,type\n1,0.5,0\n2,oops,1\n")
    start_import_stream(spark, str(landing_dir), out, ["x"]).awaitTermination()
    delete_last_commit(out)
    (landing_dir / "b.csv").write_text("type,index\n3,1\n")
    (landing_dir / "c.csv").write_text("placeholder\n")
    start_import_stream(
        spark, str(landing_dir), out, ["x"], files_per_batch=1
    ).awaitTermination()
    imported = read_imported(spark, out, ["x"])
    assert sorted(imported.events.collect()) == [
        ("a [1]%41.csv", 2, 1, 0.5, 0),
        ("b.csv", 2, 1, None, 3),
    ]
    rejected = [
        ("a [1]%41.csv", 3, "bad_feature", "2,oops,1"),
        ("c.csv", 1, "bad_header", "placeholder"),
    ]
    assert sorted(imported.quarantine.collect()) == rejected
    assert [row.header_ok for row in sorted(imported.files.collect())] == [
        True,
        True,
        False,
    ]


def test_zero_byte_file_is_reported_in_single_file_batch(spark, tmp_path, out, setting):
    setting("spark.sql.streaming.fileSource.log.compactInterval", "2")
    (landing_dir := tmp_path / "landing zone").mkdir()
    for name in (names := ["a [1]%41.csv", "b.csv"]):
        (landing_dir / name).touch()
    start_import_stream(
        spark, str(landing_dir), out, ["x"], files_per_batch=1
    ).awaitTermination()
    report_df = read_imported(spark, out, ["x"]).files.select(
        "file_name", "header_ok", "reason"
    )
    assert sorted(report_df.collect()) == [
        (name, False, "bad_header") for name in names
    ]


def test_csv_import_runs_in_multiple_batches(spark, tiny_dir, out):
    assert_matches_sql(
        streams.stream_import_csv(spark, tiny_dir, out),
        streams.STREAM_IMPORT_CSV_SQL,
        tiny_dir,
    )
    assert len(list(Path(out, "batches").iterdir())) >= streams.IMPORT_BATCHES


@pytest.mark.parametrize("change_share", [0, 1000])
def test_upsert_keeps_latest_version_with_or_without_compaction(
    spark, out, monkeypatch, change_share
):
    monkeypatch.setattr(upserts, "MAX_CHANGE_SHARE", change_share)
    early = datetime(2026, 3, 2)
    late = datetime(2026, 3, 3)
    table = EventTable(spark, out)
    table.create(
        create_small_df(
            spark, [(1, 0.0), (1, 0.0), (2, 0.0), (3, 0.0)], "event_id long, x double"
        )
    )
    first_batch = [(1, None, 10, late), (2, 1.0, 11, None), (4, 1.0, 12, early)]
    second_batch = [(1, 2.0, 20, early), (4, 2.0, 21, early), (4, 3.0, 22, None)]
    for batch in (first_batch, second_batch, first_batch):
        table.merge(
            create_small_df(
                spark,
                batch,
                "event_id long, x double, delivery_id long, produced_at timestamp",
            )
        )
    assert sorted(row[:3] for row in table.read().collect()) == [
        (1, None, 10),
        (2, 1, 11),
        (3, 0, None),
        (4, 2, 21),
    ]
