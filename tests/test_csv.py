"""Test the import of CSV exports. The malformed lines are synthetic test data."""

import pytest

from sigsift.runtime import create_small_df
from sigsift.sources import export_folder, files
from sigsift.sources.csv_import import import_csv, infer_column_types
from sigsift.sources.events import discover_features, load_validated_events
from sigsift.sources.export_folder import read_exports, write_exports
from tests.builders import INF

LINES = [
    ('\ufeff type\t,"index", note ,x,x,X\r', None),
    ('1, 7 ,"a, ""b"""," 1.5e2 ",9,9\r', (7, 150.0, None, 1)),
    ("NA,+8,,-inf,?,?", (8, -INF, None, None)),
    (" \t\r", None),
    ("2,9223372036854775807,µ,#N/A,,", (2**63 - 1, None, None, 2)),
    ("2,7,,.5,,", (7, 0.5, None, 2)),
    ('2,10,"open,1,1,1', "open_quote"),
    ("2,10,,1,1", "field_count"),
    ("2,9223372036854775808,,1,1,1", "bad_index"),
    ("2,1.0,,1,1,1", "bad_index"),
    ("type,index,note,x,x,X", "bad_index"),
    ("2147483648,10,,1,1,1", "bad_type"),
    ('2,10,,"1,5",1,1', "bad_feature"),
    ("2,10,,1d,1,1", "bad_feature"),
    ("2,10,,Infinity,1,1", "bad_feature"),
    ("2,10,,1\r2,1,1", "bad_feature"),
]


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "in [1] 5%+"
    (export_dir / "later").mkdir(parents=True)
    (export_dir / "a + b%20.csv").write_bytes(
        "\n".join(line for line, _ in LINES).encode()
    )
    (export_dir / "later" / "no_type.csv").write_bytes(b"index,,x\r\n1,2,\n")
    (export_dir / "header_only.csv").write_text("index,type\n")
    (export_dir / "later" / "empty %41.csv").touch()
    return str(export_dir)


def test_lines_are_accepted_or_quarantined_with_a_reason(spark, exports, out):
    import_csv(spark, f"{exports}/header_only.csv", out, ["x", "absent"])
    imported = import_csv(spark, exports, out, ["x", "absent"])
    outcomes = {row[:2]: row[2:] for row in imported.events.collect()}
    outcomes |= {row[:2]: row.reason for row in imported.quarantine.collect()}
    assert outcomes == {
        **{
            ("a + b%20.csv", line_no): outcome
            for line_no, (_, outcome) in enumerate(LINES, 1)
            if outcome
        },
        ("later/empty %41.csv", 1): "bad_header",
        ("later/no_type.csv", 1): "bad_header",
        ("later/no_type.csv", 2): "rejected_file",
    }
    assert [
        row.line_text
        for row in sorted(imported.quarantine.filter("line_no = 1").collect())
    ] == ["", "index,,x"]
    assert sorted(
        row[:5] for row in files.read_published(spark, out, "files").collect()
    ) == [
        ("a + b%20.csv", True, 4, 10, 1),
        ("header_only.csv", True, 0, 0, 0),
        ("later/empty %41.csv", False, 0, 0, 0),
        ("later/no_type.csv", False, 0, 1, 0),
    ]


def test_infers_narrowest_compatible_column_types(spark, exports):
    column_types_df = infer_column_types(read_exports(spark, exports)).filter(
        "file_name NOT LIKE 'a%'"
    )
    assert [row[2:] for row in sorted(column_types_df.collect())] == [
        ("index", "string", 0, 0),
        ("type", "string", 0, 0),
        ("Unnamed: 0", "string", 0, 0),
        ("index", "bigint", 1, 0),
        ("Unnamed: 1", "bigint", 1, 0),
        ("x", "double", 1, 1),
    ]


def test_preserves_line_numbers_across_chunks_splits_and_gaps(
    spark, out, monkeypatch, setting
):
    monkeypatch.setattr(export_folder, "LINES_PER_PIECE", 100)
    setting("spark.sql.files.maxPartitionBytes", "700")
    file_names = ["big.csv", "_hidden/../µ *?=%41+.csv"]
    line_numbers = [1, *(number for number in range(2, 260) if number % 50 > 1)]
    rows = [
        (name, number, f"line {number} of {name}")
        for name in file_names
        for number in line_numbers
    ]
    write_exports(
        create_small_df(
            spark, rows[::-1], "file_name string, line_no long, line_text string"
        ),
        out,
    )
    reloaded = read_exports(spark, out)
    # Force different input splits, as Spark would if executors were added or removed between two scans.
    setting("spark.sql.files.maxPartitionBytes", "900")
    assert sorted(reloaded.lines.filter("line_text <> ''").collect()) == sorted(rows)
    assert dict(reloaded.headers.collect()) == {
        name: f"line 1 of {name}" for name in file_names
    }


def test_loads_unknown_schema_with_discovered_features(spark, tmp_path):
    path = tmp_path / "data.csv"
    path.write_text(",index, p.t ,note,mass,type\n0,5,1.5,ok,2,0\n")
    features = discover_features(spark, str(path))
    assert features == ["p.t", "mass"]
    assert load_validated_events(spark, str(path), features).collect() == [
        ("data.csv", 2, 5, 1.5, 2.0, 0)
    ]


def test_import_scans_input_twice(spark, exports, out, monkeypatch):
    lines_scanned = spark.sparkContext.accumulator(0)
    original_with_fixed_splits = export_folder.with_fixed_splits

    def count_lines(batches):
        for batch in batches:
            lines_scanned.add(batch.num_rows)
            yield batch

    def with_line_counting(scan_df):
        return original_with_fixed_splits(
            scan_df.mapInArrow(count_lines, scan_df.schema)
        )

    monkeypatch.setattr(export_folder, "with_fixed_splits", with_line_counting)
    assert import_csv(
        spark, exports, out, ["x"]
    ).events.count() == 4 and lines_scanned.value == 2 * (len(LINES) + 3)


def test_rejects_conflicting_events_with_same_index(spark, tmp_path, out):
    (export_dir := tmp_path / "exports").mkdir()
    (export_dir / "a.csv").write_text("index,x,type\n1,0.5,0\n2,0,\n")
    (export_dir / "b.csv").write_text("index,x,type\n2,-0.0,NA\n")
    assert load_validated_events(spark, str(export_dir), ["x"]).count() == 3
    (export_dir / "c.csv").write_text("index,x,type\n1,0.7,0\n")
    with pytest.raises(ValueError, match="1 ids .* stand for differing events"):
        load_validated_events(spark, str(export_dir), ["x"], out)
    conflicts_df = files.read_published(spark, f"{out}/conflicts").select(
        "file_name", "x"
    )
    assert sorted(conflicts_df.collect()) == [("a.csv", 0.5), ("c.csv", 0.7)]


def test_failed_rerun_keeps_previously_published_version(spark, out):
    files.publish_table(spark.range(1), out)
    with pytest.raises(RuntimeError), files.publishing(spark, out) as version_dir:
        spark.range(2).write.parquet(version_dir)
        raise RuntimeError
    assert files.read_published(spark, out).count() == 1
    files.publish_table(spark.range(3), out)
    assert files.read_published(spark, out).count() == 3
