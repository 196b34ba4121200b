"""Spark session setup and runtime utilities for shared storage, checkpointing and concurrent jobs."""

import atexit
import io
import math
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sigsift.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000
ROWS_PER_TASK = 1_000_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Unix domain sockets avoid a 40 ms TCP ACK delay on short Python tasks.
# Local mode only, because the socket path can exceed the length limit on some clusters.
LOCAL_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}

_setup_lock = threading.RLock()
_shuffle_settings_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    defaults = SESSION_DEFAULTS | (
        LOCAL_DEFAULTS if master and master.startswith("local[") else {}
    )
    builder = SparkSession.builder.appName("sigsift").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it then gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="sigsift-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out: str | None = None) -> str:
    """Return ``out`` if given, otherwise a new unique path under the shared directory."""
    return (
        out.rstrip("/")
        if out
        else f"{get_shared_dir(spark)}/sigsift-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(
    frame: DataFrame, row_group_bytes: int | None = None, **options: str
) -> DataFrame:
    """Like ``materialize``, but write to Parquet for compression, size statistics and column pruning.

    Row groups are not splittable, so small ones balance reads across tasks even when few tasks wrote the table.
    """
    path = resolve_output_dir(frame.sparkSession)
    writer = (
        frame.write.option("parquet.block.size", row_group_bytes)
        if row_group_bytes
        else frame.write
    )
    writer.parquet(path, **options)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Pin a file scan's input splits across jobs without materializing it.

    By default, Spark recomputes split sizes for each job from the number of cores available at the time.
    """
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.javaRDD(), scan._jdf.schema()),
        spark,
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers."""
    package_dir = Path(__file__).parent
    with _setup_lock:
        # A package imported from an archive was submitted with the application, so executors already have it.
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in sorted(
                [*package_dir.rglob("*.py"), *package_dir.rglob("*.json")]
            ):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        archive_path = f"{resolve_output_dir(spark)}.zip"
        files.write_bytes(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualified(spark, archive_path))
        _contexts_with_package.add(spark.sparkContext)


def map_batches(
    frame: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` after shipping this package to the executors so that ``function`` can import it."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as one row per feature or trial, whose size is known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return rows


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is small. Larger ones fall back to a shuffle join."""
    return frame.hint("broadcast") if frame.count() <= MAX_BROADCAST_ROWS else frame


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the target number of shuffle partitions."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def build_with_sized_partitions(
    spark: SparkSession, n_rows: int, build: Callable[[], DataFrame]
) -> DataFrame:
    """Call ``build`` with enough shuffle partitions for ``n_rows`` narrow rows, at about ``ROWS_PER_TASK`` each.

    If the session would use too few partitions, the count is raised while the DataFrame is built and materialized.
    Unlike ``repartition``, this preserves partial aggregation and skew join optimization.
    """
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    partitions_key = "spark.sql.shuffle.partitions"
    overrides = {
        partitions_key: str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with _shuffle_settings_lock:
        original_conf = {key: spark.conf.get(key) for key in overrides}
        if n_partitions <= min(
            int(original_conf[partitions_key]), spark.sparkContext.defaultParallelism
        ):
            return build()
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            return stored(build())
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession, function: Callable, items: Iterable, width: int
) -> list:
    """Apply a function that runs Spark jobs to each item on up to ``width`` threads, preserving input order."""
    items = list(items)
    if width <= 1 or len(items) <= 1:
        return [function(item) for item in items]
    pool = ThreadPoolExecutor(width)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write DataFrames concurrently as new Parquet tables under ``folder`` and return the written tables by name."""

    def write_table(name):
        tables[name].write.parquet(f"{folder}/{name}")
        return name, spark.read.schema(tables[name].schema).parquet(f"{folder}/{name}")

    return dict(map_concurrently(spark, write_table, tables, len(tables)))
