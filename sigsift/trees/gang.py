"""Barrier stages whose tasks exchange small messages through the shared directory.

One level of a boosted tree can take as little as a millisecond, whereas starting a Spark job takes tens of milliseconds
and ``BarrierTaskContext.allGather`` a full second. So if all partitions can run concurrently and the shared directory
is mounted on every node, a single stage computes many levels. Each task writes to its own outbox files and holds a
byte-range lock that it releases incrementally, one exchange at a time. Readers block on that lock. It is also released
if the writer dies, which lets readers detect the failure.
"""

import logging
import os
import pickle
import shutil
import struct
import tempfile
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark import RDD
from pyspark.sql import SparkSession

from sigsift.runtime import get_shared_dir, ship_package
from sigsift.sources import files

if os.name == "posix":
    import fcntl

MAX_TASKS_SETTING = "spark.sigsift.gang.maxTasks"
# Communication is all-to-all, so a larger barrier stage gains little over a regular job.
MAX_TASKS = 32
MAX_FAILURES = 2
_SECONDS_TO_ASSEMBLE = 120

_log = logging.getLogger(__name__)


class BarrierCommunicator:
    """Collective communication between one task and all tasks of its barrier stage, including itself.

    All tasks must make the same calls in the same order.
    """

    def __init__(self, comm_dir: str, rank: int, size: int, stack: ExitStack):
        self.rank, self.size, self._turn = rank, size, 0
        self._header = struct.Struct(f"<{size + 2}q")

        def open_fd(name, mode):
            return stack.enter_context(
                open(f"{comm_dir}/{name}", mode, buffering=0)
            ).fileno()

        # Double buffering: once all tasks have written an exchange, none is still reading the previous one.
        local_outboxes = [
            open_fd(f"{rank}.{buffer_idx}", "xb+") for buffer_idx in (0, 1)
        ]
        for outbox in local_outboxes:
            fcntl.lockf(outbox, fcntl.LOCK_EX)
        open_fd(f"{rank}.ready", "xb")
        deadline = time.monotonic() + _SECONDS_TO_ASSEMBLE
        while sum(name.endswith(".ready") for name in os.listdir(comm_dir)) < size:
            if time.monotonic() > deadline:
                raise TimeoutError(f"The other tasks did not appear in {comm_dir}")
            time.sleep(0.002)
        self._outboxes = [
            [
                (
                    local_outboxes[buffer_idx]
                    if peer == rank
                    else open_fd(f"{peer}.{buffer_idx}", "rb")
                )
                for peer in range(size)
            ]
            for buffer_idx in (0, 1)
        ]

    def exchange(self, messages: Sequence) -> list:
        """Send one buffer to each task and return the buffer received from each (all-to-all)."""
        self._turn += 1
        outboxes = self._outboxes[self._turn % 2]
        payloads = [
            b"" if peer == self.rank else message
            for peer, message in enumerate(messages)
        ]
        offsets = list(
            accumulate(
                (memoryview(message).nbytes for message in payloads),
                initial=self._header.size,
            )
        )
        if (
            os.pwritev(
                outboxes[self.rank],
                [self._header.pack(self._turn, *offsets), *payloads],
                0,
            )
            != offsets[-1]
        ):
            raise OSError("The shared folder took only part of a message")
        fcntl.lockf(outboxes[self.rank], fcntl.LOCK_UN, self._turn)
        return [
            messages[peer] if peer == self.rank else self._read(outbox)
            for peer, outbox in enumerate(outboxes)
        ]

    def _read(self, outbox: int) -> bytes:
        fcntl.lockf(outbox, fcntl.LOCK_SH, self._turn)
        sequence_no, *offsets = self._header.unpack(
            os.pread(outbox, self._header.size, 0).ljust(self._header.size, b"\0")
        )
        if sequence_no != self._turn:
            raise ConnectionError("Another task of the stage has ended")
        start, end = offsets[self.rank : self.rank + 2]
        return os.pread(outbox, end - start, start)

    def deal(self, values: Sequence) -> list:
        """Like ``exchange``, but for arbitrary picklable values."""
        return list(map(pickle.loads, self.exchange(list(map(pickle.dumps, values)))))

    def share(self, value) -> list:
        """Send ``value`` to all tasks and return every task's value in rank order (all-gather)."""
        return list(map(pickle.loads, self.exchange([pickle.dumps(value)] * self.size)))


class BarrierStageRunner:
    """Runs barrier stages with a fixed number of tasks and tracks whether the cluster still supports them."""

    def __init__(self, spark: SparkSession, size: int):
        self._spark = spark
        self._size = size
        self._failures = 0
        self._scheme, _, self._shared = files.qualified(
            spark, get_shared_dir(spark)
        ).partition(":")

    @property
    def possible(self) -> bool:
        get_conf = self._spark.conf.get
        slots = self._spark.sparkContext.defaultParallelism // int(
            get_conf("spark.task.cpus", "1")
        )
        return (
            (os.name, self._scheme) == ("posix", "file")
            and self._size
            <= min(slots, int(get_conf(MAX_TASKS_SETTING, str(MAX_TASKS))))
            and get_conf("spark.dynamicAllocation.enabled", "false").lower() != "true"
            and self._failures < MAX_FAILURES
        )

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield a temporary directory inside the shared directory, and remove it on exit."""
        with tempfile.TemporaryDirectory(
            prefix="gang-", dir=self._shared, ignore_cleanup_errors=True
        ) as tmp_dir:
            shutil.copymode(self._shared, tmp_dir)
            yield tmp_dir

    def run(self, items: RDD, task_fn: Callable) -> object | None:
        """Call ``task_fn(communicator, item)`` on the single item of each partition and return the result of rank 0.

        Spark does not retry such a stage, so this returns None on failure and leaves retrying to the caller.
        """
        size = self._size

        def run_task(rank, partition):
            with ExitStack() as stack:
                result = task_fn(
                    BarrierCommunicator(comm_dir, rank, size, stack), *partition
                )
            return [] if rank else [result]

        ship_package(self._spark)
        with self.scratch() as comm_dir:
            try:
                return items.barrier().mapPartitionsWithIndex(run_task).collect()[0]
            except Py4JJavaError as error:
                if "barrier" not in str(error.java_exception).lower():
                    raise
                self._failures += 1
                _log.warning(
                    "A stage of %d tasks failed and its work is repeated: %s",
                    size,
                    error.java_exception,
                )
                return None
