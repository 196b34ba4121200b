"""Test barrier stages whose tasks exchange messages through the shared directory."""

import os

from sigsift.runtime import get_shared_dir
from sigsift.trees import gang
from sigsift.trees.gang import BarrierStageRunner
from sigsift.trees.training_table import choose_num_partitions


def make_rank_rdd(spark, num_tasks):
    return spark.sparkContext.parallelize(range(num_tasks), num_tasks)


def test_messages_are_delivered_to_correct_task_in_order(spark):
    def run_task(comm, item):
        def make_message(sender, receiver, round_no):
            return bytes([sender, receiver, round_no]) * (round_no * 7919 % 5 * 30_000)

        ranks = range(comm.size)
        round_matches = [
            comm.exchange([make_message(comm.rank, peer, round_no) for peer in ranks])
            == [make_message(peer, comm.rank, round_no) for peer in ranks]
            for round_no in range(200)
        ]
        return comm.share(all(round_matches)), comm.deal(
            [(item, peer) for peer in ranks]
        )

    num_tasks = min(3, spark.sparkContext.defaultParallelism)
    assert BarrierStageRunner(spark, num_tasks).run(
        make_rank_rdd(spark, num_tasks), run_task
    ) == ([True] * num_tasks, [(peer, 0) for peer in range(num_tasks)])
    assert not [name for name in os.listdir(get_shared_dir(spark)) if "gang" in name]


def test_task_crash_aborts_stage_and_repeated_failures_disable_barrier_mode(spark):
    def run_crashing_task(comm, item):
        comm.share(item)
        return os._exit(1) if comm.rank else comm.share(item)

    runner = BarrierStageRunner(spark, 2)
    for _ in range(gang.MAX_FAILURES):
        assert (
            runner.possible
            and runner.run(make_rank_rdd(spark, 2), run_crashing_task) is None
        )
    assert not runner.possible


def test_barrier_mode_requires_enough_task_slots_and_mounted_directory(
    spark, setting, monkeypatch
):
    assert (
        BarrierStageRunner(spark, 2).possible
        and not BarrierStageRunner(
            spark, spark.sparkContext.defaultParallelism + 1
        ).possible
    )
    with monkeypatch.context() as patch:
        patch.setattr(gang.files, "qualified", lambda *_: "hdfs://cluster/scratch")
        assert not BarrierStageRunner(spark, 2).possible
    setting(gang.MAX_TASKS_SETTING, "0")
    assert not BarrierStageRunner(spark, 2).possible


def test_partition_count_fits_one_barrier_stage_up_to_a_few_million_events_per_core(
    spark, setting
):
    cores = spark.sparkContext.defaultParallelism
    setting(gang.MAX_TASKS_SETTING, str(cores))
    assert [
        choose_num_partitions(spark, cores * events_per_core)
        for events_per_core in (3_000_000, 4_000_000)
    ] == [cores, 4 * cores]
    setting(gang.MAX_TASKS_SETTING, "0")
    assert choose_num_partitions(spark, cores * 3_000_000) == 3 * cores
