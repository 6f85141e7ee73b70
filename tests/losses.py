"""Simulate executor loss by repeatedly invalidating shuffle output while a job runs."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, settings


def assert_survives_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Assert that results are unchanged if all shuffle output is lost as each Spark job starts."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    seen_job_ids = set()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        expected = job().toArrow()
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(lambda: job().toArrow())
            while not future.done():
                if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                    seen_job_ids |= new_job_ids
                    context.dagScheduler().workerRemoved(
                        "local", host, "lost for the test"
                    )
                time.sleep(0.002)
    assert_same_rows(future.result(), expected)

    job_infos = filter(None, map(tracker.getJobInfo, seen_job_ids))
    stages = filter(
        None,
        (
            tracker.getStageInfo(stage_id)
            for info in job_infos
            for stage_id in info.stageIds
        ),
    )
    assert any(
        stage.currentAttemptId for stage in stages
    ), "No stage had to be run again"
