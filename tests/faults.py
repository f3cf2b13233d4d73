"""Fault injection that simulates executor loss in a local Spark session."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def losing_shuffle_outputs(spark, every_jobs=6):
    """Repeatedly unregister all shuffle outputs, yielding a set that collects the IDs of retried stages.

    The interval is measured in jobs rather than time so that no stage exhausts its retries on a slow machine.
    """
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    retried_stage_ids = set()

    def inject_faults():
        next_fault_job_id = 0
        while not stop_event.wait(0.01):
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            retried_stage_ids.update(
                stage.stageId for stage in stages if stage.currentAttemptId > 0
            )
            if (
                latest_job_id := max(status_tracker.getActiveJobsIds(), default=-1)
            ) >= next_fault_job_id:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                next_fault_job_id = latest_job_id + every_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
        future.result()
