"""Fault injection that simulates worker loss in a local Spark session."""

import threading
from contextlib import contextmanager


@contextmanager
def losing_shuffle_output(spark):
    """Drop all shuffle output once during each job in the block, and assert that a stage was retried."""
    tracker = spark.sparkContext.statusTracker()
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_worker_loss():
        while not stop_event.wait(0.001):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                scheduler.workerRemoved("worker", host, "lost for a test")

    thread = threading.Thread(target=inject_worker_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    stage_ids = (
        stage_id
        for job in map(tracker.getJobInfo, affected_job_ids)
        if job
        for stage_id in job.stageIds
    )
    assert any(
        stage and stage.currentAttemptId
        for stage in map(tracker.getStageInfo, stage_ids)
    )
