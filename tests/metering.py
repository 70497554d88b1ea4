"""Collect per-stage shuffle write metrics from Spark's status store."""

from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4


class StageMetrics(NamedTuple):
    shuffled_rows: int
    shuffled_bytes: int


@contextmanager
def metered(spark):
    """Yield a list that is populated on exit with the metrics of each stage run inside the block."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    stage_metrics = []
    sc.addJobTag(job_tag)
    try:
        yield stage_metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            stage_metrics.append(
                StageMetrics(stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
            )
