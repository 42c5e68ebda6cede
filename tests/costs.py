"""Collect Spark shuffle and output metrics for a block of code."""

from collections import Counter
from contextlib import contextmanager


def _iter_stages(spark):
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    status_store = jvm_context.statusStore()
    default_args = (
        getattr(status_store, f"stageList$default${i}")() for i in range(2, 6)
    )
    stages = status_store.stageList(None, *default_args).iterator()
    while stages.hasNext():
        yield stages.next()


@contextmanager
def counted_rows(spark):
    """Yield a Counter that is populated with `shuffled` and `written` row counts on exit."""
    last_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    counts = Counter()
    yield counts
    for stage in _iter_stages(spark):
        if stage.stageId() <= last_stage_id:
            break
        counts.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )
