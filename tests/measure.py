"""Helpers for measuring input and shuffle record counts from Spark stage metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Per-stage counts of records read from table files and written to the shuffle."""

    read: list[int] = field(default_factory=list)
    shuffled: list[int] = field(default_factory=list)


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Collect metrics for all stages run inside the block. The metrics are populated on exit."""
    context, metrics = spark._jsc.sc(), StageMetrics()

    def iter_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    previous_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first()), -1
    )
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= previous_stage_id:
            break
        metrics.read.append(stage.inputRecords())
        metrics.shuffled.append(stage.shuffleWriteRecords())
