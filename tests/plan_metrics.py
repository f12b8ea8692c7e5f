"""Collect Spark SQL metrics to check what a job's executed plans scanned, shuffled and sorted."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

ROW_METRICS = ("number of output rows", "shuffle records written")


@dataclass
class PlanMetrics:
    """Executed physical plans, with each node's description and output row count."""

    nodes: list[tuple[str, int]] = field(default_factory=list)
    plans: list[str] = field(default_factory=list)

    def rows_of(self, node_type: str, substring: str = "") -> list[int]:
        return [
            row_count
            for desc, row_count in self.nodes
            if desc.startswith(node_type) and substring in desc
        ]

    def rows_read(self, directory: str) -> int:
        return sum(self.rows_of("FileScan", directory))

    def largest_shuffle(self) -> int:
        return max(self.rows_of("Exchange"), default=0)

    def shuffled_columns(self) -> list[set[str]]:
        inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(self.plans))
        return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@contextmanager
def measuring(spark: SparkSession) -> Iterator[PlanMetrics]:
    """Collect plan metrics for jobs run in the block. The result is only populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    plan_metrics = PlanMetrics()
    first_execution_id = get_last_execution_id() + 1
    yield plan_metrics
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        if status_store.execution(execution_id).isEmpty():
            continue
        plan_metrics.plans.append(
            status_store.execution(execution_id).get().physicalPlanDescription()
        )
        entries = as_java(status_store.executionMetrics(execution_id)).entrySet()
        metric_values = {entry.getKey(): entry.getValue() for entry in entries}
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            for metric in as_java(node.metrics()):
                if metric.name() in ROW_METRICS:
                    row_count = metric_values.get(metric.accumulatorId(), "0").replace(
                        ",", ""
                    )
                    plan_metrics.nodes.append((node.desc(), int(row_count)))
