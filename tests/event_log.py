"""Collect per-stage metrics from the Spark event log for all jobs run in a block of code."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Stage:
    operators: frozenset[str]
    # Row counts for input (files and checkpoints), shuffle read, shuffle write and file output, respectively.
    scanned: int
    fetched: int
    shuffled: int
    written: int
    # Maximum number of shuffle rows read by a single task.
    largest_task: int
    shuffled_bytes: int
    written_bytes: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with the stages completed inside the ``with`` block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    stages = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield stages
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line) for line in Path(log_dir, "log").read_bytes().splitlines()
        ]
    max_task_rows = Counter()
    for event in events:
        if "Task Metrics" in event:
            max_task_rows |= Counter(
                {
                    event["Stage ID"]: event["Task Metrics"]["Shuffle Read Metrics"][
                        "Total Records Read"
                    ]
                }
            )
        elif event["Event"] == "SparkListenerStageCompleted":
            stages.append(
                _parse_stage(
                    event["Stage Info"], max_task_rows[event["Stage Info"]["Stage ID"]]
                )
            )


def _parse_stage(stage_info: dict, max_task_rows: int) -> Stage:
    metrics = {metric["Name"]: metric["Value"] for metric in stage_info["Accumulables"]}
    row_metric_names = (
        "input.recordsRead",
        "shuffle.read.recordsRead",
        "shuffle.write.recordsWritten",
        "output.recordsWritten",
    )
    operators = frozenset(
        json.loads(rdd["Scope"])["name"]
        for rdd in stage_info["RDD Info"]
        if "Scope" in rdd
    )
    bytes_written = [
        int(metrics.get(f"internal.metrics.{sink}.bytesWritten", 0))
        for sink in ("shuffle.write", "output")
    ]
    return Stage(
        operators,
        *(int(metrics.get(f"internal.metrics.{name}", 0)) for name in row_metric_names),
        max_task_rows,
        *bytes_written,
    )
