"""Collect Spark task metrics from a temporary event log scoped to a ``with`` block."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory


@contextmanager
def measured(spark):
    """Yield a counter of rows ``read``, ``shuffled`` and ``written``, and of ``failed_tasks``.

    ``shuffled_bytes`` is the compressed shuffle write size. The counter is populated on exit.
    """
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_text().splitlines():
            event = json.loads(line)
            metrics["failed_tasks"] += event.get("Task Info", {}).get("Failed", False)
            if task := event.get("Task Metrics"):
                metrics["read"] += task["Input Metrics"]["Records Read"]
                metrics["shuffled"] += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["shuffled_bytes"] += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["written"] += task["Output Metrics"]["Records Written"]
    assert metrics["read"], "The event log recorded no work"
