"""SparkSession setup and execution metrics for tests."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager

from linkcorpus.runtime.session import build_session


def local_session(checkpoint_dir):
    spark = build_session(
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # These settings only reduce the overhead of running many small jobs.
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    spark.sparkContext.setLogLevel("OFF")
    return spark


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def job_count(spark):
    """Yield a callable that returns the number of Spark jobs run in the ``with`` block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def shuffle_totals(spark, folder):
    """Yield a Counter of shuffle write ``rows`` and ``bytes``, populated when the block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    totals = Counter()
    try:
        yield totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open(encoding="utf-8") as event_log:
        for event in map(json.loads, event_log):
            if write_metrics := event.get("Task Metrics", {}).get(
                "Shuffle Write Metrics"
            ):
                totals["rows"] += write_metrics["Shuffle Records Written"]
                totals["bytes"] += write_metrics["Shuffle Bytes Written"]
