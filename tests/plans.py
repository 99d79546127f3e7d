"""Helpers for inspecting Spark physical plans."""

# Simulate planning for large tables by disabling automatic broadcasts and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxMetadataStringLength": "10000",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(df):
    """Execute the query and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def measure_shuffle_bytes(spark, action):
    """Run `action` and return the shuffle bytes written. Requires a local Spark session."""
    executor_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    counter = executor_sources.head().metricRegistry().counter("shuffleBytesWritten")
    bytes_before = counter.getCount()
    action()
    return counter.getCount() - bytes_before
