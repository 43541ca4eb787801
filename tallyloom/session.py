"""Recommended Spark session settings for these jobs. They do not affect results."""

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # The JVM does not JIT-compile methods above this size, which whole-stage codegen can exceed on wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the call site of each column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training checkpoints are no longer needed once their job has finished.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
