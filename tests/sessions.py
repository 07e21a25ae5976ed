"""Spark sessions for the tests."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from tardigrid.session import build_session

# For very short jobs: skip the JVM's optimising compiler, reuse generated code across sessions, and
# rename local checkpoint files without starting a shell command for each.
_FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def build_local_session(settings: dict[str, str]) -> SparkSession:
    """Build a local session in a time zone far from UTC to expose time-zone-dependent results."""
    defaults = {
        "spark.master": "local[8]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(
        "tardigrid-tests", _FAST_STARTUP_SETTINGS | defaults | settings
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def create_job_thread_pool(spark: SparkSession) -> ThreadPoolExecutor:
    """Create a pool to run small jobs concurrently, since single-threaded planning dominates."""
    # Initialize PySpark's callback server up front: its lazy initialization is not thread-safe.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    return ThreadPoolExecutor(5)
