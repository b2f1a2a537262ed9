"""Build Spark sessions tuned for these jobs. The tuning is optional: every job also runs in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Let sessions share compiled code and Python workers; otherwise every stream start has to recreate both.
_ARTIFACT_SHARING_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

SETTINGS = {
    **_ARTIFACT_SHARING_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One capital city can hold a large share of all rows, so split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Census tables compress very well: a few megabytes hold millions of rows and should be split across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("censario").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session_with_parallelism(spark: SparkSession, num_tasks: int) -> SparkSession:
    """Clone the session, splitting scans and shuffles into about ``num_tasks`` tasks and keeping its other settings.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory needed to aggregate their rows.
    A Parquet row group is still read by one task.
    """
    parallelism_settings = {
        "spark.sql.files.minPartitionNum": num_tasks,
        # This is also the minimum split size.
        "spark.sql.files.openCostInBytes": SETTINGS["spark.sql.files.openCostInBytes"],
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    new_session = spark.newSession()
    caller_settings = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in (caller_settings | parallelism_settings).items():
        new_session.conf.set(key, value)
    return new_session


def clone_session_for_streaming(
    spark: SparkSession, partitions: int = 0
) -> SparkSession:
    """Clone the session with streaming defaults. The caller's settings are copied and take precedence.

    A stream's ``partitions`` count is fixed on its first run. Pass 0 to use the session's shuffle partition count.
    """
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        **_ARTIFACT_SHARING_SETTINGS,
        # State has no watermark and grows with the data, so it is kept on disk and not on the heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Spark rejects some chained stateful operators as a watermark could drop rows between them. None is used here.
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
        # A file stream lists every file in a batch again, and would otherwise launch one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
    }
    if spark.sparkContext.master.partition("[")[0] == "local":
        # Each state partition is committed in every batch, and local mode cannot scale out to more cores.
        defaults["spark.sql.shuffle.partitions"] = cores
    caller_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key in defaults or spark.conf.isModifiable(key)
    }
    if partitions:
        caller_settings["spark.sql.shuffle.partitions"] = partitions
    new_session = spark.newSession()
    for key, value in (defaults | caller_settings).items():
        new_session.conf.set(key, value)
    return new_session
