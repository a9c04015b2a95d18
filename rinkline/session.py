"""SparkSession builder with defaults tuned for large game feed rows. Jobs also run in any other session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Each row holds a full game and Parquet compresses it up to 50x, so use smaller read batches and partitions.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "128k",
    # Most stages explode a small shuffle input into many rows, so even small inputs benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let AQE coalesce cached micro-batches; otherwise each would write one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The live totals keep every ID in streaming state, so the state store must be off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their generated code; caching it avoids repeated JVM warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `conf_overrides` take precedence over `SPARK_CONF`."""
    builder = SparkSession.builder.appName("rinkline").config(
        map={**SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
