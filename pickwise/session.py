"""SparkSession helpers with recommended performance settings. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs, iterations and micro-batches repeat the same steps, so cache and reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Bytes of compressed input per shuffle partition. In task memory, the rows take 10-20x this size.
PARTITION_BYTES = 8 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used."""
    conf = SparkConf().setAppName("pickwise").setAll([*RECOMMENDED_SETTINGS.items()])
    conf.setAll([*(settings or {}).items()])
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session that shares `spark`'s SparkContext and copies its SQL config, overridden by `settings`."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if new_session.conf.get(key, None) != value:
            new_session.conf.set(key, value)
    return new_session


def size_session_for_input(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return `spark` if it has enough shuffle partitions for `input_bytes`, otherwise a derived session that does.

    Adaptive query execution coalesces small partitions, but does not split large ones in a sort or aggregation.
    """
    required_partitions = input_bytes // PARTITION_BYTES
    if required_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return spark
    return derive_session(
        spark, {"spark.sql.shuffle.partitions": str(required_partitions)}
    )
