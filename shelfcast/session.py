"""SparkSession factory with defaults tuned for these jobs. The jobs also work with any other session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid a shuffle when joining on series and day if a window has already partitioned the rows by series.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Most jobs start with the same rollup and windows, so keep their compiled code cached across jobs.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
