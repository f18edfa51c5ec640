"""SparkSession setup for the CLI. Library code never creates a session; the caller always passes one in."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete a DataFrame's checkpoint files once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # JSON payloads compress 8x in Parquet, and heavily duplicated ones far more, so keep input splits small.
    "spark.sql.files.maxPartitionBytes": str(32 * 2**20),
}
# In local mode, even a few megabytes of payloads benefit from several tasks, and small tasks keep all cores busy.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(256 * 2**10),
    "spark.sql.files.maxPartitionBytes": str(12 * 2**20),
    "spark.driver.memory": "4g",
}


def start_session(
    name: str, local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session in local mode if ``local_cores`` is set, otherwise on the master given to ``spark-submit``."""
    conf = dict(_SETTINGS)
    if local_cores is not None:
        conf |= _LOCAL_SETTINGS
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    spark = (
        SparkSession.builder.appName(name)
        .config(map=conf | dict(settings or {}))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
