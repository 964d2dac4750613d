"""SparkSession setup for the CLI and tests. The library itself works with any session."""

import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark regenerates the plan description after every stage, even when the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    # A detector batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Allow streaming queries in the same application to share compiled code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Without its native library, Hadoop spawns a process per local file, so reduce the number of local checkpoint files.
LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and otherwise on the spark-submit master."""
    builder = SparkSession.builder.appName("cardwarden").config(map=SETTINGS)
    if local_cores:
        local_conf = {**LOCAL_SETTINGS, "spark.sql.shuffle.partitions": local_cores}
        builder = builder.master(f"local[{local_cores}]").config(map=local_conf)
    return builder.config(map=settings or {}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to the temp directory."""
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()
