"""Session construction and the shared work folder.

Jobs that write intermediate or output tables take their location from the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never from a
machine-local temporary folder, so that a lost executor's replacement can read
what the job wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "fareflow",
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """A session with adaptive execution, UTC session time and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode (one machine, so a
    local folder is shared by every task), a fresh temporary folder is taken
    as the checkpoint folder. On a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fareflow-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir to a folder every "
            "executor can read and write"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder; return it."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work folder for one run of one job."""
    return f"{checkpoint_root(spark)}/fareflow/{purpose}-{uuid.uuid4().hex[:12]}"
