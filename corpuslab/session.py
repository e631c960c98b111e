"""Session helpers: building a session, checkpoint folders and bounded broadcasts."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have before we stop hinting a
# broadcast and let the planner (and AQE's own size check) choose the join.
BROADCAST_MAX_ROWS = 200_000


def build_session(master: str = "local[*]", app: str = "corpuslab",
                  shuffle_partitions: int = 8, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach, so
    an unset value is an error there. In local mode (tests, notebooks) a
    fresh folder is made under the system temporary directory instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        configured = tempfile.mkdtemp(prefix="corpuslab-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def as_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder and reads it back, so that what uses it several times reads only the columns it needs."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking that it is small.

    Beyond ``max_rows`` the frame is returned unhinted, so the planner falls
    back to a shuffle join (AQE may still broadcast it if it turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for job outputs (reports, quarantine, exports).

    Outputs go under ``corpuslab.output.dir`` when the session sets it, else
    under the shared checkpoint folder. Each call names a fresh subfolder so
    reruns never overwrite each other unless a caller passes a fixed path.
    """
    import uuid

    base = spark.conf.get("corpuslab.output.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
