"""Where jobs keep their outputs and intermediate tables.

Outputs and lineage cuts go under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees them and they survive the
loss of an executor.  Only a local-mode session without that setting gets a
fresh folder of its own, which is the case in tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# A sort of this many readings takes about 100 MB; larger ones are written to disk and read again.
ROWS_PER_PARTITION = 250_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up first in local mode if absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="gaugework-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """Folder for job outputs: the caller's, else a stable folder beside the checkpoints."""
    if output_dir:
        return output_dir.rstrip("/")
    return checkpoint_root(spark).rsplit("/", 1)[0] + "/gaugework-output"


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Into how many partitions to deal ``rows`` readings so that a task can sort its share in memory."""
    return max(spark.sparkContext.defaultParallelism, rows // ROWS_PER_PARTITION + 1)


def job_dir(spark: SparkSession, job: str, output_dir: str | None = None, source: str = "") -> str:
    """Output folder of ``job``.  Without ``output_dir`` the default folder is keyed by the
    input folder ``source``, so runs over different inputs never reuse each other's outputs."""
    if output_dir:
        return f"{output_dir.rstrip('/')}/{job}"
    key = hashlib.sha1(source.encode()).hexdigest()[:12] if source else "default"
    return f"{output_root(spark)}/{key}/{job}"


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/gaugework-{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint so later stages do not recompute it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh scratch folder and read back.

    Loops that join a table with earlier states of itself need this instead of ``cut_lineage``: a
    checkpoint keeps the size estimate of its plan, which such joins square in every round.
    """
    path, schema = scratch_dir(df.sparkSession, label), df.schema
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
