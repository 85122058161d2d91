"""Reading the landed tables, and where jobs put the tables they write.

Input tables are Parquet datasets named ``{tables_dir}/{name}.parquet``. Written tables (plays,
stats, quarantine, raw slices, stream checkpoints) go under a work area inside the folder named
by the session's ``spark.checkpoint.dir``, which on a cluster must be shared storage every
executor can reach. Each run takes a fresh sub-folder, so a retried or concurrent run never
reads another run's half-written output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder. When a local session has none, a fresh local folder
    is created and registered, so a standalone local run still has somewhere to write."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="downfield-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder for one run's written tables, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/downfield/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop filesystem that serves ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def last_complete_batch(spark: SparkSession, path: str) -> int | None:
    """The highest N whose folder ``{path}/batch=N`` was written to the end, which Spark marks with a
    ``_SUCCESS`` file; None if there is none."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(marks) or []
    return max((int(f.getPath().getParent().getName().removeprefix("batch=")) for f in found), default=None)


def write_batch(rows: DataFrame, path: str, batch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one stream batch to its own folder ``{path}/batch={batch}``. Folders of other batches are
    never touched, and what an interrupted try of the same batch left is replaced."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by)
        .parquet(f"{path}/batch={batch}")
    )
