"""Session settings and the shared folder for lineage cuts and run outputs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the library relies on; they can be changed on a live session.
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings (AQE, skew join, UTC) to a session."""
    for k, v in RUNTIME_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, else the folder given
    to ``setCheckpointDir`` (without the per-application subfolder that Spark adds for
    RDD checkpoints).

    When the session names none, a local-mode session gets a folder of this machine;
    any other session raises, because executors on other hosts could not read a
    machine-local folder.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    d = sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder of the cluster")
        local = os.path.join(tempfile.gettempdir(), "spark-tabular-checkpoints")
        os.makedirs(local, exist_ok=True)
        sc.setCheckpointDir(local)
        return local
    d = d.rstrip("/")
    head, _, tail = d.rpartition("/")
    if _UUID.fullmatch(tail):
        d = head
    return d


_UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/spark_tabular/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, for local paths and any Hadoop file-system URI."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def input_stamp(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Files, bytes and latest change of a table, which tell whether it was written anew."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    count = size = latest = 0
    while files.hasNext():
        file = files.next()
        count, size, latest = count + 1, size + file.getLen(), max(latest, file.getModificationTime())
    return count, size, latest


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
