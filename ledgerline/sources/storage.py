"""Where jobs write: published tables, reports and checkpoints.

On a cluster the shared folder comes from the session: ``spark.ledgerline.storage.dir``
if set, else a subfolder of ``spark.checkpoint.dir``. Only a local session may fall
back to a fresh temporary folder, which is then also used as checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

STORAGE_CONF = "spark.ledgerline.storage.dir"


def _conf(spark: SparkSession, key: str):
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    master = _conf(spark, "spark.master") or ""
    try:
        master = spark.sparkContext.master
    except Exception:
        pass
    return master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """Shared output folder of this session, creating a local one only in local mode."""
    root = _conf(spark, STORAGE_CONF)
    if root:
        ensure_checkpoint_dir(spark, f"{root.rstrip('/')}/_checkpoints")
        return root.rstrip("/")
    ckpt = _conf(spark, "spark.checkpoint.dir")
    if ckpt:
        root = f"{ckpt.rstrip('/')}/ledgerline"
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="ledgerline-")
    else:
        raise RuntimeError(
            f"Set {STORAGE_CONF} or spark.checkpoint.dir to a folder every executor can reach."
        )
    spark.conf.set(STORAGE_CONF, root)
    ensure_checkpoint_dir(spark, f"{root}/_checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Use the cluster's checkpoint folder; set ``fallback`` only when none is configured."""
    try:
        sc = spark.sparkContext
    except Exception:
        return  # a remote session checkpoints where its server is configured to
    if sc.getCheckpointDir() is None:
        configured = _conf(spark, "spark.checkpoint.dir")
        sc.setCheckpointDir(configured or fallback)


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([storage_root(spark), *parts])


def source_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Lasting folder for what is kept about one data folder, so that sources never share state."""
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return output_path(spark, "sources", key, *parts)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run, so runs never clean up after each other."""
    return output_path(spark, "runs", kind, new_version())


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back, so that several steps share one computation."""
    path = f"{run_folder(df.sparkSession, kind)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version() -> str:
    """Sortable, unique version name: milliseconds since the epoch plus a random suffix."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as the new current version of the table at ``path``; returns it read back.

    Each publish writes a fresh ``v_<version>`` folder and then appends the version
    to the table's ``_versions`` log, so readers switch only after the data is
    complete and earlier versions are never touched (their retention is an
    operations decision, not this job's).
    """
    version = new_version()
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/v_{version}")
    spark = df.sparkSession
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(f"{path}/_versions")
    return spark.read.schema(df.schema).parquet(f"{path}/v_{version}")


def current_version(spark: SparkSession, path: str) -> str | None:
    """Latest published version of the table at ``path`` (one tiny aggregate), or None."""
    versions = read_or_none(spark, f"{path}/_versions")
    return None if versions is None else versions.agg(F.max("version")).first()[0]


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`publish`."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing published at {path}")
    return spark.read.parquet(f"{path}/v_{version}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared checkpoint folder (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession, output_path(df.sparkSession, "_checkpoints"))
    return df.checkpoint(eager=True)
