"""Session helpers: the shared work folder and small file-system calls.

Staged batches, snapshots, stream checkpoints and stored marks live under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach.  Only when that setting is missing on a local-mode session (tests,
laptops) is a fresh local folder taken and recorded in the session.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf_value(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for staged data, read from ``spark.checkpoint.dir``.

    On a cluster the setting must be present; a machine-local folder would be
    invisible to other executors and lost with the machine.  A local-mode
    session without the setting gets a new folder under the system temp dir.
    """
    root = _conf_value(spark, CHECKPOINT_CONF)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tablesync-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below the shared work root."""
    return f"{work_root(spark)}/tablesync/{label}-{uuid.uuid4().hex[:12]}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _path(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder, empty when it does not exist."""
    fs, jpath = _path(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _path(spark, path)
    fs.mkdirs(jpath)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _path(spark, path)
    stream = fs.open(jpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text_new(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; never replaces an existing file.

    The text is written to a hidden sibling first and renamed into place, so a
    reader sees either no file or the whole text.
    """
    fs, jpath = _path(spark, path)
    if fs.exists(jpath):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{jpath.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jpath):
        raise OSError(f"could not move staged file into {path}")


def stage_rows(rows: DataFrame, path: str) -> None:
    """Write rows aside as Parquet, compressed more than Spark does by default, since they are read once or twice."""
    rows.write.option("compression", "zstd").parquet(path)


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling run created itself.

    Only for folders made under the shared work root in the same run; never
    for table locations or paths handed in by a caller.
    """
    fs, jpath = _path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Set session configuration for the duration of a block, then restore it."""
    saved = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
