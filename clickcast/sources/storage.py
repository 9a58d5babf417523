"""File-system helpers for folders that Spark writes (any Hadoop file system).

Jobs keep their intermediate tables, models and exports on the shared file
system named by ``spark.checkpoint.dir``, so that a lost executor or a restarted
driver finds them again. These helpers only check, list, create and rename
paths; they never delete anything.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a folder written by Spark (no markers or checksums)."""
    return [n for n in list_names(spark, path) if not n.startswith(("_", "."))]


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as every machine can open it, or None if its file system isn't mounted."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toUri().getPath()) if fs.getUri().getScheme() == "file" else None


def file_sizes(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Path and size in bytes of each data file that isn't empty in a folder written by Spark, by name."""
    fs, p = _path(spark, path)
    files = {str(s.getPath().getName()): s for s in fs.listStatus(p)}
    return [(str(s.getPath().toUri().getPath()), s.getLen()) for n, s in sorted(files.items()) if n[0] not in "_." and s.getLen()]


def input_version(df: DataFrame) -> str | None:
    """A digest of what ``df`` reads and does: its files with their sizes and times, and its plan; None if it reads no files."""
    spark = df.sparkSession
    jvm, files = spark.sparkContext._jvm, set(df.inputFiles())
    if not files:
        return None
    paths = {str(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString()) for f in files}
    found = []
    for folder in sorted({p.rpartition("/")[0] for p in paths}):
        fs, p = _path(spark, folder)
        found += [f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(p) if str(s.getPath()) in paths]
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().optimizedPlan().toString())
    return hashlib.sha256("\n".join([*sorted(found), plan]).encode()).hexdigest()


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Atomically rename ``source`` to ``target``; False if ``target`` already exists."""
    fs, src = _path(spark, source)
    _, dst = _path(spark, target)
    if fs.exists(dst):
        return False
    return bool(fs.rename(src, dst))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, which appears with all of its text; fails if it already exists."""
    folder, _, name = path.rpartition("/")
    part = f"{folder}/_{name}-{uuid.uuid4().hex[:12]}"
    fs, p = _path(spark, part)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not rename(spark, part, path):
        raise FileExistsError(f"file already exists: {path}")


def read_marker(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session
    without it gets a fresh temporary folder; a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickcast-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder on a shared file system"
    )


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root (not created yet)."""
    return f"{shared_root(spark)}/clickcast/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the shared root and return it read back.

    Cuts the lineage like a checkpoint, but computes ``df`` once (an eager
    checkpoint runs its plan twice: once to count, once to write), and the
    written table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
