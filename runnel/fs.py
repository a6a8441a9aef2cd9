"""Path checks on the cluster file system (HDFS, object stores, local), via Hadoop."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme, authority, no trailing slash)."""
    fs, p = _fs_path(spark, path.rstrip("/"))
    return fs.makeQualified(p).toString()


def file_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a URI, for readers other than Spark's."""
    fs, p = _fs_path(spark, path.rstrip("/"))
    return fs.makeQualified(p).toUri().toString()


def path_below(spark: SparkSession, file: str, folder: str) -> Column:
    """The path of a ``_metadata.file_path`` column below ``folder``, with a leading slash."""
    fs, p = _fs_path(spark, folder.rstrip("/"))
    root = fs.makeQualified(p).toUri().getPath()
    # the column is URL-encoded, but a plus sign in it is a plus sign
    whole = F.url_decode(F.replace(F.regexp_replace(file, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return F.substr(whole, F.lit(len(root) + 1))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def remove(spark: SparkSession, folder: str) -> None:
    """Deletes a working folder that the caller made in this run and no longer reads."""
    fs, p = _fs_path(spark, folder)
    fs.delete(p, True)


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` completed (its success marker exists)."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def _committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    return [f"{folder}/{name}" for name in child_names(spark, folder) if name.startswith("attempt=") and committed(spark, f"{folder}/{name}")]


def write_once(spark: SparkSession, build: Callable[[], DataFrame], folder: str, fmt: str = "parquet") -> None:
    """Saves ``build()`` below ``folder`` unless an earlier attempt finished.

    Each attempt writes to a folder of its own, so a retry neither meets nor deletes the
    files of one that broke off; :func:`read_committed` reads the finished one only.
    """
    if not _committed_attempts(spark, folder):
        attempt = len([name for name in child_names(spark, folder) if name.startswith("attempt=")])
        build().write.mode("errorifexists").format(fmt).save(f"{folder}/attempt={attempt}")


def read_committed(spark: SparkSession, *folders: str, base: str | None = None) -> DataFrame:
    """What :func:`write_once` saved in ``folders``; with ``base``, the names between it and
    a folder become columns."""
    paths = [path for folder in folders for path in _committed_attempts(spark, folder)]
    return spark.read.option("basePath", base or folders[0]).parquet(*paths).drop("attempt")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every finished micro-batch below ``root``, with their ``batch_id``."""
    names = [name for name in child_names(spark, root) if name.startswith("batch_id=")]
    return read_committed(spark, *[f"{root}/{name}" for name in names], base=root)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Creates the file ``path`` with all of ``text`` at once. Fails if it exists."""
    fs, final = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        fs.delete(draft, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()
