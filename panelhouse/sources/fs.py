"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work for any scheme the cluster is configured for (local, HDFS, object
stores).  Nothing here deletes: a replaced folder is moved aside.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully committed (has ``_SUCCESS``)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


#: Marks a folder that :func:`write_in_place` wrote.  Spark ignores files whose names start with an underscore.
_MARK = "_written_in_place"


def may_replace(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is free, or a folder that :func:`write_in_place` wrote."""
    return not exists(spark, path) or exists(spark, f"{path}/{_MARK}")


def _move(spark: SparkSession, path: str, target: str) -> None:
    fs, source = _fs_and_path(spark, path)
    if not fs.rename(source, _fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {path} to {target}")


def write_in_place(df: DataFrame, path: str, fmt: str) -> None:
    """Write ``df`` as the contents of the folder ``path``, which readers see whole or not at all.

    Earlier contents are moved to ``_replaced`` beside the folder and stay there until someone removes them.  A folder
    that was not written here is refused.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if not may_replace(spark, path):
        raise FileExistsError(f"{path} holds files that were not written here")
    parent, name = path.rsplit("/", 1)
    run = uuid.uuid4().hex
    new = f"{parent}/_new/{name}-{run}"
    df.write.mode("errorifexists").format(fmt).save(new)
    fs, mark = _fs_and_path(spark, f"{new}/{_MARK}")
    fs.create(mark).close()
    if exists(spark, path):
        fs.mkdirs(_fs_and_path(spark, f"{parent}/_replaced")[1])
        _move(spark, path, f"{parent}/_replaced/{name}-{run}")
    _move(spark, new, path)


def file_listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file below ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the listed inputs' names, sizes and times.

    Two builds over unchanged inputs get the same digest, so a finished
    warehouse is found again instead of being rebuilt.
    """
    h = hashlib.sha256()
    for p in paths:
        h.update(p.encode())
        for name, length, mtime in file_listing(spark, p):
            h.update(f"{name}|{length}|{mtime}".encode())
    return h.hexdigest()[:16]
