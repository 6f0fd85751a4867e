"""Folder operations through the Hadoop FileSystem the session is configured with.

Used to publish a finished load into a watched folder with one rename, and to
remove a staging folder this run created when its load turned out empty.
Works for any filesystem Spark can write to (local, HDFS, object stores).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (the parent of ``dst`` is created first)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created in this same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def exists_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of ``path`` (none if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files directly in ``path`` (none if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def list_states(spark: SparkSession, path: str) -> dict[str, str]:
    """Name of everything visible directly in ``path``, with size and time for files.

    If ``path`` is a file, it is the only entry. Folders have no state: what is
    in them counts as complete once they appear.
    """
    fs, p = _fs(spark, path)
    states = {}
    for status in fs.listStatus(p) if fs.exists(p) else []:
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            states[name] = "" if status.isDirectory() else f"{status.getLen()} {status.getModificationTime()}"
    return states


def completion_times(spark: SparkSession, path: str) -> dict[str, str]:
    """Name of every finished write directly under ``path``, with the time at which it was finished."""
    fs, p = _fs(spark, f"{path}/*/_SUCCESS")
    return {s.getPath().getParent().getName(): str(s.getModificationTime()) for s in fs.globStatus(p) or []}


def read_text(spark: SparkSession, path: str) -> str:
    """A small UTF-8 file as a string."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file that appears whole; an existing file is an error."""
    folder, name = path.rsplit("/", 1)
    unfinished = f"{folder}/.{name}_{uuid.uuid4().hex}"
    fs, p = _fs(spark, unfinished)
    stream = fs.create(p, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if exists(spark, path):
        raise FileExistsError(path)
    rename(spark, unfinished, path)
