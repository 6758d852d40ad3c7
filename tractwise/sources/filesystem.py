"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """File metadata. ``path`` is fully qualified and ``name`` is relative to the listed folder."""

    name: str
    path: str
    size: int
    modified_ms: int


def _get_fs_and_path(spark: SparkSession, path: str):
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        fs_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        fs_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.exists(fs_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(fs_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, fs_path = _get_fs_and_path(spark, folder)
    if not fs.exists(fs_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(fs_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark reports it."""
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """List all files at or under ``path``, sorted by name, including empty and hidden files."""
    fs, fs_path = _get_fs_and_path(spark, path)
    if not fs.exists(fs_path):
        raise FileNotFoundError(f"There is nothing at {path}")

    def walk(folder, prefix: str) -> Iterator[FileInfo]:
        for status in fs.listStatus(folder):
            child = status.getPath()
            full_path = child.toString()
            name = prefix + full_path.rpartition("/")[2]
            if status.isDirectory():
                yield from walk(child, f"{name}/")
            else:
                yield FileInfo(
                    name, full_path, status.getLen(), status.getModificationTime()
                )

    return sorted(walk(fs_path, ""))


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file."""
    fs, fs_path = _get_fs_and_path(spark, path)
    with closing(fs.open(fs_path)) as stream:
        return bytes(stream.readNBytes(count))


def copy_file(spark: SparkSession, path: str, target: str) -> None:
    """Copy a file by streaming its contents. Fails if ``target`` already exists."""
    (src_fs, src_path), (dst_fs, dst_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, target)
    with closing(src_fs.open(src_path)) as src, closing(
        dst_fs.create(dst_path, False)
    ) as dst:
        src.transferTo(dst)


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file and its parent folders. Fails if the file already exists."""
    fs, fs_path = _get_fs_and_path(spark, path)
    with closing(fs.create(fs_path, False)) as stream:
        stream.write(content)
