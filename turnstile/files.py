"""Folder and small-file utilities for the Hadoop file system that Spark is configured to use.

This is the only module that deletes files, and it deletes only within folders that
``create_owned_folder`` created in the current process, so a mistyped path cannot cause data loss.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

_made_folders: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_visible_entries(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, Any]]:
    fs, path = _get_fs_and_path(spark, folder)
    for status in fs.listStatus(path) if fs.exists(path) else ():
        if not (name := status.getPath().getName()).startswith(("_", ".")):
            yield name, status


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as the catalog reports it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a folder, or an empty list if it does not exist."""
    return sorted(name for name, _ in _list_visible_entries(spark, folder))


class FolderSize(NamedTuple):
    """A folder's data file count and total size in bytes."""

    file_count: int
    total_bytes: int


def folder_size(spark: SparkSession, folder: str) -> FolderSize:
    """Return the size of a Spark output folder, using the file system's content summary."""
    fs, path = _get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(path)
    marker_count = int(exists(spark, f"{folder}/_SUCCESS"))
    return FolderSize(summary.getFileCount() - marker_count, summary.getLength())


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder or any of its subfolders contains a data file."""
    return any(
        status.isFile() or has_data_files(spark, f"{folder}/{name}")
        for name, status in _list_visible_entries(spark, folder)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 text file atomically."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_latest_text(spark: SparkSession, folder: str) -> str | None:
    """Read the latest file in a folder of files named by ``unique_name``; return None if empty."""
    names = list_names(spark, folder)
    return read_text(spark, f"{folder}/{names[-1]}") if names else None


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    now = datetime.now(timezone.utc)
    return f"{now:%Y%m%d_%H%M%S}_{now.microsecond:05x}{uuid.uuid4().hex[:7]}"


def is_unique_name(name: str) -> bool:
    """Return whether a name matches the format generated by ``unique_name``."""
    return re.fullmatch(r"\d{8}_\d{6}_[0-9a-f]{12}", name) is not None


def create_owned_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` and track it as owned by this process."""
    folder = f"{qualify_path(spark, parent)}/{unique_name()}"
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(path):
        raise OSError(f"could not create {folder}")
    _made_folders.add(folder)
    return folder


def is_owned_folder(folder: str) -> bool:
    """Return whether this process owns a folder (see ``create_owned_folder``) not yet removed."""
    return folder in _made_folders


def list_owned_folders(parent: str) -> list[str]:
    """List the folders owned by this process at any depth under a qualified path."""
    return sorted(
        folder for folder in _made_folders.copy() if folder.startswith(f"{parent}/")
    )


def remove_owned_folder(spark: SparkSession, folder: str, subfolder: str = "") -> None:
    """Delete a folder returned by ``create_owned_folder``, or one of its subfolders."""
    if not is_owned_folder(folder) or ".." in subfolder.split("/"):
        raise PermissionError(f"{folder}/{subfolder} was not made by this process")
    fs, path = _get_fs_and_path(spark, f"{folder}/{subfolder}")
    if not fs.delete(path, True) and fs.exists(path):
        raise OSError(f"could not remove {path}")
    if not subfolder:
        _made_folders.difference_update([folder, *list_owned_folders(folder)])
