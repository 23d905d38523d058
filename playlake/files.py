"""Utilities for folder listings and small state files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import SparkSession

_IN_PROGRESS_FOLDER = "_temporary"

# Uniquely named folders created by this run. These are the only folders the library deletes.
_own_folders: set[str] = set()


@dataclass(frozen=True)
class Entry:
    """A file or subfolder in a folder listing."""

    name: str
    is_folder: bool


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_owned_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under `parent` and register it as safe for this run to delete."""
    fs, hadoop_path = _resolve(
        spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    folder = fs.makeQualified(hadoop_path).toString()
    _own_folders.add(folder)
    return folder


def make_temporary_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    folder = make_owned_folder(spark, parent, label)
    fs, hadoop_path = _resolve(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def remove_owned_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder and return True if this run created it with `make_owned_folder`; otherwise return False."""
    fs, hadoop_path = _resolve(spark, path)
    folder = fs.makeQualified(hadoop_path).toString()
    if folder not in _own_folders:
        return False
    fs.delete(hadoop_path, True)
    _own_folders.discard(folder)
    return True


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, path: str) -> list[Entry]:
    """List the entries visible to Spark readers, sorted by name. Return an empty list if the folder is missing."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = (
        Entry(status.getPath().getName(), status.isDirectory())
        for status in fs.listStatus(hadoop_path)
    )
    return sorted(
        (entry for entry in entries if _is_visible(entry.name)),
        key=lambda entry: entry.name,
    )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Like `list_folder`, but return only the names. Much faster for large folders."""
    return (
        sorted(filter(_is_visible, _list_paths(spark, path, [""])))
        if exists(spark, path)
        else []
    )


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has visible entries and no Spark write in progress."""
    names = _list_paths(spark, folder, [""])
    return _IN_PROGRESS_FOLDER not in names and any(map(_is_visible, names))


def list_committed_files(
    spark: SparkSession, parent: str, names: Iterable[str], known: Iterable[str] = ()
) -> list[str]:
    """Recursively list files under `names`, relative to `parent`, skipping folders with a write in progress.

    Paths in `known` are treated as files and are not checked again.
    """
    committed = set()
    pending = set(names)
    known = set(known)
    while pending:
        listed = set(_list_paths(spark, parent, pending - known))
        committed |= pending & (listed | known)
        children = filter(_is_visible, listed - pending)
        pending = {
            path
            for path in children
            if f"{dirname(path)}/{_IN_PROGRESS_FOLDER}" not in listed
        }
    return sorted(committed)


def modified_ms(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def _list_paths(spark: SparkSession, parent: str, paths: Collection[str]) -> list[str]:
    """List each folder's children and each file itself. Paths are batched into one string to and from the JVM."""
    if not paths:
        return []
    fs, hadoop_path = _resolve(spark, parent)
    root = f"{fs.makeQualified(hadoop_path).toString()}/"
    string_utils = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils")
    input_paths = string_utils.stringToPath(
        string_utils.split("\0".join(root + path for path in paths), "\0")
    )
    listed_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(input_paths)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(listed_paths)
        .mkString("\0")
    )
    return [path.removeprefix(root) for path in joined_paths.split("\0") if path]


def _is_visible(path: str) -> bool:
    return basename(path)[0] not in "_."


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target's parent must exist."""
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file via a temporary file and a rename, so readers never see a partial write."""
    fs, hadoop_path = _resolve(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if not fs.exists(hadoop_path):
        move(spark, temp_path.toString(), path)
        return
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


@dataclass(frozen=True)
class JobState:
    """Durable job state, persisted between runs as a small JSON object.

    Most file systems overwrite a file by deleting it first, so each write creates a new numbered file in `folder`.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        """Return the latest state, or an empty dict if none has been written."""
        number = self._last_number()
        return read_json(self.spark, self._file(number)) if number else {}

    def write(self, state: dict) -> None:
        write_json(self.spark, self._file(self._last_number() + 1), state)

    def _file(self, number: int) -> str:
        return f"{self.folder}/{number:010}.json"

    def _last_number(self) -> int:
        names = list_names(self.spark, self.folder)
        return int(names[-1].removesuffix(".json")) if names else 0
