"""Listing stored files as a table, without reading their contents.

A task lists the direct children of each root; the sub-folders are then
dealt out and walked in parallel, so no listing passes through the driver.
Hidden and metadata files are included, unlike Spark's file sources, which
skip names starting with ``_`` or ``.``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import parallelism

# Ship this module's task code by value, so executors need not have the
# library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_FILES = 100_000  # files handed to Spark together
FOUND = ["label", "path", "size", "modified", "folder"]  # folder: where to look further; null for files
FOUND_SCHEMA = "label string, path string, size bigint, modified bigint, folder string"


def filesystem_of(root: str):
    """The pyarrow file system holding ``root`` and the path within it."""
    return _filesystem(root)


def _filesystem(root: str):
    from pyarrow import fs

    if "://" in root:
        return fs.FileSystem.from_uri(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return fs.LocalFileSystem(), root


def _files(label: str, infos) -> Iterator[pd.DataFrame]:
    """Rows of the regular files among listed entries; modification times in microseconds."""
    from pyarrow import fs

    files = [(label, i.path, i.size, i.mtime_ns // 1000, None) for i in infos if i.type == fs.FileType.File]
    for at in range(0, len(files), BATCH_FILES):
        yield pd.DataFrame(files[at:at + BATCH_FILES], columns=FOUND)


def _children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Files and folders directly under each root; a root that is a file lists as itself."""
    from pyarrow import fs

    for batch in batches:
        for label, root in zip(batch["label"], batch["root"], strict=True):
            filesystem, path = _filesystem(root)
            info = filesystem.get_file_info(path)
            top = [info] if info.type == fs.FileType.File else filesystem.get_file_info(fs.FileSelector(path))
            yield from _files(label, top)
            folders = [(label, i.path, 0, 0, _prefix(root, path) + i.path) for i in top if i.type == fs.FileType.Directory]
            yield pd.DataFrame(folders, columns=FOUND)


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pass files on and replace each folder by all files below it."""
    from pyarrow import fs

    for batch in batches:
        yield batch[batch["folder"].isna()]
        folders = batch[batch["folder"].notna()]
        for label, folder in zip(folders["label"], folders["folder"], strict=True):
            filesystem, path = _filesystem(folder)
            yield from _files(label, filesystem.get_file_info(fs.FileSelector(path, recursive=True)))


def _prefix(root: str, path: str) -> str:
    return root[: len(root) - len(path)] if root.endswith(path) else ""


def file_listings(spark: SparkSession, roots: Mapping[str, str]) -> DataFrame:
    """Files under several roots at once: label, path, size, modification time."""
    slots = parallelism(spark) * 2
    named = spark.createDataFrame(list(roots.items()), "label string, root string").repartition(max(1, min(len(roots), slots)))
    found = named.mapInPandas(_children, FOUND_SCHEMA).repartition(slots).mapInPandas(_walk, FOUND_SCHEMA)
    return found.select("label", "path", "size", F.timestamp_micros("modified").alias("modification_time"))


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    """One row per regular file under ``root`` at any depth: path, size, modification time."""
    return file_listings(spark, {"": root}).drop("label")
