"""List and read large numbers of small files on the executors.

Spark's built-in readers collect every file name on the driver. Here they stay in a DataFrame.
"""

from collections.abc import Iterator
from contextlib import suppress
from functools import partial, reduce
from math import ceil
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.session import register_module_by_value, written
from trendmill.sources.folders import Folder

register_module_by_value(__name__)

# Target number of files per task, and target size of each output Arrow batch.
_TASK_FILES = 20_000
_BATCH_BYTES = 16 << 20

_ENTRIES = "name string, is_folder boolean, length long, millis long"


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read non-empty, non-hidden files into the `binaryFile` schema.

    Falls back to `binaryFile` for globs, single files and file systems that only Spark can open.
    """
    uri = Folder(spark, folder).address()
    if not (fs_and_root := _resolve_filesystem(uri)):
        return spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    parallelism = spark.sparkContext.defaultParallelism
    folders = spark.sql("SELECT '' AS name")
    folder_count = 1
    file_count = 0
    file_listings = []
    while folder_count:
        partitioned = folders.repartition(min(folder_count, 4 * parallelism), "name")
        entries = written(
            partitioned.mapInArrow(partial(_list_directories, *fs_and_root), _ENTRIES)
        )
        folder_count, entry_count = entries.agg(
            F.count_if("is_folder"), F.count("*")
        ).first()
        file_count += entry_count - folder_count
        folders = entries.filter("is_folder").select("name")
        file_listings.append(entries.filter("NOT is_folder"))
    return (
        reduce(DataFrame.union, file_listings)
        .repartition(max(ceil(file_count / _TASK_FILES), parallelism), "name")
        .mapInArrow(
            partial(_read_file_contents, *fs_and_root), f"{_ENTRIES}, content binary"
        )
        .select(
            F.concat(F.lit(uri.rstrip("/")), "name").alias("path"),
            F.timestamp_millis("millis").alias("modificationTime"),
            "length",
            "content",
        )
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str] | None:
    """Return the file system and path for `uri`, or None if Arrow finds no directory there."""
    with suppress(pa.ArrowException, OSError):
        filesystem, root = FileSystem.from_uri(quote(uri, safe=":/@"))
        if filesystem.get_file_info(root).type == FileType.Directory:
            return filesystem, root
    return None


def _is_data_file(entry: FileInfo) -> bool:
    name = entry.base_name
    is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
    has_data = entry.type == FileType.Directory or bool(entry.size)
    return has_data and not is_hidden and not name.endswith("._COPYING_")


def _list_directories(
    files: FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the direct children of each input folder. Names are relative to `root`."""
    for folder in (name for batch in batches for name in batch["name"].to_pylist()):
        entries = list(
            filter(_is_data_file, files.get_file_info(FileSelector(root + folder)))
        )
        if entries:
            yield pa.record_batch(
                {
                    "name": [f"{folder}/{entry.base_name}" for entry in entries],
                    "is_folder": [not entry.is_file for entry in entries],
                    "length": [entry.size or 0 for entry in entries],
                    "millis": [(entry.mtime_ns or 0) // 1_000_000 for entry in entries],
                }
            )


def _read_file_contents(
    files: FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, name in enumerate(batch["name"].to_pylist(), 1):
            with files.open_input_stream(root + name, compression=None) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                entries = batch[end - len(contents) : end]
                yield entries.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0
