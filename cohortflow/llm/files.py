"""Binary files that tasks write themselves, under the session's shared folder.

Spark has no writer for formats such as WARC, so tasks write those files through Arrow's
file systems (local or mounted folders, HDFS, S3, GCS). A task that runs again, or twice at
once, writes under a new name each time. Only files that a successful task has reported in
the manifest count, so a lost executor leaves at worst an unused file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

MANIFEST = "part int, file string, first long, n long"


def create(folder: str, name: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder`` whose name no other attempt uses."""
    name = f"{uuid.uuid4().hex}-{name}"
    return f"{folder}/{name}", create_file(folder, name)


def create_file(folder: str, name: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}")


def open_file(file: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(file)
    return system.open_input_stream(path, buffer_size=1 << 20)


def write_files(df: DataFrame, folder: str,
                write: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[str, int, int]]]) -> DataFrame:
    """Runs ``write`` on every partition and returns the stored manifest of its files.

    ``write`` yields, for each closed file, its path, its first id and a count. ``part`` in the
    manifest is the partition's number, so it follows the order of range partitions.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for file, first, n in write(batches):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([file]), pa.array([first], pa.int64()),
                                              pa.array([n], pa.int64())], ["part", "file", "first", "n"])

    df.mapInArrow(work, MANIFEST).write.parquet(f"{folder}/manifest")
    return df.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def one_task_each(manifest: DataFrame) -> DataFrame:
    """The manifest with about one file in each partition, to read the files in parallel."""
    return manifest.repartition(max(1, manifest.count()), F.col("file"))
