"""Replacing a job's output folder safely.

``replace_folder`` writes beside the target and swaps the folders only after
success, so a failed write leaves the old output in place, and it refuses a
target that overlaps an input. To never displace data that a job did not write, a target is replaced
only when it is absent or holds nothing but earlier Spark job output: part
files, commit markers, checksum files, and partition folders (``key=value``)
holding the same.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession

# Names a Spark file write leaves in its output folder.
_WRITER_FILE = re.compile(
    r"^(part-.*|_SUCCESS|_committed_.*|_started_.*|\..*\.crc|_temporary|_spark_metadata)$"
)
_PARTITION_DIR = re.compile(r"^[^=/]+=.*$")


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system that a path lies on, and the path as its own kind of object."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _only_writer_output(fs, folder) -> bool:
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if _WRITER_FILE.match(name):
            continue
        if status.isDirectory() and _PARTITION_DIR.match(name) and _only_writer_output(fs, status.getPath()):
            continue
        return False
    return True


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is absent or holds only earlier Spark job output."""
    fs, folder = filesystem(spark, path)
    if not fs.exists(folder):
        return
    if not fs.getFileStatus(folder).isDirectory() or not _only_writer_output(fs, folder):
        raise FileExistsError(
            f"refusing to replace {path}: it holds files that no Spark job wrote there"
        )


def check_apart(spark: SparkSession, output: str, inputs: Sequence[str]) -> None:
    """Raise if ``output`` equals, contains or lies inside one of the inputs."""
    fs, folder = filesystem(spark, output)
    own = f"{fs.makeQualified(folder)}/"
    for path in inputs:
        other_fs, other = filesystem(spark, path)
        theirs = f"{other_fs.makeQualified(other)}/"
        if own.startswith(theirs) or theirs.startswith(own):
            raise ValueError(f"refusing to write {output}: it overlaps the input {path}")


def replace_folder(df: DataFrame, output: str, fmt: str, inputs: Sequence[str] = (), partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``output``, in place of earlier Spark output there once the new one is complete.

    Nothing is deleted: the earlier output moves to a hidden folder beside the new one.
    """
    _replace(df.sparkSession, output, inputs, lambda folder: df.write.format(fmt).partitionBy(*partition_by).save(folder))


def replace_with_files(spark: SparkSession, files: Callable[[str], Sequence[DataFrame]], output: str, fmt: str, inputs: Sequence[str] = ()) -> None:
    """Like ``replace_folder``, with one file for each DataFrame, named in their order.

    Each DataFrame has one partition. ``files`` makes them and may keep tables in the folder
    it is given, which is removed when all files are written.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def write(folder: str) -> None:
        fs, top = filesystem(spark, folder)
        drafts = f"{folder}/_drafts"

        def write_file(numbered: tuple[int, DataFrame]) -> None:
            k, df = numbered
            df.write.format(fmt).save(f"{drafts}/file-{k}")

        dfs = files(f"{drafts}/tables")
        with ThreadPool(len(dfs)) as pool:
            pool.map(write_file, enumerate(dfs))
        for k in range(len(dfs)):
            for status in fs.listStatus(path(f"{drafts}/file-{k}")):
                name = status.getPath().getName()
                if name.startswith("part-"):
                    fs.rename(status.getPath(), path(top, f"part-{k:05d}{name[len('part-00000'):]}"))
        fs.delete(path(drafts), True)
        fs.create(path(top, "_SUCCESS"), True).close()

    _replace(spark, output, inputs, write)


def _replace(spark: SparkSession, output: str, inputs: Sequence[str], write: Callable[[str], None]) -> None:
    check_apart(spark, output, inputs)
    check_replaceable(spark, output)
    fs, folder = filesystem(spark, output)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    beside = path(fs.makeQualified(folder).getParent(), f".{folder.getName()}-{uuid.uuid4().hex}")
    write(beside.toString())
    if fs.exists(folder):
        fs.rename(folder, path(beside.getParent(), f".{folder.getName()}-before-{uuid.uuid4().hex}"))
    if not fs.rename(beside, folder):
        raise OSError(f"the new output is complete at {beside} but could not be moved to {output}")
