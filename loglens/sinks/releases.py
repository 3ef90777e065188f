"""Outputs that belong together, replaced together.

A release is a folder with any number of outputs in it. It is written under a hidden name
and becomes visible by one rename, so readers find all of it or none of it, and a failed
run changes nothing for them. Earlier releases stay until their owner removes them. On
stores without atomic renames of folders a reader may find a release while it is copied.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from loglens.sinks.targets import check_apart, filesystem

PREFIX = "release-"


def latest_release(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest release, or None before the first."""
    fs, top = filesystem(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(top)] if fs.exists(top) else []
    newest = max((int(n[len(PREFIX):]) for n in names if n.startswith(PREFIX)), default=None)
    return None if newest is None else f"{folder.rstrip('/')}/{PREFIX}{newest:08d}"


def publish(spark: SparkSession, folder: str, write: Callable[[str], None], inputs: Sequence[str] = ()) -> str:
    """Let ``write`` fill a new folder, then make it the newest release of ``folder``; returns its path.

    A ``folder`` that overlaps one of the ``inputs`` is refused. Two runs at a time are an
    error of the one that ends last, whose release is not published.
    """
    check_apart(spark, folder, inputs)
    newest = latest_release(spark, folder)
    number = int(newest[-8:]) + 1 if newest else 1
    fs, top = filesystem(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(top)
    draft = path(top, f".draft-{uuid.uuid4().hex}")
    write(draft.toString())
    release = path(top, f"{PREFIX}{number:08d}")
    if fs.exists(release) or not fs.rename(draft, release):
        raise FileExistsError(f"{release} was published by another run; this one's outputs are at {draft}")
    return release.toString()
