"""Publishing new data in one atomic step.

New folders are written beside those in use. A version, a small numbered folder under ``_versions``
with one file, then names the folders that count, and appears by a rename. A job that stops before that leaves
the last version as it was; the folders it left behind are never read. Replaced folders stay, for
readers that still use them, until the storage's owner removes them.

Of several writers that want the same number, one gets it: a folder that holds a file is never replaced by a
rename, on local disks and on HDFS. Object stores without renames allow one writer at a time only.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/_versions")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _numbers(fs, path) -> list[int]:
    return [int(s.getPath().getName()) for s in fs.listStatus(path) if s.getPath().getName().isdigit()] if fs.exists(path) else []


def latest_number(spark: SparkSession, root: str) -> int | None:
    """The number of the latest version, or None before the first one."""
    return max(_numbers(*_folder(spark, root)), default=None)


def current_version(spark: SparkSession, root: str, number: int | None = None) -> dict[str, str] | None:
    """What the latest version says, or the one with ``number``; None before the first one, which has number 1."""
    number = latest_number(spark, root) if number is None else number
    if not number:
        return None
    lines = spark.read.text(f"{root}/_versions/{number}", wholetext=True).first()
    return json.loads(lines[0])


def publish_version(spark: SparkSession, root: str, content: dict[str, str], after: int | None = None) -> bool:
    """Make ``content`` the latest version.

    With ``after``, only if that is still the number of the latest one (0 for none): False tells that another writer came
    first. Without it, that is an error.
    """
    fs, path = _folder(spark, root)
    new = spark._jvm.org.apache.hadoop.fs.Path
    latest = max(_numbers(fs, path), default=0)
    name = uuid.uuid4().hex
    published = after in (None, latest)
    if published:
        draft, version = new(path, f".{name}"), new(path, str(latest + 1))
        out = fs.create(new(draft, name), False)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        # A rename onto a folder that is there already puts the draft into it, or fails.
        published = fs.rename(draft, version) and fs.exists(new(version, name))
    if not published and after is None:
        raise RuntimeError(f"another writer has published to {root}")
    return published


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, without those that Spark hides."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(place) if s.isDirectory() and s.getPath().getName()[0] not in "._"]
