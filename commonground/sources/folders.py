"""Replacing output folders safely.

Jobs replace their earlier output on a rerun, but they never delete a folder
they did not write: every folder this library writes gets a hidden marker
file, and a target that already holds other files without that marker is
refused. Spark ignores files whose names start with an underscore, so the
marker never shows up in reads. While a write is under way, a second marker
stands beside the folder, so a run that was killed halfway can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

MARKER = "_WRITTEN_BY_COMMONGROUND"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _unfinished(hpath, jvm):
    return jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}{MARKER}")


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raises unless ``path`` is absent, empty, or a folder this library wrote."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return
    if not fs.getFileStatus(hpath).isDirectory():
        raise FileExistsError(f"{path} is a file; refusing to replace it")
    if fs.exists(_unfinished(hpath, jvm)):
        return
    if len(fs.listStatus(hpath)) and not fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, MARKER)):
        raise FileExistsError(f"{path} holds files this library did not write; refusing to replace it")


def mark(spark: SparkSession, path: str) -> None:
    """Records that this library wrote ``path``."""
    fs, hpath, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(hpath, MARKER), True).close()


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Runs ``write(path)`` (an overwriting write) only if ``path`` may be replaced, then marks it."""
    check_replaceable(spark, path)
    fs, hpath, jvm = _fs(spark, path)
    unfinished = _unfinished(hpath, jvm)
    fs.create(unfinished, True).close()
    write(path)
    mark(spark, path)
    fs.delete(unfinished, False)
