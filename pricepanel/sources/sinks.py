"""Writing tables: partitioned Parquet with whole or per-partition replacement.

A table this library writes carries a marker file. Replacing output is only
allowed where the target folder is absent or carries the marker, so a
mistaken output path can never wipe data that some other process wrote.

New output is written and marked beside the old one and then takes its place,
so a write that fails leaves the old output as it was. If a run is lost just
between these two steps, the next read or write here puts the new output in place. Output of an earlier run
is not deleted: it stays beside the new one as ``<path>.replaced-<id>``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PRICEPANEL_TABLE"


# Output folders that this process wrote, and so may delete once they are replaced.
_written_here: set[str] = set()


class RefusedOverwrite(RuntimeError):
    """The output folder exists and was not written by this library."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _finish_swap(spark: SparkSession, path: str) -> None:
    """Put whole new output in its place if a lost run had only moved the old one away."""
    fs, p, jvm = _fs(spark, path.rstrip("/"))
    if fs.exists(p) or p.getParent() is None or not fs.exists(p.getParent()):
        return
    beside = [s.getPath() for s in fs.listStatus(p.getParent())]
    moved = any(b.getName().startswith(f"{p.getName()}.replaced-") for b in beside)
    whole = [b for b in beside if b.getName().startswith(f"{p.getName()}.new-") and fs.exists(jvm.org.apache.hadoop.fs.Path(b, MARKER))]
    if moved and whole:
        fs.rename(max(whole, key=lambda b: fs.getFileStatus(b).getModificationTime()), p)


def _check_replaceable(spark: SparkSession, path: str) -> None:
    _finish_swap(spark, path)
    fs, p, jvm = _fs(spark, path)
    if fs.exists(p) and not fs.exists(jvm.org.apache.hadoop.fs.Path(p, MARKER)):
        raise RefusedOverwrite(f"{path} exists and is not a table written by this library")


def _mark(spark: SparkSession, path: str) -> None:
    fs, p, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, MARKER), True).close()


def _save(df: DataFrame, folder: str, partition_by: Sequence[str], fmt: str, clustered: bool = False) -> None:
    """Write ``df`` to a new folder; nothing of it stays if that fails."""
    spark = df.sparkSession
    writer = df.write.format(fmt)
    if partition_by:
        writer = (df if clustered else df.hint("rebalance", *partition_by)).write.format(fmt).partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    try:
        writer.save(folder)
        _mark(spark, folder)
    except Exception:
        fs, p, _ = _fs(spark, folder)
        fs.delete(p, True)
        raise


def _swap(spark: SparkSession, new: str, path: str) -> None:
    """Put the folder ``new`` in the place of ``path``."""
    fs, target, jvm = _fs(spark, path)
    old = f"{path}.replaced-{uuid.uuid4().hex[:12]}"
    if fs.exists(target) and not fs.rename(target, jvm.org.apache.hadoop.fs.Path(old)):
        raise OSError(f"can't move {path}")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(new), target):
        fs.rename(jvm.org.apache.hadoop.fs.Path(old), target)
        raise OSError(f"can't move {new} to {path}")
    if path in _written_here:
        fs.delete(jvm.org.apache.hadoop.fs.Path(old), True)
    _written_here.add(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet", *, clustered: bool = False) -> str:
    """Write ``df`` to ``path``, replacing an earlier table written there; returns ``path``.

    ``df`` may read that earlier table. A ``rebalance`` hint clusters rows by
    the partition columns, so each task writes few files per partition, while
    adaptive execution splits a partition that is far larger than the others
    into advisory-sized pieces. Rows that are ``clustered`` so already stay where they are.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    _check_replaceable(spark, path)
    new = f"{path}.new-{uuid.uuid4().hex[:12]}"
    _save(df, new, partition_by, fmt, clustered)
    _swap(spark, new, path)
    return path


def _partitions(fs, folder, depth: int) -> list:
    """The partition folders ``depth`` levels below ``folder``."""
    if not depth:
        return [folder]
    below = [s.getPath() for s in fs.listStatus(folder) if s.isDirectory() and "=" in s.getPath().getName()]
    return [leaf for b in below for leaf in _partitions(fs, b, depth - 1)]


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], *, clustered: bool = False) -> str:
    """Replace only the partitions present in ``df``; other partitions stay as they are.

    Each new partition is written in full before any old one moves, and old ones
    are only moved aside, to ``<path>.replaced-<id>``. A run that is lost in
    between can be started again from the moved partitions.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    _check_replaceable(spark, path)
    stamp = uuid.uuid4().hex[:12]
    new, old = f"{path}.new-{stamp}", f"{path}.replaced-{stamp}"
    _save(df, new, partition_by, "parquet", clustered)
    fs, root, jvm = _fs(spark, new)
    for leaf in _partitions(fs, root, len(partition_by)):
        name = "/".join(str(leaf).rsplit("/", len(partition_by))[1:])
        target, aside = (jvm.org.apache.hadoop.fs.Path(f"{top}/{name}") for top in (path, old))
        if fs.exists(target):
            fs.mkdirs(aside.getParent())
            fs.rename(target, aside)
        fs.mkdirs(target.getParent())
        if not fs.rename(leaf, target):
            fs.rename(aside, target)
            raise OSError(f"can't move {leaf} to {target}")
    _mark(spark, path)
    fs.delete(root, True)
    if path in _written_here:
        fs.delete(jvm.org.apache.hadoop.fs.Path(old), True)
    return path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    _finish_swap(spark, path)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)
