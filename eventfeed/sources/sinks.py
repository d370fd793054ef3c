"""Replay-safe Parquet sinks.

- ``write_batch``: one folder per micro-batch, ``<path>/batch_id=<id>``,
  overwritten when the batch is replayed, so a replay never duplicates rows.
- ``write_records``: the same for the few rows that describe a micro-batch.
- ``append_new_keys``: append only rows whose key is not stored yet, so a
  rerun of the same input adds nothing.
- ``publish_version`` / ``read_current``: a table replaced in one atomic
  step.  Each version is written to a staging folder and then renamed to
  ``<root>/version=<n>``; readers take the highest published version, so
  they never see a half-written table.  Older versions are left in place
  for the owner to expire.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.getFileStatus(jpath).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(jpath)]


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing it on replay.

    An empty batch still leaves a folder (with a schema-only file), so every
    batch id is visible to readers.
    """
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def write_records(df: DataFrame, path: str, batch_id: int) -> None:
    """Write what an ingest notes about a micro-batch, such as positions and windows, in as few files as its size needs.

    The rows are shuffled into these files.  With ``coalesce`` one task would also run
    the joins of every partition before it, and hold the memory of all of them.
    """
    write_batch(df.hint("rebalance"), path, batch_id)


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids written below ``path``."""
    out = []
    for name in list_children(spark, path):
        if name.startswith(BATCH_COLUMN + "="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_batches(spark: SparkSession, path: str, schema: str, only: int | list[int] | None = None) -> DataFrame:
    """All batches below ``path``, or those with the ids ``only``, with a ``batch_id`` column."""
    ids = batch_ids(spark, path) if only is None else [only] if isinstance(only, int) else only
    if not ids:
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")
    df = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").option("basePath", path).parquet(
        *[batch_path(path, i) for i in ids])
    return df


def append_new_keys(df: DataFrame, path: str, keys: list[str], schema: str) -> None:
    """Append the rows whose key is not stored at ``path`` yet (the table is
    created on first use), so appending the same rows again adds nothing."""
    spark = df.sparkSession
    if path_exists(spark, path):
        existing = spark.read.schema(schema).parquet(path).select(*keys)
        df = df.join(existing, on=keys, how="left_anti")
    df.write.mode("append").parquet(path)


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_children(spark, root):
        if name.startswith("version="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root`` and publish it
    with one rename.  Returns the published folder."""
    spark = df.sparkSession
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    versions = _versions(spark, root)
    target = f"{root.rstrip('/')}/version={(versions[-1] + 1) if versions else 0}"
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staging} as {target}")
    return target


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest published version, if any."""
    versions = _versions(spark, root)
    return f"{root.rstrip('/')}/version={versions[-1]}" if versions else None


def read_current(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest published version of a versioned table (empty if none)."""
    path = current_version(spark, root)
    return spark.createDataFrame([], schema) if path is None else spark.read.schema(schema).parquet(path)


def replace_keys(df: DataFrame, root: str, keys: list[str], schema: str) -> DataFrame:
    """Publish a version of the table at ``root`` in which the rows of ``df`` stand in place
    of all stored ones with their keys, and return it."""
    spark = df.sparkSession
    kept = read_current(spark, root, schema).join(df.select(*keys).distinct(), keys, "left_anti")
    publish_version(kept.unionByName(df), root)
    return read_current(spark, root, schema)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back, so that costly rows are computed once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
