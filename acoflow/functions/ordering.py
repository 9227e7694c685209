"""Which delivery of a file counts.

Files that are delivered again are ranked, never dropped: the newest file
date first (undated files last), then the highest submission id, then the
highest path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def delivery_order(date="file_date", submission="submission_id", path="file_path") -> list[Column]:
    """Newest file first: file date desc NULLs last, submission id desc, path desc."""
    return [F.col(date).desc_nulls_last(), F.col(submission).desc_nulls_last(),
            F.col(path).desc_nulls_last()]


def rank_files(cells: DataFrame, window_keys: Sequence[str], file_cols: Sequence[str] = ("file_date", "submission_id"),
               order: Sequence[Column] | None = None) -> DataFrame:
    """Dense rank of each distinct file within its window.

    Cells are first reduced to one row per (window, file), so the window runs
    over files, not cells. `file_cols` are per-file attributes (constant
    within a file) carried for ordering; `order` defaults to delivery_order().
    Returns window keys, file_path, the file columns, submission_rank and
    is_latest_submission.
    """
    files = cells.groupBy(*window_keys, "file_path").agg(*[F.max(c).alias(c) for c in file_cols])
    w = Window.partitionBy(*window_keys).orderBy(*(order if order is not None else delivery_order()))
    return (files.withColumn("submission_rank", F.dense_rank().over(w))
            .withColumn("is_latest_submission", F.col("submission_rank") == 1))


def attach_file_rank(cells: DataFrame, window_keys: Sequence[str]) -> DataFrame:
    """Adds submission_rank and is_latest_submission to every cell.

    A file's rank uses its own date and submission id (the greatest within
    the file). Both windows run over one hash partitioning by the window
    keys: it also satisfies the per-file window (window keys plus path), so
    ranking costs a single shuffle and no join back. NULL window keys form
    their own window.
    """
    per_file = Window.partitionBy(*window_keys, "file_path")
    ranked = Window.partitionBy(*window_keys).orderBy(*delivery_order("_file_date", "_file_submission", "file_path"))
    return (cells.repartition(*window_keys)
            .withColumn("_file_date", F.max("file_date").over(per_file))
            .withColumn("_file_submission", F.max("submission_id").over(per_file))
            .withColumn("submission_rank", F.dense_rank().over(ranked))
            .withColumn("is_latest_submission", F.col("submission_rank") == 1)
            .drop("_file_date", "_file_submission"))


def newest_files(rows: DataFrame, keys: Sequence[str] = (), path: str = "file_path") -> DataFrame:
    """The file that counts among those delivered for the same keys: one row of keys and path.

    The latest file date wins (undated files last), then the greatest path. A
    file's date is the latest on any of its rows. Rows are reduced to files first.
    """
    files = (rows.groupBy(*keys, path).agg(F.max("file_date").alias("_dated"))
             .withColumn("_dated", F.max("_dated").over(Window.partitionBy(path))))
    newest = files.groupBy(*keys).agg(F.max(F.struct("_dated", path)).alias("_newest"))
    return newest.select(*keys, F.col("_newest")[path].alias(path))
