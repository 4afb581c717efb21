"""Intermediate tables, stored in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame


def shared_folder(context: SparkContext) -> str:
    """The session's checkpoint folder, which all executors share. A session without one gets a
    folder that suits a single machine."""
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read from there: a lost executor costs no work
    before this point. Spark removes the files with the DataFrame."""
    shared_folder(df.sparkSession.sparkContext)
    return df.checkpoint()


def written(df: DataFrame, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written as Parquet to a new folder beside the checkpoints and read from there. Spark
    then knows its size, and broadcasts it in a join only where that is small.

    A task holds a whole row group while it writes or reads one. Where single rows take megabytes,
    ``rows_at_once`` limits the rows of a group, so a task's memory doesn't grow with its share of the data."""
    context = df.sparkSession.sparkContext
    folder = f"{shared_folder(context)}/{uuid.uuid4()}"
    (df.write if rows_at_once is None else df.write.option("parquet.block.row.count.limit", rows_at_once)).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
