"""Small helpers that the operators share: columns computed from Arrow batches, stored
intermediate tables, and the held-out fold."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.sources.stored import shared_folder, stored, written

__all__ = ["PART_BYTES", "fold", "in_parts", "named", "shared_folder", "small_batches", "stored", "with_arrow_columns", "written"]

PART_BYTES = 6_000_000


def named(column: str) -> Column:
    """A top-level column, whatever characters its name has."""
    return F.col(f"`{column.replace('`', '``')}`")


def in_parts(batches: Iterator[pa.RecordBatch], size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, so that what is computed from one stays small."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_arrow_columns(
    df: DataFrame, compute: Callable[..., Sequence[pa.Array]], inputs: Sequence[str], outputs: dict[str, str], keep: Sequence[str] | None = None
) -> DataFrame:
    """The columns ``keep`` of ``df`` (all, if None) and, after them, those that ``compute`` makes
    of the Arrow arrays of ``inputs``. ``outputs`` has their names and SQL types; a kept column
    of the same name gives way."""
    keep = [c for c in (df.columns if keep is None else keep) if c not in outputs]
    columns = list(dict.fromkeys([*keep, *inputs]))
    places = [columns.index(c) for c in inputs]
    plain = [f"c{i}" for i in range(len(keep) + len(outputs))]  # on the way, as a column's name may hold a dot

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            made = compute(*(batch.column(i) for i in places))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], plain)

    picked = df.select(*[named(c).alias(f"c{i}") for i, c in enumerate(columns)])
    kinds = [f.dataType.simpleString() for f in picked.schema[: len(keep)]] + list(outputs.values())
    found = picked.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in zip(plain, kinds, strict=True)))
    return found.toDF(*keep, *outputs)


def fold(doc_id: str) -> Column:
    """Which fifth of the documents a row belongs to: 0 is held out from all learning. A row
    without an id is in no fold (NULL)."""
    return F.crc32(named(doc_id).cast("string").cast("binary")) % 5


@contextmanager
def small_batches(spark: SparkSession, size: int = 2 * PART_BYTES) -> Iterator[None]:
    """Jobs that run inside hand rows to Python in batches of about ``size`` bytes."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.set(name, before)
