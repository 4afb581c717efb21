"""Exact duplicates through an extendible-hash index of texts.

Texts are equal if they are identical after lower-casing A-Z alone. The index has one entry
for each distinct key (a 64-bit hash) and digest, so the copies of one text shrink to a
count before any shuffle. A directory sends each key, by its leading bits, to a bucket; while a
bucket holds more than ``capacity`` entries the directory doubles and that bucket splits.
One task owns each bucket and writes its entries, in key order, to files that all executors share.

Texts whose key several rows have then go to the owner of their bucket, which puts those under one
key in a row and compares the bytes of neighbours: equal texts form a link of that key's chain,
different texts under one key form further links. Copies are counted on the way, so the owner gets a
few rows for a text however common it is. Only the digest carries a link's verdict back to its rows.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.batches import named, stored, written


#: A bucket's owner gets at most so many rows for one text.
COPIES = 16


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _slot(key: Column, depth: int) -> Column:
    """The directory's slot for a key: the root is 1, the halves of slot n are 2n and 2n + 1."""
    return F.shiftrightunsigned(key, 64 - depth) + F.lit(1 << depth) if depth else F.lit(1).cast("long")


def grow_directory(entries: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """(slot, bucket) for all slots of the directory, and its depth. ``entries`` has a ``key`` each."""
    spark = entries.sparkSession
    depth = max(0, math.ceil(math.log2(max(1, entries.count()) / capacity)))
    directory = spark.range(1 << depth, 2 << depth).select(F.col("id").alias("slot"), F.col("id").alias("bucket"))
    while True:
        filled = entries.select(_slot(F.col("key"), depth).alias("slot")).groupBy("slot").count().join(directory, "slot")
        over = written(filled.groupBy("bucket").agg(F.sum("count").alias("n")).where(F.col("n") > capacity).select("bucket"))
        if over.isEmpty() or depth == 48:
            return directory, depth
        halves = directory.join(over.withColumn("over", F.lit(True)), "bucket", "left").withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
        slot = F.col("slot") * 2 + F.col("half")
        directory = written(halves.select(slot.alias("slot"), F.when(F.col("over"), slot).otherwise(F.col("bucket")).alias("bucket")))
        depth += 1


def build_index(signed: DataFrame, capacity: int) -> DataFrame:
    """The index of rows with ``key`` and ``digest``: (bucket, key, digest, rows)."""
    entries = written(signed.groupBy("key", "digest").agg(F.count("*").alias("rows")))
    directory, depth = grow_directory(entries, capacity)
    placed = entries.withColumn("slot", _slot(F.col("key"), depth)).join(directory, "slot").drop("slot")
    return written(placed.repartition("bucket").sortWithinPartitions("bucket", "key").select("bucket", "key", "digest", "rows"))


def chained(texts: DataFrame) -> DataFrame:
    """(key, text, size, keep_id) for the texts of all buckets: rows with ``bucket``, ``key``, ``text`` and ``id``."""
    part = F.pmod(F.spark_partition_id(), F.lit(COPIES))
    counted = texts.groupBy("bucket", "key", "text", part.alias("part")).agg(F.count("*").alias("size"), F.max("id").alias("keep_id"))
    owned = counted.repartition("bucket")
    chain = Window.partitionBy("bucket", "key").orderBy("text")
    differs = F.coalesce(F.col("text") != F.lag("text").over(chain), F.lit(True))
    links = owned.withColumn("differs", differs.cast("int")).withColumn("link", F.sum("differs").over(chain))
    return links.groupBy("bucket", "key", "link").agg(F.first("text").alias("text"), F.sum("size").alias("size"), F.max("keep_id").alias("keep_id"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 100_000) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Of equal texts the row with the largest id stays; a null text equals an empty one. Rows that
    repeat an id along with its text stay or go together. A NULL id is smaller than any
    other; if a group has no other, all its rows stay and keep_id is NULL."""
    texts = docs.select(named(doc_id).alias("id"), lower_ascii(F.coalesce(named(text), F.lit(""))).alias("text"))
    keyed = texts.withColumn("key", F.xxhash64("text"))
    signed = stored(keyed.select("id", "key", F.sha2("text", 256).alias("digest")))
    several = written(build_index(signed, capacity).where("rows > 1").select("bucket", "key").distinct())
    groups = chained(keyed.join(several, "key")).select("key", F.sha2("text", 256).alias("digest"), "size", "keep_id")
    found = signed.join(groups, ["key", "digest"], "left")
    alone = F.col("size").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(doc_id), keep.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"),
    )
