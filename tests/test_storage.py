"""Tables, CSV feeds, layout rewrites and streaming jobs on small made-up files in a
fresh scratch folder."""

from __future__ import annotations

import datetime as dt
import os
import time
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.schemas import FEED_SCHEMAS

CALL_HEADER = ("call_id,member_id,call_date,call_timestamp,call_topic,handle_time_minutes,sentiment,"
               "is_repeat_call,prior_digital_attempt,transferred,resolved\n")


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


def _bronze_calls(spark, rows, load):
    cols = FEED_SCHEMAS["call_center"].fieldNames()
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], FEED_SCHEMAS["call_center"])
    return df.withColumn("ingestion_timestamp", F.lit(load).cast("timestamp")).withColumn("source_file", F.lit(load))


def _replayed_by_hand(rows):
    """(load, rows, inserted, updated, keys afterwards) from a plain loop over the loads."""
    loads, table, found = {}, set(), []
    for r in rows.where("ingestion_timestamp IS NOT NULL").select("ingestion_timestamp", "call_id").collect():
        loads.setdefault(r.ingestion_timestamp, []).append(r.call_id)
    for at in sorted(loads):
        keys = set(loads[at])
        new = len(keys - table)
        table |= keys
        found.append((at, len(loads[at]), new, len(keys) - new, len(table)))
    return found


def test_source_file_is_the_path_as_written(spark, scratch_dir):
    from memberlens.functions.columns import decimal_text, file_path
    row = spark.createDataFrame([("/a%20b/100%25+x.csv", 12_000_000.5, 8.0, 0.0005, -1.25e-7, 0.0)], "p string, a double, b double, c double, d double, e double").select(
        file_path("p"), *map(decimal_text, "abcde")).first()
    assert tuple(row) == ("/a b/100%+x.csv", "12000000.5", "8.0", "0.0005", "-0.000000125", "0.0")
