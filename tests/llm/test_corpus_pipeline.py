"""The pipeline's stages on rows whose ids are NULL, repeated or shared by different texts.

All texts are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def _texts(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


@pytest.fixture(params=["in memory", "stored"])
def documents(request, spark, scratch_dir):
    def made(rows):
        docs = spark.createDataFrame([(i, text, "en", source) for i, text, source in rows], SCHEMA)
        if request.param == "in memory":
            return docs
        docs.repartition(3).write.parquet(f"{scratch_dir}/documents")
        return spark.read.parquet(f"{scratch_dir}/documents")

    return made


def test_one_of_each_group_of_equal_texts_stays(spark, documents):
    rows = [(1, "shared"), (2, "shared"), (1, "only here"), (3, "again"), (3, "again"), (None, "unnamed"), (None, "Unnamed"), (None, "alone"), (None, "shared"), (4, None), (None, "")]
    left = pipeline.drop_copies(spark, documents([(*r, "web") for r in rows]), "")
    found = Counter((i, (text or "").lower()) for i, text in _texts(left).elements())
    assert found == Counter([(2, "shared"), (1, "only here"), (3, "again"), (None, "unnamed"), (None, "alone"), (4, "")])


def test_one_of_each_group_of_near_copies_stays(spark, documents):
    def long(word):
        return " ".join(f"{word}{i}" for i in range(400))

    rows = [(5, long("a")), (2, long("a") + " end"), (5, long("b")), (7, long("c")), (7, long("c")), (None, long("d")), (None, long("d") + " end"), (None, long("a")), (None, long("e"))]
    left = pipeline.drop_near_copies(spark, documents([(*r, "web") for r in rows]), "")
    found = Counter((i, text[0]) for i, text in _texts(left).elements())
    assert found == Counter([(2, "a"), (5, "b"), (7, "c"), (None, "d"), (None, "e")])


def test_mix_keeps_its_budget_where_many_rows_share_an_id(spark, documents):
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"word{i} " * 10, "abc"[i // 3 % 3]) for i in range(900)]
    mixed = pipeline.mix_sources(spark, documents(rows), "")
    words = {r.source: r.n * 10 for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert 9_000 <= sum(words.values()) <= 9_010
    assert all(abs(words[s] - want) <= 10 for s, want in {"a": 1_500, "b": 3_000, "c": 4_500}.items())
    assert max(_texts(mixed).values()) <= 3


def test_other_columns_come_back_as_they_were(spark, scratch_dir):
    """Columns of any name pass through all stages, as do texts that hold nothing and an empty table."""
    names = ["_place", "place", "row", "found", "score", "times", "copy", "content", "_lang", "a.b", "id", "print", "size"]
    words = "the house and the water with many good words for all people of this old town".split()
    rows = [(i, " ".join(words[(i * k) % len(words)] + str(i) * (k % 3 == 0) for k in range(1, 80)) if i else None, "en", "web", *[f"{n} {i}" for n in names]) for i in range(12)]
    quoted = ", ".join(f"`{n}` string" for n in names)
    spark.createDataFrame(rows, f"{SCHEMA}, {quoted}").write.parquet(f"{scratch_dir}/documents")
    docs = spark.read.parquet(f"{scratch_dir}/documents")
    for _, stage in pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch_dir)
        assert found.columns == docs.columns
        left = found.collect()
        assert left and all(tuple(r)[4:] == tuple(f"{n} {r.doc_id}" for n in names) for r in left)
        assert stage(spark, docs.limit(0), scratch_dir).collect() == []
    assert {r.doc_id for r in pipeline.encode_text(spark, docs, "").collect()} == set(range(12))
    assert pipeline.encode_text(spark, docs.limit(0), "").collect() == []
