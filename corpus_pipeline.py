"""From raw documents to token ids: the corpus pipeline.

Each stage takes (spark, docs, folder) and returns a DataFrame; what it returns is written as
Parquet and read again as the next stage's documents. All stages but the last return the
columns of ``docs``:

1. language: documents without a letter, or whose language is not clear, go.
2. exact copies: of equal texts the one with the largest id stays.
3. near copies: of each group of near-duplicates the one with the smallest id stays.
4. mix: sources take part by weight; a document appears as often as the mix takes it.
5. token ids: every text is encoded.

Ids may be NULL, or stand for several rows. Every decision about a row is therefore carried back to
it by its place in the stored documents, not by its id.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm import codec, exact, language, mixing, simhash
from memberlens.llm.batches import fold, named, shared_folder, written

#: Least probability of the predicted language.
CLEAR = 0.5


def _model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def unused(docs: DataFrame, name: str) -> str:
    """``name``, after as many underscores as it takes to be none of the documents' columns."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_place(docs: DataFrame, place: str) -> DataFrame:
    """``docs`` with ``place``, which no two rows share and every read gives alike: the row's file and
    its number there. Documents that are not read from Parquet are written first."""
    try:
        at = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("number"))
        return docs.select("*", at.alias(place))
    except AnalysisException:
        return with_place(written(docs), place)


def _columns(docs: DataFrame) -> list[Column]:
    return [named(column) for column in docs.columns]


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labels teach. ``lang`` is filled in where it was NULL."""
    model = language.fit(docs.where(fold("doc_id") != 0), _model_file())
    found, score = unused(docs, "found"), unused(docs, "score")
    clear = language.identify(docs, model, lang=found, score=score).where((F.col(found) != language.UNKNOWN) & (F.col(score) >= CLEAR))
    return clear.withColumn("lang", F.coalesce("lang", found)).select(_columns(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    place, row = unused(docs, "place"), unused(docs, "row")
    rows = with_place(docs, place)
    named_rows = rows.select("text", F.struct("doc_id", F.col(place).alias("place")).alias(row))  # the largest has the largest id
    copies = exact.exact_duplicates(named_rows, doc_id=row).where("NOT kept").select(F.col(f"{row}.place").alias(place))
    return rows.join(copies, place, "left_anti").select(_columns(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    place, row = unused(docs, "place"), unused(docs, "row")
    rows = with_place(docs, place)
    # The smallest row has the smallest id, and none only where the whole group has none.
    named_rows = rows.select("text", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(place).alias("place")).alias(row))
    groups = simhash.near_duplicates(named_rows, words=4, max_bits=4, doc_id=row)
    copies = groups.where(F.col(f"{row}.place") != F.col("component_id.place")).select(F.col(f"{row}.place").alias(place))
    return rows.join(copies, place, "left_anti").select(_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, each as often as it does."""
    place, times, copy = (unused(docs, name) for name in ("place", "times", "copy"))
    rows = with_place(docs, place)
    asked = rows.select(place, "text", "source", F.xxhash64("doc_id", "text").alias("content"))
    taken = mixing.mix(asked, doc_id=place, shuffle_by="content").where("copies > 0").select(place, F.col("copies").alias(times))
    mixed = rows.join(taken, place)
    return mixed.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(_columns(docs))


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, exact, ids) for every document."""
    ids = codec.encode(docs, _model_file(), keep=["doc_id", "lang", "source"])
    return ids.select("doc_id", "lang", "source", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"), "exact", "ids")


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``. Their results stay in a new folder beside the
    session's checkpoints."""
    results = f"{shared_folder(spark.sparkContext)}/pipeline-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{i}")
        docs = spark.read.parquet(f"{results}/{i}")
    return docs
