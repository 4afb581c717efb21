"""The text and vector operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``embeddings.parquet``, ``labels.parquet``, ``benchmark.parquet`` and ``pages.parquet`` and
returns a DataFrame over all their rows.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm import codec, content, exact, language, lengths, lexical, mixing, phrases, simhash, substring, topk, toxicity
from memberlens.llm.batches import fold


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return topk.nearest(vectors.where("vec_id % 100 = 0"), vectors)


def token_length_table(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit means for the documents: how many fit, and the tokens kept."""
    counted = lengths.with_lengths(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"), keep=[])
    return lengths.length_table(counted)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents")
    model = language.fit(docs.where(fold("doc_id") != 0), vocabulary("piece_bpe_32k.model"))
    found = language.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    return mixing.mix(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    rest = substring.remove_repeats(_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=4, max_bits=4)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(fold("doc_id") != 0)
    found = toxicity.score(docs, toxicity.fit(docs, labels), keep=["doc_id"])
    held_out = F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of a SentencePiece vocabulary, and whether they decode to the same text."""
    ids = codec.encode(_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"), keep=["doc_id"])
    return ids.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"), "exact", "ids")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays for every document."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with weights learned from the pages that label theirs."""
    pages = _table(spark, folder, "pages")
    found = content.extract(pages, content.fit(pages), keep=["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
