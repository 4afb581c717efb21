"""Exact histogram of document lengths in tokens, for choosing a context limit.

Documents are counted by their encoded length. Running sums over the histogram then answer
for every context limit at once how many documents fit, how many tokens truncation keeps,
and which length any share of the documents stays within.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.batches import stored, with_arrow_columns
from memberlens.llm.pieces import split_words, text_buffer
from memberlens.llm.totals import running_total

#: How byte-level BPE vocabularies of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text may be cut before a space that follows one of these: the pattern splits there anyway.
SOLID = np.isin(np.arange(256), range(33, 127))
#: Lengths whose running sums are made together.
BAND = 4_096


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def with_lengths(docs: DataFrame, ranks_file: str, text: str = "text", name: str = "length", keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if None) and the number of tokens of ``text``; 0 for NULL."""
    ranks = read_ranks(ranks_file)

    def counted(texts: pa.Array) -> tuple[pa.Array]:
        from tiktoken import Encoding

        encoding = Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        words = split_words(*text_buffer(texts), after=SOLID)
        data, ends = words.data.tobytes(), (words.starts + words.lengths).tolist()
        sizes = [len(encoding.encode_ordinary(data[a:b].decode())) for a, b in zip(words.starts.tolist(), ends, strict=True)]
        totals = np.append(0, np.cumsum(np.array(sizes, np.int64)[words.index]))
        return (pa.array(np.diff(totals[words.bounds])),)

    return with_arrow_columns(docs, counted, [text], {name: "bigint"}, keep)


def length_table(docs: DataFrame, length: str = "length") -> DataFrame:
    """One row for each length that occurs, with what holds for a context limit of that length:

    ``documents`` of exactly this length, ``documents_within`` it and ``documents_over`` it, ``share_within``,
    ``tokens_within`` (of documents that fit), ``tokens_kept`` if longer ones are truncated, and
    ``tokens_lost`` by that. No documents, no rows."""
    counts = stored(docs.groupBy(F.col(length).alias("length")).agg(F.count("*").alias("documents")))
    counts = counts.withColumn("tokens", F.col("length") * F.col("documents")).withColumn("band", F.floor(F.col("length") / BAND))
    everything = counts.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    sums = running_total(counts, "documents", [], "band", [F.col("length")], "documents_within")
    sums = running_total(sums, "tokens", [], "band", [F.col("length")], "tokens_within")
    over = F.lit(everything[0]) - F.col("documents_within")
    kept = F.col("tokens_within") + F.col("length") * over
    return sums.select(
        "length", "documents", "documents_within", over.alias("documents_over"), (F.col("documents_within") / everything[0]).alias("share_within"),
        "tokens_within", kept.alias("tokens_kept"), (F.lit(everything[1]) - kept).alias("tokens_lost"),
    )


def at_limits(table: DataFrame, limits: Sequence[int]) -> DataFrame:
    """(limit, documents_within, documents_over, tokens_kept) for any limits, from a length_table().
    A limit below every length has no row."""
    rows = table.withColumn("limit", F.explode(F.array(*[F.lit(x).cast("long") for x in limits]))).where("length <= limit")
    last = rows.groupBy("limit").agg(F.max(F.struct("length", "documents_within", "documents_over", "tokens_within")).alias("last"))
    kept = F.col("last.tokens_within") + F.col("limit") * F.col("last.documents_over")
    return last.select("limit", "last.documents_within", "last.documents_over", kept.alias("tokens_kept"))


def quantiles(table: DataFrame, shares: Sequence[float]) -> DataFrame:
    """(share, length): the least length that at least this share of the documents stays within."""
    rows = table.withColumn("share", F.explode(F.array(*[F.lit(float(x)) for x in shares]))).where("share_within >= share")
    return rows.groupBy("share").agg(F.min("length").alias("length"))
