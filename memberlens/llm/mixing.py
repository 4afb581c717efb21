"""Mix sources to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order, up to ``repeats`` times over. A document
finishes at a virtual time: the words its source has sent up to and with it, divided by the
source's target. Taking documents by finish time until the budget is spent gives each source
its target, and the order is a mix in which sources stay in proportion throughout.

Running totals never pass through one task: a source's order, and the order of finish times,
are cut into slices; totals by slice give each slice its start, and rows are
added up within their slice. Only one row per source and one per slice meet in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.llm.batches import named, stored
from memberlens.llm.totals import running_total

#: Rows that a slice holds on average.
SLICE = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` (one row each) with ``weights`` in turn, by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[(place - 1) % len(weights)].cast("double"))


def targets(sources: DataFrame, budget: int, repeats: int) -> DataFrame:
    """``sources`` (source, source_size, weight) with the words to take from each: the budget shared by
    weight, where no source gives more than ``repeats`` times its size and the others share the excess."""
    most = F.col("source_size") * F.lit(float(repeats))
    by_need = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    share = (F.lit(float(budget)) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = sources.withColumn("full", most <= share * F.col("weight"))
    everything = Window.partitionBy()
    left = F.lit(float(budget)) - F.coalesce(F.sum(F.when(F.col("full"), most)).over(everything), F.lit(0.0))
    weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return full.withColumn("target", F.when(F.col("full"), most).otherwise(left * F.col("weight") / weight)).drop("full")


def mix(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", repeats: int = 3, seed: int = 42, shuffle_by: str | None = None
) -> DataFrame:
    """(doc_id, size, source_size, target, taken, copies) for every row of ``docs``.

    The budget is the size of all documents in words, shared by rotating_weights(). ``copies`` is how
    often the mix takes the document, at most ``repeats`` times, and ``taken`` the words of these. The document
    that crosses the budget is taken whole. Documents without words are in the mix once.
    The order depends on ids and ``seed`` only, so a rerun takes the same documents. With ``shuffle_by``
    that column's values give the order, and ids only part equal ones."""
    spread = F.shiftrightunsigned(F.xxhash64(F.lit(seed), named(shuffle_by or doc_id)), 11)
    rows = stored(docs.select(
        named(doc_id).alias("id"), named(source).alias("source"), word_count(named(text)).alias("size"),
        spread.alias("place"), F.monotonically_increasing_id().alias("row"),
    ))
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = stored(sums)
    budget, count = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    slices = count // SLICE + 1
    sources = targets(rotating_weights(sources.drop("rows")), budget, repeats)
    # A number for each source: joins and windows on it also match the NULL source.
    sources = stored(sources.withColumn("queue", F.xxhash64(F.col("source").isNull(), "source")))
    rows = rows.withColumn("queue", F.xxhash64(F.col("source").isNull(), "source")).drop("source")
    rows = rows.withColumn("slice", F.floor(F.col("place") / float(1 << 53) * slices))
    sent = running_total(rows, "size", ["queue"], "slice", [F.col("place"), F.col("id"), F.col("size"), F.col("row")], "sent")
    sent = sent.join(sources.select("queue", "source_size", "target"), "queue")
    turns = sent.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    turns = turns.withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("sent")) / F.col("target"))
    turns = turns.withColumn("stretch", F.floor(F.col("finish") * slices))
    order = [F.col("finish"), F.col("queue"), F.col("turn"), F.col("place"), F.col("id"), F.col("row")]
    turns = running_total(turns.select("row", "size", "stretch", "finish", "queue", "turn", "place", "id"), "size", [], "stretch", order, "spent")
    taken = turns.where(F.col("spent") - F.col("size") < budget).groupBy("row").agg(F.count("*").alias("copies"))
    everyone = sent.select("row", F.col("id").alias(doc_id), "size", "source_size", "target").join(taken, "row", "left")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.coalesce("copies", F.lit(0)))
    return everyone.select(doc_id, "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.cast("int").alias("copies"))
