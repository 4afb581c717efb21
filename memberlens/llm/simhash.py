"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits, each set if more than half of the document's word shingles have
it set in their hash. To find fingerprints at most ``max_bits`` apart without comparing all
with all, the bits are cut into max_bits // 2 + 1 segments: of that many, one must differ
in at most one bit. Each fingerprint is indexed under every segment with each of its bits
left out in turn, so near ones meet under an equal key, and the whole fingerprints decide.

Under one key not every near pair is written down: a search that starts from one
fingerprint takes in all near it, then all near those, and links each as it is reached.
A group of n costs n - 1 links and keeps its connections.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.llm.batches import named, stored, with_arrow_columns
from memberlens.llm.components import connected_components

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once.
SHINGLES = 100_000


def fingerprint(text: bytes, words: int) -> int:
    """SimHash over shingles of ``words`` words, A-Z lower-cased; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    parts = text.lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)), strict=False)) if len(parts) > words else [b" ".join(parts)]
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), SHINGLES):
        ones += np.unpackbits(hashes[i : i + SHINGLES].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int, text: str = "text", name: str = "fingerprint", keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, if None) and the fingerprint as a long, whose 64 bits
    count, not its sign. A null text counts as empty."""

    def computed(texts: pa.Array) -> tuple[pa.Array]:
        found = [fingerprint(t or b"", words) for t in texts.cast(pa.large_binary()).to_pylist()]
        return (pa.array(np.array(found, np.uint64).view(np.int64)),)

    return with_arrow_columns(docs, computed, [text], {name: "bigint"}, keep)


def _spanning_links(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members that near pairs connect, each member reached once."""
    reached: deque = deque()
    while members.size:
        if not reached:
            reached.append(members[0])
            members = members[1:]
        start = reached.popleft()
        near = np.bitwise_count(members ^ start) <= max_bits
        if near.any():
            found = members[near]
            yield np.full(len(found), start), found
            reached.extend(found)
            members = members[~near]


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints under equal keys, which stand together."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(starts, append=len(keys))
    pairs = starts[sizes == 2]
    near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
    found = [(prints[near], prints[near + 1])]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        found.extend(_spanning_links(prints[start : start + size], max_bits))
    links = np.unique(np.stack([np.concatenate(side) for side in zip(*found, strict=True)]), axis=1)
    return links[0], links[1]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of a one-column table wherever a chain
    of pairs at most ``max_bits`` bits apart does."""
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    (name,) = prints.columns
    variants = []
    for low, high in zip(edges, edges[1:], strict=False):
        segment = (1 << high) - (1 << low)
        for bit in range(low, high):
            mask = np.uint64(segment & ~(1 << bit)).astype(np.int64)
            variants.append(F.xxhash64(F.lit(bit), named(name).bitwiseAND(F.lit(int(mask)))))
    index = prints.select(named(name).alias("print"), F.explode(F.array(*variants)).alias("key"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_keys, left = np.zeros(0, np.int64), np.zeros(0, np.uint64)  # the last key may go on in the next batch
        for batch in _and_end(batches):
            if batch is None:
                keys, members, upto = left_keys, left, len(left_keys)
            else:
                keys = np.concatenate([left_keys, batch.column(0).to_numpy()])
                members = np.concatenate([left, batch.column(1).to_numpy().view(np.uint64)])
                upto = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if upto:
                a, b = _links(keys[:upto], members[:upto], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            left_keys, left = keys[upto:], members[upto:]

    met = index.repartition("key").sortWithinPartitions("key").select("key", "print")
    return met.mapInArrow(linked, "a bigint, b bigint").distinct()


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def near_duplicates(docs: DataFrame, words: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``. ``fingerprint`` is 16 hex digits;
    ``component_id`` is the smallest id among the documents that chains of near fingerprints
    reach, the row's own included. Texts without words share fingerprint 0. A NULL id is
    never the smallest: documents that reach no id have a NULL component."""
    prints = stored(with_fingerprints(docs, words, text, "print", [doc_id]).select(named(doc_id).alias("id"), "print"))
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("least")))
    roots = connected_components(near_links(distinct.select("print"), max_bits))
    classes = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = classes.join(least, "root").select("print", "component_id")
    return prints.join(classes, "print").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
