"""Mixing text sources to target weights with a low-discrepancy schedule.

A mix is a list of slots. Slot ``i`` is the ``i``-th van der Corput point (the
bits of ``i`` in reverse), and the source whose share of the unit interval
holds that point fills the slot. All sources thus advance evenly: any stretch
of the schedule has each source in its target proportion. A slot's rank within
its source has a closed form, so tasks build their part of the schedule from
the slot numbers alone, without a shuffle.

The other side of the join are the blocks: a source's documents in shuffled
order, laid end to end and cut into blocks of equally many words. The slot of
rank ``r`` takes block ``r`` modulo the number of blocks, so a source that is
drawn more than once starts over only when all of it was taken.

Only one row per source reaches the driver, its name and its size, and only
that list is broadcast: a mix names its sources, so they are few.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.llm.words import unused_name, word_count

#: Words of a block, and the least number of blocks that a source is cut into.
BLOCK_WORDS = 128
LEAST_BLOCKS = 64
#: A source's shuffled order is summed up in so many parts side by side.
ORDER_PARTS = 4096
#: Weights of the sources in order of their names, repeated as needed.
WEIGHTS = (3.0, 1.0, 2.0)
#: The size of the mix as a share of all words, and how often a document may be used.
MIX_SHARE = 1.5
MOST_USES = 2


@dataclass(frozen=True)
class Source:
    """One source of the mix: ``slots`` of its blocks are taken, each of ``block_words`` words."""

    number: int
    name: str | None
    size: int
    target: float
    block_words: int
    blocks: int
    slots: int


def target_words(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Share ``share`` times all words by weight, no source above ``most`` times its size.

    What a full source leaves over goes to the others by weight, until no
    target is above its limit.
    """
    left, open_, targets = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        rate = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * rate > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * rate
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def plan_sources(
    sizes: Sequence[tuple[str | None, int]],
    weights: Sequence[float] = WEIGHTS,
    share: float = MIX_SHARE,
    most: float = MOST_USES,
) -> list[Source]:
    """The sources by name (null last) with their targets and numbers of slots."""
    rows = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    w = [weights[i % len(weights)] for i in range(len(rows))]
    out = []
    for i, ((name, size), target) in enumerate(zip(rows, target_words([s for _, s in rows], w, share, most))):
        words = max(1, min(BLOCK_WORDS, -(-size // LEAST_BLOCKS)))
        blocks = -(-size // words)
        out.append(Source(i, name, size, target, words, blocks, round(target / size * blocks) if size else 0))
    return out


def reversed_bits(i: np.ndarray, bits: int) -> np.ndarray:
    out = np.zeros_like(i)
    for k in range(bits):
        out |= ((i >> k) & 1) << (bits - 1 - k)
    return out


def points_before(i: np.ndarray, below: np.ndarray, bits: int) -> np.ndarray:
    """How many of the points 0 .. i-1 are less than ``below``.

    The points of an aligned run of 2^k slots are evenly spaced, so each set
    bit of ``i`` adds the count of one such run.
    """
    total = np.zeros_like(i)
    for k in range(bits):
        first = reversed_bits((i >> (k + 1)) << (k + 1), bits)
        step = bits - k
        total += np.where((i >> k) & 1, (below - first + (1 << step) - 1) >> step, 0)
    return total


def schedule(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """The slots of the mix: slot, source_no, block and pass (0 for a source's first round).

    Every source gets exactly its number of slots. Points beyond the last
    source's share stay empty, so slot numbers have gaps.
    """
    upper = np.cumsum([s.slots for s in sources], dtype=np.int64)
    blocks = np.array([max(1, s.blocks) for s in sources], dtype=np.int64)
    bits = int(upper[-1] - 1).bit_length() if len(upper) and upper[-1] else 0

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            slot = b["id"].to_numpy(dtype=np.int64)
            point = reversed_bits(slot, bits)
            source = np.searchsorted(upper, point, side="right")
            used = source < len(upper)
            slot, source = slot[used], source[used]
            lower = np.concatenate([[0], upper[:-1]])[source] if len(upper) else source
            rank = points_before(slot, upper[source], bits) - points_before(slot, lower, bits)
            yield pd.DataFrame(
                {"slot": slot, "source_no": source, "block": rank % blocks[source], "pass": rank // blocks[source]}
            )

    n = 1 << bits if len(upper) and upper[-1] else 0
    return spark.range(n).mapInPandas(fill, "slot long, source_no int, block long, pass int")


def lay_out(docs: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Place each document on its source's line of words, in shuffled order.

    ``docs`` has row_id, source and size. Adds source_no, block_words and
    start, the position of the document's first word. A hot source is summed in
    ``ORDER_PARTS`` parts, so no task orders a whole source.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(s.number, s.name, s.block_words) for s in sources], "source_no int, name string, block_words long"
    )
    key = F.xxhash64("row_id", F.lit(17))
    placed = (
        docs.filter("size > 0")
        .join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))
        .select("row_id", "size", "source_no", "block_words", key.alias("key"))
        .withColumn("part", F.pmod("key", F.lit(ORDER_PARTS)))
    )
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        placed.groupBy("source_no", "part")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("source_no", "part").orderBy("key", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(parts, ["source_no", "part"])
        .select("row_id", "size", "source_no", "block_words", (F.col("offset") + F.col("inside")).alias("start"))
    )


def cut_blocks(placed: DataFrame) -> DataFrame:
    """One row per document and block it reaches into: row_id, source_no, block, first_word, words."""

    def edge(of: Column) -> Column:
        return F.least(F.greatest(of - F.col("start"), F.lit(0)), F.col("size"))

    first = F.floor(F.col("start") / F.col("block_words"))
    last = F.floor((F.col("start") + F.col("size") - 1) / F.col("block_words"))
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last)))
    low, high = edge(F.col("block") * F.col("block_words")), edge((F.col("block") + 1) * F.col("block_words"))
    return pieces.select("row_id", "source_no", "block", low.alias("first_word"), (high - low).alias("words"))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """row_id, id, source and size (words) of each document, kept in the checkpoint folder.

    The later steps read it several times, so the texts are read once. A null
    text has no words. Repeated rows count each for itself.
    """
    return docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
    ).checkpoint()


def source_sizes(sizes: DataFrame) -> list[tuple[str | None, int]]:
    """Name and words of each source: one row per source, whatever the number of documents."""
    return [(r["source"], r["size"]) for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()]


def mix(sizes: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """The mix in order of ``slot``: which words of which document each slot takes.

    ``sizes`` comes from :func:`measured`. Columns: slot, pass, row_id,
    first_word, words.
    """
    slots = schedule(sizes.sparkSession, sources)
    pieces = cut_blocks(lay_out(sizes, sources))
    return slots.join(pieces, ["source_no", "block"]).select("slot", "pass", "row_id", "first_word", "words")


def mix_report(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """Per document, how many words the mix takes from it.

    Columns: doc_id, size (words), source_size (words of its source), target
    (words that the mix should take from the source), taken (words taken,
    repeats counted). Documents without words are taken 0 times; an empty table
    gives an empty result. Reruns agree as long as the rows keep their order
    in the files.
    """
    sizes = measured(docs)
    sources = plan_sources(source_sizes(sizes), weights, share)
    table = docs.sparkSession.createDataFrame(
        [(s.name, s.size, s.target) for s in sources], "name string, source_size long, target double"
    )
    taken = mix(sizes, sources).groupBy("row_id").agg(F.sum("words").alias("taken"))
    return (
        sizes.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))
        .join(taken, "row_id", "left")
        .select(
            F.col("id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    A document appears once per pass that takes it, always with its whole text.
    The one at which a source's quota ends is taken if at least half of its words
    lie within the quota, so the source ends as near to its target as whole
    documents allow. Rows are told apart by their place in the table, so ids may
    be null or repeated; ``docs`` should come from files or a checkpoint.
    """
    sizes = measured(docs)
    sources = plan_sources(source_sizes(sizes), weights, share)
    per_pass = mix(sizes, sources).groupBy("row_id", "pass").agg(F.sum("words").alias("words"))
    uses = per_pass.join(sizes, "row_id").filter(2 * F.col("words") >= F.col("size"))
    number = unused_name("row_id", docs.columns)
    numbered = docs.withColumn(number, F.monotonically_increasing_id())
    return numbered.join(uses.select(F.col("row_id").alias(number)), number).select(*docs.columns)
