"""Documents that share most of their word n-grams: a grouped prefix join.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``THRESHOLD``. Such sets also share a shingle among the first few
(the prefix) of each, if all sets are sorted the same way. The join sorts by
document frequency, rarest first:

1. Each task hashes its documents' shingles, keeps one of equal sets, and deals
   the hashes out to be counted. Only shingles found in several sets return;
   a document whose prefix holds none of them has no partner.
2. Documents with the same size and prefix form one family.
3. For every prefix shingle, the families that have it are compared with one
   document, the pivot: families of unfit size are dropped, the members of the
   others are verified. This links nearly all near copies without listing pairs.
4. Documents that a pivot left apart are compared block against block in memory,
   each with all that share a prefix shingle with it. Only links are written.

Equal sets follow their representative at the end. Shared shingles are all that two sets can have in common, so comparing them
gives the exact similarity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.components import components
from wardlens.llm.packing import pack, unpack
from wardlens.llm.words import WORD_PATTERN, unused_name, word_hashes

SHINGLE_WORDS = 5
#: Least similarity, in hundredths.
THRESHOLD = 75
#: Documents of one side of a block comparison, on average.
BLOCK_ROWS = 1024
#: Shingles that a task deals out together.
BATCH_SHINGLES = 2_000_000

#: Parts of a deal whose shingles are counted one after the other, which bounds a task's memory.
SLICES = 8

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SPLIT = re.compile(WORD_PATTERN).findall
_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Shingles are hashes of 48 bits: two of a set of 1,000 coincide once in 500 million sets.
_BITS = np.uint64(16)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams.

    A text of fewer words is one n-gram, one without words has none.
    """
    words = _SPLIT(text.translate(_UPPER)) if text else []
    if not words:
        return np.zeros(0, np.int64)
    code = word_hashes(words)
    n = min(SHINGLE_WORDS, len(code))
    out = np.full(len(code) - n + 1, n, np.uint64)
    for k in range(n):
        out = (out ^ code[k : len(code) - n + 1 + k]) * _FACTOR
        out ^= out >> np.uint64(31)
    return np.unique(out >> _BITS).astype(np.int64)


def _deal_shingles(docs: DataFrame, deals: int) -> DataFrame:
    """Rows of two kinds: documents with their size and the equal set they stand for, or hashes with owners.

    ``docs`` has row (a number of its own for each row), id and text.
    """
    numbers = ["deal", "slice", "row", "id", "size", "same"]
    kinds = pa.schema([(c, pa.int64()) for c in numbers] + [("hashes", pa.binary()), ("owners", pa.binary())])

    def deal_out(rows: list[int], ids: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        first: dict[bytes, int] = {}
        same = [first.setdefault(s.tobytes(), r) if len(s) else r for r, s in zip(rows, sets)]
        size = np.array([len(s) for s in sets])
        none = pa.nulls(len(rows), pa.binary())
        columns = [np.array(rows) % deals, np.full(len(rows), -1), rows, ids, size, same]
        yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), none, none], schema=kinds)
        own = np.flatnonzero(np.array(rows) == np.array(same))
        hashes, owners = np.concatenate([sets[i] for i in own]), np.repeat(np.array(rows)[own], size[own])
        if not len(hashes):
            return
        deal = hashes % deals * SLICES + hashes // deals % SLICES
        order = np.lexsort((hashes, deal))
        hashes, owners, deal = hashes[order], owners[order], deal[order]
        for part in np.split(np.arange(len(deal)), np.flatnonzero(np.diff(deal)) + 1):
            # The row's number is the least owner; the others are counted from it.
            low = int(owners[part].min())
            packed = pack(np.diff(hashes[part], prepend=0), 8), pack(owners[part] - low)
            values = {"deal": int(deal[part[0]]) // SLICES, "slice": int(deal[part[0]]) % SLICES, "row": low, "hashes": packed[0], "owners": packed[1]}
            yield pa.RecordBatch.from_pylist([values], schema=kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ids, sets, room = [], [], [], BATCH_SHINGLES
        for b in batches:
            for row, doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                rows.append(row)
                ids.append(doc_id)
                sets.append(shingles(text.as_py()))
                room -= len(sets[-1]) + 10
                if room <= 0:
                    yield from deal_out(rows, ids, sets)
                    rows, ids, sets, room = [], [], [], BATCH_SHINGLES
        if rows:
            yield from deal_out(rows, ids, sets)

    schema = ", ".join(f"{c} long" for c in numbers) + ", hashes binary, owners binary"
    return docs.mapInArrow(run, schema).repartition(deals, "deal").sortWithinPartitions("slice")


def _count_shingles(dealt: DataFrame) -> DataFrame:
    """Documents as they are, and of the hashes those that several sets have.

    ``code`` has the hash in its low 48 bits and the frequency, up to 32,767,
    above them: sorting by it sorts rare shingles first.
    """
    names = ["row", "id", "size", "same", "code"]

    def count(hashes: list[np.ndarray], owners: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """The shared shingles of one slice, which holds all occurrences of its shingles."""
        code, owner = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(code, kind="stable")
        code, owner = code[order], owner[order]
        times = np.diff(np.append(np.flatnonzero(np.diff(code, prepend=-1)), len(code)))
        frequency = np.repeat(times, times)
        shared = np.flatnonzero(frequency > 1)
        shared = shared[np.argsort(owner[shared], kind="stable")]
        code = code[shared] | (np.minimum(frequency[shared], 32_767) << 48)
        for part in np.array_split(np.arange(len(shared)), len(shared) // 100_000 + 1):
            null = pa.nulls(len(part), pa.int64())
            yield pa.record_batch([pa.array(owner[shared[part]]), null, null, null, pa.array(code[part])], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, owners, now = [], [], 0
        for b in batches:
            docs = b.filter(b.column("size").is_valid())
            yield pa.record_batch([*(docs.column(c) for c in names[:4]), pa.nulls(docs.num_rows, pa.int64())], names=names)
            rest = b.filter(b.column("size").is_null())
            for part, low, code, owner in zip(*(rest.column(c) for c in ("slice", "row", "hashes", "owners"))):
                if part.as_py() != now and hashes:
                    yield from count(hashes, owners)
                    hashes, owners = [], []
                now = part.as_py()
                hashes.append(np.cumsum(unpack(code.as_py())))
                owners.append(unpack(owner.as_py()) + low.as_py())
        if hashes:
            yield from count(hashes, owners)

    return dealt.mapInArrow(run, ", ".join(f"{c} long" for c in names))


def _measured(counted: DataFrame) -> DataFrame:
    """One line per document: row, id, size, same, and what partners must meet.

    ``shared`` has the shingles that other sets have, rarest first, and ``room``
    says how many of them lie in the prefix. Documents whose prefix holds none
    keep no shingles.
    """
    whole = counted.groupBy("row").agg(
        *[F.max(c).alias(c) for c in ("id", "size", "same")], F.array_sort(F.collect_list("code")).alias("shared")
    )
    own = F.col("size") - F.size("shared")
    room = F.col("size") - F.ceil(F.col("size") * THRESHOLD / 100) + 1 - own
    partnered = (F.col("row") == F.col("same")) & (F.size("shared") > 0) & (room > 0)
    return whole.select("row", "id", "size", "same", F.when(partnered, F.col("shared")).alias("shared"), room.cast("int").alias("room"))


def _similar(common, one, other):
    """Whether ``common`` shingles of sets of two sizes reach the threshold."""
    return 100 * common >= THRESHOLD * (one + other - common)


def _compare_blocks(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Links between two lists of documents: one for each left document and part of the right side."""
    if left.empty or right.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    hashes = [np.concatenate(side["shared"].to_numpy()) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), side["shared"].map(len)) for side in (left, right)]
    columns = np.intersect1d(*hashes)
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(columns), 4096):
        part, sides = columns[at : at + 4096], []
        for code, row, side in zip(hashes, rows, (left, right)):
            place = np.minimum(np.searchsorted(part, code), len(part) - 1)
            hit = part[place] == code
            sides.append(np.zeros((len(side), len(part)), np.float32))
            sides[-1][row[hit], place[hit]] = 1
        common += sides[0] @ sides[1].T
    one, other = left["size"].to_numpy()[:, None], right["size"].to_numpy()[None, :]
    apart = left["part"].to_numpy()[:, None] != right["part"].to_numpy()[None, :]
    a, b = np.nonzero(_similar(common.astype(np.int64), one, other) & apart)
    found = pd.DataFrame({"a": left["id"].to_numpy()[a], "b": right["id"].to_numpy()[b], "part": right["part"].to_numpy()[b]})
    return found.drop_duplicates(["a", "part"])[["a", "b"]]


def _families(partners: DataFrame) -> DataFrame:
    """id and family, the least id of the documents with the same size and prefix."""
    prefix = F.slice("shared", 1, F.col("room"))
    keys = partners.select("id", "size", F.xxhash64(prefix).alias("one"), F.xxhash64(F.lit(1), prefix).alias("two"))
    heads = keys.groupBy("size", "one", "two").agg(F.min("id").alias("family"))
    return keys.join(heads, ["size", "one", "two"]).select("id", "family")


def _pivot_links(partners: DataFrame, families: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare the families of each prefix shingle with one document, the pivot.

    Family pairs of unfit sizes are dropped first; then the members are
    compared with the pivot, and with the head of their own family. Returns the
    links found, and (hash, family, pivot) of every prefix shingle that several
    families have. The pivot has the fewest shingles of its own.
    """
    own = F.struct((F.col("size") - F.size("shared")).alias("own"), "id", "size").alias("rank")
    heads = partners.join(families.filter("id = family").select("id"), "id", "left_semi")
    entries = heads.select(F.explode(F.slice("shared", 1, F.col("room"))).alias("hash"), F.col("id").alias("family"), own)
    pivots = entries.groupBy("hash").agg(F.min("rank").alias("pivot"))
    entries = entries.join(pivots, "hash").select("hash", "family", "rank.size", "pivot.id", F.col("pivot.size").alias("other"))
    entries = entries.checkpoint()
    fit = F.least("size", "other") * 100 >= F.greatest("size", "other") * THRESHOLD
    pairs = entries.filter(fit).select("family", F.col("id").alias("b")).distinct()
    pairs = pairs.join(families, "family").select(F.col("id").alias("a"), "b").union(families.toDF("a", "b"))
    pairs = pairs.filter("a != b").distinct()
    one = partners.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("shared").alias("of_a"))
    other = partners.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("shared").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    links = pairs.join(one, "a").join(other, "b").filter(_similar(common, F.col("size_a"), F.col("size_b")))
    return links.select("a", "b").checkpoint(), entries.select("hash", "family", F.col("id").alias("pivot"))


def _rest_links(partners: DataFrame, families: DataFrame, entries: DataFrame, parts: DataFrame) -> DataFrame:
    """Links among documents that share a prefix shingle but lie in different ``parts`` so far.

    Shingles whose documents are all linked by now are done, and so are pivots,
    which were compared with all. The others tie their documents into clusters.
    In each cluster, all documents outside its largest part are compared with
    all documents, in blocks.
    """
    labelled = families.join(parts, families["id"] == parts["node"], "left")
    labelled = labelled.select("family", "id", F.coalesce("component", "id").alias("part")).checkpoint()
    met = entries.join(labelled, "family").filter("id != pivot").select("hash", "id", "part")
    open_ = met.groupBy("hash").agg(F.min("id").alias("first"), F.min("part").alias("low"), F.max("part").alias("high"))
    ties = met.join(open_.filter("low != high"), "hash").select(F.col("id").alias("a"), F.col("first").alias("b"))
    clusters = components(ties).toDF("id", "cluster")
    inside = labelled.join(clusters, "id").select("id", "part", "cluster")
    sizes = inside.groupBy("cluster", "part").count()
    whole = sizes.groupBy("cluster").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.sum("count").alias("n"))
    whole = whole.select("cluster", "main", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    inside = inside.join(whole, "cluster").withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    inside = inside.withColumn("theirs", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    inside = inside.join(partners.select("id", "size", "shared"), "id").checkpoint()
    columns = ["cluster", "left", "right", "id", "size", "shared", "part"]
    left = inside.filter("part != main").select("cluster", "mine", "theirs", "id", "size", "shared", "part").toDF(*columns)
    right = inside.select("cluster", "theirs", "mine", "id", "size", "shared", "part").toDF(*columns)
    key = columns[:3]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(_compare_blocks, "a long, b long")


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row of ``docs``: its number in the table, id, size, and the component (``part``) of its links."""
    deals = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slim = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    measured = _measured(_count_shingles(_deal_shingles(slim, deals))).checkpoint()
    partners = measured.filter("shared is not null").select(F.col("row").alias("id"), "size", "shared", "room")
    families = _families(partners).checkpoint()
    links, entries = _pivot_links(partners, families)
    parts = components(links)
    found = components(parts.union(_rest_links(partners, families, entries, parts)).toDF("a", "b"))
    rows = measured.join(found, measured["same"] == found["node"], "left")
    return rows.select("row", "id", "size", F.coalesce("component", "same").alias("part"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, its number of distinct shingles and the component of its links.

    Columns: doc_id, n_shingles, component_id (the smallest id that links
    lead to, itself included). Null texts and texts without words have no
    shingles and no links; repeated rows are reported each for itself. Ids are
    whole numbers or null; a component has a null id only if all its rows do.
    ``docs`` should come from files or a checkpoint, whose rows keep their order
    if a lost task is run again.
    """
    rows = _grouped(docs, id_col, text_col)
    least = rows.groupBy("part").agg(F.min("id").alias("component_id"))
    return rows.join(least, "part").select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents but for near copies: of each component, one row with the smallest id stays.

    Rows are told apart by their place in the table, so ids may be null or
    repeated; ``docs`` should come from files or a checkpoint.
    """
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"]
    number = unused_name("kept_row", docs.columns)
    kept = _grouped(docs, "doc_id", "text").groupBy("part").agg(first.alias(number)).select(number)
    numbered = docs.withColumn(number, F.monotonically_increasing_id())
    return numbered.join(kept, number, "left_semi").select(*docs.columns)
