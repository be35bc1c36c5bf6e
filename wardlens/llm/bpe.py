"""Byte-level BPE over a corpus: every distinct word is encoded once.

A text is split into pre-tokens ("words" here), and each of them is encoded for
itself. Most of a corpus repeats the same words, so the work follows the words:

1. Documents are taken in blocks. A block lists its distinct words, and writes
   its texts as the numbers of these words.
2. The words are dealt by themselves, once per block. All blocks' entries of a
   word meet in one task, which encodes it once.
3. The ids return to their block and take the places of the numbers, which
   went straight there.

Decoding joins the ids with the table of the tokens' bytes, which has the fixed
size of the vocabulary.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.packing import gather, pack, pack_texts, starts, unpack, unpack_texts

#: Split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a block is closed.
BLOCK_CHARS = 15_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` rank file with their ids."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class _Block:
    """Documents of one task whose words are listed together."""

    def __init__(self):
        self.words: dict[str, int] = {}
        self.codes: list[np.ndarray] = []
        self.ids: list = []
        self.chars = 0

    def add(self, doc_id, text: str | None, split) -> None:
        words = self.words
        codes = [words.setdefault(w, len(words)) for w in split(text)] if text else []
        self.codes.append(np.array(codes, np.int32))
        self.ids.append(doc_id)
        self.chars += len(text or "") + 100

    def rows(self, home: int, deals: int) -> Iterator[dict]:
        """One row with the documents for the block itself, and one with words for each deal that has some.

        Words are numbered in the order of these rows, so that a row's first number is enough.
        """
        deal = {w: zlib.crc32(w.encode()) % deals for w in self.words}
        names = sorted(self.words, key=lambda w: (deal[w], w))
        number = np.zeros(len(names), np.int64)
        number[[self.words[w] for w in names]] = np.arange(len(names))
        yield {
            "to": home,
            "docs": self.ids,
            "lengths": pack(np.array([len(c) for c in self.codes])),
            "codes": pack(number[np.concatenate(self.codes)]),
        }
        first = 0
        for to, part in groupby(names, key=deal.get):
            words = list(part)
            yield {"to": to, "home": home, "first": first, "words": pack_texts(words)}
            first += len(words)


def _list_words(docs: DataFrame, deals: int) -> DataFrame:
    """Rows for the blocks (``to`` is the block, below 0) and for the words' tasks (``to`` is the deal)."""
    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"to long, home long, first long, docs array<{id_type}>, lengths binary, codes binary, words binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, task, number, block = regex.compile(PATTERN).findall, TaskContext.get().partitionId(), 0, _Block()
        kinds = None

        def close() -> Iterator[pa.RecordBatch]:
            for row in block.rows(-1 - (task << 24 | number), deals):
                yield pa.RecordBatch.from_pylist([row], schema=kinds)

        for b in batches:
            kinds = kinds or pa.schema(
                [("to", pa.int64()), ("home", pa.int64()), ("first", pa.int64()), ("docs", pa.list_(b.schema.field(0).type))]
                + [("lengths", pa.binary()), ("codes", pa.binary()), ("words", pa.binary())]
            )
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                block.add(doc_id, text.as_py(), split)
                if block.chars >= BLOCK_CHARS:
                    yield from close()
                    number, block = number + 1, _Block()
        if block.ids:
            yield from close()

    return docs.mapInArrow(run, schema)


def _encode_words(listed: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The ids of each row's words, end to end, with their number for each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        known: dict[str, list[int]] = {}
        for b in batches:
            b = b.filter(b.column("words").is_valid())
            sizes, ids = [], []
            for data in b.column("words").to_pylist():
                found = []
                for w in unpack_texts(data):
                    code = known.get(w)
                    if code is None:
                        code = known[w] = encode(w)
                    found.append(code)
                sizes.append(pack(np.fromiter(map(len, found), np.int64, len(found))))
                ids.append(pack(np.array([i for code in found for i in code])))
            columns = [b.column("home"), b.column("first"), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())]
            yield pa.record_batch(columns, names=["home", "first", "sizes", "ids"])

    return listed.mapInArrow(run, "home long, first long, sizes binary, ids binary")


def _put_in_place(words: pa.Table, block: pa.Table) -> pa.Table:
    """The documents of one block with their ids. Rows that went to a word's task have no block and give nothing."""
    kind = block.schema.field("docs").type.value_type
    documents = [r for r in block.to_pylist() if r["docs"] is not None] if block.num_rows and block["to"][0].as_py() < 0 else []
    if not documents:
        if words.num_rows:
            raise RuntimeError("encoded words without their block")
        return pa.table({"id": pa.array([], kind), "ids": pa.array([], pa.list_(pa.int32()))})
    (documents,) = documents
    rows = sorted(words.to_pylist(), key=lambda r: r["first"])
    none = np.zeros(0, np.int64)
    sizes, ids = (np.concatenate([none, *(unpack(r[c]) for r in rows)]) for c in ("sizes", "ids"))
    codes, lengths = unpack(documents["codes"]), unpack(documents["lengths"])
    if len(codes) and codes.max() >= len(sizes):
        raise RuntimeError("a block's words do not fit: its documents changed order between two attempts")
    tokens = gather(ids, starts(sizes)[:-1][codes], sizes[codes]).astype(np.int32)
    ends = starts(sizes[codes])[starts(lengths)]
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens))
    return pa.table({"id": pa.array(documents["docs"], kind), "ids": lists})


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, the token ids of its whole text.

    The ids are those of the tiktoken library without special tokens. Null and
    empty texts have no ids; repeated rows are encoded each for itself. Other
    columns are not read. ``docs`` should come from files or a checkpoint, whose
    rows keep their order if a lost task is run again.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    deals = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both uses read the same shuffled rows; each passes over the other's.
    listed = _list_words(slim, deals).repartition(deals, "to")
    blocks = _encode_words(listed, ranks).groupBy("home").cogroup(listed.groupBy("to"))
    id_type = slim.schema["id"].dataType.simpleString()
    return blocks.applyInArrow(_put_in_place, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id and ``bytes``, the tokens' bytes end to end.

    ``encoded`` has the id and ``ids``. Each id is looked up in the token table
    within the task. Null ids give no bytes; an unknown id is an error.
    """
    tokens = sorted(ranks, key=ranks.get)
    numbers = np.array([ranks[t] for t in tokens])
    length = np.zeros(numbers.max() + 1 if len(numbers) else 0, np.int64)
    length[numbers] = [len(t) for t in tokens]
    table, first = np.frombuffer(b"".join(tokens), np.uint8), starts(length)[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            lists = b.column(1).fill_null([])
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            if len(ids) and not (length[ids] > 0).all():
                raise ValueError("an id is not in the token table")
            data = gather(table, first[ids], length[ids])
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            ends = starts(length[ids])[starts(sizes)]
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(lists), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes())]
            )
            yield pa.record_batch([b.column(0), texts.cast(pa.binary())], names=["id", "bytes"])

    slim = encoded.select(F.col(id_col).alias("id"), "ids")
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {id_type}, bytes binary").withColumnRenamed("id", id_col)


def token_report(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every document; digests of both directions.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded bytes).
    """
    encoded = encode(docs, ranks)
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = encoded.select(
        F.struct("doc_id", F.size("ids").cast("long").alias("n"), F.sha2(joined.cast("binary"), 256).alias("sha")).alias("of"),
        "ids",
    )
    return decode(digests, ranks, "of").select(
        "of.doc_id",
        F.col("of.n").alias("n_tokens"),
        F.col("of.sha").alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
