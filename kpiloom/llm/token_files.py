"""Token ids of documents in compact blocks, written in order of id and read back by numpy.

A block holds some millions of tokens of consecutive documents. Its ids are ranked by how often
they occur in it, and ranks are written in as few whole bytes as they need, so that the most
frequent ids take one. Byte counts lie apart from the data, as two bits per token in control
bytes: a table turns each control byte into the sizes of four tokens at once, and the ranks of
a whole block are then gathered without a loop. Blocks are rows of a Parquet table, so they
live in any store that Spark writes to and appear only when their task has succeeded.

    vocabulary  little-endian uint32 ids of the block by rank
    control     2 bits per token, lowest first: bytes of its rank less one
    data        ranks, little-endian, in 1 to 4 bytes
    doc_ids, lengths    documents of the block and their numbers of tokens
    part, block, start  the block's place, and the tokens before it in its part
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiloom.llm.arrow import lists, text_slices
from kpiloom.llm.encoding import WordEncoder, encoder, vocabulary_file
from kpiloom.session import scratch_path
from kpiloom.tables import load

BLOCK = 2_000_000  # tokens
BLOCKS = "part int, block int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, vocabulary binary, control binary, data binary"

_SIZES = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8) + 1


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(vocabulary, control, data) of unsigned 32-bit ids."""
    used, place, count = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    rank_of = np.empty(len(used), np.uint32)
    rank_of[order] = np.arange(len(used), dtype=np.uint32)
    rank = rank_of[place]
    extra = (rank > 0xFF).astype(np.uint8) + (rank > 0xFFFF) + (rank > 0xFFFFFF)
    padded = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    padded[: len(ids)] = extra
    control = (padded.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(1, dtype=np.uint8)
    data = rank.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return used[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def unpack_ids(vocabulary: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that pack_ids got."""
    size = _SIZES[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    start = np.cumsum(size, dtype=np.int64) - size
    raw = np.frombuffer(data, np.uint8)
    rank = raw[start].astype(np.uint32)
    for k in range(1, int(size.max(initial=1))):
        long = np.flatnonzero(size > k)
        rank[long] |= raw[start[long] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(vocabulary, "<u4")[rank]


def write_token_blocks(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 1) -> None:
    """Encode every row of ``docs(doc_id, text, ...)``, end it by ``end_id`` and write the ids to
    ``path``, a folder that does not exist yet. NULL texts are empty; NULL ids come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary or vocabulary_file("word_bpe_49k.json"), WordEncoder).encode
        part, block, start = TaskContext.get().partitionId(), 0, 0
        names: list[int] = []
        held: list[np.ndarray] = []

        def written() -> pa.RecordBatch:
            ids, lengths = np.concatenate(held), [len(h) for h in held]
            row = (part, block, start, len(ids), names, lengths, *pack_ids(ids))
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], [c.split()[0] for c in BLOCKS.split(", ")])

        size = 0
        for texts in text_slices(batches, size=8 << 20):  # larger slices repeat more words
            names += texts.column("doc_id").to_pylist()
            new = [np.append(ids, np.uint32(end_id)).astype("<u4") for ids in encode(texts.column("text").to_pylist())]
            held += new
            size += sum(map(len, new))
            if size >= BLOCK:
                yield written()
                block, start, size, names, held = block + 1, start + size, 0, [], []
        if held:
            yield written()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(path)


def read_token_blocks(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` and ``ids`` of every document in the blocks at
    ``path``; ``start`` counts the tokens of all documents before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                get = lambda c: row.column(c)[0].as_py()
                ids = unpack_ids(get("vocabulary"), get("control"), get("data"), get("n_tokens"))
                lengths, _ = lists(row.column("lengths"))
                stops = np.cumsum(lengths)
                starts = stops - lengths
                each = [ids[a:b] for a, b in zip(starts, stops)]
                columns = [row.column("doc_ids").flatten(), pa.array(starts + get("before") + get("start")), pa.array(lengths), pa.array([zlib.crc32(e.tobytes()) for e in each], pa.int64())]
                if with_ids:
                    columns.append(pa.array([e.astype(np.int64) for e in each], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids])

    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per written partition
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(before), "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)


def token_file_digests(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents, and report what reading them back gives."""
    path = scratch_path(spark, "tokens")
    write_token_blocks(load(spark, base, "documents"), path)
    return read_token_blocks(spark, path, with_ids=False)
