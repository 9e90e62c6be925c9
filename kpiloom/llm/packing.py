"""Documents packed into fixed-length token sequences, with a proof of how good the packing is.

Texts are tokenised, ended by one token, and cut only where longer than a sequence. The pieces
are then dealt over partitions of bounded size, and each is packed best-fit decreasing. A lower
bound from dual feasible functions says how few sequences its pieces could possibly take: a
partition that meets it is certified and stays as it is. The others have gaps. They keep their
full sequences and exchange the documents in the rest, which are dealt anew and packed again,
for a number of rounds or until nothing is gained. Only lengths move between tasks, never texts or ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.llm.arrow import text_slices
from kpiloom.llm.encoding import encoder, vocabulary_file
from kpiloom.llm.links import stored
from kpiloom.tables import load

CAPACITY = 2048
PARTITION = 10_000  # pieces packed together
ROUNDS = 4  # exchanges at most; each costs a pass over the lengths and gains less than the last

PIECES = "item long, doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str | None = None, end_id: int = 0, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of every text's ids and its end token; ``with_ids`` adds the ids themselves.

    Of a document longer than ``capacity`` the first piece is the shorter one. ``item`` numbers
    the rows of ``docs`` so that repeated rows stay apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary or vocabulary_file("byte_bpe_50k.json")).encode
        for part in text_slices(batches):
            rows, ids_of = [], []
            for item, doc, ids in zip(part.column("item").to_pylist(), part.column("doc_id").to_pylist(), encode(part.column("text").to_pylist())):
                ids = np.append(ids, end_id).astype("<u4")
                stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity) if piece else 0
                    rows.append((item, doc, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
                    ids_of.append(ids[start:stop])
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            if with_ids:
                columns.append(pa.array(ids_of, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [*(c.split()[0] for c in PIECES.split(", ")), *["ids"] * with_ids])

    numbered = docs.select(F.monotonically_increasing_id().alias("item"), "doc_id", "text")
    return numbered.mapInArrow(run, PIECES + ", ids array<int>" * with_ids)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """No packing of ``lengths`` takes fewer sequences than this.

    For each threshold t up to half the capacity, a dual feasible function counts pieces longer
    than capacity - t as whole sequences, drops those shorter than t, and leaves the others'
    lengths: whatever fits one sequence still sums to at most one.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number = np.cumsum(count[::-1])[::-1]  # pieces at least so long
    total = np.cumsum((count * np.arange(capacity + 1))[::-1])[::-1]
    t = np.arange(0, capacity // 2 + 1)
    whole = np.append(number, 0)[capacity - t + 1]
    between = total[t] - np.append(total, 0)[capacity - t + 1]
    halves = number[capacity // 2 + 1]  # no two of these share a sequence
    return int(max(halves, (whole + -(-between // capacity)).max()))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece: longest first, each where the least room is left."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by tokens left
    some, used = 0, 0  # bit r of ``some``: a sequence with r tokens left exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fits := some >> size:
            left = size + (fits & -fits).bit_length() - 1
            bin_ = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left, bin_, used = capacity, used, used + 1
        sequence[i], offset[i] = bin_, capacity - left
        room[left - size].append(bin_)
        some |= 1 << (left - size)
    return sequence, offset


def _packed(pieces: DataFrame, parts: int, round_: int, capacity: int) -> DataFrame:
    """Pieces dealt over ``parts`` partitions and packed; ``open`` marks those to exchange."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "item", "piece"], ascending=[False, True, True])
        lengths = rows["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        gap = sequence.max() + 1 > least_sequences(lengths, capacity)
        filled = np.bincount(sequence, lengths)
        # The last sequence of a certified partition may be nearly empty: its rest can move too.
        loose = filled < capacity if gap else filled < capacity * 0.9
        return rows.assign(sequence_id=(round_ << 56) + (int(rows["part"].iloc[0]) << 24) + sequence, offset=offset, open=loose[sequence])

    dealt = pieces.select("item", "piece", "length", F.pmod(F.xxhash64("item", "piece", F.lit(round_)), F.lit(parts)).alias("part"))
    return dealt.groupBy("part").applyInPandas(
        pack, "item long, piece int, length long, part long, sequence_id long, offset long, open boolean")


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY, rounds: int = ROUNDS) -> DataFrame:
    """``(item, piece, sequence_id, offset)`` of every row of ``pieces(item, piece, length)``.

    Lengths are 1 to ``capacity``. Offsets fill each sequence from 0 without gaps. Ties in
    length are broken by item and piece, so a rerun packs alike. No pieces give no sequences.
    Partitions exchange pieces until nothing is gained, but at most ``rounds`` times.
    """
    packed, parts = _pack_round(spark, pieces, 0, capacity)
    done = []
    for round_ in range(1, rounds + 1):
        loose = packed.where("open")
        used = loose.agg(F.count_distinct("sequence_id")).first()[0]
        if parts == 1 or used < 2:
            break
        again, parts = _pack_round(spark, loose, round_, capacity)
        if again.agg(F.count_distinct("sequence_id")).first()[0] >= used:
            break  # the exchange gained nothing, so the earlier packing stands
        done.append(packed.where("not open"))
        packed = again
    return reduce(DataFrame.unionByName, [*done, packed]).select("item", "piece", "sequence_id", "offset")


def _pack_round(spark: SparkSession, pieces: DataFrame, round_: int, capacity: int) -> tuple[DataFrame, int]:
    parts = max(1, -(-pieces.count() // PARTITION))
    return stored(spark, _packed(pieces, parts, round_, capacity), "packed"), parts


def packed_documents(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, end_id: int = 0, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every piece of ``docs(doc_id, text, ...)`` with its sequence and its place there.

    NULL and empty texts are one end token. Repeated rows are packed as often as they occur;
    a NULL doc_id stays NULL. ``with_ids`` adds the token ids: grouped by sequence_id and
    ordered by offset they are the training sequences.
    """
    pieces = stored(spark, token_pieces(docs, vocabulary, end_id, capacity, with_ids), "pieces")
    return pieces.join(pack(spark, pieces, capacity), ["item", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed_documents(spark, load(spark, base, "documents"))
