"""Packing token sequences of a fixed length from whole documents, planned on the length histogram."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tokenizing import encoded_texts
from strata.sources.paths import materialize

# Pieces of one length are ranked in this many groups, so that a length shared by many
# documents (copies, or full-length pieces) is not ranked in one task.
RANK_GROUPS = 256


def token_pieces(docs: DataFrame, tokenizer: str, size: int, id_column: str = "doc_id",
                 text_column: str = "text", end_id: int = 0) -> DataFrame:
    """Cut each document's token ids, closed by `end_id`, into pieces of at most `size` ids.

    The tokenizer must lower-case words and drop white space.  Returns one row per piece: the id column, `piece`,
    `start`, `length` and `ids_crc32`, the checksum of its ids as little-endian unsigned
    32-bit integers.  A null text is an empty one: a single piece holding `end_id`.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, start, length, checksum = [], [], [], [], []
            for at, ids in enumerate(encoded_texts(tokenizer, batch.column(1).to_pylist())):
                ids += end
                for n, first in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[first:first + 4 * size]
                    row.append(at)
                    piece.append(n)
                    start.append(first // 4)
                    length.append(len(part) // 4)
                    checksum.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(checksum, pa.int64())],
                names=["id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        cut, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    ).withColumnRenamed("id", id_column)


def plan_slots(counts: Mapping[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a length histogram.

    Pieces of one length are alike, so whole ranges of sequences with equal free room are
    filled at once: the work depends on the number of lengths, not of pieces.  Each slot row
    (length, first_rank, last_rank, first_sequence, per_sequence, offset) tells that the pieces
    of this length with ranks first_rank..last_rank go to consecutive sequences from
    first_sequence, per_sequence in each, the first of them at `offset`.
    """
    # Free room -> ranges of sequences (first, count) that have exactly this room left.
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        open_rooms = sorted(r for r, ranges in room.items() if r >= length and ranges)
        for free in [*open_rooms, None]:
            per = (free if free is not None else size) // length
            # Rooms that this length leaves behind are too small for it, so each is visited once.
            while left:
                if free is None:
                    first, n = sequences, -(-left // per)
                    sequences += n
                elif room[free]:
                    first, n = room[free].pop()
                else:
                    break
                total = size if free is None else free
                take = min(left, n * per)
                whole, rest = divmod(take, per)
                slots.append((length, rank, rank + take - 1, first, per, size - total))
                if whole:
                    room[total - per * length].append((first, whole))
                if rest:
                    room[total - rest * length].append((first + whole, 1))
                used = whole + (1 if rest else 0)
                if used < n:
                    room[free].append((first + used, n - used))
                left -= take
                rank += take
            if not left:
                break
    return slots


def pack_documents(docs: DataFrame, tokenizer: str, size: int, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most `size` tokens.

    Only documents longer than `size` are cut.  The plan comes from the histogram of piece
    lengths (at most `size` rows on the driver); every piece then finds its slot by its rank
    within its length.  Returns the rows of `token_pieces` with `sequence_id` (from 0) and
    `offset`, the place in the sequence, without gaps from 0.

    Null and empty texts are pieces of one token; repeated rows are packed each; pieces of
    equal length are ranked by id and piece, and ties among repeated rows are equal rows; an
    empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, tokenizer, size, id_column, text_column)
                         .withColumn("rank_group", F.pmod(F.xxhash64(id_column, "piece"), F.lit(RANK_GROUPS))))
    cells = materialize(pieces.groupBy("length", "rank_group").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in cells.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        plan_slots(counts, size),
        "length bigint, first_rank bigint, last_rank bigint, first_sequence bigint, per_sequence bigint, base bigint")

    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("length", "rank_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "rank_group").orderBy(id_column, "piece")
    ranked = (pieces.withColumn("rank", F.row_number().over(within) - 1)
              .join(starts, ["length", "rank_group"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    # The slot table depends on `size` alone, however many documents there are.
    place = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"])
                       & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))).select(
        id_column, "piece", "start", ranked["length"], "ids_crc32",
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("base") + place % F.col("per_sequence") * ranked["length"]).alias("offset"))
