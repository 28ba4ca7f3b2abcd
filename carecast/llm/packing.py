"""Best-fit packing of tokenised documents into sequences of fixed capacity.

The plan is made over the histogram of piece lengths, not over documents: best fit,
longest first, places all pieces of one length at a time. Each placement covers a range
of ranks within its length, so documents find their place by joining on length and rank.
The histogram has at most ``capacity`` rows and the plan depends on it alone, however
many documents there are.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.llm.frames import read_table, stored
from carecast.llm.vocabulary import ENGLISH_RANKS, encoding, token_ids, vocabulary_path

SEQUENCE_TOKENS = 2048
END_OF_TEXT = bytes(4)
# In a text this is one token, the first id after the ranks.
SPECIAL = "<|endoftext|>"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLAN = "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, first_offset long"


def token_bytes(path: str, text: str) -> bytes:
    """Token ids of a whole text as little-endian 32-bit integers."""
    special = struct.pack("<I", encoding(path).n_vocab)
    ids = [token_ids(path, part) for part in text.split(SPECIAL)]
    return special.join(struct.pack(f"<{len(i)}I", *i) for i in ids)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first one if need be."""
    first = length % capacity or capacity
    return [(0, first)] + [(s, capacity) for s in range(first, length, capacity)]


def token_pieces(docs: DataFrame, path: str, capacity: int) -> DataFrame:
    """Pieces of every document's tokens with the closing id 0; a null text counts as empty."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist(), strict=True):
                ids = token_bytes(path, text or "") + END_OF_TEXT
                rows += [(doc, i, start, n, zlib.crc32(ids[4 * start:4 * (start + n)]))
                         for i, (start, n) in enumerate(cut(len(ids) // 4, capacity))]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[tuple]:
    """Places for all pieces, as rows of ``PLAN``.

    Rank r of a length, with ``first_rank <= r < last_rank``, goes to sequence
    ``first_sequence + (r - first_rank) // per_sequence``, behind ``(r - first_rank) %
    per_sequence`` pieces of its length that start at ``first_offset``. Open sequences
    are kept as ranges with equal room, so the work depends on the lengths, not on counts.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first sequence, count)
    plan, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        fit = length
        while left:
            while fit < capacity and not room[fit]:
                fit += 1
            if room[fit]:
                first, count = room[fit].pop()
            else:
                first, count = sequences, -(-left // (capacity // length))
                sequences += count
            each = fit // length
            used = min(count, -(-left // each))
            if used < count:
                room[fit].append((first + used, count - used))
            placed = min(left, used * each)
            plan.append((length, rank, rank + placed, first, each, capacity - fit))
            full, extra = divmod(placed, each)
            if full:
                room[fit - each * length].append((first, full))
            if extra:
                room[fit - extra * length].append((first + full, 1))
            left, rank = left - placed, rank + placed
    return plan


def pack(pieces: DataFrame, capacity: int, buckets: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (a frame that gives the same rows each time).

    Ranks within a length are counted in ``buckets`` by document, so a length that a large
    share of all pieces has is spread over as many tasks.
    """
    spark = pieces.sparkSession
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    counts = bucketed.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")
    firsts = counts.select("length", "bucket", before.alias("before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_best_fit(histogram, capacity), PLAN)
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    # both tables are bounded: lengths up to the capacity, times buckets or ranges of the plan
    ranked = (bucketed.withColumn("row", F.row_number().over(within) - 1).join(F.broadcast(firsts), ["length", "bucket"])
              .withColumn("rank", F.col("before") + F.col("row")))
    at = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan.withColumnRenamed("length", "planned")),
                        (F.col("length") == F.col("planned")) & F.col("rank").between(F.col("first_rank"),
                                                                                      F.col("last_rank") - 1))
            .select(*pieces.columns, (F.col("first_sequence") + F.floor(at / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + at % F.col("per_sequence") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise, cut and pack documents (columns ``doc_id``, ``text``); one row per piece."""
    return pack(stored(token_pieces(docs, path, capacity), "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"), vocabulary_path(ENGLISH_RANKS, tokenizer_dir))
