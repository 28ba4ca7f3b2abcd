"""Sharding along a Hilbert curve through several metadata dimensions.

Each dimension is quantised to a few bits, the bits give a position on the curve, and the
sorted rows are cut into runs of equal count. Rows close in all dimensions end up in the
same shard, so filters on any of them skip most files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.llm.frames import read_table, stored

BITS = 5
SHARDS = 24


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a cell with one coordinate (0 to 2^bits - 1) per dimension.

    Coordinates are turned into the curve's transposed index by undoing the rotations
    from the highest bit down, then Gray-decoded and interleaved.
    """
    n = len(cells)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i"))
                      for b in range(bits - 1, 0, -1) for i in range(n)])

    def rotate(x: Column, step: Column) -> Column:
        low = step.q - 1
        inverted = x[step.i].bitwiseAND(step.q) != 0
        swapped = x[0].bitwiseXOR(x[step.i]).bitwiseAND(low)
        return F.transform(x, lambda v, k: F.when(inverted, F.when(k == 0, v.bitwiseXOR(low)).otherwise(v))
                           .when((k == 0) | (k == step.i), F.when(step.i == 0, v).otherwise(v.bitwiseXOR(swapped)))
                           .otherwise(v))

    def running_xor(x: Column) -> Column:
        return F.transform(x, lambda _, k: F.aggregate(F.slice(x, F.lit(1), k + 1), F.lit(0),
                                                       lambda a, v: a.bitwiseXOR(v)))

    def interleave(x: Column) -> Column:
        flips = F.aggregate(F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.lit(0),
                            lambda t, q: F.when(x[n - 1].bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
        places = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(i).alias("i"))
                           for b in range(bits - 1, -1, -1) for i in range(n)])
        return _let(flips, lambda t: F.aggregate(
            places, F.lit(0).cast("long"),
            lambda h, p: h * 2 + F.call_function("shiftright", x[p.i].bitwiseXOR(t), p.b).bitwiseAND(F.lit(1))))

    start = F.array(*[c.cast("int") for c in cells])
    return _let(running_xor(F.aggregate(steps, start, rotate)), interleave)


def text_cells(df: DataFrame, name: str, bits: int = BITS) -> Column:
    """Cell of a text by its place in the sorted column; equal texts share one, null comes first.

    Texts are counted, and the running count cuts them into cells of about equal size. A file's
    smallest and largest text thus say what it can hold. At most one text per cell reaches the
    Spark driver.
    """
    counts = df.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    counts = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "text-counts")
    parts = counts.groupBy("part").agg(F.sum("rows").alias("n"))
    starts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"),
                          F.sum("n").over(Window.partitionBy()).alias("total"))
    before = F.col("start") + F.sum("rows").over(Window.partitionBy("part").orderBy("value")) - F.col("rows")
    placed = counts.join(F.broadcast(starts), "part").select("value", "total", before.alias("before"))
    cuts = (placed.where("value is not null").groupBy(F.expr(f"before * {1 << bits} div total").cast("int").alias("cell"))
            .agg(F.min("value").alias("first")).orderBy("cell").collect())
    cell, reached = F.lit(0), 0
    for cut in cuts:
        cell += F.when(F.col(name) >= F.lit(cut["first"]), cut["cell"] - reached).otherwise(0)
        reached = cut["cell"]
    return cell


def quantile_cells(df: DataFrame, name: str, bits: int = BITS) -> Column:
    """Cell of a number by the table's quantiles; null falls into the lowest."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(F.percentile_approx(name, shares, 10_000)).first()[0] or []
    return sum((F.coalesce((F.col(name) > c).cast("int"), F.lit(0)) for c in cuts), F.lit(0))


def cut_into_shards(rows: DataFrame, curve: Column, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; shard sizes differ by one row at most.

    Rows are range-partitioned along the curve. Rows in one cell are spread by a hash of all
    their columns, so a cell that holds much of the table still fills many partitions, and the
    result does not depend on the input's files. Only equal rows go by their place in the input.
    """
    names = rows.columns
    order = ["curve", "spread", "source_place"]
    placed = (rows.select(F.struct(*names).alias("row"), curve.alias("curve"), F.xxhash64(*names).alias("spread"),
                          F.monotonically_increasing_id().alias("source_place"))
              .repartitionByRange(*order).sortWithinPartitions(*order).drop("source_place")
              .withColumn("place", F.monotonically_increasing_id()))
    placed = stored(placed, "curve-order")
    # the upper bits of ``place`` number the partition, the lower 33 the row in it
    part = F.call_function("shiftright", F.col("place"), F.lit(33)).alias("part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"),
                          F.sum("n").over(Window.partitionBy()).alias("total"))
    ranked = (placed.select("row", "place", part).join(F.broadcast(starts), "part")
              .withColumn("rank", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))))
    shard = ranked.withColumn("shard", F.expr(f"rank * {shards} div total"))
    return shard.select("row.*", F.col("shard").cast("int").alias("shard"),
                        (F.col("rank") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).alias("slot"))


def document_shards(spark: SparkSession, source_dir: str, shards: int = SHARDS) -> DataFrame:
    """All documents in shards of equal count, near in language, source and size."""
    docs = read_table(spark, source_dir, "documents")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    rows = docs.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                       text_cells(docs, "lang").alias("lang_cell"), text_cells(docs, "source").alias("source_cell"))
    curve = hilbert_index([F.col("lang_cell"), F.col("source_cell"), quantile_cells(rows, "size")])
    return cut_into_shards(rows, curve, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang_cell", "source_cell")
