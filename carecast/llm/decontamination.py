"""Benchmark passages in documents, found by a prefix-filtered join on word shingles.

Benchmark items are cut into windows of ten words, a shorter item is one window. A document
can only hold a window if it holds each of its shingles, so the join needs one shingle per
window: the one that fewest places in the documents have. Where that shingle stands tells
where the window would begin; what would start before or end after the document is left out
by position and length, and the rest is compared word by word.

Documents are read once. A table of flags for all benchmark shingles picks the few places worth
storing, each with the words around it, so neither texts nor common shingles are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.llm.frames import read_table, stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
OTHER_ASCII = "".join(c for c in map(chr, range(128)) if not c.isalnum())
# Entries of the table for each benchmark shingle, and at most (16 MB).
ENTRIES_PER_SHINGLE, MOST_ENTRIES = 16, 2 ** 24
BLOCK_ENTRIES = 4096


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and any characters beyond ASCII; only A-Z are lower-cased."""
    plain = F.translate(text, OTHER_ASCII + string.ascii_uppercase, " " * len(OTHER_ASCII) + string.ascii_lowercase)
    return F.array_remove(F.split(plain, " "), "")


def _starts(count: Column) -> Column:
    """1 to ``count``, or nothing."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingle(hashes: Column, start: Column, width: int) -> Column:
    """Hash of ``width`` words from ``start``, of fewer where they end: hashing passes over nulls."""
    return F.xxhash64(*[F.get(hashes, start + i) for i in range(-1, width - 1)])


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(``item_id``, ``window``) for every run of ``window`` words of each item; nothing for items without words."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = _starts(F.greatest(F.size("words") - window + 1, F.lit(1)))
    return words.select("item_id", "words", F.explode(starts).alias("at")).select(
        "item_id", F.slice("words", F.col("at"), window).alias("window"))


def window_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """(``window``, ``offset`` from 1, ``width``, ``token``) for the shingles of each distinct window."""
    width = F.least(F.size("window"), F.lit(shingle))
    return (windows.select("window").distinct()
            .select("window", _hashes(F.col("window")).alias("hashes"), width.alias("width"))
            .select("window", "hashes", "width", F.explode(_starts(F.size("window") - F.col("width") + 1)).alias("offset"))
            .select("window", "width", "offset", _shingle(F.col("hashes"), F.col("offset"), shingle).alias("token")))


def _entries(token: Column, size: int) -> list[Column]:
    """The two entries that stand for a shingle in a table of ``size``."""
    return [F.pmod(t, F.lit(size).cast("long")) for t in (token, F.shiftright(token, 32))]


def shingle_table(tokens: DataFrame, size: int) -> DataFrame:
    """One row with ``size`` flags, of which the entries of all ``tokens`` are set."""
    filled = tokens.select(F.explode(F.array(*_entries(F.col("token"), size))).alias("id")).distinct()
    every = tokens.sparkSession.range(size).join(filled.withColumn("flag", F.lit(True)), "id", "left")

    def in_order(key: str, value: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(key, value))).getField(value)

    blocks = (every.select("id", F.coalesce("flag", F.lit(False)).alias("flag"))
              .groupBy(F.floor(F.col("id") / BLOCK_ENTRIES).alias("block")).agg(in_order("id", "flag").alias("flags")))
    return blocks.agg(F.flatten(in_order("block", "flags")).alias("table"))


def _places(words: Column, hashes: Column, table: Column, size: int, widths: list[int], window: int,
            shingle: int) -> Column:
    """Places in a document whose shingle may be a benchmark shingle, with the words that a window there could cover."""
    def known(token: Column) -> Column:
        first, second = (F.get(table, entry.cast("int")) for entry in _entries(token, size))
        return first & second

    def of_width(width: int) -> Column:
        reach = window - shingle if width == shingle else 0
        found = F.filter(_starts(F.size(words) - width + 1), lambda at: known(_shingle(hashes, at, width)))

        def place(at: Column) -> Column:
            first = F.greatest(at - reach, F.lit(1))
            return F.struct(at.alias("at"), _shingle(hashes, at, width).alias("token"), first.alias("first"),
                            F.slice(words, first, at - first + width + reach).alias("around"))
        return F.transform(found, place)

    return F.flatten(F.array(*map(of_width, widths)))


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                   shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Benchmark words in every row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored. A word is hit if it lies in a run that equals a window of an item. ``item_ids`` lists
    the items with such windows as sorted text. Null texts have no words; items with equal ids
    count as one, and those without an id mark words but are not listed. Repeated documents
    have a result each.
    """
    spark = docs.sparkSession
    windows = stored(item_windows(items, window), "item-windows")
    shingles = stored(window_shingles(windows, shingle), "window-shingles")
    tokens = shingles.select("token").distinct()
    widths = sorted(r["width"] for r in shingles.select("width").distinct().collect())
    if not widths:
        return docs.select("doc_id", F.coalesce(F.size(words_of(F.col("text"))), F.lit(0)).cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"))
    size = BLOCK_ENTRIES
    while size < MOST_ENTRIES and size < ENTRIES_PER_SHINGLE * tokens.count():
        size *= 2
    table = stored(shingle_table(tokens, size), "shingle-table").scalar()

    # a lambda's argument is worked out once per document, not anew for every place
    text = F.array(F.struct(words_of(F.coalesce("text", F.lit(""))).alias("words"), "table"))
    hashed = F.transform(text, lambda t: F.struct(t["words"].alias("words"), _hashes(t["words"]).alias("hashes"),
                                                  t["table"].alias("table")))
    scan = F.transform(hashed, lambda t: F.struct(
        F.size(t["words"]).alias("n_words"),
        _places(t["words"], t["hashes"], t["table"], size, widths, window, shingle).alias("places")))
    scanned = stored(docs.select("doc_id", "text", table.alias("table")).select("doc_id", F.explode(scan).alias("scan"))
                     .select(F.monotonically_increasing_id().alias("row"), "doc_id", "scan.*"), "shingle-places")

    places = scanned.select("row", "n_words", F.inline("places"))
    seen = places.groupBy("token").agg(F.count(F.lit(1)).alias("seen"))
    # a window with a shingle that no document has cannot occur
    ordered = shingles.join(seen, "token", "left").withColumn("seen", F.coalesce("seen", F.lit(0)))
    rarest = stored(ordered.groupBy("window").agg(F.min(F.struct("seen", "offset", "token")).alias("rarest"))
                    .where("rarest.seen > 0")
                    .select(F.monotonically_increasing_id().alias("number"), "window", "rarest.offset", "rarest.token"),
                    "rarest-shingles")

    start, length = F.col("at") - F.col("offset") + 1, F.size("window")
    found = stored(places.join(rarest, "token")
                   .where((start >= 1) & (start + length - 1 <= F.col("n_words")))
                   .where(F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)), length) == F.col("window"))
                   .select("row", "number", start.alias("start"), (start + length).alias("end")), "window-places")

    # words covered by overlapping windows count once
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.col("end") - F.greatest("start", F.coalesce("before", F.lit(0)))
    hits = (found.select("row", "start", "end").distinct().withColumn("before", before)
            .groupBy("row").agg(F.sum(F.greatest(fresh, F.lit(0))).alias("n_hit")))
    holders = windows.join(rarest, "window").select("number", F.col("item_id").cast("string").alias("item_id")).distinct()
    listed = (found.select("row", "number").distinct().join(holders, "number")
              .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return (scanned.select("row", "doc_id", "n_words").join(hits, "row", "left").join(listed, "row", "left")
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from which."""
    found = benchmark_hits(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
