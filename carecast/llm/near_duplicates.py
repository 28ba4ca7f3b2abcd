"""Near-duplicate documents: MinHash banding, signature checks, exact confirmation, components.

Documents with equal shingle sets are one class from the start, so copies cost no
comparisons. Classes that share a band of minima are joined to the smallest class of that
band, and the components of these stars are families: any two similar classes are in one
family. Inside a family, signatures rule out dissimilar classes and the full shingle sets
decide about the rest. Only links that join two groups are kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecast.llm.components import connected_components
from carecast.llm.frames import WordCache, read_table, stored

SHINGLE_WORDS = 5
BANDS, ROWS = 25, 5
SIMILAR_PERCENT = 85
# Five standard deviations of the signature estimate below the threshold.
SIGNATURE_SLACK = 5 * (0.85 * 0.15 / (BANDS * ROWS)) ** 0.5
BLOCK_SHINGLES = 2_000_000
MIX = np.uint64(0xBF58476D1CE4E5B9)
STEP = np.uint64(0x9E3779B97F4A7C15)


def _universal_hashes() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(7).integers(0, 2 ** 63, (2, BANDS * ROWS), dtype=np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1]


FACTORS, SHIFTS = _universal_hashes()


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * MIX
    return h ^ (h >> np.uint64(31))


class Shingler:
    """Sets of hashed word shingles; A-Z count as a-z, and only ASCII white space separates words."""

    def __init__(self):
        self.words = WordCache(xxhash.xxh3_64_intdigest)

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct 64-bit shingle hashes; a text with fewer words is one shingle."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        self.words.trim()
        h = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        width = min(SHINGLE_WORDS, len(h))
        if not width:
            return h
        out = np.full(len(h) - width + 1, width, np.uint64)
        for i in range(width):
            out = out * STEP + h[i:i + len(out)]
        return np.unique(_mixed(out))


def minima(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each universal hash over a non-empty set."""
    out = np.full(len(FACTORS), 2 ** 32 - 1, np.uint32)
    for i in range(0, len(shingles), 2048):
        hashed = (shingles[i:i + 2048, None] * FACTORS + SHIFTS) >> np.uint64(32)
        np.minimum(out, hashed.min(0).astype(np.uint32), out=out)
    return out


def set_id(shingles: np.ndarray) -> int:
    """Signed 64-bit name of a shingle set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2 ** 63


def signatures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): text hash, set size, set name (null if empty), band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        number = np.arange(BANDS, dtype=np.uint64)
        for b in batches:
            sizes, names, bands = [], [], []
            for text in b.column("text").to_pylist():
                s = shingler.shingles(text)
                sizes.append(len(s))
                names.append(set_id(s) if len(s) else None)
                key = number.copy()
                for column in minima(s).reshape(BANDS, ROWS).T.astype(np.uint64) if len(s) else ():
                    key = _mixed(key * STEP + column)
                bands.append(key.view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("text_key"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "text_key", "n_shingles", "set_id", "bands"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        sign, "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>")


def _links(sets: list[np.ndarray], names: np.ndarray, second: np.ndarray | None) -> list[tuple[int, int]]:
    """Links that join groups of similar sets.

    With ``second`` (a flag per set) only pairs between flagged and other sets are compared.
    """
    marks = np.stack([minima(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        rest = slice(i + 1, None)
        open_ = (group[rest] != group[i]) & (100 * np.minimum(sizes[rest], sizes[i])
                                             >= SIMILAR_PERCENT * np.maximum(sizes[rest], sizes[i]))
        if second is not None:
            open_ &= second[rest] != second[i]
        near = np.flatnonzero(open_) + i + 1
        alike = (marks[near] == marks[i]).mean(1)
        near = near[alike >= SIMILAR_PERCENT / 100 - SIGNATURE_SLACK]
        for j in near:
            if group[j] == group[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= SIMILAR_PERCENT * (sizes[i] + sizes[j] - shared):
                links.append((int(names[i]), int(names[j])))
                group[group == group[j]] = group[i]
    return links


def _confirmed_links(docs: DataFrame, classes: DataFrame, families: DataFrame) -> DataFrame:
    """Links between classes of one family, confirmed on full shingle sets.

    A family too large for one task is cut into blocks, and each pair of blocks is a task.
    """
    members = classes.join(families.withColumnRenamed("node", "set_id"), "set_id")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    member = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    # texts without an id go by their hash; copies of one are the same text
    nameless = (docs.where("doc_id is null").groupBy(F.xxhash64("text").alias("text_of"))
                .agg(F.first("text").alias("text")))
    named = docs.where("doc_id is not null").select(F.col("doc_id").alias("text_of"), "text")
    texts = member.join(named.union(nameless), "text_of")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(other, F.col("block")).alias("low"),
                                               F.greatest(other, F.col("block")).alias("high")))
    spread = texts.select("component", "set_id", "block", "text", F.explode(pairs).alias("pair"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        shingler, found = Shingler(), {}
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        for name, block, text in zip(rows["set_id"], rows["block"], rows["text"], strict=True):
            s = shingler.shingles(text)
            # an id or hash may stand for several texts; only the class's own text counts
            if len(s) and set_id(s) == name:
                found[name] = block, s
        if len(found) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        order = sorted(found)
        second = np.array([found[n][0] == high for n in order]) if low != high else None
        links = _links([found[n][1] for n in order], np.array(order), second)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (spread.select("component", "set_id", "block", "text", "pair.low", "pair.high")
            .groupBy("component", "low", "high").applyInPandas(link, "a long, b long"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``group`` and ``component_id`` for every row of ``docs``.

    ``docs`` has a long ``doc_id`` and a ``text``; ``text_key`` is the text's hash. ``group``
    names a set of linked documents and is null for one without words, which is alone.
    ``component_id`` is the smallest id in the group, null if no row in it has one. A row
    without an id is grouped with the documents that have its shingle set, and with their links.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(signatures(docs), "signatures")
    classes = stored(signed.where("set_id is not null").groupBy("set_id")
                     .agg(F.min("doc_id").alias("example"), F.coalesce(F.min("doc_id"), F.min("text_key")).alias("text_of"),
                          F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "shingle-sets")
    banded = classes.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = banded.join(shared, "band").where("set_id != hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    families = connected_components(stars)
    linked = connected_components(_confirmed_links(docs, classes.drop("bands"), families))
    grouped = (classes.select("set_id", "example").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("set_id", "example", F.coalesce("component", "set_id").alias("group")))
    names = grouped.groupBy("group").agg(F.min("example").alias("component_id"))
    return (signed.select("doc_id", "text_key", "n_shingles", "set_id")
            .join(grouped.join(names, "group").select("set_id", "group", "component_id"), "set_id", "left")
            .select("doc_id", "text_key", "n_shingles", "group",
                    F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows without an id come last, ties go to the smaller text hash. Documents without words all stay.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("first")
    stay = (near_duplicate_groups(docs).where("group is not null").groupBy("group").agg(first)
            .select(F.col("first.doc_id").alias("stay_id"), F.col("first.text_key").alias("stay_key"),
                    F.lit(True).alias("stays")))
    wordless = F.coalesce(~F.col("doc.text").rlike(r"[^ \t-\r]"), F.lit(True))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("text_key"))
    same = F.col("doc.doc_id").cast("long").eqNullSafe(F.col("stay_id")) & (F.col("text_key") == F.col("stay_key"))
    # exact repeated rows match together; one of them is enough
    copy = F.row_number().over(Window.partitionBy("stay_id", "stay_key").orderBy(F.xxhash64("doc")))
    matched = rows.join(stay, same).select("doc", copy.alias("copy")).where("copy = 1").select("doc.*")
    return matched.union(rows.where(wordless).select("doc.*"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
