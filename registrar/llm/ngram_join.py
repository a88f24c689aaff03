"""Near-duplicate texts by the Jaccard similarity of their word n-gram sets.

The join is exact. It uses these steps:

1. Each text becomes the set of its distinct n-grams (64-bit hashes). Texts with equal sets
   form one class, and only the smallest id of a class goes on.
2. A fixed table of counts over all texts orders n-grams rare-first. Two sets of the wanted
   similarity share an n-gram among the first few of each (its prefix).
3. Prefix n-grams held by several classes give candidates. First each class is paired only
   with the smallest and largest id of its n-gram, which joins whole groups of near copies
   with a number of pairs in proportion to the group. Then classes that are still in
   different components are paired with each other, under length and positional filters.
4. A suffix filter compares small histograms of the two sets, and what is left is verified
   once per pair on the whole sets.

Pairs within a component that is already joined cannot change a component, so they are never
made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import tokens
from registrar.llm.components import connected_components
from registrar.llm.storage import save
from registrar.llm.sums import array_parts, sum_arrays

#: Cells of the count table. Its size is fixed, so it can be sent to every task.
CELL_BITS = 20
HISTOGRAM = 64
#: Buckets of the filter that keeps only texts of candidate pairs; also of fixed size.
ID_BUCKETS = 1 << 20
_CHUNKS = 256


def _gram_sets(block: pa.RecordBatch, text: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, and the offsets of the texts."""
    words = tokens.find_words(block.column(text))
    hashes = tokens.span_hashes(words.data, words.starts, words.ends)
    owner, grams = tokens.ngrams(hashes, words.first, n, short_whole=True)
    order = np.lexsort((grams, owner))
    owner, grams = owner[order], grams[order]
    new = np.ones(owner.size, bool)
    new[1:] = (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1])
    owner, grams = owner[new], grams[new]
    return grams, np.searchsorted(owner, np.arange(block.num_rows + 1))


def rarity_table(docs: DataFrame, text: str, n: int) -> np.ndarray:
    """Rank of each cell of n-gram hashes: the number of texts' n-grams that fall into it, on
    a logarithmic scale. All texts are counted."""
    cells = 1 << CELL_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for block in tokens.blocks(batches, text):
            grams, _ = _gram_sets(block, text, n)
            total += np.bincount(grams >> np.uint64(64 - CELL_BITS), minlength=cells)
        yield array_parts(total.reshape(_CHUNKS, -1))

    total = np.zeros((_CHUNKS, cells // _CHUNKS), np.int64)
    for part, counts in sum_arrays(docs.select(text).mapInArrow(count, "part int, total binary"), np.int64).items():
        total[part] = counts
    return np.minimum(255, np.round(8 * np.log2(1 + total.ravel()))).astype(np.uint8)


def _signatures(docs: DataFrame, n: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """Per text: set size, two hashes of the set, its histogram and its rare-first prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for block in tokens.blocks(batches, "text"):
            grams, offsets = _gram_sets(block, "text", n)
            size = np.diff(offsets)
            owner = np.repeat(np.arange(size.size), size)
            keys = []
            for salt in (1, 2):
                sums = np.zeros(grams.size + 1, np.uint64)
                np.cumsum(tokens.mix(grams + np.uint64(salt)), out=sums[1:])
                keys.append(tokens.signed(sums[offsets[1:]] - sums[offsets[:-1]]))
            spread = np.bincount(owner * HISTOGRAM + (grams % np.uint64(HISTOGRAM)).astype(np.int64),
                                 minlength=size.size * HISTOGRAM)
            order = np.lexsort((grams, table[grams >> np.uint64(64 - CELL_BITS)], owner))
            place = np.arange(grams.size) - offsets[owner]
            length = size - (percent * size + 99) // 100 + 1
            first = grams[order][place < length[owner]]
            ends = np.concatenate([[0], np.cumsum(np.where(size > 0, length, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(size.astype(np.int64)), *keys,
                 tokens.binaries(np.minimum(spread, 255).astype(np.uint8),
                                 np.arange(size.size + 1) * HISTOGRAM),
                 pa.ListArray.from_arrays(pa.array(ends), tokens.signed(first))],
                ["id", "n_shingles", "key1", "key2", "histogram", "prefix"])

    return docs.mapInArrow(sign, "id long, n_shingles long, key1 long, key2 long, histogram binary, "
                                 "prefix array<long>")


def _suffix_filter(pairs: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose histograms allow the wanted similarity: sets differ in at least as
    many members as their histograms do."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                a, b = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint8)
                        .reshape(-1, HISTOGRAM).astype(np.int64) for c in ("histogram_a", "histogram_b"))
                total = part.column("n_a").to_numpy() + part.column("n_b").to_numpy()
                differ = np.abs(a - b).sum(axis=1)
                # |A and B| = (total - differ) / 2 at most, |A or B| = (total + differ) / 2 at least
                keep = 100 * (total - differ) >= percent * (total + differ)
                yield part.select(["a", "b"]).filter(pa.array(keep))

    return pairs.mapInArrow(near, "a long, b long")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose whole sets have the wanted similarity."""
    about = classes.select("id", "n_shingles", "histogram")
    near = (pairs.join(about.toDF("a", "n_a", "histogram_a"), "a")
            .join(about.toDF("b", "n_b", "histogram_b"), "b")
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    near = save(_suffix_filter(near, percent), "pairs")
    bucket = F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).cast("int")
    ids = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = np.zeros(ID_BUCKETS, bool)
    wanted[[r[0] for r in ids.select(bucket).distinct().collect()]] = True
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(wanted.value).astype(bool)
        kept = (b.filter(pa.array(table[b.column("bucket").to_numpy()])) for b in batches)
        for block in tokens.blocks(kept, "text"):
            grams, offsets = _gram_sets(block, "text", n)
            yield pa.RecordBatch.from_arrays([block.column("id"), tokens.binaries(grams, offsets)],
                                             ["id", "grams"])

    sets = docs.where("id IS NOT NULL").withColumn("bucket", bucket).mapInArrow(whole_sets, "id long, grams binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            columns = batch.column("grams_a"), batch.column("grams_b")
            for i in range(batch.num_rows):
                a, b = (np.frombuffer(c[i].as_buffer(), np.uint64) for c in columns)
                both = np.intersect1d(a, b, assume_unique=True).size
                keep[i] = 100 * both >= percent * (a.size + b.size - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return save(near.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
                .mapInArrow(compare, "a long, b long").distinct(), "links")


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          n: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked, directly or through others, by similar n-gram sets.

    Words are runs of bytes other than space and tab to carriage return; ``A-Z`` count as
    lower-case. Two texts are linked when ``100 * |A and B| >= percent * |A or B|`` for their
    sets of distinct ``n``-word shingles. A text of fewer words has its whole sequence as its
    only shingle.

    Returns one row per input row: the id, n_shingles (set size), component_id (the smallest
    id reachable by links, itself included). A null or blank text has no shingles and is
    linked with nothing. Rows that share an id are one document; a null id keeps a null
    component and links nothing. Other columns are ignored. An empty table gives no rows.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = save(_signatures(docs, n, percent, rarity_table(docs, "text", n)), "signatures")
    groups = (signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("key1", "key2")
              .agg(F.min("id").alias("class")))
    classes = signed.join(groups.withColumnRenamed("class", "id"), ["id", "key1", "key2"], "left_semi")

    grams = classes.select("id", "n_shingles", F.posexplode("prefix").alias("place", "gram"))
    ends = (grams.groupBy("gram").agg(F.min("id").alias("low"), F.max("id").alias("high"))
            .where("low < high"))
    shared = save(grams.join(ends, "gram"), "prefixes")
    stars = save(shared.select("id", F.explode(F.array("low", "high")).alias("other")).where("id != other")
                 .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct(),
                 "pairs")
    links = _verified(stars, classes, docs, n, percent)

    joined = connected_components(links)
    placed = (shared.drop("low", "high").join(joined, F.col("id") == F.col("node"), "left")
              .select("gram", "id", "n_shingles", "place", F.coalesce("component", "id").alias("part")))
    mixed = (placed.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low < high").select("gram"))
    placed = save(placed.join(mixed, "gram"), "prefixes")
    left, right = (placed.select("gram", *[F.col(c).alias(f"{c}_{side}") for c in placed.columns[1:]])
                   for side in "ab")
    rest_a = F.col("n_shingles_a") - F.col("place_a")
    rest_b = F.col("n_shingles_b") - F.col("place_b")
    both = F.col("n_shingles_a") + F.col("n_shingles_b")
    others = (left.join(right, "gram").where(
        (F.col("part_a") < F.col("part_b"))
        & (100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
        & ((100 + percent) * F.least(rest_a, rest_b) >= percent * both))
        .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
        .join(stars, ["a", "b"], "left_anti"))
    links = links.union(_verified(others, classes, docs, n, percent))

    parts = connected_components(links)
    groups = (groups.join(parts, F.col("class") == F.col("node"), "left")
              .select("key1", "key2", F.coalesce("component", "class").alias("component_id")))
    return (signed.join(groups, ["key1", "key2"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id"))
                    .otherwise(F.col("id")).alias("component_id")))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of ``documents`` by four-word shingles and a similarity of 0.85 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{source}/documents.parquet"), n=4, percent=85)
