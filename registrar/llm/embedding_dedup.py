"""Near-duplicate vectors by cosine, compared block by block.

Vectors are packed into blocks of rows, and every pair of blocks is compared once. The blocks are
written once and read again for each comparison, so that only the time grows with the square of the
vectors, not what is written or sent.

Within a pair of blocks most pairs of vectors are ruled out by a short product: vectors are scaled to
length 1 and rotated to their principal components, which changes no cosine but puts most of each
product into the leading dimensions. The lengths of what remains of both vectors bound the rest. The
pairs that are left are decided on the vectors themselves.

A pair of blocks returns link counts and one link per vector to its group, not all pairs, so the
output stays in proportion to the vectors even where thousands are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.components import connected_components
from registrar.llm.storage import save
from registrar.llm.sums import array_parts, sum_arrays

BLOCK_ROWS = 2048
#: Dimensions of the short product.
LEADING = 24
#: Room for the rounding of the short product, which is made in single precision.
SLACK = 1e-5
#: Pairs decided at once.
PAIRS = 1 << 16


def _units(values: np.ndarray) -> np.ndarray:
    """Rows of numbers as doubles, scaled to length 1."""
    values = values.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of numbers, all lists of one size."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthogonal axes, the ones of largest spread first, of the unit vectors of all rows."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                units = _units(_matrix(batch.column("vector")))
                total = units.T @ units + (0 if total is None else total)
        if total is not None:
            yield array_parts(total)

    found = sum_arrays(vectors.select("vector").mapInArrow(products, "part int, total binary"))
    size = max((row.size for row in found.values()), default=0)
    matrix = np.zeros((size, size))
    for i, row in found.items():
        matrix[i] = row
    return np.linalg.eigh((matrix + matrix.T) / 2)[1][:, ::-1]


def short_rows(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The leading components of unit vectors, then the length of the rest, in single precision. The
    product of two such rows is at least the cosine, but for rounding."""
    turned = units @ axes
    rest = np.sqrt(np.einsum("ij,ij->i", turned[:, LEADING:], turned[:, LEADING:]))
    return np.column_stack([turned[:, :LEADING], rest]).astype(np.float32)


def near_pairs(a: np.ndarray, b: np.ndarray, short_a: np.ndarray, short_b: np.ndarray, threshold: float,
               above_diagonal: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (in a, in b) of all pairs of unit vectors with a product >= threshold, given their
    ``short_rows``. With ``above_diagonal``, a is b and each pair is returned once."""
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(a), 256):
        near = np.flatnonzero(short_a[start:start + 256] @ short_b.T >= threshold - SLACK)
        for part in range(0, near.size, PAIRS):
            i, j = np.divmod(near[part:part + PAIRS], len(b))
            i += start
            if above_diagonal:
                i, j = i[i < j], j[i < j]
            keep = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
            found_a.append(i[keep])
            found_b.append(j[keep])
    return np.concatenate(found_a), np.concatenate(found_b)


def _groups(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the smallest row that the links a-b reach."""
    label = np.arange(size)
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
    return label


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9) -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold`` (above 0), in double precision.

    Returns one row per input row: the id, n_links (other rows linked directly), component_id
    (the smallest id reachable by links, itself included) and kept (the id is its component).
    Vectors that are null, empty, all zero or hold null or non-finite numbers link with
    nothing, and so do vectors of different lengths. Rows sharing an id count as one node with
    the links of all of them; a null id keeps a null component. Other columns are ignored.
    """
    kind = "float" if dict(vectors.dtypes)[vector_col] == "array<float>" else "double"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast(f"array<{kind}>").alias("vector"))
    sound = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    rows = save(rows.withColumn("vector", F.when(sound, F.col("vector"))), "vectors")
    same = save(rows.where("vector IS NOT NULL").groupBy("vector")
                .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    count, size = same.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    padded = same.select("id", "copies", F.size("vector").alias("length"), F.concat(
        "vector", F.array_repeat(F.lit(0.0).cast(kind), F.lit(size or 0) - F.size("vector"))).alias("vector"))
    axes = principal_axes(padded)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                packed = [batch.column(c).to_numpy() for c in ("id", "copies", "length")] + [_matrix(batch.column("vector"))]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in packed],
                                                 ["ids", "copies", "lengths", "vectors"])

    blocks = save(padded.repartition(max(1, -(-count // (2 * BLOCK_ROWS))))
                  .mapInArrow(pack, "ids binary, copies binary, lengths binary, vectors binary")
                  .withColumn("block", F.monotonically_increasing_id()), "vectors")
    others = blocks.select([F.col(c).alias(f"other_{c}") for c in blocks.columns])
    pairs = blocks.join(others.hint("shuffle_replicate_nl"), F.col("block") <= F.col("other_block"))

    def unpack(row: dict, side: str) -> tuple[np.ndarray, ...]:
        ids, copies = (np.frombuffer(row[side + c], np.int64) for c in ("ids", "copies"))
        vectors = np.frombuffer(row[side + "vectors"], np.float32 if kind == "float" else np.float64)
        units = _units(vectors.reshape(ids.size, -1))
        return ids, copies, np.frombuffer(row[side + "lengths"], np.int32), units, short_rows(units, axes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = None, ()
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                if row["block"] != number:  # the same block comes with many others in a row
                    number, block = row["block"], unpack(row, "")
                other = unpack(row, "other_")
                a, b = near_pairs(block[3], other[3], block[4], other[4], threshold, number == row["other_block"])
                if number == row["other_block"]:
                    ids, copies, length = block[:3]
                else:
                    ids, copies, length = (np.concatenate(both) for both in zip(block[:3], other[:3]))
                    b = b + block[0].size
                a, b = a[length[a] == length[b]], b[length[a] == length[b]]
                links = (np.bincount(a, copies[b], ids.size) + np.bincount(b, copies[a], ids.size)).astype(np.int64)
                group, linked = _groups(ids.size, a, b), links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[linked], links[linked], ids[group[linked]])], ["id", "links", "other"])

    links = save(pairs.mapInArrow(compare, "id long, links long, other long"), "links")
    parts = connected_components(links.select("id", "other"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (same.join(counts, "id", "left").join(parts, F.col("id") == F.col("node"), "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(found, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Links and groups of all ``embeddings`` with a cosine of 0.9 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{source}/embeddings.parquet"))
