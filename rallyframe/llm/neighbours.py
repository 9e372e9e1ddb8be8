"""Nearest neighbours of many query vectors, by one-bit codes that say which vectors are worth an exact distance.

Vectors are centred, rotated at random and reduced to the signs of their components. The inner product of a query with
a code, corrected by a number kept for each vector, estimates the distance, with a bound on the error that holds but
for a tiny probability. Only vectors whose bound reaches the best found are measured on the original components.
Queries and vectors meet block by block; every block keeps its best few for each query, and Spark merges those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rallyframe.llm import blocks

#: Vectors and queries in a block.
VECTORS, QUERIES = 4096, 512
#: Standard deviations of the estimate that the error bound allows for.
CERTAINTY = 4.0


def rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance to the centre, and the inner product of each unit vector with its own code."""
    apart = vectors - centre
    lengths = np.linalg.norm(apart, axis=1)
    turned = apart @ rotation(vectors.shape[1]) / np.maximum(lengths, 1e-300)[:, None]
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def estimate(queries: np.ndarray, codes: np.ndarray, lengths: np.ndarray, own: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all queries to all coded vectors, and how far each may be off."""
    size = queries.shape[1]
    apart = queries - centre
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    inner = (apart @ rotation(size)).astype(np.float32) @ signs.T
    own = np.maximum(own, 1e-6)
    far = np.linalg.norm(apart, axis=1)
    distances = far[:, None] ** 2 + lengths**2 - 2 * lengths * inner / own
    spread = np.sqrt(np.maximum(0, 1 - own**2)) / own / np.sqrt(max(1, size - 1))
    return distances, 2 * far[:, None] * lengths * (CERTAINTY * spread + 1e-5) + 1e-9


def nearest_in_block(asked: tuple, known: tuple, centre: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, distance) of each query's ``k`` nearest vectors in a block, itself left out."""
    (query_ids, queries), (ids, vectors, *codes) = asked, known
    middle, error = estimate(queries, *codes, centre)
    self_ = query_ids[:, None] == ids
    high = np.where(self_, np.inf, middle + error)
    most = np.partition(high, k - 1, axis=1)[:, k - 1 : k] if len(ids) > k else np.full((len(queries), 1), np.inf)
    q, v = np.nonzero((middle - error <= most) & ~self_)
    exact = np.concatenate([np.sqrt(((queries[q[n : n + 50_000]] - vectors[v[n : n + 50_000]]) ** 2).sum(1)) for n in range(0, len(q), 50_000)] or [np.zeros(0)])
    order = np.lexsort((ids[v], exact, q))
    q, v, exact = q[order], v[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[place < k]], ids[v[place < k]], exact[place < k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance in double precision.

    Returns ``query_id``, ``rank`` (from 1; ties to the smaller key), ``vec_id`` and ``score`` (the distance). A query
    never finds rows with its own key. Vectors that are NULL, empty, zero or hold a NULL or non-finite component, and
    rows without a key, take no part. Repeated rows are found and asked for one by one. Other columns are ignored.
    """
    sound = f"size({vector}) > 0 AND forall({vector}, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists({vector}, x -> x <> 0) AND `{key}` IS NOT NULL"
    vectors, queries = (df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(sound.replace(vector, "v").replace(f"`{key}`", "id")) for df in (vectors, queries))
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    means = vectors.select(F.size("v").alias("size"), F.posexplode("v").alias("at", "x")).groupBy("size", "at").agg(F.avg("x").alias("mean"))
    centres: dict[int, np.ndarray] = {}
    for size, at, mean in means.collect():  # one number for each component
        centres.setdefault(size, np.zeros(size))[at] = mean

    def pack(rows: int, coded: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                sizes = whole.column(1).value_lengths().to_numpy(zero_copy_only=False)
                for size in np.unique(sizes):
                    some = whole.filter(pa.array(sizes == size))
                    for n in range(0, some.num_rows, rows):
                        batch = some.slice(n, rows)
                        found = [batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, size)]
                        found += encode(found[1], centres[int(size)]) if coded else []
                        yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([int(found[0][0])]), pa.array([blocks.squeeze(*found)], pa.binary())], ["size", "first", "body"])

        return run

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, asked, known in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = nearest_in_block(blocks.unsqueeze(asked), blocks.unsqueeze(known), centres[size], k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    block = "size int, first long, body binary"
    known = vectors.mapInArrow(pack(VECTORS, True), block).select("size", F.pmod(F.xxhash64("first"), F.lit(parts)).alias("part"), F.col("body").alias("known"))
    asked = queries.mapInArrow(pack(QUERIES, False), block).select("size", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"), F.col("body").alias("asked"))
    met = asked.join(known, ["size", "part"]).select("size", "asked", "known").mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
