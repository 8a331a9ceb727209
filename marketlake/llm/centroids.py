"""Clustering around centroids in exact integer arithmetic on bit planes.

Components become integers.  Bit i of all 64 components of a vector is packed
into one 64-bit number, its i-th plane, so that the dot product of two vectors
is the weighted sum of the bits that their planes share::

    x . y = sum over i, j of weight(i) * weight(j) * popcount(x[i] & y[j])

The highest plane holds the signs and weighs negative.  Only planes are stored;
distances and sums come from them alone and don't depend on how the rows are
dealt out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.rows import stored, type_of
from marketlake.session import ship_package

WIDTH = 64  # components of a vector, one for each bit of a plane
MOST_PLANES = 29  # squared distances and sums then fit 64 bits
_SLICE = 4096


def bit_weights(planes: int) -> np.ndarray:
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 whole numbers to rows of bit planes."""
    packed = [np.packbits((values >> bit & 1).astype(np.uint8), axis=1).view(np.uint64) for bit in range(planes)]
    return np.hstack(packed) if len(values) else np.zeros((0, planes), np.uint64)


def set_bits(planes: np.ndarray) -> np.ndarray:
    """The bits of one plane of each vector, a row of 64 each."""
    return np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(-1, 8), axis=1)


def from_planes(planes: np.ndarray) -> np.ndarray:
    weights = bit_weights(planes.shape[1])
    return sum(weight * set_bits(planes[:, bit]).astype(np.int64) for bit, weight in enumerate(weights))


def dot_products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact dot products of broadcastable arrays of vectors given as planes."""
    weights = bit_weights(one.shape[-1])
    total = np.zeros(np.broadcast_shapes(one.shape[:-1], other.shape[:-1]), np.int64)
    for i, left in enumerate(weights):
        for j, right in enumerate(weights):
            total += np.bitwise_count(one[..., i] & other[..., j]) * (left * right)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and
    its squared distance."""
    distances = dot_products(planes, planes)[:, None] + dot_products(centroids, centroids) - 2 * dot_products(planes[:, None], centroids)
    cluster = distances.argmin(1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _map_planes(packed: DataFrame, function: Callable[[Iterator[tuple[pa.Array, np.ndarray]]], Iterator[list]], schema: str) -> DataFrame:
    """Run ``function`` over slices of ids and their planes; it yields columns."""
    ship_package(packed.sparkSession)
    names = [column.split()[0].strip("`") for column in schema.split(", ")]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def slices() -> Iterator[tuple[pa.Array, np.ndarray]]:
            for batch in source:
                for start in range(0, batch.num_rows, _SLICE):
                    part = batch.slice(start, _SLICE)
                    yield part.column(0), part.column(1).flatten().to_numpy().view(np.uint64).reshape(part.num_rows, -1)

        for columns in function(slices()):
            yield pa.RecordBatch.from_arrays([column if isinstance(column, pa.Array) else pa.array(column) for column in columns], names)

    return packed.mapInArrow(batches, schema)


def pack_vectors(vectors: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``planes`` of every vector with 64 finite components, each
    turned into ``floor(scale * x)``; other rows are left out.  The number of
    planes follows from the largest component.  More than ``MOST_PLANES`` are an
    error, as squared distances would no longer be exact."""
    x = F.col("vector")
    whole = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        (F.size(x) == WIDTH) & F.forall(x, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))))
    ends = whole.agg(F.min(F.array_min(x)), F.max(F.array_max(x))).first()
    low, high = (int(np.floor(scale * end)) if end is not None else 0 for end in ends)
    planes = max(high.bit_length(), (~low).bit_length() if low < 0 else 0) + 1
    if planes > MOST_PLANES:
        raise ValueError(f"components from {ends[0]} to {ends[1]} are too large for exact distances at scale {scale}")
    ship_package(vectors.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                part = batch.slice(start, _SLICE)
                values = np.floor(scale * part.column(1).flatten().to_numpy().reshape(-1, WIDTH)).astype(np.int64)
                packed = to_planes(values, planes).view(np.int64)
                offsets = np.arange(len(packed) + 1, dtype=np.int32) * planes
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, packed.ravel())], ["id", "planes"])

    return stored(whole.mapInArrow(pack, f"id {type_of(vectors, id_column)}, planes array<bigint>"), "planes")


def _cluster_sums(packed: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """For every centroid that has vectors, their number and componentwise sums.
    Each task sends one row per centroid and component, so 65 rows per centroid
    reach the Spark driver, whatever the number of vectors."""
    def sums(slices: Iterator[tuple[pa.Array, np.ndarray]]) -> Iterator[list]:
        total = np.zeros((len(centroids), WIDTH + 1), np.int64)
        weights = bit_weights(centroids.shape[1])
        for _, planes in slices:
            cluster, _ = nearest(planes, centroids)
            for k in np.unique(cluster):
                members = planes[cluster == k]
                total[k, 0] += len(members)
                for bit, weight in enumerate(weights):
                    total[k, 1:] += weight * set_bits(members[:, bit]).sum(0, dtype=np.int64)
        k, part = np.indices(total.shape, np.int32)
        used = np.repeat(total[:, 0] > 0, WIDTH + 1)
        yield [k.ravel()[used], part.ravel()[used], total.ravel()[used]]

    found: dict[int, list[int]] = {}
    totals = _map_planes(packed, sums, "cluster int, part int, total bigint").groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    for k, part, total in totals.collect():
        found.setdefault(k, [0] * (WIDTH + 1))[part] = int(total)
    return found


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector with 64 finite components: the id, ``cluster``,
    ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all) and ``centroid``, the cluster's components.

    The first centroids are the vectors with the smallest hashes of seed and id,
    those without an id last.  Each round moves every centroid that has vectors
    to the floor of their mean.  Equally near centroids: the first one.  Fewer
    vectors than ``clusters`` give fewer centroids; none give no rows."""
    packed = pack_vectors(vectors, scale, id_column, vector_column)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = packed.orderBy(place.asc_nulls_last(), "planes").limit(clusters).select("planes").collect()
    kind = type_of(vectors, id_column)
    if not first:
        return packed.selectExpr(f"id as `{id_column}`", "0 as cluster", "0L as distance", "0L as cluster_inertia", "0L as inertia", "array(0L) as centroid")
    centroids = np.array([row.planes for row in first], np.int64).view(np.uint64)
    for _ in range(rounds):
        values = from_planes(centroids)
        for k, (size, *total) in _cluster_sums(packed, centroids).items():
            values[k] = [part // size for part in total]
        centroids = to_planes(values, centroids.shape[1])

    def assign(slices: Iterator[tuple[pa.Array, np.ndarray]]) -> Iterator[list]:
        for ids, planes in slices:
            cluster, distance = nearest(planes, centroids)
            yield [ids, cluster.astype(np.int32), distance]

    assigned = stored(_map_planes(packed, assign, f"id {kind}, cluster int, distance bigint"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).cast("bigint")).collect())
    rows = [(k, inertia[k], sum(inertia.values()), values) for k, values in enumerate(from_planes(centroids).tolist()) if k in inertia]
    found = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(found), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
