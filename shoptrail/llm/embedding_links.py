"""Find near-duplicate embeddings by products of quantised vectors.

Two vectors link when they have the same label and a cosine of 0.98 or more.
Every pair of one label is covered, in four steps.

1. *Blocks.*  A label with more vectors than one block holds is spread over several.
   Each pair of blocks is one group of work, so that a label with a large share of all
   vectors is shared out over many tasks, and no task holds more than two blocks.
2. *Quantised products.*  Unit vectors are rounded to 8-bit integers, and the length
   of each rounding error is kept.  The product of two tiles of integers, plus a bound
   from these lengths, is never below the true cosine.
3. *Full precision.*  Only pairs whose bound reaches the threshold are computed again,
   in double precision.
4. *Links.*  Each vector's links are counted.  Of the links themselves, a block pair
   returns only those that connect its vectors, one less than it has vectors at most.

Defined results: vectors that are NULL, empty or zero, or hold a NULL or non-finite
component, link with nothing, and neither do vectors without a label or of different
sizes.  NULL ids sort behind all others.  Rows that share an id keep their own rows, and
one row of a component is kept.  An empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.graph import connected_components
from shoptrail.session import checkpoint_root
from shoptrail.sources.tables import table_path

THRESHOLD = 0.98
# Components that one block of vectors holds: 32,768 vectors of 64 components.
BLOCK_VALUES = 1 << 21

_TILE = 1024
_STEPS = 127
# Sums of this many products of 8-bit integers are exact in single precision.
_EXACT_SIZE = 1024
_SLACK = 1e-5
_PAIRS = 1 << 16
_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])


class Quantised(NamedTuple):
    """Unit vectors, their rounded components, and the length of what rounding changed."""

    unit: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    def tile(self, start: int) -> Quantised:
        return Quantised(*(x[start:start + _TILE] for x in self))


def quantise(vectors: np.ndarray) -> Quantised:
    """Scale vectors to unit length and round them to integers from -127 to 127."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    unit /= np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
    scale = np.abs(unit).max(axis=1, keepdims=True) / _STEPS
    codes = np.rint(unit / scale)
    rest = unit - codes * scale
    return Quantised(unit, codes.astype(np.float32), scale[:, 0], np.sqrt(np.einsum("ij,ij->i", rest, rest)))


def highest_cosines(x: Quantised, y: Quantised) -> np.ndarray:
    """An upper bound of the cosine of every vector of one tile with every vector of the other."""
    products = np.zeros((len(x.codes), len(y.codes)), np.float32)
    for part in range(0, x.codes.shape[1], _EXACT_SIZE):
        products += x.codes[:, part:part + _EXACT_SIZE] @ y.codes[:, part:part + _EXACT_SIZE].T
    products *= x.scale[:, None].astype(np.float32)
    products *= y.scale.astype(np.float32)
    # With unit vectors u = c + e and v = d + f: uv = cd + cf + ev, and |c| <= 1 + |e|.
    products += (x.error + _SLACK)[:, None].astype(np.float32)
    products += ((1 + x.error.max()) * y.error).astype(np.float32)
    return products


def linked_pairs(x: Quantised, y: Quantised, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one tile and the other with a cosine of ``threshold`` or more."""
    i, j = np.nonzero(highest_cosines(x, y) >= threshold)
    sure = [np.einsum("ij,ij->i", x.unit[i[at:at + _PAIRS]], y.unit[j[at:at + _PAIRS]]) >= threshold
            for at in range(0, len(i), _PAIRS)]
    sure = np.concatenate(sure) if sure else np.zeros(0, bool)
    return i[sure], j[sure]


class Forest:
    """The links that were needed to connect nodes, out of all links seen."""

    def __init__(self, size: int):
        self.top = np.arange(size)
        self.links: list[np.ndarray] = []

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            low, high = np.sort([self.top[a], self.top[b]], axis=0)
            apart = low != high
            a, b, low, high = a[apart], b[apart], low[apart], high[apart]
            # Every tree that has a link to a smaller one joins one of those.
            joined, at = np.unique(high, return_index=True)
            self.links.append(np.stack([a[at], b[at]]))
            self.top[joined] = low[at]
            while (above := self.top[self.top]).tobytes() != self.top.tobytes():
                self.top = above


def _compare(threshold: float):
    """Links between two blocks, or within one."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        rows, block = table.column("row").to_numpy(), table.column("block").to_numpy()
        values = pa.concat_arrays([chunk.flatten() for chunk in table.column("vector").chunks])
        vectors = quantise(values.to_numpy(zero_copy_only=False).reshape(len(rows), -1))
        border = int(np.searchsorted(block, block[0], side="right"))
        alone = border == len(rows) and table.column("left")[0].as_py() == table.column("right")[0].as_py()
        links, forest = np.zeros(len(rows), np.int64), Forest(len(rows))
        for i in range(0, border, _TILE):
            one = Quantised(*(x[i:min(i + _TILE, border)] for x in vectors))
            for j in range(i if alone else border, len(rows), _TILE):
                a, b = linked_pairs(one, vectors.tile(j), threshold)
                a, b = a + i, b + j
                if i == j:
                    a, b = a[a < b], b[a < b]
                links += np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows))
                forest.add(a, b)
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *forest.links], axis=1)
        some = np.flatnonzero(links)
        return pa.concat_tables([pa.table([rows[a], rows[b], pa.nulls(len(a), pa.int64())], schema=_FOUND),
                                 pa.table([rows[some], pa.nulls(len(some), pa.int64()), links[some]], schema=_FOUND)])

    return run


def embedding_components(vectors: DataFrame, threshold: float = THRESHOLD, block_values: int = BLOCK_VALUES) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row of ``vectors``.

    ``n_links`` counts the vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` that links lead to, and ``kept`` is true for one row of each component.
    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are not read.
    """
    checkpoint_root(vectors.sparkSession)
    fits = F.exists("embedding", lambda v: v != 0) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "label",
        F.when(F.col("label").isNotNull() & F.coalesce(fits, F.lit(False)), F.col("embedding").cast("array<double>")).alias("vector"),
    ).checkpoint()  # row numbers have to stay the same from here on

    known = rows.where("vector is not null").select("row", "label", F.size("vector").alias("size"), "vector")
    blocks = known.groupBy("label", "size").agg(
        F.ceil(F.count(F.lit(1)) * F.col("size") / block_values).cast("int").alias("blocks"))
    placed = known.join(blocks, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    sent = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = (
        sent.select("label", "size", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                    "block", "row", "vector")
        .groupBy("label", "size", "left", "right").applyInArrow(_compare(threshold), "a long, b long, links long")
        .checkpoint()
    )
    links = found.where("links is not null").groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("n_links"))
    linked = connected_components(found.where("links is null").select("a", "b")).withColumnRenamed("node", "row")
    ids = rows.select("row", "vec_id").join(links, "row", "left").join(linked, "row", "left")
    ids = ids.withColumn("component", F.coalesce("component", "row"))
    first = ids.groupBy("component").agg(F.min(F.struct(F.col("vec_id").isNull().alias("no_id"), "vec_id", "row")).alias("first"))
    return ids.join(first, "component").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.col("first.vec_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored embedding with its number of links and its component of near duplicates."""
    return embedding_components(spark.read.parquet(table_path(tables_dir, "embeddings")))
