"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines and connected components.

The signs of a vector's products with random directions form short codes, one
for each of several tables; similar vectors share a code in at least one table
almost surely. Vectors that share a code are compared exactly. A pair that
shares several is counted in the first table alone, so links are counted
without listing any pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import checkpointed, connected_components, smallest_linked
from eventide.llm.vectors import matrix, usable_vectors

#: Vectors that share a code on average, and the most that are compared in one task.
BUCKET, BLOCK = 256, 2048


def table_shape(n: int, least: float, recall: float) -> tuple[int, int]:
    """Bits of a code and number of tables, so that a pair at ``least`` meets with probability ``recall``."""
    bits = min(32, max(4, math.ceil(math.log2(max(n, 1) / BUCKET))))
    agree = (1 - math.acos(least) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def links_in_cell(units: np.ndarray, codes: np.ndarray, weights: np.ndarray, part: np.ndarray, table: int,
                  least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector in a cell, by weight, and the place of the smallest vector that they lead to.

    ``codes``: a column for each table. Vectors of two parts are compared
    across; those of one part with each other.
    """
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    if part[0] != part[-1]:
        linked &= part[:, None] != part
    a, b = np.nonzero(linked)
    if table:
        for lo in range(0, len(a), 1 << 18):
            x, y = a[lo:lo + (1 << 18)], b[lo:lo + (1 << 18)]
            linked[x, y] = ~(codes[x, :table] == codes[y, :table]).any(axis=1)
    links = linked @ weights
    return links, smallest_linked(a, b, len(units))


def near_duplicate_vectors(table: DataFrame, least: float = 0.9, recall: float = 0.999, seed: int = 1,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link all vectors with a cosine of ``least`` or more and group what is linked.

    Returns ``vec_id, n_links, component_id, kept``, a row for each input row.
    Equal vectors are compared once and counted by their number. A pair right at
    ``least`` is found with probability ``recall``, a closer one more surely.
    Vectors that are null, zero or have null or non-finite components link with
    nothing and are kept. Other columns are not read.
    """
    valid = usable_vectors(table, id_col, vector_col).where("exists(vector, x -> x <> 0)")
    copies = checkpointed(valid.groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("n")))
    n, width = copies.agg(F.count("*"), F.max(F.size("vector"))).first()
    bits, tables = table_shape(n, least, recall)

    def hash_vectors(batches):
        planes = np.random.default_rng(seed).standard_normal((width or 1, tables * bits))
        powers = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            rows = matrix(batch.column(0), width)
            rows /= np.abs(rows).max(axis=1, keepdims=True)
            rows /= np.sqrt((rows ** 2).sum(axis=1, keepdims=True))
            codes = ((rows @ planes) > 0).reshape(len(rows), tables, bits) @ powers
            fixed = [pa.array([x.tobytes() for x in y], pa.binary()) for y in (rows, codes.astype("<u4"))]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * tables, pa.int32()),
                                             pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *fixed, lists],
                                             ["first", "n", "unit", "codes", "code"])

    hashed = checkpointed(copies.select("vector", "first", "n").mapInArrow(
        hash_vectors, "first long, n long, unit binary, codes binary, code array<long>"))
    crowded = (hashed.select(F.posexplode("code").alias("t", "c")).groupBy("t", "c").agg(F.count("*").alias("size"))
               .where(F.col("size") > BLOCK).select("t", "c", F.ceil(F.col("size") / BLOCK).alias("parts")))
    rows = (hashed.select("first", "n", "unit", "codes", F.posexplode("code").alias("t", "c"))
            .join(crowded, ["t", "c"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("first"), "parts"))
            .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
            .select("first", "n", "unit", "codes", "t", "c", "part", F.least("part", "other").alias("lo"),
                    F.greatest("part", "other").alias("hi")))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("part", "ascending"), ("first", "ascending")])
        units = np.frombuffer(b"".join(cell["unit"].to_pylist())).reshape(len(cell), -1)
        codes = np.frombuffer(b"".join(cell["codes"].to_pylist()), "<u4").reshape(len(cell), -1)
        parts = cell["part"].to_numpy()
        if cell["lo"][0] != cell["hi"][0] and parts[0] == parts[-1]:  # the other part is empty
            return pa.table({"first": pa.array([], pa.int64()), "n_links": pa.array([], pa.int64()),
                             "to": pa.array([], pa.int64())})
        links, label = links_in_cell(units, codes, cell["n"].to_numpy(), parts, cell["t"][0].as_py(), least)
        ids = cell["first"].to_numpy()
        on = (links > 0) | (label != np.arange(len(label)))
        return pa.table({"first": ids[on], "n_links": links[on], "to": ids[label][on]})

    links = checkpointed(rows.groupBy("t", "c", "lo", "hi").applyInArrow(
        compare, "first long, n_links long, to long"))
    totals = links.groupBy("first").agg(F.sum("n_links").alias("links"))
    groups = connected_components(links.select("first", "to"))
    classes = (copies.join(totals, "first", "left")
               .join(groups.select(F.col("node").alias("first"), "component"), "first", "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                       F.coalesce("component", "first").alias("component")))
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
    found = rows.join(classes, "vector", "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_embeddings(spark, sf_dir: str) -> DataFrame:
    """All embeddings with the groups that cosines of 0.9 or more link."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
