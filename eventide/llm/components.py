"""Connected components of links between rows, for any number of links and any group size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.plans.workspace import shared_folder


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows read from the cluster's shared folder, so that lost executors cost no recomputation."""
    context = df.sparkSession.sparkContext
    if context._jsc.sc().getCheckpointDir().isEmpty():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the smallest that links ``a[i]`` - ``b[i]``, given both ways, lead to."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node, component``, where the component is its smallest node.

    ``links`` has two columns of node numbers, in any order and repeated or not.
    Links are moved to ever smaller neighbours, alternately from the larger and
    the smaller side of each node, until every component is a star around its
    smallest node. The number of steps grows with the logarithm of the longest
    chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links = checkpointed(links)
    before = None
    while (state := _state(links)) != before and state[0]:
        before = state
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        links = both.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = checkpointed(moved.where("a > b").distinct())
    stars = links.selectExpr("a AS node", "b AS component")
    return stars.unionByName(stars.selectExpr("component AS node", "component").distinct())
