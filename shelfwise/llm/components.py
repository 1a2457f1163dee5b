"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import attach, stored


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component, size) for every id linked to another; the component is its smallest id.

    In each round every id moves to its lowest neighbour, if that is lower than
    itself, and links are drawn anew between the places moved to. The first
    round orders by id, which ends stars at once; later ones order at random, so
    that long paths shrink by a constant share. Neighbours are reduced to their
    minimum before they are joined, so an id with many links is never gathered
    in one task.
    """
    def ranked(column: str, turn: int) -> Column:
        return F.struct(F.xxhash64(column, F.lit(turn)) if turn else F.lit(0), F.col(column).alias("id"))

    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct())
    places, turn = None, 0
    while places is None or not edges.isEmpty():
        both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
        lowest = both.groupBy("u").agg(F.min(ranked("v", turn)).alias("v"))
        lowest = stored(lowest.select("u", F.least(ranked("u", turn), "v")["id"].alias("into")))
        for side in ("u", "v"):
            edges = attach(edges, lowest.selectExpr(f"u AS {side}", f"into AS {side}_into"), side)
        edges = stored(edges.select(F.greatest("u_into", "v_into").alias("u"), F.least("u_into", "v_into").alias("v"))
                       .filter("u > v").distinct())
        if places is None:
            places = lowest.withColumnRenamed("u", "id")
        else:
            places = attach(places, lowest.selectExpr("u AS into", "into AS next"), "into").selectExpr("id", "coalesce(next, into) AS into")
        turn += 1
    names = stored(places.groupBy("into").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size")))
    return attach(places, names, "into", "inner").select("id", "component", "size")


def connecting_links(left: list, right: list, hits) -> tuple[list, list]:
    """Links that connect whatever the hits connect. hits: for each of right, the similar indices of left."""
    root, a, b = np.arange(len(left)), [], []
    for item, found in zip(right, hits, strict=True):
        found = np.unique(root[found])
        for k in found:
            if left[k] != item:
                a.append(min(left[k], item))
                b.append(max(left[k], item))
        if len(found) > 1:
            root[np.isin(root, found)] = found[0]
    return a, b
