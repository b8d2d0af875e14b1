"""Distributed connected components, computed without collecting the graph."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from sectionqc.llm.frames import salted_left_join
from sectionqc.workspace import stage_as_parquet

LINK_SCHEMA = "node long, root long"


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Contract each component to a star that links all other nodes to its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    is_child = root != np.arange(len(nodes))
    return {"node": nodes[is_child], "root": nodes[root[is_child]]}


def _contract(links: pa.Table) -> pa.Table:
    return pa.table(
        contract_to_stars(links["node"].to_numpy(), links["root"].to_numpy())
    )


def find_connected_components(
    links: DataFrame, bucket_links: int = 500_000
) -> DataFrame:
    """Map each non-root ``node`` in ``links`` to its ``root``, the smallest node in its component.

    Each iteration contracts buckets of links into stars and then applies one pointer-jumping step,
    so paths shrink geometrically. Links are hash-partitioned by ``node`` to avoid skew from the
    many links to the root of a large component.
    """
    links = stage_as_parquet(links)
    n_links = n_unconverged = links.count()
    while n_unconverged:
        n_buckets = math.ceil(n_links / bucket_links)
        bucketed = links.select(
            "node", "root", pmod(xxhash64("node"), lit(n_buckets)).alias("bucket")
        )
        links = stage_as_parquet(
            bucketed.groupBy("bucket").applyInArrow(_contract, LINK_SCHEMA)
        )
        if n_buckets == 1:
            break
        parents = links.groupBy("node").agg(F.min("root")).toDF("root", "next")
        shortcuts = salted_left_join(links, parents, "root", "node").groupBy("node")
        shortcuts = shortcuts.agg(
            collect_set(coalesce("next", "root")).alias("roots"),
            (count("next") > 0).alias("moved"),
        )
        is_unconverged = col("moved") | (size("roots") > 1)
        links = stage_as_parquet(
            shortcuts.select(
                "node", explode("roots").alias("root"), is_unconverged.alias("open")
            )
        )
        n_links, n_unconverged = links.agg(count("*"), count_if("open")).first()
    return links.select("node", "root")
