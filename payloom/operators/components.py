"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass merges every node into the lowest-ranked node it is known to be connected to: its
neighbours, and any node reachable through the edges within one task. Ranks are rehashed on every
pass, so the graph shrinks by at least a constant factor each time, and even a long chain takes only
a logarithmic number of passes.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.edges import relabel_edges
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys
from payloom.sources.scratch import materialize, materialize_with_count

# A task holds this many Arrow batches of edges at a time, two million edges by default.
BATCHES_IN_MEMORY = 200


def _assign_leaders(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the ``component`` it merges into in one contraction pass."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_IN_MEMORY):
            edges = pa.concat_batches(chunk)
            endpoints = pa.concat_arrays(
                [edges["node"], edges["other"]]
            ).dictionary_encode()
            node_ids = endpoints.indices.to_numpy().reshape(2, -1)
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[node_ids] = (
                edges["node_rank"].to_numpy(),
                edges["other_rank"].to_numpy(),
            )

            # Union-find: renumber nodes by rank, then attach each edge's higher root to the lower.
            by_rank = ranks.argsort()
            active_edges = by_rank.argsort()[node_ids]
            parent = np.arange(len(ranks))
            while active_edges.size:
                np.minimum.at(
                    parent, active_edges.max(axis=0), active_edges.min(axis=0)
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                active_edges = parent[active_edges]
                active_edges = active_edges[:, active_edges[0] != active_edges[1]]

            leaders = by_rank[parent]
            columns = [
                endpoints.dictionary.take(by_rank),
                endpoints.dictionary.take(leaders),
                ranks[leaders],
            ]
            yield pa.record_batch(columns, ["node", "other", "other_rank"])

    rank_cols = {
        f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "other")
    }
    ranked = graph.withColumns(rank_cols)
    candidates = ranked.mapInArrow(find_local_leaders, ranked.drop("node_rank").schema)
    lowest_ranked = F.min(F.struct("other_rank", "other"))
    return candidates.groupBy("node").agg(lowest_ranked["other"].alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a representative of its ``component``."""
    graph = materialize(edges.toDF("node", "other"))
    sorted_endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    leaders_by_pass = []
    for seed in count():
        leaders_by_pass.append(materialize(_assign_leaders(graph, seed)))
        hot_keys = find_hot_keys(graph, F.explode(F.array("node", "other")))
        contracted = relabel_edges(graph, leaders_by_pass[-1], hot_keys).filter(
            "node <> other"
        )
        graph, edge_count = materialize_with_count(
            contracted.select(*sorted_endpoints).distinct()
        )
        if not edge_count:
            break

    labels = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        final_labels = labels.toDF("component", "final")
        hot_keys = find_hot_keys(leaders, "component")
        labels = salted_join(
            leaders, final_labels, ["component"], "left", hot_left=hot_keys
        )
        labels = labels.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def group_linked_members(member_links: DataFrame) -> DataFrame:
    """Group members that share a link, directly or transitively.

    ``member_links`` has the columns ``member`` and ``link``; a null link includes the member
    without connecting it. Returns each ``member`` with its group's minimum member as ``group_id``,
    and the group's ``members`` and ``links`` counts. Members that share a link are connected to one
    anchor member rather than pairwise, so a widely shared link adds only one edge per member.
    """
    member_links = materialize(member_links.select("member", "link").distinct())
    anchors = member_links.dropna().groupBy("link").agg(F.min("member").alias("anchor"))
    anchor_edges = salted_join(
        member_links, anchors, ["link"], hot_left=find_hot_keys(member_links, "link")
    )
    components = connected_components(
        anchor_edges.filter("member <> anchor").select("member", "anchor")
    )

    members = materialize(
        member_links.selectExpr("member AS node", "0 AS anchored")
        .union(anchors.selectExpr("anchor AS node", "1 AS anchored"))
        .groupBy("node")
        .agg(F.sum("anchored").alias("anchored"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS member", "coalesce(component, node) AS component", "anchored"
        )
    )
    groups = members.groupBy("component").agg(
        F.min("member").alias("group_id"),
        F.count("*").alias("members"),
        F.sum("anchored").alias("links"),
    )
    grouped = salted_join(
        members, groups, ["component"], hot_left=find_hot_keys(members, "component")
    )
    return grouped.select("member", "group_id", "members", "links")
