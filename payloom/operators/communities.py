"""Community detection with a parallel variant of the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain until modularity
converges. Each community is then contracted into a node of a smaller graph, and the process repeats
until no communities merge. Modularity discounts the edges that high-degree nodes have by chance, so
hubs do not pull every node into one community.

Two weaknesses of modularity are corrected. On a large graph it merges distinct small communities
over a single weak edge (the resolution limit), so a community whose weight is mostly internal joins
another only if their edge is significant to both. It also splits any sparse component that makes up
a large part of the graph, so a connected component stays intact unless its split is significant.
"""

import math

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from payloom.operators.components import connected_components
from payloom.operators.edges import symmetrize_edges, relabel_edges
from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys, salt_count
from payloom.sources.scratch import materialize

# Minimum fraction of two communities' combined weight for the edge between them to be significant.
STRONG_TIE = 0.05

# Convergence threshold: a smaller modularity gain counts as no improvement.
TOLERANCE = 1e-3

# A connected component of up to this many nodes can be reviewed as a whole and is never split.
SMALL_GROUP = 50

# A larger component is split if it has a hub (a node with over HUB_FACTOR times the mean neighbour
# count), or if the split's modularity exceeds that of a random graph by CHANCE_MARGIN.
HUB_FACTOR = 8
CHANCE_MARGIN = 0.1

# Maximum number of neighbours in one adjacency list row.
NEIGHBOURS_PER_ROW = 500


class _Level:
    """The graph at one level of the Louvain hierarchy, built from edges in either direction.

    A labels DataFrame maps each ``node`` to its ``community``, along with its weighted ``degree``
    and its internal weight, ``inside``. ``alone`` holds the initial labels, one community per node.
    """

    def __init__(self, edges: DataFrame, resolution: float):
        endpoints = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        self.edges = materialize(
            edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))
        )
        directed = symmetrize_edges(self.edges)
        nodes = directed.groupBy("node").agg(
            F.sum("weight").alias("degree"),
            F.expr("sum(if(node = other, weight, 0)) AS inside"),
            F.expr("count_if(node <> other) + max(int(node = other)) AS neighbours"),
            F.col("node").alias("community"),
        )
        self.alone = materialize(
            nodes.observe(stats := Observation(), F.sum("degree").alias("all"))
        )
        self.weight = stats.get["all"] or 1
        self.resolution = resolution
        self.hot = find_hot_keys(directed, "node")
        self.lists = materialize(self._listed(directed.filter("node <> other")))

    def contracted(self, labels: DataFrame) -> "_Level":
        """Build the next level by contracting each community into a single node."""
        edges = relabel_edges(self.edges, labels.select("node", "community"), self.hot)
        return _Level(edges, self.resolution)

    def sweep(
        self, labels: DataFrame, upward_only: bool
    ) -> tuple[DataFrame, int, float]:
        """Move all nodes in parallel; return the new labels, move count and previous modularity.

        While communities are tiny, neighbours would just swap labels. ``upward_only`` prevents
        this by only allowing moves to larger communities.
        """
        # The expected edge weight between two nodes is this factor times their degree product.
        null_model_factor = self.resolution / self.weight
        other_volume = F.col("volume") - F.when(
            F.col("is_own"), F.col("degree")
        ).otherwise(0)
        gain = F.col("weight") - null_model_factor * F.col("degree") * other_volume
        is_strong = F.col("weight") >= STRONG_TIE * (F.col("degree") + F.col("volume"))
        candidate = F.struct("volume", "community", "weight")
        choices = (
            self._options(labels)
            .filter(
                F.col("is_own") | (2 * F.col("inside") <= F.col("degree")) | is_strong
            )
            .groupBy("node", "degree", "inside")
            .agg(
                F.max_by(candidate, F.struct(gain, "is_own", "community")).alias(
                    "best"
                ),
                F.max_by(candidate, "is_own").alias("own"),
            )
        )
        chosen = (F.greatest("best", "own") if upward_only else F.col("best"))[
            "community"
        ]
        surplus = F.expr(
            f"inside + own.weight - {null_model_factor}D * degree * own.volume"
        )
        move_count = F.count_if(chosen != F.col("own.community")).alias("moves")
        observed = choices.observe(
            stats := Observation(), move_count, F.sum(surplus).alias("surplus")
        )
        new_labels = materialize(
            observed.select("node", "degree", "inside", chosen.alias("community"))
        )
        return new_labels, stats.get["moves"], (stats.get["surplus"] or 0) / self.weight

    def settled(self, labels: DataFrame, upward_only: bool) -> DataFrame:
        """Sweep from ``labels`` until modularity converges, and return the best labels found."""
        previous_labels = labels
        best_modularity = -math.inf
        while True:
            new_labels, move_count, modularity = self.sweep(labels, upward_only)
            if modularity < best_modularity:
                return previous_labels
            if not move_count or modularity < best_modularity + TOLERANCE:
                return labels
            previous_labels = labels
            labels = new_labels
            best_modularity = modularity

    def _listed(self, out_edges: DataFrame) -> DataFrame:
        """Build adjacency lists, which are much cheaper to shuffle than one row per edge."""
        position = (
            F.row_number().over(Window.partitionBy("node", "part").orderBy("other")) - 1
        )
        return (
            out_edges.withColumn(
                "part", F.pmod(F.hash("other"), salt_count(self.hot, "node"))
            )
            .withColumn("row", F.floor(position / NEIGHBOURS_PER_ROW))
            .groupBy("node", "part", "row")
            .agg(F.collect_list(F.struct("other", "weight")).alias("ties"))
            .selectExpr("node", "ties.other AS others", "ties.weight AS weights")
        )

    def _options(self, labels: DataFrame) -> DataFrame:
        """Return each node's own and neighbouring communities, with volumes and edge weights."""
        volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
        with_volume = salted_join(
            labels, volumes, ["community"], hot_left=find_hot_keys(labels, "community")
        )
        candidates = self.lists.join(with_volume, "node").selectExpr(
            "inline(arrays_zip(others, weights)) AS (node, weight)",
            "community",
            "volume",
        )
        candidate_cols = ("node", "community", "volume")
        candidates = candidates.selectExpr(
            *candidate_cols, "weight", "false AS is_own"
        ).union(
            with_volume.selectExpr(*candidate_cols, "0 AS weight", "true AS is_own")
        )
        nodes = labels.select("node", "degree", "inside")
        keys = ["node"]
        if self.hot:
            # Salt a hub's candidates by community, so no sum spans more than one salt.
            num_salts = salt_count(self.hot, "node")
            keys = ["node", "part"]
            candidates = candidates.withColumn(
                "part", F.pmod(F.hash("community"), num_salts)
            )
            nodes = nodes.withColumn(
                "part", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
        # Repartition once; the sums, the join and the caller's aggregation all reuse this shuffle.
        return (
            candidates.repartition(*keys)
            .groupBy(*keys, "community", "volume")
            .agg(F.sum("weight").alias("weight"), F.max("is_own").alias("is_own"))
            .join(nodes, keys)
        )


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Map each node ``name`` to a ``number``, preserving order so that ties break the same way."""
    names = edges.select(F.explode(F.array("node", "other")).alias("name")).distinct()
    return materialize(
        names.orderBy("name").withColumn("number", F.monotonically_increasing_id())
    )


def _map_node_ids(pairs: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in the first two columns using a two-column mapping table."""
    edges = pairs.toDF("node", "other", *pairs.columns[2:])
    hot_keys = find_hot_keys(edges, F.explode(F.array("node", "other")))
    return relabel_edges(edges, mapping, hot_keys).toDF(*pairs.columns)


def _merge_communities(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel communities using an old-to-new mapping, leaving unmapped ones unchanged."""
    hot_keys = find_hot_keys(labels, "community")
    targets = mapping.toDF("community", "merged")
    joined = salted_join(labels, targets, ["community"], "left", hot_left=hot_keys)
    community = "coalesce(merged, community) AS community"
    return materialize(joined.selectExpr("node", "degree", "inside", community))


def _find_components_to_merge(
    first_level: _Level, labels: DataFrame, last_level: _Level, node_index: DataFrame
) -> DataFrame:
    """Return the last-level nodes that should be merged, each with its connected component."""
    community_stats = (
        labels.join(first_level.alone.select("node", "neighbours"), "node")
        .groupBy(F.col("community").alias("node"))
        .agg(F.count("*"), F.sum("neighbours"), F.max("neighbours"))
        .toDF("node", "nodes", "ends", "most")
    )
    # Component labels depend on a hash of the node id, and only names are stable across runs.
    edges = last_level.edges.filter("node < other").select("node", "other")
    components = connected_components(
        _map_node_ids(edges, node_index.select("number", "name"))
    )
    components = _map_node_ids(components, node_index)
    communities = materialize(
        components.join(last_level.alone, "node").join(community_stats, "node")
    )

    node_count = F.sum("nodes")
    mean_degree = F.sum("ends") / F.sum("nodes")
    modularity = F.expr(
        "sum(inside) / sum(degree) - sum(pow(degree, 2)) / pow(sum(degree), 2)"
    )
    # Expected maximum modularity of a random graph (Guimerà, Sales-Pardo and Amaral, 2004).
    baseline = (1 - 2 / F.sqrt(node_count)) * F.pow(2 / mean_degree, 2 / 3)
    lacks_structure = (F.max("most") <= HUB_FACTOR * mean_degree) & (
        modularity <= baseline + CHANCE_MARGIN
    )
    merge_flags = communities.groupBy("component").agg(
        ((node_count <= SMALL_GROUP) | lacks_structure).alias("whole")
    )
    hot_keys = find_hot_keys(communities, "component")
    to_merge = salted_join(
        communities,
        merge_flags.filter("whole"),
        ["component"],
        "semi",
        hot_left=hot_keys,
    )
    return to_merge.select("node", "component")


def find_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Label each ``node`` with an arbitrary but deterministic ``community`` id.

    ``edges`` has two node columns and an integer weight, and is treated as undirected. A higher
    ``resolution`` gives smaller communities.
    """
    graph = edges.toDF("node", "other", "weight")
    node_index = _index_nodes(graph)
    level = first_level = _Level(_map_node_ids(graph, node_index), resolution)
    labels_by_level = []
    while True:
        # Communities that swapped labels would never merge, so only allow moves to larger ones.
        labels, move_count, _ = level.sweep(level.alone, upward_only=True)
        if not move_count:
            break
        labels = level.settled(labels, upward_only=True)
        labels_by_level.append(
            level.settled(labels, upward_only=False) if level is first_level else labels
        )
        level = level.contracted(labels_by_level[-1])

    labels = labels_by_level.pop() if labels_by_level else labels
    for finer_labels in reversed(labels_by_level):
        labels = _merge_communities(finer_labels, labels.select("node", "community"))
    labels = _merge_communities(
        labels, _find_components_to_merge(first_level, labels, level, node_index)
    )
    # A final refinement pass reassigns nodes that were merged into the wrong community early on.
    labels = first_level.settled(labels, upward_only=False).select("node", "community")
    return materialize(_map_node_ids(labels, node_index.select("number", "name")))
