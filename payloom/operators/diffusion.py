"""Personalised PageRank over a weighted, directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.operators.joins import salted_join
from payloom.operators.skew import find_hot_keys
from payloom.sources.scratch import materialize

# Checkpoint the masses at this interval to limit both plan size and the work lost on failure.
STEPS_PER_CHECKPOINT = 10

# Node states are numbered from 0, so this value cannot collide with them.
_TELEPORT_STATE = -1


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, seed_count: int, damping: float
) -> DataFrame:
    """Build the transition matrix: the ``share`` of a ``state``'s mass sent to each ``target``.

    Mass returning to the seeds is held in a teleport state, whose transitions are the average of
    the seeds' own. Each step is then one join and one sum, with no global aggregate in between.
    """
    sources = nodes.withColumnRenamed("node", "src")
    targets = nodes.selectExpr("node AS dst", "state AS target")
    indexed = salted_join(edges, targets, ["dst"], hot_left=find_hot_keys(edges, "dst"))
    indexed = salted_join(
        indexed, sources, ["src"], hot_left=find_hot_keys(edges, "src")
    )

    edge_prob = damping * F.col("weight") / F.col("outflow")
    teleport_prob = F.when(F.col("outflow") > 0, 1 - damping).otherwise(1.0)
    edge_transitions = indexed.select(
        "state", "is_seed", "target", edge_prob.alias("share")
    )
    transitions = edge_transitions.union(
        nodes.select("state", "is_seed", F.lit(_TELEPORT_STATE), teleport_prob)
    )
    mean_share = (F.sum("share") / seed_count).alias("share")
    teleport_transitions = (
        transitions.filter("is_seed").groupBy("target").agg(mean_share)
    )
    return transitions.drop("is_seed").unionByName(
        teleport_transitions.withColumn("state", F.lit(_TELEPORT_STATE))
    )


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Return each ``node`` with its ``is_seed`` flag and ``mass`` after exactly ``steps`` steps.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``, and is read several times.
    ``seeds`` is a single column of nodes, which share an initial mass of 1 equally. In each step a
    node sends the fraction ``damping`` of its mass along its edges; the rest returns to the seeds.
    """
    nodes = materialize(
        edges.selectExpr("src AS node", "weight", "false AS is_seed")
        .union(edges.selectExpr("dst AS node", "0 AS weight", "false AS is_seed"))
        .union(seeds.selectExpr("*", "0 AS weight", "true AS is_seed"))
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"), F.max("is_seed").alias("is_seed"))
        .withColumn("state", F.monotonically_increasing_id())
    )
    seed_count = nodes.filter("is_seed").count()
    if not seed_count:
        return nodes.select("node", "is_seed", F.lit(0.0).alias("mass"))

    transitions = materialize(_build_transitions(edges, nodes, seed_count, damping))
    hot_keys = find_hot_keys(transitions, "state")
    masses = edges.sparkSession.sql(
        f"SELECT bigint({_TELEPORT_STATE}) AS state, double(1) AS mass"
    )
    for step in range(1, steps + 1):
        # Masses are only two numbers per node, so use a shuffle hash join to avoid sorting edges.
        masses = (
            salted_join(
                transitions, masses.hint("shuffle_hash"), ["state"], hot_left=hot_keys
            )
            .groupBy(F.col("target").alias("state"))
            .agg(F.sum(F.col("mass") * F.col("share")).alias("mass"))
        )
        if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
            masses = materialize(masses)

    teleport_mass = masses.filter(F.col("state") == _TELEPORT_STATE).first().mass
    teleport_share = F.when(F.col("is_seed"), teleport_mass / seed_count).otherwise(0.0)
    mass = (F.coalesce("mass", F.lit(0.0)) + teleport_share).alias("mass")
    return nodes.join(masses, "state", "left").select("node", "is_seed", mass)
