"""Near-duplicate detection with BagMinHash signatures, LSH banding and exact edge verification.

Connected components do not need every similar pair, so bucket members are first compared only with
the bucket's most central member. Members left outside the bucket's largest component are then
compared with its other members, in bounded-size tiles that each emit a spanning forest. No
candidate pair that could merge two components is skipped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.llm.arrays import GOLDEN_GAMMA, component_labels, mix64, iter_text_blocks
from payloom.llm.bags import (
    bag_minhash,
    build_shingle_bags,
    similarity_matrix,
    weighted_jaccard,
)
from payloom.llm.columns import AliasedTable, null_as_empty
from payloom.llm.steps import find_components, checkpoint, checkpoint_with_totals
from payloom.operators.joins import prefilter_by_batch_keys, salted_join
from payloom.operators.skew import find_hot_keys

_BLOCK_BYTES = 1 << 20

# Signature slots in each text's sketch (two bits per slot), used to prune dissimilar candidates.
_SKETCH_SLOTS = 128

# Approximate limits on the texts and bytes in one part of a bucket. A tile pairs two parts.
_PART_TEXTS = 600
_PART_BYTES = 3 << 20


@dataclass(frozen=True)
class LshConfig:
    """LSH settings. Texts match if their shingles' weighted Jaccard similarity is >= ``threshold``.

    With the defaults, the probability that a pair shares no band is 1 in 20,000 at the threshold
    and 1 in 5 billion at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5


def _content_hash(text: Column) -> Column:
    return F.unhex(F.md5(null_as_empty(text)))


def _compute_signatures(
    banding: LshConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    band_slots = banding.bands * banding.rows
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        bags = build_shingle_bags(block["text"], banding.shingle_words)
        signature = bag_minhash(bags, max(band_slots, _SKETCH_SLOTS))
        salted = mix64(
            signature[:, :band_slots]
            + GOLDEN_GAMMA * np.arange(band_slots, dtype=np.uint64)
        )
        buckets = salted.reshape(-1, banding.bands, banding.rows).sum(axis=2)
        bit_planes = [signature[:, :_SKETCH_SLOTS] & bit > 0 for bit in (1, 2)]
        sketch = np.packbits(np.hstack(bit_planes), axis=1)
        list_arrays = (
            pa.array(list(matrix.view(np.int64))) for matrix in (buckets, sketch)
        )
        yield pa.record_batch(
            [block["doc_id"], block["content"], *list_arrays],
            ["doc_id", "content", "buckets", "sketch"],
        )


def _verify_pairs(
    banding: LshConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        bags = (
            build_shingle_bags(block[side], banding.shingle_words)
            for side in ("text", "other_text")
        )
        is_match = weighted_jaccard(*bags) >= banding.threshold
        yield block.select(["content", "other"]).filter(is_match)


def _find_component_links(banding: LshConfig, tile: pa.Table) -> pa.Table:
    """Return edges between the components that are connected by similar texts in a tile."""
    bags = build_shingle_bags(tile["text"].combine_chunks(), banding.shingle_words)
    roots = component_labels(
        len(tile), *np.nonzero(similarity_matrix(bags) >= banding.threshold)
    )
    edges = pa.table(
        {"content": tile["component"], "other": tile["component"].take(roots)}
    )
    return edges.filter(pc.not_equal(*edges.columns))


def _sketches_close(threshold: float) -> Column:
    """Check that sketch distance is at most five standard deviations above its mean at ``threshold``."""
    p_mismatch = 0.75 * (1 - threshold)
    max_distance = (
        _SKETCH_SLOTS * p_mismatch
        + 5 * math.sqrt(_SKETCH_SLOTS * p_mismatch * (1 - p_mismatch))
        + 1
    )
    longs_per_plane = _SKETCH_SLOTS // 64
    xor_exprs = [
        f"(sketch[{i}] ^ other_sketch[{i}])" for i in range(2 * longs_per_plane)
    ]
    mismatch_counts = (
        f"bit_count({low} | {high})"
        for low, high in zip(xor_exprs, xor_exprs[longs_per_plane:])
    )
    return F.expr(" + ".join(mismatch_counts)) <= max_distance


def _find_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct text and shared bucket; ``meetings`` sums the text's bucket sizes."""
    distinct = checkpoint(signatures.drop("doc_id").dropDuplicates(["content"]))
    entries = distinct.select("content", "sketch", F.explode("buckets").alias("bucket"))
    shared = checkpoint(entries.groupBy("bucket").count().filter("count > 1"))
    hot_keys = find_hot_keys(entries, "bucket")
    members = salted_join(
        prefilter_by_batch_keys(entries, shared, "bucket"),
        shared,
        ["bucket"],
        hot_left=hot_keys,
    )
    centrality_expr = "sum(count) OVER (PARTITION BY content) AS meetings"
    return checkpoint(
        members.selectExpr("bucket", "content", "sketch", centrality_expr)
    )


def _link_to_bucket_centres(
    members: DataFrame, member_texts: DataFrame, banding: LshConfig
) -> DataFrame:
    """Return the verified edges between each bucket's members and its centre."""
    centres = (
        members.groupBy("bucket")
        .agg(F.max(F.struct("meetings", "content", "sketch")).alias("centre"))
        .selectExpr(
            "bucket", "centre.content AS other", "centre.sketch AS other_sketch"
        )
    )
    is_candidate = F.expr("content <> other") & _sketches_close(banding.threshold)
    joined = pairs = checkpoint(
        salted_join(
            members, centres, ["bucket"], hot_left=find_hot_keys(members, "bucket")
        )
        .filter(is_candidate)
        .selectExpr(
            "least(content, other) AS content", "greatest(content, other) AS other"
        )
        .distinct()
    )
    for key, text_col in (("content", "text"), ("other", "other_text")):
        joined = salted_join(
            joined,
            member_texts.toDF(key, text_col),
            [key],
            hot_left=find_hot_keys(pairs, key),
        )
    return checkpoint(joined.mapInArrow(partial(_verify_pairs, banding), pairs.schema))


def _assign_tiles(labelled: DataFrame) -> DataFrame:
    """Return one row per member and tile for the buckets that still span several components.

    Members outside the largest component are hashed into a bucket's first parts and paired with
    every part; the remaining parts are paired only with those first parts. Two-member buckets have
    already been checked and are skipped. Buckets with identical members are deduplicated.
    """
    unresolved = (
        labelled.groupBy("bucket", "component")
        .agg(F.count("*"), F.sum("load"), F.bit_xor(F.xxhash64("content")))
        .toDF("bucket", "component", "texts", "load", "digest")
        .groupBy("bucket")
        .agg(
            F.expr("count(*) > 1 AND sum(texts) > 2 AS is_open"),
            F.max(F.struct("load", "component")).alias("largest"),
            F.sum("load").alias("total"),
            F.bit_xor("digest").alias("digest"),
        )
        .filter("is_open")
        .dropDuplicates(["digest"])
        .selectExpr(
            "bucket",
            "if(total > 1, largest.component, NULL) AS insiders",
            "greatest(ceil(total - largest.load), 1) AS outer_parts",
            "if(total > 1, ceil(largest.load), 0) AS inner_parts",
        )
    )
    inner_part = "pmod(hash(content), inner_parts)"
    outer_part = "pmod(hash(content), outer_parts)"
    last_paired_part = "outer_parts - 1 + if(component = insiders, 0, inner_parts)"
    return (
        salted_join(
            labelled,
            checkpoint(unresolved),
            ["bucket"],
            hot_left=find_hot_keys(labelled, "bucket"),
        )
        .selectExpr(
            "*",
            f"if(component = insiders, outer_parts + {inner_part}, {outer_part}) AS part",
            f"explode(sequence(0, {last_paired_part})) AS mate",
        )
        .selectExpr(
            "content",
            "component",
            "xxhash64(bucket, sort_array(array(part, mate))) AS tile",
        )
    )


def _find_duplicate_components(
    texts: DataFrame, signatures: DataFrame, banding: LshConfig
) -> DataFrame:
    """Return the ``component`` of every ``content`` hash that has a near-duplicate."""
    members = _find_bucket_members(signatures)
    member_texts = prefilter_by_batch_keys(
        texts.select("content", "text"), members, "content"
    ).distinct()
    member_texts = checkpoint(
        member_texts.join(members.select("content").distinct(), "content")
    )
    centre_edges = _link_to_bucket_centres(members, member_texts, banding)
    components = find_components(centre_edges).toDF("content", "component")

    load_expr = (
        f"greatest(octet_length(text) / {_PART_BYTES}, 1 / {_PART_TEXTS}) AS load"
    )
    labels = member_texts.selectExpr("content", load_expr).join(
        components, "content", "left"
    )
    labels = labels.withColumn("component", F.coalesce("component", "content"))
    component_edges, totals = checkpoint_with_totals(
        _assign_tiles(
            checkpoint(members.select("bucket", "content").join(labels, "content"))
        )
        .join(member_texts, "content")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _find_component_links(banding, tile), centre_edges.schema
        )
    )
    if not totals["rows"]:
        return components
    return find_components(centre_edges.union(component_edges)).toDF(
        "content", "component"
    )


def _assign_groups(docs: DataFrame, banding: LshConfig) -> DataFrame:
    text = null_as_empty("text")
    texts = docs.select(
        "doc_id", _content_hash(text).alias("content"), text.alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, content binary, buckets array<long>, sketch array<long>"
    )
    signatures = checkpoint(
        texts.mapInArrow(partial(_compute_signatures, banding), schema)
    )
    components = _find_duplicate_components(texts, signatures, banding)
    hot_keys = find_hot_keys(signatures, "content")
    distinct_docs = signatures.select("doc_id", "content").distinct()
    labelled = checkpoint(
        salted_join(
            distinct_docs, components, ["content"], "left", hot_left=hot_keys
        ).selectExpr(
            "struct(doc_id IS NULL AS late, doc_id, content) AS doc",
            "coalesce(component, content) AS component",
        )
    )
    groups = labelled.groupBy("component").agg(
        F.min("doc").alias("first"), F.count("*").alias("group_size")
    )
    hot_keys = find_hot_keys(labelled, "component")
    return salted_join(
        labelled, checkpoint(groups), ["component"], hot_left=hot_keys
    ).selectExpr(
        "doc.doc_id",
        "doc.content",
        "first.doc_id AS group_id",
        "group_size",
        "doc = first AS kept",
    )


def group_near_duplicates(
    docs: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Group documents that are near-duplicates of each other, directly or transitively.

    Returns one row per document (``doc_id``, ``text``) with ``group_id`` (the smallest id in its
    group), ``group_size`` and ``kept`` (whether it is the group's representative).

    A text shorter than a shingle is treated as one shingle. Null texts and texts with no words
    form one group. Texts are never truncated. Null ids sort last, different texts with the same id
    are ordered by content hash, and rows with the same id and text count as one document. Other
    columns are ignored, and empty input returns no rows.
    """
    return _assign_groups(docs, banding).drop("content")


def drop_near_duplicates(
    docs: DataFrame, banding: LshConfig = LshConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``group_near_duplicates``."""
    groups = _assign_groups(docs, banding)
    kept_keys = groups.filter("kept").select(F.struct("doc_id", "content").alias("doc"))
    aliased = AliasedTable(docs)
    doc_key = F.struct(
        aliased["doc_id"].alias("doc_id"),
        _content_hash(aliased["text"]).alias("content"),
    )
    distinct_docs = aliased.rows.withColumn("doc", doc_key).dropDuplicates(["doc"])
    return aliased.restored(
        distinct_docs.join(checkpoint(kept_keys).hint("shuffle_hash"), "doc", "semi")
    )
