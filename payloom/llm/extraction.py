"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its link ratio. The node with the highest
sum of child densities is the core content node. The minimum density on the path from that node to
the body is the threshold that other subtrees must reach to be included.

Density cannot distinguish a long comment or notice from an article, so elements marked as
boilerplate are removed first, and other subtrees are only considered within the content root, the
ancestor that encloses the main content.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.columns import AliasedTable, null_as_empty
from payloom.llm.markup import HEADINGS, Node, parse_page

_LANDMARK_TAGS = ("article", "main")

# Density sum multiplier for choosing the core, applied once for a headline and once for a landmark.
_MAIN_CONTENT_WEIGHT = 4

# A node with neither is treated as a wrapper if a child container has this fraction of its sum.
_WRAPPED_SHARE = 0.7

# Minimum fraction of the core's density sum for another subtree to be included.
_PEER_SHARE = 0.2

# A node is a link list if it has multiple links making up more than this fraction of its text.
_LINK_LIST_SHARE = 0.75


@dataclass
class NodeStats:
    """Aggregate counts and text densities for a node's subtree."""

    chars: int
    link_chars: int
    tags: int
    links: int
    has_headline: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    def composite_density(self, page_link_ratio: float) -> float:
        """Return characters per tag, scaled by a log factor that falls to 0 for link-only text."""
        if not self.chars:
            return 0.0
        tags = max(self.tags, 1)
        link_chars = max(self.link_chars, 1)
        non_link_chars = max(self.chars - self.link_chars, 1)
        log_base = math.log(
            self.chars / non_link_chars * link_chars
            + page_link_ratio * self.chars
            + math.e
        )
        inverse_link_ratio = self.chars / link_chars * tags / max(self.links, 1)
        return self.chars / tags * math.log(inverse_link_ratio, log_base)

    @property
    def is_link_list(self) -> bool:
        """Whether the subtree consists mostly of links."""
        return self.links > 1 and self.link_chars > _LINK_LIST_SHARE * self.chars


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Drop boilerplate subtrees, except for nodes that wrap the page's main content."""
    h1_ancestors, wrappers = set(), set()
    prose_chars = {
        node: 0 if node.tag in HEADINGS else node.chars - node.link_chars
        for node in nodes
    }
    half_prose_chars = sum(prose_chars.values()) / 2
    for node in reversed(nodes[1:]):
        prose_chars[node.parent] += prose_chars[node]
        if node.tag == "h1" or node in h1_ancestors:
            h1_ancestors.add(node.parent)
        has_most_prose = node.tag == "div" and prose_chars[node] > half_prose_chars
        is_candidate = has_most_prose or node.tag in ("article", "form")
        is_main_content = node.tag == "main" or (is_candidate and node in h1_ancestors)
        if is_main_content or node in wrappers:
            wrappers.update((node, node.parent))
    retained_nodes = {nodes[0]: None}
    for node in nodes[1:]:
        if node.parent in retained_nodes and (not node.furniture or node in wrappers):
            retained_nodes[node] = None
    return list(retained_nodes)


def compute_densities(nodes: list[Node]) -> dict[Node, NodeStats]:
    """Compute stats for nodes given in document order. A node's direct text counts as a child."""
    link_ratio = sum(node.link_chars for node in nodes) / max(
        sum(node.chars for node in nodes), 1
    )
    node_stats = {}
    for node in nodes:
        stats = NodeStats(
            node.chars, node.link_chars, node.inline_tags, node.links, node.tag == "h1"
        )
        stats.density_sum = stats.composite_density(link_ratio)
        node_stats[node] = stats
    for node in reversed(nodes):
        stats = node_stats[node]
        stats.density = stats.composite_density(link_ratio)
        if parent_stats := node_stats.get(node.parent):
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.tags += stats.tags + 1
            parent_stats.links += stats.links
            parent_stats.has_headline |= stats.has_headline
            parent_stats.density_sum += stats.density
    return node_stats


def _find_densest_node(node_stats: dict[Node, NodeStats]) -> Node:
    """Return the node with the highest weighted density sum, breaking ties by document order."""
    landmark_nodes = set()
    for node in node_stats:
        if node.tag in _LANDMARK_TAGS or node.parent in landmark_nodes:
            landmark_nodes.add(node)

    def count_signals(node: Node) -> int:
        has_h1_child = bool(node.parent) and any(
            child.tag == "h1" for child in node.children
        )
        return (node in landmark_nodes) + has_h1_child

    core = max(
        node_stats,
        key=lambda node: node_stats[node].density_sum
        * _MAIN_CONTENT_WEIGHT ** count_signals(node),
    )
    min_density_sum = _WRAPPED_SHARE * node_stats[core].density_sum
    for node, stats in node_stats.items():
        if (
            node.parent is core
            and not count_signals(core)
            and node.children
            and stats.density_sum >= min_density_sum
        ):
            core = node
    return core


def _select_content_nodes(node_stats: dict[Node, NodeStats]) -> set[Node]:
    """Return the nodes whose direct text is part of the main content."""
    path = [core := _find_densest_node(node_stats)]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node_stats[node].density for node in path)
    body = path[-1]
    content_root = next((node for node in path if node.tag == "article"), None) or next(
        (node for node in path if node.tag == "main" or node_stats[node].has_headline),
        body,
    )

    def is_content(node: Node) -> bool:
        """Return whether to include a subtree off the path from the content root to the core."""
        if content_root.tag == "article" or node.tag == "h1":
            return True
        if content_root is not body and (
            node_stats[node].has_headline or node.tag in {"p", *HEADINGS}
        ):
            return True
        is_peer = (
            node_stats[node].density_sum >= _PEER_SHARE * node_stats[core].density_sum
        )
        return is_peer and node_stats[node].density >= threshold

    ancestors = set(path[1 : path.index(content_root) + 1])
    selected = (
        {core}
        if node_stats[core].density_sum > 0 and not node_stats[core].is_link_list
        else set()
    )
    for node, stats in node_stats.items():
        if node not in ancestors and (node.tag == "p" or not stats.is_link_list):
            if node.parent in selected or (
                node.parent in ancestors and is_content(node)
            ):
                selected.add(node)
    return selected | ancestors if content_root.tag == "article" else selected


def html_to_main_text(html: str) -> str:
    """Return the main content blocks in document order, one per line, with whitespace collapsed."""
    nodes, blocks = parse_page(html)
    content_nodes = _select_content_nodes(compute_densities(_remove_boilerplate(nodes)))
    return "\n".join(text for node, text in blocks if node in content_nodes)


def _extract_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array(
            (html_to_main_text(page.as_py()) for page in pages),
            pages.type,
            size=len(pages),
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its main ``text`` and length ``n_chars`` in code points.

    Pages that are null, empty or have no content yield an empty string. There is no limit on page
    length or nesting depth, and density ties are broken by document order. Rows are processed
    independently without a shuffle, so duplicates are preserved. Other columns pass through, nulls
    included, unless an output column has the same name. Empty input returns no rows.
    """
    aliased = AliasedTable(pages)
    with_text = aliased.rows.withColumn(
        "text",
        F.arrow_udf(_extract_text_batches, "string")(null_as_empty(aliased["html"])),
    )
    extracted = aliased.restored(
        with_text, text=F.col("text"), n_chars=F.length("text").cast("long")
    )
    return extracted.drop("html")
