"""Extract the main text of web pages using per-site wrapper induction.

DOM trees from the same host are incrementally merged into a wrapper by simple tree matching (Yang,
"Identifying syntactic differences between two programs", 1991). Each wrapper slot tracks the texts
aligned to it. Constant text is treated as boilerplate; the article is the subtree where variable
text is concentrated.

Each host has a single wrapper, regardless of size. Its distinct page outlines are aligned in
groups, and the group wrappers are then merged. Spark counts each slot's texts across the whole
host and joins the counts back. Intermediate tables store text hashes instead of texts, so every
page is parsed twice. Duplicate rows are collapsed into counts first and replicated afterwards.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    nvl,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termsieve.llm.batches import arrow_schema, map_chunks
from termsieve.llm.dom import HEADINGS, Node, parse_blocks
from termsieve.operators.joins import join_skewed
from termsieve.sources.scratch import materialize, release, supersede

CONSTANT_SHARE = 0.8
CONSTANT_PAGES, CONSTANT_PAGES_IN_ARTICLE = 2, 5
DOMINANT_SHARE = 2 / 3
DISTINCT_SIBLINGS = 8
COPIES_PER_CHUNK = 4096
HOT_TREES = 500

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
_PROSE = HEADINGS | {"p", "pre", "blockquote"}
_PARSED_SCHEMA = """site bigint, page bigint, content bigint, outline string,
    nodes array<struct<place: int, text: bigint, prose: int, pooled: boolean>>"""
_ALIGNED_SCHEMA = """site bigint, layout bigint, weight bigint, paths array<array<int>>, group bigint,
    wrapper string"""


class SlotStats(NamedTuple):
    """Statistics for the slot a node is aligned to.

    ``pages`` counts the pages that fill the slot, and ``times`` those that fill it with this node's
    text. ``variety`` is :attr:`Slot.variety`. A slot is ``pooled`` if any page fills it with
    multiple nodes.
    """

    pages: int
    times: int
    variety: float
    pooled: bool

    def is_constant(self, num_pages: int, min_pages: int = CONSTANT_PAGES) -> bool:
        """Check if ``times`` reaches both ``min_pages`` and ``CONSTANT_SHARE`` of ``num_pages``."""
        return self.times >= max(min_pages, CONSTANT_SHARE * num_pages)


@dataclass(eq=False)
class Slot:
    """A node in a wrapper or page outline, with the DOM nodes aligned to it."""

    label: tuple[str, str]
    children: list["Slot"] = field(default_factory=list)
    fillers: list[list[Node]] = field(default_factory=list)

    @cached_property
    def texts(self) -> Counter:
        """The number of pages on which each text appears in this slot."""
        return Counter(
            text for nodes in self.fillers for text in {node.text for node in nodes}
        )

    @cached_property
    def pooled(self) -> bool:
        """Whether any page has multiple nodes in this slot."""
        return any(len(nodes) > 1 for nodes in self.fillers)

    def evidence(self, node: Node) -> SlotStats:
        """Return the statistics for a node aligned to this slot."""
        return SlotStats(
            len(self.fillers), self.texts[node.text], self.variety, self.pooled
        )

    @cached_property
    def variety(self) -> float:
        """The average characters of variable, non-link text per page in this subtree."""
        num_pages = len(self.fillers)
        prose = {
            node.text for nodes in self.fillers for node in nodes if not node.all_links
        }
        constant_threshold = max(CONSTANT_PAGES, CONSTANT_SHARE * num_pages)
        chars = sum(
            len(text) for text in prose if self.texts[text] < constant_threshold
        )
        return (
            chars + sum(child.variety * len(child.fillers) for child in self.children)
        ) / num_pages


def outline(nodes: list[Node]) -> Slot:
    """Build the outline of ``nodes``, merging repeated siblings (e.g. paragraphs) into one slot."""
    groups, sibling_counts = {}, Counter()
    for node in nodes:
        for child in node.children:
            sibling_counts[node, child.tag, child.name] += bool(child.children)
            ordinal = min(
                sibling_counts[node, child.tag, child.name], DISTINCT_SIBLINGS
            )
            key = child.tag, child.name, bool(child.children) and ordinal
            groups.setdefault(key, []).append(child)
    return Slot(
        (nodes[0].tag, nodes[0].name), list(map(outline, groups.values())), [nodes]
    )


def match_trees(a: Slot, b: Slot) -> tuple[int, tuple]:
    """Find a maximum matching that preserves labels, parents and order (simple tree matching).

    Returns the number of matched nodes, and ``(i, j, matching)`` for each matched pair of children.
    """
    if a.label != b.label:
        return 0, ()
    common_labels = {child.label for child in a.children} & {
        child.label for child in b.children
    }
    columns = [
        (j, child) for j, child in enumerate(b.children) if child.label in common_labels
    ]
    prev_row = [(0, ())] * (len(columns) + 1)
    for i, left in enumerate(a.children):
        if left.label not in common_labels:
            continue
        row = [(0, ())]
        for column, (j, right) in enumerate(columns):
            best = (
                prev_row[column + 1]
                if prev_row[column + 1][0] >= row[-1][0]
                else row[-1]
            )
            size, child_matching = match_trees(left, right)
            if prev_row[column][0] + size > best[0]:
                best = prev_row[column][0] + size, (
                    *prev_row[column][1],
                    (i, j, child_matching),
                )
            row.append(best)
        prev_row = row
    return 1 + prev_row[-1][0], prev_row[-1][1]


def _merge_into_wrapper(wrapper: Slot, page: Slot, matching: tuple) -> None:
    """Add a page's nodes to their matching wrapper slots and insert unmatched slots in order."""
    wrapper.fillers += page.fillers
    merged, next_i, next_j = [], 0, 0
    for i, j, child_matching in matching:
        _merge_into_wrapper(wrapper.children[i], page.children[j], child_matching)
        merged += [*page.children[next_j:j], *wrapper.children[next_i : i + 1]]
        next_i, next_j = i + 1, j + 1
    wrapper.children = [*merged, *wrapper.children[next_i:], *page.children[next_j:]]


def _walk[Tree: (Node, Slot)](tree: Tree) -> Iterator[Tree]:
    yield tree
    for child in tree.children:
        yield from _walk(child)


def _merge_outlines(outlines: list[Slot]) -> Slot:
    wrapper = Slot(("body", ""))
    for page in outlines:
        _merge_into_wrapper(wrapper, page, match_trees(wrapper, page)[1])
    return wrapper


def _serialize_outline(slot: Slot) -> str:
    """Serialize the labels and structure of an outline or wrapper to JSON."""
    return f"[{','.join([*map(json.dumps, slot.label), *map(_serialize_outline, slot.children)])}]"


def _deserialize_outline(serialized: list, placeholders: list[Node]) -> Slot:
    """Rebuild an outline, filling each slot with a new node also appended to ``placeholders``."""
    tag, name, *children = serialized
    placeholders.append(node := Node(tag, name))
    return Slot(
        (tag, name),
        [_deserialize_outline(child, placeholders) for child in children],
        [[node]],
    )


def _map_nodes_to_slots(wrapper: Slot) -> dict[Node, Slot]:
    return {
        node: slot
        for slot in _walk(wrapper)
        for nodes in slot.fillers
        for node in nodes
    }


def induce_wrapper(trees: list[Node]) -> dict[Node, Slot]:
    """Align the trees and return a mapping from each node to its wrapper slot."""
    return _map_nodes_to_slots(
        _merge_outlines(
            sorted((outline([tree]) for tree in trees), key=_serialize_outline)
        )
    )


def _leaves(node: Node) -> Iterator[Node]:
    if node.text:
        yield node
    for child in node.children:
        yield from _leaves(child)


def _variable_text_weight(node: Node, stats: dict[Node, SlotStats]) -> float:
    """Return the amount of variable text under a node.

    A pooled slot aggregates multiple nodes, so in that case the page's own text is measured.
    """
    if not stats[node].pooled:
        return stats[node].variety
    prose = (leaf for leaf in _leaves(node) if not leaf.all_links)
    return sum(
        len(leaf.text)
        for leaf in prose
        if not stats[leaf].is_constant(stats[leaf].pages)
    )


def _find_article_node(node: Node, stats: dict[Node, SlotStats]) -> Node:
    """Find the subtree with most of the variable text, without dropping variable titles or prose.

    Similar siblings that share a class or slot belong to the same article and are kept together.
    """
    while node.children and node.tag != "article":
        marked = [
            child for child in node.children if child.tags_below & {"article", "main"}
        ]
        weights = {
            child: _variable_text_weight(child, stats)
            for child in marked or node.children
        }
        best = max(weights, key=weights.get)
        if len(weights) > 1 and weights[best] <= DOMINANT_SHARE * sum(weights.values()):
            break
        siblings = [
            child for child, weight in weights.items() if weight and child is not best
        ]
        if any(child.tag in _PROSE or "h1" in child.tags_below for child in siblings):
            break
        similar = [
            child
            for child in siblings
            if (child.tag, child.name) == (best.tag, best.name)
        ]
        same_class = best.classes and any(
            child.classes == best.classes for child in similar
        )
        if (
            same_class
            or similar
            and any(stats[child].pooled for child in [best, *similar])
        ):
            break
        node = best
    return node


def _main_text(tree: Node, stats: dict[Node, SlotStats]) -> str:
    article = _find_article_node(tree, stats)
    blocks, slot, min_pages = (
        list(_leaves(article)),
        stats[article],
        CONSTANT_PAGES_IN_ARTICLE,
    )
    if article.tag != "article":
        blocks = [leaf for leaf in blocks if leaf.tag in _PROSE or not leaf.all_links]
        min_pages = CONSTANT_PAGES
    constant_blocks = {
        leaf for leaf in blocks if stats[leaf].is_constant(slot.pages, min_pages)
    }
    size = sum(len(leaf.text) for leaf in constant_blocks)
    # A mostly constant article indicates variants of the same content rather than boilerplate.
    is_variant = size > DOMINANT_SHARE * (size + slot.variety) and article is not tree
    return "\n\n".join(
        leaf.text for leaf in blocks if is_variant or leaf not in constant_blocks
    )


def main_texts(pages: list[str]) -> list[str]:
    """Extract the main text of each page of one site. Pages with identical blocks count once."""
    trees = [parse_blocks(page) for page in pages]
    contents = [tuple(leaf.text for leaf in _leaves(tree)) for tree in trees]
    distinct = dict(zip(contents, trees))
    slots = induce_wrapper([tree for content, tree in distinct.items() if content])
    slots = {node: slot.evidence(node) for node, slot in slots.items()}
    texts = {
        content: _main_text(tree, slots)
        for content, tree in distinct.items()
        if content
    }
    return [texts.get(content, "") for content in contents]


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _parse_pages(portion: pa.RecordBatch) -> list:
    """Parse pages into ``_PARSED_SCHEMA`` columns. A node's ``place`` is its outline slot index."""
    rows = []
    for tree in map(parse_blocks, portion["html"].to_pylist()):
        root = outline([tree])
        slots = _map_nodes_to_slots(root)
        slot_ids = {slot: i for i, slot in enumerate(_walk(root))}
        nodes = []
        for node in _walk(tree):
            slot, prose_chars = slots[node], 0 if node.all_links else len(node.text)
            nodes.append((slot_ids[slot], _hash(node.text), prose_chars, slot.pooled))
        content = "\n".join(leaf.text for leaf in _leaves(tree))
        rows.append(
            (_hash(content) if content else None, _serialize_outline(root), nodes)
        )
    return [portion["site"], portion["page"], *map(list, zip(*rows))]


def _align_group(group: pa.Table) -> list[dict]:
    """Align a group of outlines and return ``_ALIGNED_SCHEMA`` rows.

    If the site has multiple groups, the first row includes the serialized wrapper.
    """
    rows = group.sort_by("outline").to_pylist()
    placeholders = [[] for _ in rows]
    wrapper = _merge_outlines(
        [
            _deserialize_outline(json.loads(row["outline"]), nodes)
            for row, nodes in zip(rows, placeholders)
        ]
    )
    slots = _map_nodes_to_slots(wrapper)
    paths = {}
    ancestors = {wrapper: []}
    for slot_id, slot in enumerate(_walk(wrapper)):
        paths[slot] = [slot_id, *ancestors[slot]]
        ancestors.update((child, paths[slot]) for child in slot.children)
    for row, nodes in zip(rows, placeholders):
        row["paths"] = [paths[slots[node]] for node in nodes]
    rows[0]["wrapper"] = _serialize_outline(wrapper) if rows[0]["groups"] else None
    return rows


def _align_outlines(outlines: DataFrame, group_size: int) -> DataFrame:
    """Materialize ``(site, layout, weight, paths)`` for each distinct ``(site, outline)`` pair.

    ``layout`` is the pair's hash and ``weight`` is its row count. Each outline slot has a path
    listing the slot indices in the site's wrapper, from the matching slot up to the root.
    """
    outlines = outlines.groupBy("site", "outline").agg(count("*").alias("weight"))
    outlines = outlines.withColumn("layout", xxhash64("site", "outline"))
    site_sizes = outlines.groupBy("site").agg(
        ceil(count("*") / group_size).alias("groups")
    )
    large_sites = materialize(site_sizes.filter("groups > 1"))
    schema = arrow_schema(_ALIGNED_SCHEMA)
    aligned = materialize(
        join_skewed(outlines, large_sites, ["site"], "groups", "layout")
        .withColumn("group", expr("xxhash64(site, pmod(layout, nvl(groups, 1)))"))
        .groupBy("group")
        .applyInArrow(
            lambda group: pa.Table.from_pylist(_align_group(group), schema),
            _ALIGNED_SCHEMA,
        )
    )
    if large_sites.isEmpty():
        return aligned.drop("group", "wrapper")
    wrappers = aligned.selectExpr("site", "group", "wrapper AS outline").dropna()
    merged = _align_outlines(wrappers, group_size).selectExpr(
        "layout", "weight", "paths AS merged"
    )
    wrappers = wrappers.select("group", xxhash64("site", "outline").alias("layout"))
    merged = join_skewed(wrappers, merged, ["layout"], "weight", "group", HOT_TREES)
    paths_expr = "transform(paths, path -> nvl(merged[path[0]], path)) AS paths"
    renumbered = aligned.join(merged.select("group", "merged"), "group", "left")
    return supersede(
        aligned, renumbered.selectExpr("site", "layout", "weight", paths_expr)
    )


def _count_slots(
    nodes: DataFrame, text_counts: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Materialize ``(slot, fillers, pages, pooled, variety)``, aggregated over the whole site."""
    slot_counts = nodes.groupBy("slot").agg(
        count("*").alias("fillers"),
        count_distinct("content").alias("pages"),
        expr("any(pooled) AS pooled"),
    )
    slot_counts = materialize(slot_counts)
    slot_chars = (
        join_skewed(text_counts, slot_counts, ["slot"], "fillers", "text")
        .filter(f"times < greatest({CONSTANT_PAGES}, {CONSTANT_SHARE}D * pages)")
        .groupBy("slot")
        .agg(F.sum("prose").alias("prose"))
    )
    subtree_chars = (
        layouts.selectExpr("site", "explode(paths) AS path")
        .distinct()
        .join(slot_chars, expr("slot = xxhash64(site, path[0])"))
        .selectExpr(
            "explode(transform(path, number -> xxhash64(site, number))) AS slot",
            "prose",
        )
        .groupBy("slot")
        .agg(F.sum("prose").alias("prose"))
    )
    stats = slot_counts.join(subtree_chars, "slot", "left").withColumn(
        "variety", expr("nvl(prose, 0) / pages")
    )
    return supersede(slot_counts, stats.drop("prose"))


def _compute_page_slot_stats(pages: DataFrame, group_size: int) -> DataFrame:
    """Materialize ``(page, twins, evidence)`` per distinct ``(site, page, html)`` that has text.

    ``twins`` is the page's row count, and ``evidence`` lists its nodes' slot statistics in order.
    """
    parsed = map_chunks(pages, _parse_pages, _PARSED_SCHEMA, "html").filter(
        "content IS NOT NULL"
    )
    parsed = materialize(parsed.groupBy(*parsed.columns).agg(count("*").alias("twins")))
    layouts = _align_outlines(parsed, group_size)
    with_layout = parsed.withColumn("layout", xxhash64("site", "outline")).drop(
        "outline"
    )
    nodes = supersede(
        parsed,
        join_skewed(
            with_layout, layouts.drop("site"), ["layout"], "weight", "page", HOT_TREES
        )
        .selectExpr("*", "posexplode(nodes) AS (at, node)")
        .withColumn("slot", expr("xxhash64(site, paths[node.place][0])"))
        .select("page", "twins", "content", "at", "slot", "node.*"),
    )
    texts = nodes.groupBy("slot", "text").agg(
        count("*").alias("uses"),
        count_distinct("content").alias("times"),
        F.max("prose").alias("prose"),
    )
    texts = materialize(texts)
    slots = _count_slots(nodes, texts, layouts)
    duplicates = texts.filter("uses > 1").drop("prose")
    node_stats = join_skewed(
        nodes, duplicates, ["slot", "text"], "uses", "page"
    ).fillna(1, "times")
    node_stats = join_skewed(
        node_stats.drop("pooled"), slots, ["slot"], "fillers", "page"
    )
    sorted_stats = sort_array(collect_list(struct("at", *SlotStats._fields)))
    page_stats = materialize(
        node_stats.groupBy("page", "twins").agg(sorted_stats.alias("evidence"))
    )
    release(nodes, texts, slots)
    return page_stats


def _extract_by_site(pages: DataFrame, group_pages: int) -> DataFrame:
    """Replace ``html`` with the extracted main ``text``. Expects distinct rows in ``pages``."""
    passthrough = {name: dtype for name, dtype in pages.dtypes if name != "html"}
    host = regexp_extract(lower(nvl("url", lit(""))), _HOST, 1)
    pages = (
        pages.fillna("", "html")
        .withColumn("site", xxhash64(host, when(host == "", col("html"))))
        .withColumns(
            {"page": xxhash64("site", "html"), "draw": xxhash64("page_id", "url")}
        )
    )
    page_stats = _compute_page_slot_stats(
        pages.select("site", "page", "html"), max(group_pages, 2)
    )

    def extract_page(html: str, node_stats: list[dict]) -> str:
        tree = parse_blocks(html)
        stats = (
            SlotStats(*map(record.get, SlotStats._fields)) for record in node_stats
        )
        return _main_text(tree, dict(zip(_walk(tree), stats, strict=True)))

    def extract_chunk(portion: pa.RecordBatch) -> list:
        rows = zip(portion["html"].to_pylist(), portion["evidence"].to_pylist())
        texts = [
            extract_page(html, node_stats) if node_stats else ""
            for html, node_stats in rows
        ]
        return [*(portion[name] for name in passthrough), texts]

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*passthrough.items(), ("text", "string")]
    )
    pages = join_skewed(pages, page_stats, ["page"], "twins", "draw", HOT_TREES)
    return map_chunks(
        pages.select(*passthrough, "html", "evidence"), extract_chunk, schema, "html"
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, in chunks that spread the work across tasks."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {COPIES_PER_CHUNK})) AS made"
    )
    return (
        chunks.repartition(num_partitions, "page_id", "url", "text", "made")
        .selectExpr(
            "*", f"explode(sequence(1, least(copies - made, {COPIES_PER_CHUNK})))"
        )
        .select("page_id", "url", "text")
    )


def extract_main_text(pages: DataFrame, group_pages: int = 64) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row of ``pages (page_id, url, html)``.

    The text contains the article's blocks in page order, joined by two newlines. It is empty if
    the HTML is null or has no article. No template can be learned for a page that is the only one
    on its host, or whose URL is null or has no host, so only explicitly marked boilerplate and
    link lists are removed. Duplicate rows are preserved and do not affect any page's text. When
    candidate subtrees tie, all are kept. Other columns are ignored, and empty input produces no
    rows.

    About ``group_pages`` distinct outlines are aligned at a time; all counts cover the whole host.
    """
    pages = pages.select(
        "page_id", col("url").cast("string"), col("html").cast("string")
    )
    # If (page_id, url) is unique, there are no duplicates to count, so avoid shuffling the HTML.
    if pages.groupBy(xxhash64("page_id", "url")).count().filter("count > 1").isEmpty():
        return _extract_by_site(pages, group_pages)
    distinct_pages = materialize(
        pages.groupBy(*pages.columns).agg(count("*").alias("copies"))
    )
    return _replicate_rows(_extract_by_site(distinct_pages, group_pages))
