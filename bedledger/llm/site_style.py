"""Main-text extraction with site style trees (Yi, Liu and Li, "Eliminating noisy information in web
pages for data mining", KDD 2003).

The page outlines of each host are merged into one tree, keyed by branch path. A node's importance
reflects how much its presentation (child element types) and content (phrases) vary, both measured
by entropy across the host's pages. Repeated template content scores low, and low-importance
branches are pruned from each page.

The merge aggregates by node, so no task has to hold an entire host in memory. Entropy cannot detect
boilerplate that changes on every page, such as ads and user comments, and gives no signal for
single-page hosts. Branch importance is therefore also weighted by page-level features: link
density, and markup that identifies the branch as boilerplate or article content.
"""

import math
from collections import ChainMap
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from bedledger.llm.columns import extract_host, to_valid_utf8
from bedledger.llm.html_outline import LayoutNode, Outline, read_outline
from bedledger.llm.workers import list_array, prepare_workers, struct_array
from bedledger.operators.joins import broadcast_if_small, salted_join
from bedledger.sources.scratch import Scratch

THRESHOLD = 0.6
# Presentation is weighted by 1 - ATTENUATION ** styles, so it counts more for nodes with more styles.
ATTENUATION = 0.9
# Maximum number of high-frequency nodes to broadcast. The remaining nodes are joined to their pages.
COMMON_NODES = 200_000

# Default (content, presentation) importance for a node that occurs only once.
_UNIQUE_NODE_IMPORTANCE = (1.0, 0.0)
_OUTLINE_SCHEMA = "array<struct<node: long, style: long, phrases: array<struct<phrase: long, size: int>>>>"
# Weights for text inside boilerplate and article elements when locating a page's main content.
_FURNITURE_WEIGHT, _ARTICLE_WEIGHT = 0.002, 8.0


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_chars` for each (`page_id`, `url`, `html`) input row.

    A branch is removed if its importance is below `threshold` times that of the page's main
    branch. The remaining blocks are joined with blank lines in page order, with runs of ASCII
    whitespace collapsed to one space. HTML that is null or has no text yields an empty string. Pages
    whose URL is null or has no host are scored without site statistics. Duplicate rows are
    preserved, and a page keeps its main text even if that text repeats across the whole site.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    site = to_valid_utf8(extract_host(F.col("url").cast("string"))).alias("site")
    pages = pages.select("page_id", "url", site, to_valid_utf8("html").alias("html"))
    pages = pages.withColumn("page", F.unhex(F.md5(F.concat_ws(" ", "site", "html"))))
    with Scratch(spark) as scratch:
        outline = F.arrow_udf(_build_outlines, _OUTLINE_SCHEMA)("site", "html")
        branches = scratch.save(
            pages.filter(F.col("site") != "").select("page", F.inline(outline))
        )
        tree = scratch.save(build_site_style_tree(branches))
        is_common = F.col("count") > branches.count() // COMMON_NODES
        common_scores = spark.sparkContext.broadcast(
            _importance_by_node(tree.filter(is_common).toArrow().to_pylist())
        )
        rare_nodes = salted_join(
            branches, tree.filter(~is_common), "node", "page", counts=tree
        )
        rare_scores = F.collect_set(F.struct("node", "content", "presentation")).alias(
            "findings"
        )
        scores_by_page = Scratch(spark).save(
            rare_nodes.groupBy("page").agg(rare_scores)
        )
    scores_by_page = broadcast_if_small(scores_by_page, 64 + 40 * F.size("findings"))

    def extract_texts(
        sites: pa.Array, htmls: pa.Array, rare_scores: pa.Array
    ) -> pa.Array:
        outlines = map(read_outline, htmls.to_pylist(), sites.to_pylist())
        texts = [
            _extract_page_text(
                outline,
                ChainMap(common_scores.value, _importance_by_node(scores or [])),
                threshold,
            )
            for outline, scores in zip(outlines, rare_scores.to_pylist(), strict=True)
        ]
        return pa.array(texts, pa.string())

    text = F.arrow_udf(extract_texts, "string")("site", "html", "findings").alias(
        "text"
    )
    cleaned = pages.join(scores_by_page, "page", "left").select("page_id", "url", text)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def build_site_style_tree(branches: DataFrame) -> DataFrame:
    """Compute the `count` and two importance scores in [0, 1] for each `node` seen more than once.

    `presentation` is the entropy of the node's styles, weighted by the number of styles. `content`
    is one minus the mean entropy of its phrases across the node's occurrences. Both entropies use
    `count` as the log base, and the phrase entropy is discounted for small counts.
    """
    count = F.col("count")
    style_stats = (
        branches.groupBy("node", "style")
        .count()
        .groupBy("node")
        .agg(
            F.sum(count).alias("count"),
            F.count("*").alias("styles"),
            _weighted_mean_log(count, weight=count).alias("style_sameness"),
        )
    )
    phrase_stats = (
        branches.select("node", F.inline("phrases"))
        .groupBy("node", "phrase")
        .agg(F.count("*").alias("count"), F.sum("size").alias("size"))
        .groupBy("node")
        .agg(_weighted_mean_log(count, weight=F.col("size")).alias("phrase_spread"))
    )
    style_entropy = 1 - F.col("style_sameness") / F.ln(count)
    style_weight = 1 - F.pow(ATTENUATION, "styles")
    phrase_entropy = F.coalesce("phrase_spread", F.lit(0.0)) / F.ln(count)
    return (
        style_stats.filter(count > 1)
        .join(phrase_stats, "node", "left")
        .select(
            "node",
            "count",
            (1 - phrase_entropy * (count - 1) / count).cast("float").alias("content"),
            (style_entropy * style_weight).cast("float").alias("presentation"),
        )
    )


def _weighted_mean_log(values: Column, weight: Column) -> Column:
    return F.sum(weight * F.ln(values)) / F.sum(weight)


def _build_outlines(sites: pa.Array, htmls: pa.Array) -> pa.Array:
    """Parse each page into branches, hashing each branch's style and distinct phrases."""
    n_branches, nodes, styles, n_phrases, phrases, sizes = [], [], [], [], [], []
    for branches, _ in map(read_outline, htmls.to_pylist(), sites.to_pylist()):
        n_branches.append(len(branches))
        for branch in branches:
            distinct_phrases = dict.fromkeys(branch.phrases)
            nodes.append(branch.key)
            styles.append(xxh3_64_intdigest(" ".join(branch.children)))
            n_phrases.append(len(distinct_phrases))
            phrases.extend(map(xxh3_64_intdigest, distinct_phrases))
            sizes.extend(map(len, distinct_phrases))
    nodes, styles, phrases = (
        np.array(hashes, np.uint64).view(np.int64)
        for hashes in (nodes, styles, phrases)
    )
    content = list_array(
        struct_array(phrase=phrases, size=np.array(sizes, np.int32)), n_phrases
    )
    return list_array(
        struct_array(node=nodes, style=styles, phrases=content), n_branches
    )


def _importance_by_node(nodes: list[dict]) -> dict[int, tuple[float, float]]:
    return {
        node["node"] % 2**64: (node["content"], node["presentation"]) for node in nodes
    }


def _extract_page_text(
    outline: Outline, tree: Mapping[int, tuple[float, float]], threshold: float
) -> str:
    scores = (
        tree.get(branch.key, _UNIQUE_NODE_IMPORTANCE) for branch in outline.branches
    )
    content, presentation = map(list, zip(*scores, strict=True))
    keep_mask = _branch_keep_mask(outline.branches, content, presentation, threshold)
    blocks = (
        b" ".join(text.split()).decode()
        for index, text in outline.blocks
        if keep_mask[index]
    )
    return "\n\n".join(block for block in blocks if block.strip())


def _branch_keep_mask(
    branches: list[LayoutNode],
    content: list[float],
    presentation: list[float],
    threshold: float,
) -> list[bool]:
    """Prune the tree top-down and return a mask of the branches whose direct text is kept."""
    scores = [
        importance * (1 - (branch.link_size / max(branch.size, 1)) ** 2)
        for branch, importance in zip(branches, content, strict=True)
    ]
    main_path = _find_main_content_path(branches, scores)
    if not main_path:
        return [False] * len(branches)
    cutoff = threshold * scores[main_path[0]]
    composite = _composite_importance(branches, scores, presentation)
    sections = _find_article_sections(branches, main_path, scores, cutoff)
    path_nodes = set(main_path)
    retained = [False] * len(branches)
    for index in range(min(sections), len(branches)):
        branch = branches[index]
        eligible = index in path_nodes or (
            composite[index] >= cutoff and not branch.is_furniture
        )
        retained[index] = eligible and (index in sections or retained[branch.parent])
    return [
        keep and score >= cutoff for keep, score in zip(retained, scores, strict=True)
    ]


def _find_main_content_path(
    branches: list[LayoutNode], scores: list[float]
) -> list[int]:
    """Return the path from the highest-scoring text branch to the root, or [] if there is none.

    The path may pass through boilerplate elements, since some sites wrap whole pages in a form, but
    it does not start at one.
    """
    weights, weighted_sizes = [], []
    for branch, importance in zip(branches, scores, strict=True):
        parent_weight = weights[branch.parent] if weights else 1.0
        weights.append(parent_weight * _FURNITURE_WEIGHT**branch.is_furniture)
        eligible = branch.is_article or not branch.is_furniture
        weight = eligible * weights[-1] * _ARTICLE_WEIGHT**branch.in_article
        weighted_sizes.append(weight * importance * branch.size)
    path = [weighted_sizes.index(max(weighted_sizes))] if any(weighted_sizes) else []
    while path and path[-1]:
        path.append(branches[path[-1]].parent)
    return path


def _find_article_sections(
    branches: list[LayoutNode], main_path: list[int], scores: list[float], cutoff: float
) -> set[int]:
    """Return the indices of the branches that contain the article.

    Prefer the nearest article element enclosing the main text. Otherwise use the smallest branch
    with both the main text and an important title, plus its same-style siblings, or else the root.
    """
    if articles := [index for index in main_path if branches[index].is_article]:
        return {articles[0]}
    has_title = [
        branch.has_title and scores[index] >= cutoff
        for index, branch in enumerate(branches)
    ]
    for index in range(len(branches) - 1, 0, -1):
        has_title[branches[index].parent] |= (
            has_title[index] and not branches[index].is_furniture
        )
    body = branches[next((index for index in main_path if has_title[index]), 0)]
    body_key = (body.parent, body.style)
    return {
        index
        for index, other in enumerate(branches)
        if (other.parent, other.style) == body_key
    }


def _composite_importance(
    branches: list[LayoutNode], scores: list[float], presentation: list[float]
) -> list[float]:
    """Compute each subtree's size-weighted mean importance, boosted by its presentation score.

    A branch whose subtree contains a title scores at least as high as the text next to that title.
    """
    sizes = [branch.size for branch in branches]
    weighted_sizes = [
        size * importance for size, importance in zip(sizes, scores, strict=True)
    ]
    title_scores = [
        score * branch.has_title for branch, score in zip(branches, scores, strict=True)
    ]
    composite = [math.inf] * len(branches)
    for index in range(len(branches) - 1, 0, -1):
        mean = weighted_sizes[index] / max(sizes[index], 1)
        mean += presentation[index] * (1 - mean)
        composite[index] = max(mean, title_scores[index])
        if not branches[index].is_furniture:
            parent = branches[index].parent
            sizes[parent] += sizes[index]
            weighted_sizes[parent] += sizes[index] * mean
            title_scores[parent] = max(title_scores[parent], title_scores[index])
    return composite
