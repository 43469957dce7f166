"""Main-text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The DOMs of each host are merged: boxes with the same path become one node, which records the styles
(child sequences) and texts seen there. Template boilerplate has low entropy, while authored content
has high entropy. A node's importance combines its presentation entropy with the content entropy of
its descendants, and subtrees far less important than the page's main text are pruned.

The tree is a table of nodes built by aggregation, so no host is ever collected into a single task.
Entropy cannot distinguish reader comments or rotating ads from articles, and gives no signal for a
single-page host, so the boxes the tree retains are also checked against the semantic markup.
"""

from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillsight.llm.columns import materialize_to_storage, utf8_bytes
from tillsight.llm.page_outline import ARTICLE, FURNITURE, MAIN, parse_outline
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize

_OUTLINE_SCHEMA = """
    boxes array<struct<
        path: long, style: long, parent: int, role: string, has_headline: boolean, has_twin: boolean
    >>,
    blocks array<struct<box: int, text: string, linked: int>>,
    story long"""
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# A node with s styles weights its content by this factor ** s, and its presentation by the rest.
_ATTENUATION_FACTOR = 0.9
_PAGE_BATCH_SIZE = 256


def extract_main_text(
    pages: DataFrame, *, cutoff: float = 0.6, use_markup: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of ``html`` and ``n_chars`` for each row.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space. A subtree is pruned if its importance is below ``cutoff`` times that of the
    main text. If ``use_markup`` is false, only the style tree is used.

    A null or empty page gives an empty text. A page whose ``url`` has no host is treated as its own
    site. Duplicate rows and copies of an article count once in the tree, so they are not mistaken
    for a template, and each still gets its text. Empty input gives empty output. Other columns are
    ignored.
    """
    outline_type = to_arrow_type(StructType.fromDDL(_OUTLINE_SCHEMA))

    @F.arrow_udf(_OUTLINE_SCHEMA)
    def parse_outlines(html_docs: pa.Array) -> pa.Array:
        decoded = (html.as_py().decode(errors="replace") for html in html_docs)
        batches = batched(map(parse_outline, decoded), _PAGE_BATCH_SIZE)
        return pa.concat_arrays([pa.array(batch, outline_type) for batch in batches])

    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    site = F.xxhash64(F.coalesce(host, "html")).alias("site")
    outlines = pages.select(
        "page_id", "url", site, parse_outlines(utf8_bytes("html")).alias("outline")
    )
    parsed = materialize_to_storage(
        outlines.select("page_id", "url", "site", "outline.*").withColumn(
            "layout", F.xxhash64("site", "boxes")
        )
    )
    pages_with_masks = lookup_join(
        parsed, _prune_layouts(parsed, cutoff, use_markup), ["layout"]
    )
    main_blocks = F.filter("blocks", lambda block: F.col("keeps")[block["box"]])
    extracted = pages_with_masks.select(
        "page_id", "url", F.array_join(main_blocks["text"], " ").alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _node_id(path: Column) -> Column:
    return F.xxhash64("site", path).alias("node")


def _build_site_style_trees(parsed: DataFrame) -> DataFrame:
    """Compute each ``node``'s style count, entropies (0 to 1), characters per page and link share.

    With m pages, the base-m entropy is 1 minus the mean of log_m(pages with the same value).
    """
    boxes = parsed.select("site", "story", F.inline("boxes"))
    presentation_stats = (
        boxes.groupBy(_node_id(F.col("path")), "style")
        .agg(F.count_distinct("story").alias("showing"))
        .groupBy("node")
        .agg(
            F.sum("showing").alias("pages"),
            F.count("*").alias("styles"),
            F.sum(F.col("showing") * F.log("showing")).alias("style_spread"),
        )
    )
    blocks = parsed.select(
        "site", "story", F.col("boxes.path").alias("paths"), F.inline("blocks")
    )
    content_stats = (
        blocks.groupBy(_node_id(F.col("paths")[F.col("box")]), F.xxhash64("text"))
        .agg(
            F.count_distinct("story").alias("showing"),
            (F.count_distinct("story") * F.max(F.length("text"))).alias("chars"),
            (F.count_distinct("story") * F.max("linked")).alias("linked"),
        )
        .groupBy("node")
        .agg(
            F.sum("chars").alias("chars"),
            F.sum("linked").alias("linked"),
            F.sum(F.col("chars") * F.log("showing")).alias("text_spread"),
        )
    )

    def entropy(log_sum_col: str, total_col: str) -> Column:
        redundancy = F.try_divide(F.col(log_sum_col) / F.col(total_col), F.log("pages"))
        return F.round(1 - F.coalesce(redundancy, F.lit(0.0)), 9)

    return presentation_stats.join(content_stats, "node", "left").select(
        "node",
        "styles",
        entropy("style_spread", "pages").alias("presentation"),
        entropy("text_spread", "chars").alias("content"),
        F.coalesce(F.col("chars") / F.col("pages"), F.lit(0.0)).alias("chars"),
        F.coalesce(F.col("linked") / F.col("chars"), F.lit(0.0)).alias("link_share"),
    )


def _prune_layouts(parsed: DataFrame, cutoff: float, use_markup: bool) -> DataFrame:
    """Compute ``keeps``, the mask of boxes to retain, for each ``layout``.

    Pages of the same site with identical boxes share a layout.
    """

    def compute_keep_mask(boxes: list[dict]) -> list[bool]:
        article_mask = (
            _flag_article_boxes_by_markup(boxes) if use_markup else [True] * len(boxes)
        )
        importance_mask = _flag_important_boxes(
            boxes, _find_main_content_box(boxes, article_mask), cutoff
        )
        # Pages may share a headline, so keep it if the markup narrows the article to part of the page.
        return [
            in_article and (is_important or box["has_headline"] and not article_mask[0])
            for box, is_important, in_article in zip(
                boxes, importance_mask, article_mask, strict=True
            )
        ]

    @F.arrow_udf("array<boolean>")
    def compute_keep_masks(layouts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_keep_mask(boxes.as_py()) for boxes in layouts],
            pa.list_(pa.bool_()),
        )

    layouts = materialize(parsed.select("layout", "site", "boxes").distinct())
    boxes = layouts.select(
        "layout", "site", F.posexplode("boxes").alias("number", "box")
    )
    box_nodes = boxes.select("layout", "number", "box.*", _node_id(F.col("box.path")))
    box_stats = lookup_join(box_nodes, _build_site_style_trees(parsed), ["node"])
    box_struct = F.struct(
        "number", *box_stats.drop("number", "layout", "node", "path", "style").columns
    )
    layout_boxes = box_stats.groupBy("layout").agg(
        F.sort_array(F.collect_list(box_struct)).alias("boxes")
    )
    return layout_boxes.select("layout", compute_keep_masks("boxes").alias("keeps"))


def _text_importance(box: dict) -> float:
    return box["content"] * (1 - box["link_share"])


def _find_main_content_box(boxes: list[dict], allowed: list[bool]) -> int:
    """Return the index of the box with the most important text, preferring allowed boxes."""

    def score(index: int) -> tuple:
        box = boxes[index]
        return allowed[index], box["chars"] * _text_importance(box), box["chars"]

    return max(range(len(boxes)), key=score)


def _get_ancestor_path(boxes: list[dict], index: int) -> list[int]:
    """Return the indices of a box and its ancestors, innermost first."""
    path = [index]
    while path[-1]:
        path.append(boxes[path[-1]]["parent"])
    return path


def _flag_important_boxes(
    boxes: list[dict], main_index: int, cutoff: float
) -> list[bool]:
    """Flag boxes whose own text is important and that are in no subtree of low composite importance."""
    components = [
        [(box["chars"], _text_importance(box))] if box["chars"] else [] for box in boxes
    ]
    composite = [0.0] * len(boxes)
    for index, box in reversed(list(enumerate(boxes))):
        if chars := sum(size for size, _ in components[index]):
            mean_importance = (
                sum(size * importance for size, importance in components[index]) / chars
            )
            weight = (
                _ATTENUATION_FACTOR ** box["styles"]
                if len(components[index]) > 1
                else 1
            )
            composite[index] = (
                weight * mean_importance + (1 - weight) * box["presentation"]
            )
            if index:
                components[box["parent"]].append((chars, composite[index]))

    threshold = cutoff * _text_importance(boxes[main_index])
    main_path = set(_get_ancestor_path(boxes, main_index))
    retained: list[bool] = []
    for index, box in enumerate(boxes):
        retained.append(
            index in main_path
            or retained[box["parent"]]
            and composite[index] >= threshold
        )
    return [
        is_retained and _text_importance(box) >= threshold and box["link_share"] < 1
        for is_retained, box in zip(retained, boxes, strict=True)
    ]


def _flag_article_boxes_by_markup(boxes: list[dict]) -> list[bool]:
    """Flag non-boilerplate boxes, restricted to the article if the markup identifies one."""
    allowed = [box["role"] != FURNITURE for box in boxes]
    has_headline = [
        box["has_headline"] and is_allowed
        for box, is_allowed in zip(boxes, allowed, strict=True)
    ]
    for index in range(len(boxes) - 1, 0, -1):
        has_headline[boxes[index]["parent"]] |= has_headline[index]

    main_path = _get_ancestor_path(boxes, _find_main_content_box(boxes, allowed))
    article_indices = {
        index for index, box in enumerate(boxes) if box["role"] == ARTICLE
    }
    main_role_indices = {
        index for index, box in enumerate(boxes) if box["role"] == MAIN
    }
    headline_ancestors = [
        index
        for index in main_path
        if has_headline[index] and not boxes[index]["has_twin"]
    ]
    roots = (
        {index for index in article_indices if has_headline[index]}
        or (
            article_indices
            if not has_headline[0] or not article_indices.isdisjoint(main_path)
            else None
        )
        or main_role_indices
        or set(headline_ancestors[:1])
        or {0}
    )
    in_article: list[bool] = []
    for index, box in enumerate(boxes):
        in_article.append(
            allowed[index]
            and (index in roots or index > 0 and in_article[box["parent"]])
        )
    return in_article
