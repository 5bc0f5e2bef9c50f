"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013).

Article blocks share a few tag paths with long, punctuated text, while menus and notices spread short text over many
paths. Text length and punctuation counts are aggregated per path and combined into one score. Smoothing propagates
high scores to nearby paths, such as headings and lists next to paragraphs. Paths close to the top score are content.
"""

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtempo.llm.batches import pieces
from railtempo.llm.html_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    TITLE_BOX,
    Block,
    TagPath,
    parse_blocks,
)
from railtempo.llm.words import sanitize_text

THRESHOLD = 0.6
MAX_LINK_DENSITY = 0.65

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？؟،।]")
# Decay factors for scores propagated across page sections, or into a container within a section.
_ACROSS_PARTS = 0.25
_INTO_BOX = 0.7
_INTO_BOX_OF_ARTICLE = 0.9
# Position weights are moderate so that much longer, punctuated text scores highest regardless of location.
_OUTSIDE_ARTICLE, _BESIDE_TITLE = 0.25, 4


def _compute_subtree_totals(paths: list[TagPath], counts: Counter) -> Counter:
    totals = Counter(counts)
    for path in reversed(paths[1:]):
        totals[path.parent] += totals[path]
    return totals


def _with_descendants(paths: list[TagPath], roots: set[TagPath]) -> set[TagPath]:
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _remove_boilerplate(paths: list[TagPath], blocks: list[Block]) -> list[Block]:
    """Drop blocks whose markup identifies them as navigation, ads, comments or other boilerplate."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.path] += len(block.text) - block.link_chars
    articles = [path for path in paths if path.is_article]
    titles = [path for path in paths if path.tag == "h1"]
    char_counts, landmark_counts = _compute_subtree_totals(
        paths, char_counts
    ), _compute_subtree_totals(paths, Counter(titles + articles[:1]))
    paragraph_counts = _compute_subtree_totals(
        paths, Counter(block.path for block in blocks if block.path.tag == "p")
    )

    def is_content_wrapper(path: TagPath) -> bool:
        """Check whether a container such as `<div class="with-sidebar">` also wraps the main content."""
        is_container = path.tag in ("div", "form", "section", "article", "main")
        return (
            is_container
            and landmark_counts[path] > 0
            and paragraph_counts[path] > 0
            and 2 * char_counts[path] > char_counts[paths[0]]
        )

    flagged = {path for path in paths if path.hints and not is_content_wrapper(path)}
    article_headers = {path for path in flagged if path.hints == TITLE_BOX}
    dropped, header_paths = _with_descendants(
        paths, flagged - article_headers
    ), _with_descendants(paths, article_headers)
    dropped |= {path for path in header_paths if path.tag not in HEADING_TAGS}
    return [block for block in blocks if block.path not in dropped]


def _score_paths(paths: list[TagPath], blocks: list[Block]) -> dict[TagPath, float]:
    """Score paths by the geometric mean of text per block, text per container and punctuation per container.

    Scores are weighted by position in the page. Link-heavy paths other than `h1` are omitted.
    """
    block_counts = Counter()
    char_counts = Counter()
    link_chars = Counter()
    punctuation_counts = Counter()
    for block in blocks:
        block_counts[block.path] += 1
        char_counts[block.path] += len(block.text)
        link_chars[block.path] += block.link_chars
        punctuation_counts[block.path] += len(_PUNCTUATION_PATTERN.findall(block.text))

    subtree_block_counts = _compute_subtree_totals(paths, block_counts)
    title_container = next(
        (block.path for block in blocks if block.path.tag == "h1"), paths[0]
    )
    while (
        title_container.parent
        and subtree_block_counts[title_container] < 2
        and not title_container.is_article
    ):
        title_container = title_container.parent
    title_subtree = _with_descendants(paths, {title_container})

    scores = {}
    for path in block_counts:
        if link_chars[path] <= MAX_LINK_DENSITY * char_counts[path] or path.tag == "h1":
            n_containers = (path.parent or path).elements
            plain_chars = char_counts[path] - link_chars[path] + 1
            score = (
                plain_chars
                / block_counts[path]
                * plain_chars
                / n_containers
                * (1 + punctuation_counts[path] / n_containers)
            ) ** (1 / 3)
            scores[path] = score * (_BESIDE_TITLE if path in title_subtree else 1)

    best_in_article = max(
        (path for path in scores if path.in_article), key=scores.get, default=None
    )
    # Avoid boosting an article twice if it already received the title boost.
    if best_in_article is None or (
        title_container.in_article and best_in_article in title_subtree
    ):
        return scores
    return {
        path: score * (1 if path.in_article else _OUTSIDE_ARTICLE)
        for path, score in scores.items()
    }


def _upward_decay_factor(path: TagPath) -> float:
    is_page_section = path.is_article or not (
        path.tag in PROSE_TAGS or path.in_article or path.elements > 1
    )
    return (
        _ACROSS_PARTS
        if is_page_section and not (path.tag == "div" and path.parent.in_article)
        else 1
    )


def _downward_decay_factor(path: TagPath) -> float:
    if path.tag in PROSE_TAGS:
        return 1
    if path.is_article or not path.parent.parent:
        return _ACROSS_PARTS
    return _INTO_BOX_OF_ARTICLE if path.in_article else _INTO_BOX


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate scores up and down the tree with per-tag decay, keeping the maximum for each path."""
    smoothed = {path: scores.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * _upward_decay_factor(path)
        )
    for path in paths[1:]:
        smoothed[path] = max(
            smoothed[path], smoothed[path.parent] * _downward_decay_factor(path)
        )
    return smoothed


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text of blocks whose smoothed path score is at least `threshold` times the top score.

    If no title is selected, an unlinked `h1` immediately before the first selected block is also included.
    """
    paths, blocks = parse_blocks(html)
    blocks = _remove_boilerplate(paths, blocks)
    scores = _score_paths(paths, blocks)
    smoothed = _smooth_scores(paths, scores)
    min_score = threshold * max(scores.values(), default=0)
    keep_mask = [
        block.path in scores and smoothed[block.path] >= min_score for block in blocks
    ]
    has_title = any(
        block.path.tag == "h1" for block, keep in zip(blocks, keep_mask) if keep
    )
    if not has_title and any(keep_mask) and (first_idx := keep_mask.index(True)):
        keep_mask[first_idx - 1] = (
            blocks[first_idx - 1].path.tag == "h1"
            and not blocks[first_idx - 1].link_chars
        )
    return "\n\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add `text`, the main content of the full page in `html`, and `n_chars`, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with a blank line between them. `text` is empty if `html` is null or has no content. Rows are processed
    independently without a shuffle, so duplicates and null ids are preserved. Existing `text` and `n_chars` columns
    are overwritten, and all other columns pass through.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        text_chunks = (
            [extract_page_text(page, threshold) for page in html[rows].to_pylist()]
            for rows in pieces(html)
        )
        return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in text_chunks])

    return pages.withColumn("text", extract_text_udf(sanitize_text("html"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )
