"""Main text extraction from web pages using tag path ratios (Wu, Li, Hu and Wu, 2013).

Content is concentrated in a few tag paths with a lot of text and punctuation per block, while
boilerplate is spread over paths with little of either. Each path's features are combined into one
score. Scores are smoothed over the tree so that headings and lists inherit from neighboring
paragraphs, and paths that reach a given fraction of the top score are selected. Pages are processed
independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Callable
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame

from pawledger.llm.frames import with_computed_columns
from pawledger.llm.tag_paths import (
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    Page,
    TagPath,
)

Scores = dict[TagPath, float]

THRESHOLD = 0.5
# Fraction of a score that propagates across a container boundary.
BOUNDARY_DECAY = 0.35
# Odds multiplier that a path is content when it is nested in each kind of element.
MARKUP_ODDS = {"article": 20, "main": 5, "content": 2}
# Odds multiplier for a path with a block in the section directly after the headline.
INTRO_ODDS = 4


def extract_main_text(
    pages: DataFrame, *, html: str = "html", threshold: float = THRESHOLD
) -> DataFrame:
    """Add columns for each page's main ``text``, its length in code points (``n_chars``) and ``n_blocks``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with a blank line in page order. The entire page is parsed, even if long or malformed.

    A null, empty or boilerplate-only page produces empty text. Tied paths are all selected. All
    rows are kept, including duplicates, and existing columns that conflict with the new names get a
    numeric suffix. Empty input produces an empty result.
    """

    def extract_batch(batch: pa.Array) -> list:
        blocks_per_page = [
            extract_content_blocks(Page(page_html or ""), threshold)
            for page_html in batch.to_pylist()
        ]
        texts = ["\n\n".join(blocks) for blocks in blocks_per_page]
        return [texts, list(map(len, texts)), list(map(len, blocks_per_page))]

    return with_computed_columns(
        pages, html, extract_batch, "text string, n_chars long, n_blocks long"
    )


def extract_content_blocks(page: Page, threshold: float = THRESHOLD) -> list[str]:
    """Return the text of each block whose tag path is selected as main content."""
    subtree_lengths = _subtree_totals(page, lambda path: path.length)
    eligible = _find_eligible_paths(page, subtree_lengths)
    headlines = _find_headline_paths(page, eligible)
    proximity = _smooth_scores(
        page, dict.fromkeys(headlines or eligible, 1.0), subtree_lengths
    )
    scores = {
        path: _score_path(path) * max(proximity[path], BOUNDARY_DECAY**4)
        for path in eligible
        if path.tag != "h1"
    }
    scores |= {
        path: scores[path] * INTRO_ODDS
        for path in _find_intro_paths(page, headlines) & scores.keys()
    }
    scores = scores or dict.fromkeys(headlines, 1.0)
    if not scores:
        return []
    best = max(scores, key=scores.get)
    if "article" in best.within:
        # An article body may be split across containers that differ only by name.
        body_parts = (
            path
            for path in eligible
            if path.shape == best.shape and path.parent.parent is best.parent.parent
        )
        scores |= {
            path: scores[best]
            for path in body_parts
            if path.parent.tag != "article" and not path.link_length
        }
    if best in (
        lead_and_body := _find_lead_and_body_paths(
            page, headlines, eligible, subtree_lengths
        )
    ):
        scores |= dict.fromkeys(lead_and_body, scores[best])
    smoothed = _smooth_scores(page, scores, subtree_lengths)
    cutoff = threshold * scores[best]
    selected = [
        index
        for index, (path, _) in enumerate(page.blocks)
        if path in eligible and smoothed[path] >= cutoff
    ]

    def count_allowed_crossings(index: int, path: TagPath) -> int:
        """Return the number of container boundary crossings by which to relax a block's cutoff.

        A headline before the end of the content gets two; a link-free block within the content gets one.
        """
        if path in headlines and index < selected[-1]:
            return 2
        return selected[0] < index < selected[-1] and not path.link_length

    return [
        text
        for index, (path, text) in enumerate(page.blocks)
        if path in eligible
        and smoothed[path]
        >= cutoff * BOUNDARY_DECAY ** count_allowed_crossings(index, path)
    ]


def _find_headline_paths(page: Page, eligible: dict[TagPath, None]) -> set[TagPath]:
    """Return the path of the longest heading contained in the page title, falling back to the ``h1`` paths."""
    headings = [
        (path, text)
        for path, text in page.blocks
        if path.tag in ("h1", "h2", "h3") and path in eligible
    ]
    if title_matches := [(path, text) for path, text in headings if text in page.title]:
        return {max(title_matches, key=lambda heading: len(heading[1]))[0]}
    return {path for path, _ in headings if path.tag == "h1"}


def _find_intro_paths(page: Page, headlines: set[TagPath]) -> set[TagPath]:
    """Return the paths from the headline up to the first heading that follows a sentence.

    Stopping there excludes comments and teasers, which appear later in the page.
    """
    paths, seen_sentence = set(), False
    for path, text in dropwhile(lambda block: block[0] not in headlines, page.blocks):
        if path.tag not in HEADING_TAGS:
            seen_sentence |= text.endswith(tuple(".!?。"))
        elif seen_sentence:
            break
        paths.add(path)
    return paths


def _find_lead_and_body_paths(
    page: Page,
    headlines: set[TagPath],
    eligible: dict[TagPath, None],
    subtree_lengths: Counter[TagPath],
) -> set[TagPath]:
    """Return the paths of a single lead paragraph next to the headline and the longer body in the next container.

    Returns an empty set if the page has no such layout. The two containers must hold all the text
    in their shared wrapper. The body container must hold only prose, with no boilerplate keywords in
    its headings, which distinguishes it from the comments or sidebar of a one-paragraph article.
    """
    from_headline = dropwhile(
        lambda path: path not in headlines, (path for path, _ in page.blocks)
    )
    paragraphs = (
        path for path in from_headline if path.tag == "p" and path in eligible
    )
    lead = next(paragraphs, None)
    body = next(paragraphs, None)
    if body is None or lead.blocks > 1 or body.length <= lead.length:
        return set()
    lead_parent = lead.parent
    body_parent = body.parent
    wrapper = lead.parent.parent
    if (
        wrapper is None
        or wrapper.tag in ("", "body")
        or body_parent.parent is not wrapper
        or body_parent.elements > 1
    ):
        return set()
    if (
        headlines.isdisjoint(lead_parent.children.values())
        or subtree_lengths[lead_parent] + subtree_lengths[body_parent]
        < subtree_lengths[wrapper]
    ):
        return set()
    non_prose_counts = _subtree_totals(
        page,
        lambda path: path.blocks * (path not in eligible or path.tag not in PROSE_TAGS),
    )
    headings = " ".join(
        text
        for path, text in page.blocks
        if path.tag in HEADING_TAGS and path.parent is body_parent
    )
    is_prose = not non_prose_counts[body_parent] and BOILERPLATE_WORDS.isdisjoint(
        re.findall(r"\w+", headings.lower())
    )
    return {lead, body} if is_prose and lead.within <= body.within else set()


def _score_path(path: TagPath) -> float:
    """Score a path by its non-link text per container, text and punctuation per block, and markup odds."""
    length = path.length - path.link_length
    num_containers = path.parent.elements if path.parent else 1
    ratios = (
        (length / path.blocks) * (1 + path.punctuation / path.blocks) / num_containers
    )
    return (
        length
        * math.sqrt(ratios)
        * math.prod(MARKUP_ODDS[kind] for kind in path.within)
    )


def _subtree_totals(page: Page, metric: Callable[[TagPath], int]) -> Counter[TagPath]:
    totals: Counter[TagPath] = Counter()
    for path in reversed(page.paths):
        totals[path] += metric(path)
        totals[path.parent] += totals[path]
    return totals


def _find_eligible_paths(
    page: Page, subtree_lengths: Counter[TagPath]
) -> dict[TagPath, None]:
    """Return the paths that have text, are outside boilerplate and are not mostly links.

    An article's ``h1`` headings are exempt from the link check. An element that contains the headline
    and most of the page's text is treated as a wrapper, even if its name suggests boilerplate.
    """
    landmark_counts = _subtree_totals(page, lambda path: path.tag in ("h1", "main"))
    boilerplate = set()
    for path in page.paths:
        is_wrapper = (
            path.tag in ("article", "div", "form", "main")
            and landmark_counts[path]
            and path.children
        )
        if path.parent in boilerplate or (
            path.is_furniture
            and not (is_wrapper and 2 * subtree_lengths[path] > subtree_lengths[None])
        ):
            boilerplate.add(path)
    return dict.fromkeys(
        path
        for path in page.paths
        if path.blocks and path not in boilerplate
        if 2 * path.link_length < path.length or (path.tag == "h1" and path.within)
    )


def _smooth_scores(
    page: Page, scores: Scores, subtree_lengths: Counter[TagPath]
) -> Scores:
    """Propagate scores through the tree, decaying at each container boundary, and keep the maximum per path."""

    def is_transparent(path: TagPath) -> bool:
        is_paragraph_div = path.tag == "div" and path.elements > 1 and not path.children
        is_article_section = (
            path.tag in ("header", "section") and "article" in path.within
        )
        return (
            path.tag in PROSE_TAGS
            or is_paragraph_div
            or is_article_section
            or subtree_lengths[path] == subtree_lengths[path.parent]
        )

    smoothed = {path: scores.get(path, 0.0) for path in page.paths}
    for path in reversed(page.paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent],
            smoothed[path] * (1 if is_transparent(path) else BOUNDARY_DECAY),
        )
    for path in page.paths[1:]:
        # Scores decay leaving a table but not entering one: a table around the content is page layout,
        # while a table within the content belongs to it.
        decay = 1 if is_transparent(path) or path.tag in TABLE_TAGS else BOUNDARY_DECAY
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * decay)
    return smoothed
