"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

A page's paragraphs share a few root-to-leaf tag paths, whose text is long and well punctuated.
Text length and punctuation counts are aggregated per path, and their ratios are combined into one
score. Scores are smoothed over the path tree so that headings, lists and quotes benefit from
adjacent paragraphs. Paths that score close to the page's maximum are classified as content.

Text that the markup identifies as boilerplate, such as menus and comments, is ignored.
"""

import math
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staylake.llm.batches import map_texts, sanitize_text
from staylake.llm.html_outline import BLOCK_TAGS, HEADING_TAGS, Element, Outline, names

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…、。！，？،؟।]")
_PARAGRAPH_TAGS = HEADING_TAGS | names("blockquote dd dl dt li ol p pre ul")

# Score multipliers for paths inside an <article> or <main>, and inside the title's container.
_ARTICLE_BOOST = 4
_TITLE_BOOST = 16
# Fraction of a score retained across a container boundary, and on any other parent-to-child step.
_BORDER_DECAY = 0.3
_STEP_DECAY = 0.95
_MAX_LINK_DENSITY = 0.6


@dataclass(eq=False, slots=True)
class TagPath:
    """A path of block tags with their classes, and statistics for the text directly under it."""

    tag: str
    parent: "TagPath | None" = None
    name: str = ""
    elements: int = 0
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    marks: int = 0
    boost: int = 1
    in_article: bool = False
    score: float = 0

    def fused_ratios(self) -> float:
        """Return the non-link text length, weighted by the per-block text and punctuation ratios."""
        non_link_chars = self.characters - self.linked
        num_blocks = max(self.blocks, 1)
        return (
            non_link_chars
            * math.log1p(non_link_chars / num_blocks)
            * math.log2(2 + self.marks / num_blocks)
        )

    @property
    def is_link_list(self) -> bool:
        return self.linked > _MAX_LINK_DENSITY * self.characters and self.tag != "h1"


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each row's `page_id`, `url` and the main `text` of its `html`, one block per line.

    A path is content if it scores at least `threshold` times the best score. A null or empty page,
    or one with only boilerplate and links, yields empty text. Pages are parsed in full, regardless
    of length or depth. Null ids, null urls and duplicate rows are preserved, other columns are
    ignored, and empty input gives an empty result.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = [
            extract_page_text(html, threshold) for html in batch["text"].to_pylist()
        ]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    key_cols = col("page_id").cast("bigint"), col("url").cast("string")
    sanitized_pages = pages.select(*key_cols, sanitize_text("html").alias("text"))
    return map_texts(
        sanitized_pages, extract_batch, "page_id bigint, url string, text string"
    )


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Return a page's content blocks in document order, one per line, with whitespace collapsed."""
    outline = Outline(html)
    path_by_element = _build_tag_paths(outline.elements)
    blocks = _accumulate_block_stats(outline, path_by_element)
    paths = list(dict.fromkeys(path_by_element.values()))
    _score_paths(paths, path_by_element.get(outline.title))
    _smooth_scores(paths)
    min_score = threshold * max(path.score for path in paths)
    return "\n".join(
        text
        for path, text in blocks
        if path.score >= min_score and not path.is_link_list
    )


def _build_tag_paths(elements: list[Element]) -> dict[Element, TagPath]:
    """Map each element to its tag path, parents first. Inline elements use their block's path."""
    path_by_element = {elements[0]: TagPath("body")}
    path_by_key = {}
    for element in elements[1:]:
        path = path_by_element[element.parent]
        if element.tag in BLOCK_TAGS:
            # Layout columns without a class or id can only be distinguished by position.
            is_column = element.tag == "td" or (
                element.tag == "div" and element.block_children > 1
            )
            key = path, element.tag, element.name or (is_column and element)
            path = path_by_key.setdefault(key, TagPath(element.tag, path, element.name))
            path.elements += 1
        path_by_element[element] = path
    return path_by_element


def _accumulate_block_stats(
    outline: Outline, path_by_element: dict[Element, TagPath]
) -> list[tuple[TagPath, str]]:
    """Add each text block to its path's statistics and return the (path, text) pairs."""
    blocks = []
    for run in outline.runs:
        fragments = [
            (element, fragment) for element, fragment in run if not element.is_furniture
        ]
        if text := " ".join("".join(fragment for _, fragment in fragments).split()):
            link_texts = (
                " ".join(fragment.split())
                for element, fragment in fragments
                if element.in_link
            )
            path = path_by_element[fragments[0][0]]
            path.blocks += 1
            path.characters += len(text)
            path.linked += sum(map(len, link_texts))
            path.marks += len(_PUNCTUATION_PATTERN.findall(text))
            blocks.append((path, text))
    return blocks


def _score_paths(paths: list[TagPath], title: TagPath | None) -> None:
    """Score each path by its ratios, boosted inside <article>, <main> or the title's container."""
    subtree_chars = {path: path.characters - path.linked for path in paths}
    for path in reversed(paths[1:]):
        subtree_chars[path.parent] += subtree_chars[path]
    # The title's container is its nearest ancestor with a significant fraction of the page's text.
    container = title and title.parent
    while (
        container
        and container.tag != "article"
        and 20 * subtree_chars[container] < subtree_chars[paths[0]]
    ):
        container = container.parent
    while container and (
        container.tag in ("header", "hgroup")
        or subtree_chars[container] == subtree_chars[title]
    ):
        container = container.parent

    for path in paths[1:]:
        # A title in its own wrapper may be the site title, whose container is the whole page.
        is_article = path.tag == "article" or (
            path is container and path is title.parent
        )
        path.in_article = path.parent.in_article or is_article
        path.boost = path.parent.boost * (_TITLE_BOOST if path is container else 1)
        if path.tag in ("article", "main") and path.boost <= _ARTICLE_BOOST:
            path.boost *= _ARTICLE_BOOST
    for path in paths:
        path.score = path.boost * path.fused_ratios()


def _smooth_scores(paths: list[TagPath]) -> None:
    """Propagate scores up and then down the tree with decay, keeping the maximum for each path."""
    for path in reversed(paths[1:]):
        is_parent_content = (
            path.tag in _PARAGRAPH_TAGS or path.elements > 1 or path.parent.in_article
        )
        propagated_score = path.score * (1 if is_parent_content else _BORDER_DECAY)
        path.parent.score = max(path.parent.score, propagated_score)
    for path in paths[1:]:
        # Text directly in a <div> with a class or id, like a byline or ad, must score well itself.
        is_standalone = path.tag == "div" and path.name and path.blocks
        path.score = max(
            path.score,
            path.parent.score * (_BORDER_DECAY if is_standalone else _STEP_DECAY),
        )
