"""Main content extraction from web pages using tag path ratios (based on Wu et al., CIKM 2013).

Article blocks share a few tag paths and contain more text and punctuation than the rest of a page. Both features
are summed per path, smoothed across neighbouring paths, fused, and compared with the page's top score. Classifying
by path retains one-word paragraphs in the article, and smoothing retains its headings, lists and quotations.
"""

import math
import operator
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column

from hireloom.llm.html_blocks import (
    ADVERT_NAMES,
    HEADINGS,
    STORY_LENGTH_RATIO,
    Page,
    TagPath,
)
from hireloom.llm.text import map_texts

_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")
# Tags and class/id/role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    """alert banner comment comments complementary consent contentinfo copyright dialog disqus foot gdpr hidden login
    masthead menu modal nav notice pager pagination popup promo recommended related replies reply respond share
    sharing signup social subscribe toolbar topbar widget""".split()
)
# Boilerplate keywords that also match as substrings, as in 'rightsidebar'.
_BOILERPLATE_SUBSTRINGS = re.compile(
    "breadcrumb|commentlist|cookie|footer|navbar|navigation|newsletter|sidebar"
)
# A keyword after one of these prefixes describes the layout or topic and is ignored: 'has-sidebar', 'tag-social'.
_QUALIFIERS = frozenset(("category", "has", "no", "tag", "with", "without"))
_CONTENT_TAGS = frozenset(("article", "main"))
# Keywords that distinguish an article header from the page header.
_ARTICLE_NAMES = frozenset(("article", "entry", "post", "story"))
_CONTAINER_TAGS = _CONTENT_TAGS | {"body", "div", "section"}
_LAYOUT_TAG_PAIRS = frozenset(
    (("article", "div"), ("article", "section"), ("main", "section"))
)
# Factor applied to a ratio when smoothing crosses a container boundary. Other elements propagate it undamped.
_CONTAINER_DAMPING = 0.15
# Weight of paths outside the page's <article> or <main> content.
_OUTSIDE_CONTENT_DAMPING = 0.02
# Weight of paths outside a headline's story container.
_OUTSIDE_STORY_DAMPING = 0.4
# Maximum number of levels between a headline and its story container.
_MAX_STORY_LEVELS = 3
# An article with this many characters of its own is not just a wrapper, so its nested articles count as comments.
_MIN_ARTICLE_CHARS = 200


def _text_length(path: TagPath) -> int:
    return sum(map(len, path.blocks))


def _totals(
    paths: list[TagPath], metric: Callable[[TagPath], float], combine=operator.add
) -> dict[TagPath, float]:
    """Aggregate ``metric`` over each path and its descendants, summing by default."""
    totals = {path: metric(path) for path in paths}
    for path in paths[:0:-1]:
        totals[path.parent] = combine(totals[path.parent], totals[path])
    return totals


def _is_boilerplate(path: TagPath) -> bool:
    names = (
        name
        for previous, name in zip(("", *path.names), path.names)
        if previous not in _QUALIFIERS
    )
    has_keyword = any(
        name in _BOILERPLATE_NAMES or _BOILERPLATE_SUBSTRINGS.search(name)
        for name in names
    )
    return path.tag in _BOILERPLATE_TAGS or (has_keyword and path.tag not in HEADINGS)


def _find_nested_articles(
    paths: list[TagPath], char_counts: dict[TagPath, float]
) -> set[TagPath]:
    """Return the articles nested inside another article that has substantial text of its own."""
    enclosing, nested = {paths[0]: None}, set()
    for path in paths[1:]:
        outer = enclosing[path] = (
            path.parent if path.parent.tag == "article" else enclosing[path.parent]
        )
        if (
            path.tag == "article"
            and outer
            and char_counts[outer] - char_counts[path] >= _MIN_ARTICLE_CHARS
        ):
            nested.add(path)
    return nested


def _find_eligible_paths(paths: list[TagPath]) -> dict[TagPath, str]:
    """Map each non-boilerplate path to its innermost content tag ('article' or 'main'), or '' if there is none.

    An element containing <main>, or the headline and most of the text, is kept as a wrapper regardless of its names.
    """
    char_counts = _totals(paths, _text_length)
    main_counts = _totals(paths, lambda path: path.tag == "main")
    headline_counts = _totals(paths, lambda path: path.tag == "h1")
    comment_paths = {
        path
        for path in _find_nested_articles(paths, char_counts)
        if not headline_counts[path]
    }
    content_tags = {paths[0]: ""}
    for path in paths[1:]:
        if path.parent in content_tags:
            in_article = content_tags[path.parent] or not _ARTICLE_NAMES.isdisjoint(
                path.names + path.parent.names
            )
            is_page_header = not in_article and "header" in (path.tag, *path.names)
            is_dominant = (
                headline_counts[path] and 2 * char_counts[path] > char_counts[paths[0]]
            )
            is_wrapper = main_counts[path] or (
                is_dominant and (path.tag in _CONTAINER_TAGS or path.tag == "form")
            )
            if is_wrapper or not (
                is_page_header or path in comment_paths or _is_boilerplate(path)
            ):
                content_tags[path] = (
                    path.tag if path.tag in _CONTENT_TAGS else content_tags[path.parent]
                )
    return content_tags


def _non_link_fraction(path: TagPath) -> float:
    return max(0.0, 1 - path.linked_characters / _text_length(path))


def _smooth_ratios(
    ratios: dict[TagPath, float], content_tags: dict[TagPath, str]
) -> dict[TagPath, float]:
    """Assign each path the maximum ratio over all paths, damped by the containers between the two.

    A <div> or <section> inside <article>, or a <section> inside <main>, only provides layout and adds no damping.
    """

    def damping(path: TagPath) -> float:
        is_layout = (content_tags.get(path.parent), path.tag) in _LAYOUT_TAG_PAIRS
        return (
            _CONTAINER_DAMPING
            if (path.tag in _CONTAINER_TAGS or path.holds_story) and not is_layout
            else 1.0
        )

    smoothed = dict.fromkeys(content_tags, 0.0) | ratios
    non_root_paths = list(content_tags)[1:]
    for path in reversed(non_root_paths):
        propagated = max(smoothed[path] * damping(path), ratios.get(path, 0.0))
        smoothed[path.parent] = max(smoothed[path.parent], propagated)
    for path in non_root_paths:
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * damping(path))
    return smoothed


def _find_story_containers(
    paths: list[TagPath], leaves: list[TagPath]
) -> dict[TagPath, TagPath]:
    """Map each headline to its nearest ancestor with several times as much text, within ``_MAX_STORY_LEVELS``.

    A headline whose container is the whole page, or encloses another story, is treated as the site title and omitted.
    """
    eligible, stories = set(leaves), {}
    char_counts = _totals(
        paths,
        lambda path: path in eligible and _non_link_fraction(path) * _text_length(path),
    )
    for headline in (path for path in leaves if path.tag == "h1"):
        story = headline.parent
        for _ in range(_MAX_STORY_LEVELS):
            if story.parent and char_counts[story] >= STORY_LENGTH_RATIO * _text_length(
                headline
            ):
                stories.setdefault(headline, story)
            story = story.parent or story
    story_counts = _totals(paths, set(stories.values()).__contains__)
    return {
        headline: story
        for headline, story in stories.items()
        if story_counts[story] == 1
    }


def select_content_paths(paths: list[TagPath], threshold: float) -> set[TagPath]:
    """Return the paths whose fused ratio is at least ``threshold`` times the page's maximum.

    Each path's sums are divided by the square root of its block count, so that neither one long notice nor many
    short comments outweigh a sequence of paragraphs.
    """
    content_tags = _find_eligible_paths(paths)
    leaves = [path for path in content_tags if path.blocks]
    stories = _find_story_containers(paths, leaves)
    story_paths = set(stories.values())
    for path in paths:
        if path.parent in story_paths:
            story_paths.add(path)
    outside_weight = (
        _OUTSIDE_CONTENT_DAMPING if any(content_tags[path] for path in leaves) else 1.0
    )
    lengths, punctuation = {}, {}
    for path in leaves:
        prior = (1.0 if content_tags[path] else outside_weight) * (
            1.0 if path in story_paths else _OUTSIDE_STORY_DAMPING
        )
        weight = prior * _non_link_fraction(path) / math.sqrt(len(path.blocks))
        lengths[path] = weight * _text_length(path)
        punctuation[path] = weight * sum(
            1 + len(_PUNCTUATION.findall(block)) for block in path.blocks
        )
    lengths, punctuation = _smooth_ratios(lengths, content_tags), _smooth_ratios(
        punctuation, content_tags
    )

    def fuse_ratios(path: TagPath) -> float:
        return math.sqrt(lengths[path] * punctuation[path])

    # Link lists gain nothing from smoothing. A headline gets its story's top score, even if linked or in a container.
    fused = {path: fuse_ratios(path) * _non_link_fraction(path) for path in leaves}
    subtree_max = _totals(paths, lambda path: fused.get(path, 0.0), max)
    fused |= {headline: subtree_max[story] for headline, story in stories.items()}
    cutoff = threshold * max(fused.values(), default=0.0)
    return {path for path, ratio in fused.items() if ratio >= cutoff and ratio > 0}


def extract_page_text(markup: str, threshold: float = 0.5) -> str:
    """Return the content blocks of one page in document order, separated by blank lines."""
    page = Page(markup)
    content_paths = select_content_paths(page.paths, threshold)
    return "\n\n".join(text for path, text in page.blocks if path in content_paths)


def extract_main_text(markup: Column | str, threshold: float = 0.5) -> Column:
    """Extract article text from an HTML column, removing menus, notices, ads, forms, comments, scripts and markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by
    two newlines. Each page is processed in full and independently, without a shuffle, so duplicate rows and other
    columns have no effect. Null HTML or HTML without content yields ''. Tied paths are kept or dropped together.
    """

    def extract(pages: pa.StringArray) -> pa.StringArray:
        return pa.array(
            [extract_page_text(page, threshold) for page in pages.to_pylist()],
            pa.string(),
        )

    return map_texts(extract, markup, "string")
