"""Extract the main text of web pages by scoring their element trees.

Each text block is scored by its length and comma count, and the score is propagated to its ancestors.
An element's score is discounted by its link density. The highest-scoring container is kept, along with
any siblings that appear to be part of the same content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from tallyhouse.llm.html_tree import HEADINGS, Block, Element, parse_html
from tallyhouse.llm.text import valid_utf8_text

# Elements whose content is not rendered as page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Tags and class, id or role keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog foot footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply responses".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_LANDMARK_TAGS = frozenset({"article", "main", "h1"})
_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address caption dd dt figcaption li p pre summary th".split()
)
_GROUPING_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)

# The fraction of a block's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Apply ``main_text`` to each row's full ``html`` and return ``page_id, url, text``.

    Rows are processed independently, so duplicates are preserved and ids and URLs may be null. Null or
    empty HTML yields an empty string. Other columns are ignored, and empty input returns no rows.
    """
    main_text_udf = udf(main_text, "string", useArrow=True)
    return pages.select(
        "page_id", "url", main_text_udf(valid_utf8_text("html")).alias("text")
    )


def main_text(html: str) -> str:
    """Return the article's text blocks, one per line, or an empty string if there are none.

    Character references are decoded and whitespace is collapsed. Malformed markup is parsed on a
    best-effort basis. If containers tie on score, the first is used.
    """
    elements, blocks = parse_html(html)
    blocks = _remove_elements(_is_ignored, elements, blocks)
    blocks = _remove_elements(
        lambda element: _is_boilerplate(element, elements[0]), elements, blocks
    )
    scores = _score_elements(blocks)
    top_candidate = max(scores, key=scores.get, default=None)
    if top_candidate is None or not scores[top_candidate]:
        return ""

    high_scoring = {
        element
        for element, score in scores.items()
        if score >= _SIBLING_SCORE_RATIO * scores[top_candidate]
    }
    top_candidate = _find_article_root(top_candidate)
    content_elements = {
        element
        for element in elements
        if element.parent is top_candidate.parent
        and _should_include_sibling(element, top_candidate, high_scoring)
    }
    for element in elements:
        if element.parent in content_elements and not _is_link_list(element):
            content_elements.add(element)
    return "\n".join(
        _get_block_text(block) for block in blocks if block.element in content_elements
    )


def _remove_elements(
    should_remove: Callable[[Element], bool],
    elements: list[Element],
    blocks: list[Block],
) -> list[Block]:
    """Remove the text inside matching elements, recompute all element statistics, and return the non-empty blocks."""
    removed = set()
    for element in elements:
        if element.parent in removed or should_remove(element):
            removed.add(element)
    for block in blocks:
        block.fragments = [
            fragment for fragment in block.fragments if fragment.element not in removed
        ]
    blocks = [
        block
        for block in blocks
        if any(fragment.text.strip() for fragment in block.fragments)
    ]

    for element in elements:
        element.chars = element.link_chars = 0
    for fragment in (fragment for block in blocks for fragment in block.fragments):
        fragment.element.chars += len(fragment.text.strip())
        fragment.element.link_chars += len(fragment.text.strip()) * fragment.is_link
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.landmarks |= element.landmarks | {element.tag} & _LANDMARK_TAGS
    return blocks


def _is_ignored(element: Element) -> bool:
    style = (element.attributes.get("style") or "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in element.attributes
        or element.attributes.get("aria-hidden") == "true"
    )
    return (
        element.tag in _IGNORED_TAGS
        or is_hidden
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _is_boilerplate(element: Element, root: Element) -> bool:
    attribute_words = _get_attribute_words(element)
    if element.tag in ("html", "body", "main") or "main" in element.landmarks:
        return False
    if attribute_words & _COMMENT_WORDS:
        return "h1" not in element.landmarks
    if (
        element.tag not in _BOILERPLATE_TAGS
        and not attribute_words & _BOILERPLATE_WORDS
    ):
        return False
    # Some sites wrap the whole page in a form, or in a class such as "content-with-sidebar".
    has_content = (
        element.landmarks
        or element.tag == "article"
        or attribute_words & _CONTENT_WORDS
        and not root.landmarks
    )
    has_most_prose = (
        2 * (element.chars - element.link_chars) > root.chars - root.link_chars
    )
    is_wrapper = has_content and has_most_prose and element.tag != "aside"
    is_headline = "h1" in element.landmarks and element.parent.tag == "article"
    return not (is_wrapper or is_headline)


def _score_elements(blocks: list[Block]) -> dict[Element, float]:
    raw_scores = defaultdict(float)
    for block in blocks:
        text = "".join(fragment.text for fragment in block.fragments).strip()
        block_score = min(len(text) / 25, 1) + text.count(",") + min(len(text) / 100, 3)
        container = block.element
        for weight in _ANCESTOR_WEIGHTS:
            while container and (
                container.tag in _PARAGRAPH_TAGS or container.tag in _GROUPING_TAGS
            ):
                container = container.parent
            if container:
                raw_scores[container] += weight * block_score
                container = container.parent

    def get_content_bonus(element: Element) -> float:
        return (
            _CONTENT_BONUS
            if element.tag in _LANDMARK_TAGS
            or _get_attribute_words(element) & _CONTENT_WORDS
            else 0
        )

    return {
        element: (score + get_content_bonus(element)) * (1 - _link_density(element))
        for element, score in raw_scores.items()
    }


def _find_article_root(candidate: Element) -> Element:
    """Return the ``<article>`` enclosing ``candidate``, or else its outermost wrapper with no additional text."""
    ancestor = candidate
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    candidate = ancestor or candidate
    while (
        not ancestor and candidate.parent and candidate.parent.chars == candidate.chars
    ):
        candidate = candidate.parent
    return candidate


def _should_include_sibling(
    sibling: Element, article_root: Element, high_scoring: set[Element]
) -> bool:
    if sibling is article_root:
        return True
    if _link_density(sibling) > _MAX_LINK_DENSITY / 2:
        return False
    # An <article> element explicitly delimits its content; only its headline may be outside it.
    if article_root.tag == "article":
        return sibling.tag == "h1" and "h1" not in article_root.landmarks
    is_prose = sibling.tag in _PARAGRAPH_TAGS or sibling.tag in _GROUPING_TAGS
    is_similar = (
        sibling.tag == article_root.tag
        and bool(_get_attribute_words(article_root))
        and _get_attribute_words(sibling) == _get_attribute_words(article_root)
    )
    return is_prose or is_similar or sibling in high_scoring


def _is_link_list(element: Element) -> bool:
    return (
        element.tag in ("div", "section", "ul", "ol", "table")
        and _link_density(element) > _MAX_LINK_DENSITY
    )


def _link_density(element: Element) -> float:
    return element.link_chars / max(element.chars, 1)


def _get_attribute_words(element: Element) -> set[str]:
    """Return the lowercased words in an element's class, id and role attributes."""
    attribute_text = " ".join(
        element.attributes.get(attribute) or "" for attribute in ("class", "id", "role")
    )
    return {word.lower() for word in _NAME_PARTS.findall(attribute_text)}


def _get_block_text(block: Block) -> str:
    return " ".join("".join(fragment.text for fragment in block.fragments).split())
