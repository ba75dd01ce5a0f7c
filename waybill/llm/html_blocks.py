"""Parse HTML into a flat list of text blocks with shallow features. Malformed markup never raises an error."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

BLOCK_FIELDS = (
    "text STRING, words INT, link_density DOUBLE, container_share DOUBLE, with_title INT, "
    "is_heading INT, is_paragraph INT, is_furniture INT, article INT"
)

# HTML tags grouped by their role in the page layout.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr html legend li ol p pre "
        "summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())

# Keywords matched against tag names and class, id and role attributes. Layout keywords are a weaker signal,
# because sites also use them on wrappers around the article.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts aside breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "responses share sharing signup social sponsor sponsored subscribe toolbar".split()
)
_LAYOUT_KEYWORDS = frozenset(
    "banner form header masthead rail side sidebar topbar widget".split()
)

# Keywords that mark the main text. A higher rank usually encloses it more tightly.
_ARTICLE_MARKER_RANKS = {
    "main": 1,
    "content": 2,
    "entry": 3,
    "post": 3,
    "story": 3,
    "article": 4,
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class _Element(NamedTuple):
    """An open HTML element, including the state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    container: int = -1
    outer_container: int = -1
    is_furniture: bool = False
    is_layout: bool = False
    mark: int = 0
    in_link: bool = False
    is_unseen: bool = False


class _Block(NamedTuple):
    """A text block. ``plain_words`` estimates its word count excluding links, boilerplate and layout elements."""

    element: _Element
    text: str
    words: int
    link_density: float
    plain_words: float


def extract_text_blocks(page: str) -> list[tuple]:
    """Return the page's text blocks in document order, as tuples matching :data:`BLOCK_FIELDS`.

    ``link_density`` is the fraction of a block's characters inside links. ``container_share`` is the fraction of
    the page's content words (excluding links and boilerplate) in the block's container, and ``with_title`` flags
    whether that container also holds the main heading. ``article`` is the rank of the page's most specific
    article marker, negated for blocks outside the marker, or 0 if there is none.
    """
    blocks = [
        _build_block(*run)
        for run in _iter_text_runs(page)
        if any(map(str.strip, run[1]))
    ]
    block_counts = Counter(
        container
        for elem, *_ in blocks
        for container in (elem.container, elem.outer_container)
    )
    # Treat a single-block container as a paragraph of its parent container.
    containers = [
        elem.container if block_counts[elem.container] > 1 else elem.outer_container
        for elem, *_ in blocks
    ]
    container_words = Counter()
    for container, block in zip(containers, blocks):
        container_words[container] += block.plain_words

    content = [
        (block.element, container)
        for container, block in zip(containers, blocks)
        if block.plain_words
    ]
    headings = [
        (elem.block, elem.mark, container)
        for elem, container in content
        if elem.block in ("h1", "h2")
    ]
    _, title_rank, title_container = min(
        headings, key=itemgetter(0), default=(None, 0, None)
    )
    total_words = max(container_words.total(), 1)
    marker_rank = _select_article_marker(blocks, title_rank, total_words)
    return [
        (
            text,
            words,
            link_density,
            container_words[container] / total_words,
            int(container == title_container),
            int(elem.block in _HEADING_TAGS),
            int(elem.block == "p"),
            int(elem.is_furniture or elem.is_layout),
            marker_rank if elem.mark >= marker_rank else -marker_rank,
        )
        for container, (elem, text, words, link_density, _) in zip(containers, blocks)
    ]


def _select_article_marker(
    blocks: list[_Block], title_rank: int, total_words: float
) -> int:
    """Return the highest marker rank that covers at least half the content words, or the title and a paragraph.

    Rank alone is not enough, because bylines can have article markers too.
    """
    for rank in sorted({block.element.mark for block in blocks}, reverse=True):
        marked_blocks = [
            block
            for block in blocks
            if block.element.mark >= rank and block.plain_words
        ]
        has_title_and_paragraph = title_rank >= rank and any(
            block.element.block == "p" for block in marked_blocks
        )
        if (
            has_title_and_paragraph
            or 2 * sum(block.plain_words for block in marked_blocks) >= total_words
        ):
            return rank
    return 0


def _build_block(element: _Element, fragments: list[str], link_chars: int) -> _Block:
    words = "".join(fragments).split()
    text = " ".join(words)
    link_density = link_chars / (len(text) - len(words) + 1)
    plain_words = (
        0
        if element.is_furniture or element.is_layout
        else len(words) * (1 - link_density)
    )
    return _Block(element, text, len(words), link_density, plain_words)


def _iter_text_runs(page: str) -> Iterator[tuple[_Element, list[str], int]]:
    """Yield (element, fragments, link character count) per text run, splitting on block tags and double ``<br>``."""
    stack, open_tags = [_Element()], Counter()
    fragments, link_chars, line_breaks = [], 0, 0
    parts = [*_MARKUP_PATTERN.split(page), None, "/", "html", ""]
    for index, (text, closing, tag, attributes) in enumerate(
        zip(*(parts[offset::5] for offset in (0, 2, 3, 4)))
    ):
        if text and not stack[-1].is_unseen:
            fragments.append(
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            link_chars += (
                len("".join(fragments[-1].split())) if stack[-1].in_link else 0
            )
            line_breaks *= text.isspace()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            fragments.append(" ")
            line_breaks += 1
        if tag in _BLOCK_TAGS or line_breaks > 1:
            yield stack[-1], fragments, link_chars
            fragments, link_chars, line_breaks = [], 0, 0

        end_tag = tag if closing else _get_implied_end_tag(stack[-1], tag)
        remaining = open_tags[end_tag] - 1
        while open_tags[end_tag] > remaining >= 0:
            open_tags[stack.pop().tag] -= 1
        if not (
            closing or tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a")
        ):
            stack.append(_open_element(stack[-1], tag, attributes, index))
            open_tags[tag] += 1


def _get_implied_end_tag(current: _Element, tag: str) -> str | None:
    """Return the tag that is implicitly closed when ``tag`` opens, if any."""
    if (current.block == "p" and tag in _BLOCK_TAGS) or (
        current.block == tag and tag in _CLOSED_BY_SIBLING
    ):
        return current.block
    return "a" if tag == "a" else None


def _open_element(
    parent: _Element, tag: str, attributes: str, element_id: int
) -> _Element:
    attrs = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_ignored = parent.is_unseen or is_hidden or tag in _IGNORED_TAGS
    if tag not in _BLOCK_TAGS:
        return parent._replace(
            tag=tag, in_link=parent.in_link or "href" in attrs, is_unseen=is_ignored
        )
    if tag in ("html", "body", "main") or "main" in attrs.get("role", ""):
        return _Element(
            tag,
            tag,
            element_id,
            element_id,
            mark=0 if tag in ("html", "body") else _ARTICLE_MARKER_RANKS["main"],
        )

    attr_text = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    keywords = (
        {tag, *re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", attr_text))}
        if attrs
        else {tag}
    )
    marker_rank = max(
        parent.mark, *(_ARTICLE_MARKER_RANKS.get(keyword, 0) for keyword in keywords)
    )
    if parent.mark:
        keywords.discard("header")
    return _Element(
        tag=tag,
        block=tag,
        container=element_id if tag in _CONTAINER_TAGS else parent.container,
        outer_container=(
            parent.container if tag in _CONTAINER_TAGS else parent.outer_container
        ),
        is_furniture=parent.is_furniture
        or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS),
        is_layout=tag != "article"
        and (parent.is_layout or not keywords.isdisjoint(_LAYOUT_KEYWORDS)),
        mark=marker_rank,
        in_link=parent.in_link,
        is_unseen=is_ignored,
    )
