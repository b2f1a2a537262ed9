"""Parse an HTML page into block elements and text blocks, and score each container. Tolerates malformed markup."""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from html import unescape

import xxhash

from censario.llm.element_names import (
    ARTICLE_WORDS,
    CONTENT_WORDS,
    PLAIN,
    STRONG_BOILERPLATE_WORDS,
    Names,
    get_element_names,
    words_in,
)

CONTAINER_TAGS = frozenset("article center div form main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 "
    "header hgroup li menu nav ol p pre summary table th tr ul".split()
)
# Elements whose content is neither readable text nor parsed as markup.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)

# Fraction of a container's weight that propagates to its parent.
DECAY = 0.85
CONTENT_BONUS = 1.5
# An element is boilerplate if its name-based score, plus LINK_DOUBT times its link density, minus CREDIT for each
# signal that it belongs to the article, reaches DOUBT_LIMIT.
LINK_DOUBT, CREDIT, DOUBT_LIMIT = 0.5, 0.3, 0.5

_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr html head body".split()
)
_ARTICLE_TAGS = ("article", "main")
_TEXT_TAGS = ("blockquote", "dl", "dt", "figure", "p", "pre")
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")} | dict.fromkeys(
    ("p", *_HEADING_TAGS), _HEADING_TAGS
)
_TOKEN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)


@dataclass(slots=True)
class Contents:
    """Statistics for an element's subtree, excluding boilerplate. ``prose`` counts text outside links and headings."""

    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose: int = 0
    weight: float = 0.0
    articles: int = 0
    heading: str = ""
    has_title: bool = False
    has_main_text: bool = False

    def take_in(self, child: "Contents", weight_factor: float) -> None:
        """Merge a child's statistics. Children are merged in reverse document order, so the first heading is kept."""
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.links += child.links
        self.prose += child.prose
        self.weight += child.weight * weight_factor
        self.articles += child.articles
        self.heading = child.heading or self.heading
        self.has_title |= child.has_title
        self.has_main_text |= child.has_main_text


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``path`` is a hash of its generalised ``step`` and those of its ancestors.

    The counts cover only the element's own text, while ``held`` also includes its descendants.
    """

    tag: str
    parent: "Element | None" = None
    step: str = ""
    path: int = 0
    names: Names = Names()
    in_article: bool = False
    articles_around: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    last_text: str = ""
    held: Contents | None = None
    furniture: bool = False

    def label(self) -> str:
        """Return the human-readable path, such as ``div.page > article.post``."""
        steps, element = [], self
        while element.parent:
            steps.append(element.step)
            element = element.parent
        return " > ".join(reversed(steps))


class Page:
    """A parsed page: ``elements`` in document order under a synthetic body root, and (element, text) ``blocks``.

    An element with text on a ``trusted`` path is not boilerplate, regardless of its own or its ancestors' names.
    """

    def __init__(self, html: str, trusted: Collection[int] = ()):
        self.elements = [Element("div")]
        self.blocks: list[tuple[Element, str]] = []
        self._read(html)
        # The first aggregation excludes only obvious boilerplate. Each candidate is then scored on its aggregated
        # content, relative to the rest of the page.
        excluded = {element for element in self.elements if element.names.dismissed}
        initial_boilerplate = excluded.union(
            element for element in self.elements if element.names.doubt == PLAIN
        )
        self._add_up(initial_boilerplate, trusted)
        boilerplate = excluded.union(
            node
            for node in self.elements
            if node.names.doubt and self._doubt(node) >= DOUBT_LIMIT
        )
        if boilerplate != initial_boilerplate:
            self._add_up(boilerplate, trusted)

    def best_container(self) -> Element:
        """Return the container with the most non-link text, expanded to an enclosing article or titled ancestor."""

        def score(node: Element) -> float:
            return node.held.weight * (
                CONTENT_BONUS if node.names.words & CONTENT_WORDS else 1
            )

        best = max(
            (
                node
                for node in self.elements
                if node.tag in CONTAINER_TAGS and not node.furniture
            ),
            key=score,
        )
        ancestor, title_container = best, None
        while ancestor.parent:
            if ancestor.tag == "article":
                return ancestor
            title_container = title_container or (
                ancestor if ancestor.held.has_title else None
            )
            ancestor = ancestor.parent
        return (
            title_container
            if title_container
            and (
                title_container.names.words & ARTICLE_WORDS
                or title_container is best.parent
            )
            else best
        )

    def text_under(self, path: int) -> str:
        """Return the non-boilerplate text under the elements that match ``path``, one block per line."""
        selected = set()
        for element in self.elements:
            if (
                element.path == path or element.parent in selected
            ) and not element.furniture:
                selected.add(element)
        return "\n".join(text for element, text in self.blocks if element in selected)

    def _read(self, html: str) -> None:
        # Stack entries are (open tag, nearest block element, whether text is skipped, whether text is in a link).
        stack = [("", self.elements[0], False, False)]
        open_tags = Counter()
        sibling_counts = Counter()
        text_buffer = []

        def flush_block() -> None:
            if text := " ".join("".join(text_buffer).split()):
                self.blocks.append((stack[-1][1], text))
                stack[-1][1].chars += len(text)
                stack[-1][1].last_text = text
            text_buffer.clear()

        def close_tag(tag: str) -> None:
            while True:
                if stack[-1][0] in BLOCK_TAGS:
                    flush_block()
                closed_tag = stack.pop()[0]
                open_tags[closed_tag] -= 1
                if closed_tag == tag:
                    return

        for text, is_closing, tag, attributes in _tokenize_html(html):
            _, element, skip_text, in_link = stack[-1]
            if text and not skip_text:
                text_buffer.append(unescape(text))
                element.link_chars += len(text_buffer[-1].strip()) if in_link else 0
            if tag in ("br", "hr") or is_closing and tag == "p":
                flush_block()
            if is_closing:
                if open_tags[tag]:
                    close_tag(tag)
            elif tag in BLOCK_TAGS:
                flush_block()
                while (
                    current_tag := stack[-1][1].tag
                ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                    close_tag(current_tag)
                _, parent, skip_text, in_link = stack[-1]
                self.elements.append(
                    _build_element(tag, attributes, parent, sibling_counts)
                )
                stack.append((tag, self.elements[-1], skip_text, in_link))
                open_tags[tag] += 1
            elif tag and tag not in _VOID_TAGS and tag not in ("br", "hr"):
                if tag == "a" and open_tags["a"]:
                    close_tag("a")
                    _, element, skip_text, in_link = stack[-1]
                verbatim = (
                    open_tags["pre"]
                    or open_tags["code"]
                    or element.tag in _HEADING_TAGS
                )
                is_boilerplate = _is_inline_boilerplate(
                    get_element_names(tag, attributes), verbatim
                )
                if (
                    tag in ("a", "code")
                    or (is_boilerplate or skip_text)
                    and not attributes.endswith("/")
                ):
                    is_link = tag == "a" and "href" in attributes.lower()
                    element.links += is_link
                    stack.append(
                        (tag, element, skip_text or is_boilerplate, in_link or is_link)
                    )
                    open_tags[tag] += 1
        flush_block()

    def _add_up(
        self, boilerplate_candidates: Collection[Element], trusted: Collection[int]
    ) -> None:
        """Aggregate text statistics and weights bottom-up, and flag boilerplate elements."""
        for node in self.elements:
            non_link_chars = max(node.chars - node.link_chars, 0)
            is_heading = node.tag in _HEADING_TAGS
            node.held = Contents(
                node.chars,
                node.link_chars,
                node.links,
                0 if is_heading else non_link_chars,
            )
            node.held.weight, node.held.articles = (
                node.chars - 1.5 * node.link_chars,
                int(node.tag in _ARTICLE_TAGS),
            )
            if is_heading:
                node.held.heading, node.held.has_title = (
                    node.last_text,
                    node.tag == "h1" and non_link_chars > 0,
                )
        for node in self.elements[:0:-1]:
            stats = node.held
            stats.weight /= 1 + node.names.doubt
            # The main content container, its ancestors and the article's own header are not boilerplate.
            stats.has_main_text |= not node.names.dismissed and (
                node.tag == "main"
                or stats.has_title
                and node.names.says_content
                or node.path in trusted
                and stats.chars > 0
            )
            if node in boilerplate_candidates:
                node.furniture = not (stats.has_main_text or _is_content_header(node))
            else:
                is_menu = stats.links >= 3 and stats.link_chars >= 0.8 * stats.chars
                node.furniture = (
                    is_menu
                    and node.tag in ("ul", "ol", "div", "td", "table")
                    and not node.in_article
                )
            if not node.furniture:
                node.parent.held.take_in(
                    stats, DECAY if node.tag in CONTAINER_TAGS else 1
                )
        for node in self.elements[1:]:
            node.furniture |= node.parent.furniture

    def _doubt(self, element: Element) -> float:
        """Return a candidate's boilerplate score, based on its names, link density and content signals."""
        names = element.names
        stats = element.held
        page_stats = self.elements[0].held
        score = names.doubt + LINK_DOUBT * stats.link_chars / max(stats.chars, 1)
        in_totals = not element.furniture
        if (
            not element.in_article
            and page_stats.articles - in_totals * stats.articles
            > element.articles_around
        ):
            # The page has an article elsewhere, so only the element's own tag or names can lower its score.
            return score - CREDIT * names.says_content
        prose_ratio = stats.prose / max(
            page_stats.prose + (not in_totals) * stats.prose, 1
        )
        is_dominant = (
            prose_ratio > 0.5
            and not element.in_article
            and (stats.articles > 0 or stats.has_title or not page_stats.has_title)
        )
        may_be_topic = not names.words & {"form", *STRONG_BOILERPLATE_WORDS}
        matches_heading = names.topic <= words_in(stats.heading)
        is_anchor = (
            may_be_topic
            if element.tag == "section"
            else element.tag in _TEXT_TAGS and names.doubt < PLAIN
        )
        content_signals = [
            names.says_content
            and not (element.in_article and element.tag == "article"),
            is_dominant and (names.of_frame or bool(stats.heading)),
            is_dominant and names.of_frame and stats.articles > 0,
            names.doubt < PLAIN
            and may_be_topic
            and (element.in_article or prose_ratio > 0.95),
            # An id that is only an in-page anchor counts double, offsetting most of the score it added.
            2 * (bool(names.topic) and (is_anchor or matches_heading)),
        ]
        return score - CREDIT * sum(content_signals)


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is closing tag, tag name, attributes) for each tag. Comments have an empty name."""
    offset = 0
    while match := _TOKEN.search(html, offset):
        text = html[offset : match.start()]
        tag = (match[2] or "").lower()
        offset = match.end()
        if tag in RAW_TEXT_TAGS:
            if not match[1] and not match[3].endswith("/"):
                end_match = re.compile(f"</{tag}", re.IGNORECASE).search(html, offset)
                offset = end_match.start() if end_match else len(html)
            tag = ""
        yield text, bool(match[1]), tag, match[3] or ""
    yield html[offset:], False, "", ""


def _is_content_header(element: Element) -> bool:
    """Return whether an element is the header of an article, section or table rather than of the page."""
    in_content = (
        element.in_article
        or element.articles_around
        or element.parent.names.says_content
    )
    return "header" in element.names.words and bool(
        element.tag in ("tr", "th", *_HEADING_TAGS)
        or in_content
        and element.held.heading
    )


def _is_inline_boilerplate(names: Names, verbatim: bool) -> bool:
    """Check for inline boilerplate, treating ids as anchors, and classes in code or headings as styling only."""
    is_strong_match = names.doubt == PLAIN and bool(
        names.words & STRONG_BOILERPLATE_WORDS
    )
    return names.dismissed or is_strong_match and not names.topic and not verbatim


def _build_element(
    tag: str, attributes: str, parent: Element, sibling_counts: Counter
) -> Element:
    names = get_element_names(tag, attributes)
    step = ".".join([tag, *names.stems])
    if step in ("div", "td"):
        # An unnamed element can only be distinguished from its siblings by position.
        sibling_counts[parent, step] += 1
        step += f"[{sibling_counts[parent, step]}]"
    path = xxhash.xxh3_64_intdigest(step.encode(), parent.path) >> 1
    in_article = parent.in_article or bool(parent.names.words & ARTICLE_WORDS)
    return Element(
        tag,
        parent,
        step,
        path,
        names,
        in_article,
        parent.articles_around + (parent.tag in _ARTICLE_TAGS),
    )
