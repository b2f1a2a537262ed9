"""Score HTML elements as likely boilerplate from their tag, classes and ID. The scores are hints, not decisions."""

import re
from dataclasses import dataclass

# Elements treated as boilerplate based on their tag alone.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
# Page layout keywords. These also often appear in the names of full-page wrappers.
LAYOUT_WORDS = frozenset(
    "banner complementary contentinfo foot footer form header masthead menu menubar nav navbar navigation side "
    "sidebar toolbar topbar widget".split()
)
# Boilerplate keywords that are unlikely to name an article section.
STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment commentlist comments footer "
    "newsletter promo replies respond share sidebar signup sponsored subscribe".split()
)
# Boilerplate keywords that could also be the topic of an article section.
AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    "advertising alert consent cookie cookies dialog disclaimer discussion gdpr login modal notice pager pagination "
    "popup recommended related reply search sharing social sponsor".split()
)
BOILERPLATE_WORDS = (
    LAYOUT_WORDS | STRONG_BOILERPLATE_WORDS | AMBIGUOUS_BOILERPLATE_WORDS
)
# Tags and keywords that identify an article or its container.
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}
# Words that do not weaken a boilerplate keyword in the same name, as in "comment-list" or "site-footer".
NEUTRAL_WORDS = ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box button buttons global inner item items left link links list main posts "
    "primary reader right secondary section site slot text thread top unit user".split()
)

# Boilerplate scores for a name that indicates only boilerplate, and for one that also has non-neutral words.
PLAIN, MIXED = 1.0, 0.6

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Class names that describe page state or topic rather than the element's role.
_MODIFIER_CLASS = re.compile(
    r"(has|with|no|is|tag|category|author|status)[-_]|(active|current|odd|even|first|last)$"
    r"|.*[-_](open|closed|enabled|disabled)$"
)
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|id|role|style", re.IGNORECASE)
# Tags repeat across a host's pages. Unlike lru_cache, a plain dict is serialised to executors with this code.
_names_cache: dict[tuple[str, str], "Names"] = {}
_MAX_RECENT, _MAX_RECENT_CHARS = 10_000, 200


@dataclass(frozen=True, slots=True)
class Names:
    """Parsed element names: ``stems`` with numeric parts removed, and all ``words`` in the tag and names.

    ``doubt`` is the boilerplate score, from 0 to ``PLAIN``. If only the ID contributes to the score and the ID
    could be a section topic, ``topic`` holds its words.
    """

    stems: tuple[str, ...] = ()
    words: frozenset[str] = frozenset()
    doubt: float = 0.0
    topic: frozenset[str] = frozenset()
    says_content: bool = False
    dismissed: bool = False

    @property
    def of_frame(self) -> bool:
        """Whether all its boilerplate keywords are layout keywords, which a full-page wrapper might also have."""
        return self.words & BOILERPLATE_WORDS <= LAYOUT_WORDS


def words_in(text: str) -> frozenset[str]:
    """Split text into lowercase words at non-letter characters and camelCase boundaries."""
    return frozenset(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", text)))


def get_element_names(tag: str, attributes: str) -> Names:
    """Parse the names of an opening tag. The element is ``dismissed`` if it is hidden or in ``BOILERPLATE_TAGS``."""
    cache_key = tag, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
    if names := _names_cache.get(cache_key):
        return names
    if len(_names_cache) >= _MAX_RECENT:
        _names_cache.clear()
    names = _parse_element_names(*cache_key)
    if sum(map(len, cache_key)) <= _MAX_RECENT_CHARS:
        _names_cache[cache_key] = names
    return names


def _parse_element_names(tag: str, attributes: str) -> Names:
    tag_score = {"form": MIXED, "header": PLAIN}.get(tag, 0.0)
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes_and_roles = f"{attrs.get('class', '')} {attrs.get('role', '')}".split()
    classes = [name for name in classes_and_roles if not _MODIFIER_CLASS.match(name)]
    # Ignore heading IDs, which usually just repeat the heading text.
    element_id = "" if re.fullmatch("h[1-6]", tag) else attrs.get("id", "")
    class_words = list(map(words_in, classes))
    id_words = words_in(element_id)
    score = max([tag_score, *map(_doubt, class_words)])
    word_sets = [*class_words, id_words]
    # Exclude article IDs, which vary by page and would prevent paths from matching across pages.
    stems = {
        re.sub(r"[-_]?[^-_]*\d[^-_]*", "", name)
        for name in classes + [element_id] * (tag != "article")
    } - {""}
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    return Names(
        stems=tuple(sorted(stems)),
        words=id_words.union([tag], *class_words),
        doubt=max(score, _doubt(id_words)),
        topic=(
            frozenset()
            if score
            or _doubt(id_words) == PLAIN
            and id_words & STRONG_BOILERPLATE_WORDS
            else id_words
        ),
        says_content=tag in CONTENT_WORDS
        or any(words & CONTENT_WORDS and not _doubt(words) for words in word_sets),
        dismissed=is_hidden or tag in BOILERPLATE_TAGS,
    )


def _doubt(name: frozenset[str]) -> float:
    if not name & BOILERPLATE_WORDS:
        return 0.0
    return MIXED if name - BOILERPLATE_WORDS - NEUTRAL_WORDS else PLAIN
