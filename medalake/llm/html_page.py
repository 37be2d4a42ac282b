"""Parse HTML into text blocks and a tree of scored containers, tolerating malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | [!?][^>]*+>?
        | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# HTML elements grouped by their role in text flow.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q ruby s"
    " samp small span strike strong sub sup time tt u var button select svg".split()
)
_IGNORED = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | frozenset(
    "p pre blockquote address figure figcaption ul ol li dl dt dd table thead tbody tr th".split()
)
_IMPLIED_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
_IMPLIED_ENDS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Tags and class, id or role keywords that identify boilerplate or main content.
_NOISE_TAGS = frozenset(
    "nav aside header footer form dialog menu button select svg".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_NOISE_WORDS = _ADVERT_WORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies copyright dialog disclaimer disqus foot footer gdpr header masthead menu modal"
    " nav navbar navigation newsletter notice pager pagination popup rail recommended related"
    " replies reply respond share sharing side sidebar signup social subscribe toolbar topbar"
    " widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Classes like ``has-sidebar`` or ``tag-social`` do not identify the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\b(?=[a-f]*+[0-9])[0-9a-f]++\b|[0-9]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Fraction of each child container's score added to its parent, so the parent ranks first when the
# text is split across its children.
_SCORE_DECAY = 0.7

# A titled element with more characters than this is an article, regardless of surrounding classes.
_MIN_TITLED_ARTICLE_CHARS = 200


class _StartTag(NamedTuple):
    """Features derived from an element's tag name and attributes.

    A number in a class name may identify a layout column or be page-specific, so each element has
    an exact path segment, ``step``, and a ``general_step`` with every number replaced by ``#``.
    """

    step: str
    general_step: str
    bonus: float
    is_noise: bool
    is_header: bool


@dataclass(eq=False)
class Element:
    """An HTML element with its `_StartTag` fields and aggregated content statistics."""

    parent: "Element | None"
    tag: str
    step: str
    general_step: str
    bonus: float
    is_noise: bool
    is_header: bool
    prose: float = 0.0
    inner_best: float = 0.0
    text_hash: int = 0
    characters: int = 0
    linked: int = 0
    links: int = 0
    has_title: bool = False
    holds_article: bool = False


def _parse_start_tag(tag: str, attributes: str) -> _StartTag:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = _DESCRIPTIVE_CLASS.sub("", attrs.get("class", ""))
    names = f"{classes} {attrs.get('id', '')} {attrs.get('role', '')}"
    words = {
        word.lower()
        for word in _NAME_WORD.findall(classes if tag in _HEADINGS else names)
    }
    is_hidden = "hidden" in attrs or bool(_HIDING_STYLE.search(attrs.get("style", "")))
    noise_hints = words & (
        _ADVERT_WORDS if tag in _INLINE or tag in _HEADINGS else _NOISE_WORDS
    )
    noise_hints |= {tag} & _NOISE_TAGS
    bonus = (
        2.0
        if tag == "article"
        else 1.25 if tag == "main" or words & _CONTENT_WORDS else 1.0
    )
    step = ".".join([tag, *sorted(set(classes.split() or attrs.get("id", "").split()))])
    is_header = not is_hidden and noise_hints == {"header"}
    return _StartTag(
        step, _NUMBER.sub("#", step), bonus, is_hidden or bool(noise_hints), is_header
    )


def _unescape_html(text: str) -> str:
    """Decode character references, truncating overlong numbers to parseable out-of-range values."""
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _iter_text_runs(markup: str, tag_cache: dict) -> Iterator[tuple]:
    """Split markup at block-level tags, skipping inline noise such as buttons and hidden spans.

    For each run, yield its normalised text, link character count, link count, the block tag that
    ends it, and that tag's `_StartTag` (None for an end tag).
    """
    chunks = []
    link_chars = 0
    link_count = 0
    in_link = False
    skip_tag = ""
    skip_depth = 0
    parts = iter([*_MARKUP.split(markup), None, "/", "page-end", ""])
    for text, _, closing, tag, attributes in zip(parts, parts, parts, parts, parts):
        if text and not skip_depth:
            chunks.append(_unescape_html(text) if "&" in text else text)
            link_chars += len(text.strip()) if in_link else 0
        if not tag or (tag := tag.lower()) in _IGNORED:
            continue
        start_tag = None if closing else tag_cache.get((tag, attributes))
        if not closing and start_tag is None:
            start_tag = tag_cache[tag, attributes] = _parse_start_tag(tag, attributes)
        if tag == "a":
            in_link = not closing
            link_count = link_count + (not closing)

        if tag == "br":
            chunks.append(" ")
        elif skip_depth and tag == skip_tag:
            skip_depth += -1 if closing else 1
        elif tag in _INLINE:
            if (
                not skip_depth
                and start_tag
                and start_tag.is_noise
                and not attributes.endswith("/")
            ):
                skip_tag, skip_depth = tag, 1
        elif not (skip_depth and skip_tag in ("svg", "select")) or tag == "page-end":
            yield " ".join(
                "".join(chunks).split()
            ), link_chars, link_count, tag, start_tag
            chunks = []
            link_chars = 0
            link_count = 0
            skip_depth = 0
            in_link = in_link and tag not in ("p", "li", "td")


class Page:
    """A parsed page, holding its ``elements`` and their text ``blocks`` in document order."""

    def __init__(self, markup: str, tag_cache: dict):
        """Parse a page. ``tag_cache`` reuses parsed start tags, which repeat across a site."""
        self.elements = [Element(None, "body", "body", "body", 1.0, False, False)]
        self.blocks: list[tuple[Element, str]] = []
        self._nest(_iter_text_runs(markup, tag_cache))
        self._score()

    def _nest(self, runs: Iterator[tuple]) -> None:
        """Build the element tree, auto-closing unclosed tags and ignoring unmatched end tags."""
        current, open_counts = self.elements[0], Counter()
        for text, link_chars, link_count, tag, start_tag in runs:
            if text:
                self.blocks.append((current, text))
                current.text_hash += xxhash.xxh3_64_intdigest(text)
            current.characters += len(text)
            current.linked += link_chars
            current.links += link_count
            if start_tag is None:
                target_count = max(open_counts[tag] - 1, 0)
                while open_counts[tag] > target_count:
                    open_counts[current.tag] -= 1
                    current = current.parent
            elif tag != "hr":
                while current.tag == "p" or current.tag in _IMPLIED_ENDS.get(tag, ()):
                    open_counts[current.tag] -= 1
                    current = current.parent
                current = Element(current, tag, *start_tag)
                self.elements.append(current)
                open_counts[tag] += 1

    def _score(self) -> None:
        """Score elements by non-link text length, aggregating bottom-up and excluding noise."""
        for element in self.elements:
            element.prose = max(element.characters - element.linked, 0)
        for element in reversed(self.elements[1:]):
            parent, tag = element.parent, element.tag
            element.has_title |= tag == "h1"
            is_long = (
                element.characters > _MIN_TITLED_ARTICLE_CHARS and not element.is_header
            )
            is_article = element.has_title and (tag == "article" or is_long)
            element.holds_article |= tag == "main" or is_article
            is_menu = (
                tag != "p"
                and element.links > 2
                and element.linked > 0.8 * element.characters
            )
            element.is_noise = (
                element.is_noise or is_menu
            ) and not element.holds_article
            parent.holds_article |= element.holds_article
            element.is_header &= parent.bonus > 1
            parent.has_title |= element.has_title and (
                tag in _PROSE or element.is_header
            )
            if not element.is_noise:
                parent.text_hash += element.text_hash
                parent.characters += element.characters
                if tag != "p":
                    parent.linked += element.linked
                    parent.links += element.links
                best_score = max(element.prose, element.inner_best)
                parent.prose += (
                    element.prose if tag in _PROSE else _SCORE_DECAY * best_score
                )
                parent.inner_best = max(parent.inner_best, best_score)

    def ranked_containers(self) -> list[Element]:
        """Return positive-score containers outside noise subtrees, best first, or just the body."""
        body = self.elements[0]
        scores = {body: body.prose}
        for element in self.elements[1:]:
            if element.parent in scores and not element.is_noise:
                weight = element.bonus * (2 if element.has_title else 1)
                scores[element] = 0 if element.tag in _PROSE else element.prose * weight
        return sorted(filter(scores.get, scores), key=scores.get, reverse=True) or [
            body
        ]

    def path_hashes(self) -> dict[Element, tuple[int, int]]:
        """Map each container below the body to its exact and generalised path hashes.

        Noise subtrees are skipped. Each hash is seeded with the parent's hash, because building
        every full path string would be quadratic in tree depth.
        """
        hashes = {self.elements[0]: (0, 0)}
        for element in self.elements[1:]:
            if element.parent in hashes and not element.is_noise:
                exact_hash, general_hash = hashes[element.parent]
                hashes[element] = (
                    xxhash.xxh64_intdigest(element.step, exact_hash) % 2**63,
                    xxhash.xxh64_intdigest(element.general_step, general_hash) % 2**63,
                )
        return {
            el: pair
            for el, pair in hashes.items()
            if el.parent and el.tag not in _PROSE
        }

    def at_path(self, path: str) -> list[Element]:
        """Return the best element at a path, plus matching siblings unless it is a full article."""
        steps = path.split(" ")
        depths = {self.elements[0]: 1}
        for element in self.elements[1:]:
            depth = (
                len(steps)
                if element.is_noise
                else depths.get(element.parent, len(steps))
            )
            if depth < len(steps) and steps[depth] in (
                element.step,
                element.general_step,
            ):
                depths[element] = depth + 1
        matches = [element for element, depth in depths.items() if depth == len(steps)]
        best = max(
            matches,
            key=lambda element: (element.has_title, element.prose),
            default=None,
        )
        if best and (best.has_title or best.step in ("div", "td", "article")):
            return [best]
        return [
            el for el in matches if (el.parent, el.step) == (best.parent, best.step)
        ]

    def text_in(self, containers: list[Element]) -> str:
        """Join the containers' text blocks, dropping noise but keeping article header headings."""
        included, headers = set(containers), set()
        for element in self.elements[1:]:
            in_header = element.parent in headers
            if element.parent in included and element.is_header:
                headers.add(element)
            elif not element.is_noise and (in_header or element.parent in included):
                (
                    headers if in_header and element.tag not in _HEADINGS else included
                ).add(element)
        return "\n\n".join(
            block for element, block in self.blocks if element in included
        )


def get_element_paths(element: Element) -> tuple[str, str]:
    """Return the exact and generalised space-separated paths from the body to an element."""
    steps = [(element.step, element.general_step)]
    while element := element.parent:
        steps.append((element.step, element.general_step))
    return tuple(map(" ".join, zip(*reversed(steps))))
