"""Parse an HTML page into containers with normalised paths, content scores and extracted text.

The parser runs in linear time and, like a browser, tolerates unclosed or unmatched tags.
"""

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) (.*?) (?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
CAMEL_CASE_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")
NUMERIC_ENTITY_PATTERN = re.compile(r"(?<=&#)0*(\d{1,8})\d*")

# Modifier classes such as `has-sidebar` or `tag-cookies` describe the page, not a region of it.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|no)[-_]|^(?:category|tag)[-_]|[-_](?:open|closed|enabled|disabled)$"
)

# HTML tags, grouped by how the parser handles them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTAINER_TAGS = frozenset("article body div form main section td".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEM_TAGS = frozenset("dd dt li td th tr".split())
BLOCK_TAGS = (CONTAINER_TAGS | HEADING_TAGS | ITEM_TAGS).union(
    """address aside blockquote caption center details dialog dl fieldset figcaption figure footer
    header hgroup hr menu nav ol p pre summary table ul""".split()
)
LINK_LIST_TAGS = frozenset("div dl ol section td ul".split())
NON_CONTENT_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)

# ARIA roles and class/id keywords that identify boilerplate or article content.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
COMMENT_SECTION_PATTERN = re.compile(
    r"comment(?!ary)|\b(?:cmts?|discussion|disqus|replies|reply|respond)\b"
)
BOILERPLATE_PATTERN = re.compile(
    r"advert|breadcrumb|cookie|footer|newsletter|sidebar|sponsor|subscri|(?:menu|nav)\b|\b(?:"
    r"ads?(?:box|sense|slot|unit)?|aside|banner|consent|copyright|foot|gdpr|login|masthead|modal|"
    r"navbar|navigation|notices?|pager|pagination|popup|promo|recommended|related|share|sharing|"
    r"side|signup|social|toolbar|topbar|widget)\b"
)
ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)

# Weight of text in nested containers, so that a plain wrapper never outscores its child.
NESTING_DISCOUNT = 0.6
ARTICLE_TAG_BONUS = 3.0
ARTICLE_NAME_BONUS = 1.3
HEADLINE_BONUS = 2.5

# A container with at most this much text besides the headline is treated as the article header.
MAX_BYLINE_CHARS = 150

MIN_MENU_LINKS, MIN_MENU_LINK_SHARE = 3, 0.7


class ElementKind(NamedTuple):
    """Classification of an element, derived from its start tag."""

    step: str
    exact_name: str
    bonus: float
    excluded: bool
    suspect: bool
    is_header: bool


def kind_of(tag: str, attributes: str) -> ElementKind:
    """Classify a start tag. Its path segment is the tag plus its sorted names, without digits."""
    attr_pairs = ATTRIBUTE_PATTERN.findall(
        CAMEL_CASE_PATTERN.sub("-", attributes).lower()
    )
    attrs = {name: value.strip("\"'") for name, value in attr_pairs}
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "itemprop")).split()
    names = {
        re.sub(r"[-_]?\d+", "", n)
        for n in names
        if not MODIFIER_CLASS_PATTERN.search(n)
    } - {""}
    ignore_names = tag in HEADING_TAGS or tag in ("body", "main")
    words = "" if ignore_names else re.sub("[^a-z]+", " ", " ".join(names))

    hidden = "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    excluded = (
        tag in NON_CONTENT_TAGS or attrs.get("role") in BOILERPLATE_ROLES or hidden
    )
    is_article_like = "main" in (
        tag,
        attrs.get("role"),
    ) or ARTICLE_KEYWORDS.intersection(words.split())
    return ElementKind(
        step=".".join([tag, *sorted(names)]),
        exact_name=".".join(sorted(attrs.get("class", "").split()))
        or attrs.get("id", ""),
        bonus=(
            ARTICLE_TAG_BONUS
            if tag == "article"
            else ARTICLE_NAME_BONUS if is_article_like else 1
        ),
        excluded=bool(excluded or COMMENT_SECTION_PATTERN.search(words)),
        suspect=tag == "form" or bool(BOILERPLATE_PATTERN.search(words)),
        is_header=tag == "header" or "header" in words,
    )


# Cache start tags, since templates repeat them. Skip long ones, which may contain inline images.
MAX_CACHED_TAG_CHARS = 512
_cached_element_kind = lru_cache(maxsize=4096)(kind_of)


@dataclass(slots=True)
class Element:
    """An HTML element with its text fragment range and statistics aggregated over its subtree."""

    tag: str
    kind: ElementKind
    parent: "Element | None"
    start: int
    end: int = 0
    in_article: bool = False
    in_item: str = ""
    nearest_name: str = ""
    cells: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose: float = 0
    has_heading: bool = False
    has_headline: bool = False
    has_landmark: bool = False
    dropped: bool = False

    def score(self) -> tuple[float, int]:
        """Score by non-link, non-boilerplate text length with article bonuses; break ties by size."""
        headline_bonus = HEADLINE_BONUS if self.has_headline else 1
        return self.prose * self.kind.bonus * headline_bonus, self.chars

    def path(self, max_segments: int) -> str:
        """Return the last `max_segments` segments of the path from the root to this element."""
        element, segments = self, []
        while element and len(segments) < max_segments:
            segments.append(element.kind.step)
            element = element.parent
        return ">".join(reversed(segments))


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long numeric ones to avoid Python's integer digit limit."""
    return html.unescape(
        NUMERIC_ENTITY_PATTERN.sub(r"\1", text) if "&#" in text else text
    )


class ParsedPage:
    """An HTML page parsed into text fragments and elements. Newline fragments separate blocks."""

    PATH_STEPS = 6

    def __init__(self, source: str):
        self.fragments: list[str] = []
        self._current = root = Element("body", kind_of("body", ""), None, 0)
        self.elements = [root]
        self._open, self._title = Counter(), ""

        position = 0
        for markup in MARKUP_PATTERN.finditer(source):
            if markup.start() > position:
                self._add_text(source[position : markup.start()])
            position = markup.end()
            raw_tag, raw_text, closing, tag, attributes = markup.groups()
            if tag and closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title" and not self._title:
                self._title = " ".join(_decode_entities(raw_text).split())
        self._add_text(source[position:])
        while self._current is not root:
            self._end(self._current.tag)
        root.end = len(self.fragments)

        self._drop_boilerplate()
        self._mark_headline()
        self.containers = self._containers_by_path()

    def _add_text(self, text: str) -> None:
        text = _decode_entities(text)
        self.fragments.append(text.replace("\n", " "))
        num_chars = len(text.strip())
        self._current.chars += num_chars
        if self._open["a"]:
            self._current.link_chars += num_chars
        else:
            self._current.prose += num_chars

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end("p")
            if tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
                self._end(self._current.tag)
            # A new item implicitly closes the previous one, but only a `tr` closes a `tr`.
            while tag in ITEM_TAGS and (open_item := self._current.in_item):
                if open_item == "tr" and tag != "tr":
                    break
                self._end(open_item)
        elif tag in ("a", "br"):
            self._end(tag)
        is_self_closing = attributes.endswith("/") and tag not in BLOCK_TAGS
        if tag in VOID_TAGS or tag in ("html", "head", "body") or is_self_closing:
            return
        # Ignore attributes inside code, where syntax highlighters use classes such as `comment`.
        in_code = self._open["pre"] or self._open["code"]
        classify = (
            _cached_element_kind if len(attributes) <= MAX_CACHED_TAG_CHARS else kind_of
        )
        parent = self._current
        kind = classify(tag, "" if in_code else attributes)
        parent.cells += tag in ("td", "th")
        if tag == "td" and not kind.exact_name:
            # In a table layout, only the column index distinguishes the article from adjacent cells.
            kind = kind._replace(step=f"{kind.step}:{parent.cells}")
        self._current = element = Element(tag, kind, parent, len(self.fragments))
        element.nearest_name = kind.exact_name or parent.nearest_name
        element.in_article = parent.in_article or kind.bonus > 1
        element.in_item = (
            tag if tag in ITEM_TAGS else "" if tag in BLOCK_TAGS else parent.in_item
        )
        self.elements.append(element)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        while self._open[tag]:
            element = self._current
            parent = self._current.parent
            element.end = len(self.fragments)
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links + (element.tag == "a")
            if element.tag in HEADING_TAGS:
                element.has_heading = True
                element.has_landmark = element.tag == "h1" or self._is_in_title(element)
            parent.has_heading |= element.has_heading
            parent.has_landmark |= element.has_landmark or element.tag == "main"
            self._open[element.tag] -= 1
            self._current = parent
            if element.tag == tag:
                break
            if element.tag in BLOCK_TAGS:
                self.fragments.append("\n")
        if tag in BLOCK_TAGS or tag == "br":
            self.fragments.append("\n")

    def _is_in_title(self, heading: Element) -> bool:
        if not 0 < heading.chars <= len(self._title):
            return False
        return (
            " ".join("".join(self.fragments[heading.start : heading.end]).split())
            in self._title
        )

    def _is_boilerplate(self, element: Element) -> bool:
        kind = element.kind
        if kind.excluded:
            return True
        if kind.suspect or (
            kind.is_header and not (element.in_article and element.has_heading)
        ):
            # Some sites wrap the whole page in a form, or in a layout named after its sidebar.
            return not (
                element.has_landmark and 2 * element.chars > self.elements[0].chars
            )
        is_link_list = element.tag in LINK_LIST_TAGS and element.links >= MIN_MENU_LINKS
        is_link_dense = element.link_chars > MIN_MENU_LINK_SHARE * element.chars
        return (
            is_link_list
            and is_link_dense
            and not element.has_landmark
            and kind.bonus == 1
        )

    def _drop_boilerplate(self) -> None:
        descendants = self.elements[1:]
        for element in descendants:
            element.dropped = element.parent.dropped or self._is_boilerplate(element)
        for element in reversed(descendants):
            if not element.dropped:
                is_discounted = (
                    element.tag in CONTAINER_TAGS and element.kind.step != "section"
                )
                element.parent.prose += element.prose * (
                    NESTING_DISCOUNT if is_discounted else 1
                )

    def _mark_headline(self) -> None:
        """Flag the headline and its ancestors, up to the first container that also has body text.

        The headline is the longest heading found in the title, falling back to the longest `h1`.
        """
        headings = (
            e
            for e in self.elements
            if e.tag in HEADING_TAGS and e.prose and not e.dropped
        )
        element = headline = max(
            (heading for heading in headings if heading.has_landmark),
            key=lambda heading: (self._is_in_title(heading), heading.prose),
            default=None,
        )
        while element:
            element.has_headline = True
            is_article = element.prose > headline.prose + MAX_BYLINE_CHARS
            element = (
                None if is_article and element.tag in CONTAINER_TAGS else element.parent
            )

    def _containers_by_path(self) -> list[tuple[str, Element]]:
        """Return (path, element) for containers with text, adding exact names to ambiguous paths."""
        containers = (
            e
            for e in self.elements
            if e.tag in CONTAINER_TAGS and e.prose and not e.dropped
        )
        entries = [(element.path(self.PATH_STEPS), element) for element in containers]
        name_counts = Counter(
            path for path, _ in {(path, e.nearest_name) for path, e in entries}
        )
        return [
            (p if name_counts[p] == 1 else f"{p}[{e.nearest_name}]", e)
            for p, e in entries
        ]

    def best_path(self) -> str | None:
        """Return the path of the highest-scoring container, breaking ties by document order."""
        return max(self.containers, key=lambda entry: entry[1].score(), default=[None])[
            0
        ]

    def first_path(self, paths: Sequence[str]) -> str | None:
        """Return the first of `paths` that matches a container with text."""
        page_paths = {path for path, _ in self.containers}
        return next((path for path in paths if path in page_paths), None)

    def text_at(self, path: str | None) -> str:
        """Extract the text at `path`, one block per line, excluding boilerplate.

        Text from all containers with this path, named or unnamed, is concatenated.
        """
        keep_mask = bytearray(len(self.fragments))
        matched = [
            element
            for container_path, element in self.containers
            if container_path == path
        ]
        for flag, elements in (b"\1", matched), (
            b"\0",
            (e for e in self.elements if e.dropped),
        ):
            last_end = 0
            for element in elements:
                if element.end > last_end:
                    keep_mask[element.start : element.end] = flag * (
                        element.end - element.start
                    )
                    last_end = element.end
        fragments = (
            f for f, keep in zip(self.fragments, keep_mask) if keep or f == "\n"
        )
        lines = (" ".join(line.split()) for line in "".join(fragments).split("\n"))
        return "\n".join(filter(None, lines))
