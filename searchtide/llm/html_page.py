"""Parse a web page into an element tree and extract its main text, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections.abc import Container
from html import unescape

# HTML tag categories.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer"
    " h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table th tr ul".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template"
    " video".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Maps a start tag to the open tags it implicitly closes and the ancestor tags that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, {"td"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tokens in a class, id or role that indicate reader comments or other boilerplate.
_COMMENT_HINTS = frozenset(
    "comment commentlist comments discussion disqus replies respond".split()
)
_BOILERPLATE_HINTS = _COMMENT_HINTS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb"
    " breadcrumbs complementary consent contentinfo cookie cookies copyright dialog foot footer"
    " gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related share sharing sidebar social sponsor sponsored subscribe toolbar topbar"
    " widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    rf"|({_RAW_TEXT_TAGS})(?:\s[^>]*/>|(?=[\s/>]).*?(?:</\1[^>]*>|\Z))"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
# Modifier classes describe an element's state or topic rather than its role.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(?:category|has|is|no|tag|with)[-_]")
_ARTICLE_NAME_PATTERN = re.compile(r"^main|article|entry|post|story")
_NUMBERED_TOKEN_PATTERN = re.compile(r"(?<![^\W_])[^\W_]*?\d[^\W_]*")

_MAX_PATH_SEGMENTS = 8
_MAX_DEPTH = 512
# Decay factor applied to the text score for each level of container nesting.
_SCORE_DECAY = 0.45
# Score multiplier for text in an article element, applied again for text next to a headline.
_SCORE_BOOST = 3
_HEADING_CHARS = 250


class Element:
    """An HTML element, with statistics aggregated over its subtree after parsing.

    `prose` counts the characters outside links and boilerplate. `own_prose` is the same count
    excluding nested containers, and `credit` is the same count discounted by nesting depth.
    """

    __slots__ = (
        "tag",
        "parent",
        "path",
        "hints",
        "furniture",
        "chars",
        "link_chars",
        "links",
        "in_link",
        "in_article",
        "landmarks",
        "prose",
        "own_prose",
        "credit",
        "has_headline",
        "is_container",
    )

    def __init__(self, tag: str, attributes: str, parent: Element | None) -> None:
        self.tag, self.parent = tag, parent
        segment, self.hints = (
            _describe(tag, attributes) if attributes else (tag, frozenset())
        )
        self.path = parent.path if parent else ()
        self.is_container = tag in _CONTAINER_TAGS or not parent
        if self.is_container:
            self.path = (*self.path[1 - _MAX_PATH_SEGMENTS :], segment)
        self.furniture = bool(self.hints) or tag in _BOILERPLATE_TAGS
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.landmarks = frozenset([tag] if tag in ("article", "h1", "main") else [])
        self.chars = self.link_chars = self.prose = self.own_prose = self.credit = 0
        self.links = int(tag == "a")
        self.has_headline = tag == "h1"


class Page:
    """A parsed page. Containers are identified by normalised paths, like `body>div.post-#`."""

    def __init__(self, html: str) -> None:
        self._elements = [Element("body", "", None)]
        # Text fragments paired with their enclosing element. None marks a block boundary.
        self._pieces: list[tuple[str, Element] | None] = []
        self._read(html)
        self._weigh()
        self._readable = {self._elements[0]: None}
        for element in self._elements[1:]:
            if element.parent in self._readable and not element.furniture:
                self._readable[element] = None

    def best_path(self) -> str | None:
        """Return the path of the most likely article container, or None if there is no content."""
        containers = self._containers()
        best = ancestor = max(containers, key=_score_container)
        if not best.prose:
            return None
        # Expand the selection to include the headline if that adds little other text.
        while ancestor and not (ancestor.has_headline and ancestor.is_container):
            ancestor = ancestor.parent
        prose_chars = sum(
            container.prose for container in containers if container.path == best.path
        )
        should_expand = (
            ancestor and ancestor.prose <= 1.1 * prose_chars + _HEADING_CHARS
        )
        return ">".join((ancestor if should_expand else best).path)

    def paths(self) -> set[str]:
        """Return the paths of all containers that are neither boilerplate nor nested in it."""
        return {">".join(container.path) for container in self._containers()}

    def text(self, path: str | None) -> str:
        """Return the non-boilerplate text blocks at `path`, separated by blank lines."""
        matches = [
            container
            for container in self._containers()
            if ">".join(container.path) == path
        ]
        # Layout cells without a class or id share a path by accident, so use only the best one.
        is_anonymous = bool(matches) and matches[0].path[-1] in ("div", "td")
        selected = (
            {max(matches, key=_score_container)} if is_anonymous else set(matches)
        )
        for element in self._readable:
            if element.parent in selected:
                selected.add(element)
        blocks, block = [], []
        for fragment in [*self._pieces, None]:
            if fragment is None:
                blocks.append(" ".join("".join(block).split()))
                block = []
            elif fragment[1] in selected:
                block.append(_decode_entities(fragment[0]))
        return "\n\n".join(filter(None, blocks))

    def _containers(self) -> list[Element]:
        return [element for element in self._readable if element.is_container]

    def _read(self, html: str) -> None:
        stack = self._elements[:1]
        parts = [None] * 4 + _MARKUP_PATTERN.split(
            html.removeprefix("\N{BYTE ORDER MARK}")
        )
        for slash, name, attributes, text in zip(
            *(parts[start::5] for start in range(1, 5))
        ):
            if name:
                tag, depth = name.lower(), len(stack)
                if slash:
                    _close_element(
                        stack,
                        {tag},
                        (
                            ()
                            if tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS
                            else _BLOCK_TAGS
                        ),
                    )
                else:
                    self._open(stack, tag, attributes)
                if tag in _BLOCK_TAGS and (not slash or len(stack) < depth):
                    self._pieces.append(None)
                elif tag == "br":
                    text = " " + text
            if text:
                self._pieces.append((text, stack[-1]))
                stack[-1].chars += len(text.strip())

    def _open(self, stack: list[Element], tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            _close_element(stack, {"p"}, _BLOCK_TAGS)
        if tag in _IMPLIED_END_TAGS:
            _close_element(stack, *_IMPLIED_END_TAGS[tag])
        if tag in _NO_CONTENT_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        # As in browsers, elements beyond the depth limit become siblings. Their text is preserved.
        del stack[_MAX_DEPTH:]
        stack.append(Element(tag, attributes, stack[-1]))
        self._elements.append(stack[-1])

    def _weigh(self) -> None:
        """Classify boilerplate and aggregate text statistics from the leaves to the root."""
        for element in self._elements:
            element.link_chars = element.chars if element.in_link else 0
            element.prose = element.own_prose = element.credit = (
                element.chars - element.link_chars
            )
        page_prose_chars = sum(element.prose for element in self._elements)
        for element in reversed(self._elements[1:]):
            element.furniture = _is_boilerplate(element, page_prose_chars)
            parent = element.parent
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            parent.landmarks |= element.landmarks
            if not element.furniture:
                should_decay = element.is_container and not parent.in_article
                parent.prose += element.prose
                parent.own_prose += 0 if element.is_container else element.own_prose
                parent.credit += element.credit * (_SCORE_DECAY if should_decay else 1)
                parent.has_headline |= element.has_headline


def _score_container(container: Element) -> float:
    headline_bonus = (
        container.own_prose * (_SCORE_BOOST - 1) if container.has_headline else 0
    )
    return (container.credit + headline_bonus) * (
        _SCORE_BOOST if container.tag == "article" else 1
    )


def _is_boilerplate(element: Element, page_prose_chars: int) -> bool:
    """Return whether an element is boilerplate, checking its tag and hints against its content."""
    if not element.furniture:
        is_menu = element.links >= 3 and element.link_chars > 0.8 * element.chars
        return is_menu and not (
            element.in_article or element.landmarks or element.tag == "p"
        )
    if element.hints <= {"header"} and (element.hints or element.tag == "header"):
        is_article_header = element.in_article or _ARTICLE_NAME_PATTERN.search(
            element.path[-1]
        )
        if is_article_header and element.has_headline:
            return False
    # Some layouts wrap the whole page in a form, or in something like `<div class="sidebar-left">`.
    landmarks = element.landmarks - (
        {"article"} if element.hints & _COMMENT_HINTS else set()
    )
    has_most_text = 2 * (element.chars - element.link_chars) > page_prose_chars
    is_page_wrapper = (
        "main" in landmarks or len(landmarks) > 1 or bool(landmarks) and has_most_text
    )
    return not (is_page_wrapper and element.tag in _CONTAINER_TAGS)


def _close_element(
    stack: list[Element], tags: Container[str], stop_tags: Container[str]
) -> None:
    """Close the innermost open element matching `tags`, unless a stop tag is reached first."""
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return
        if stack[depth].tag in stop_tags:
            return


def _describe(tag: str, markup: str) -> tuple[str, frozenset[str]]:
    """Return an element's path segment, with numbered tokens masked, and its boilerplate hints."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(markup)
    }
    classes = [
        name
        for name in attributes.get("class", "").split()
        if not _MODIFIER_PREFIX_PATTERN.match(name)
    ]
    ids = attributes.get("id", "").split()
    # Skip hints from heading and paragraph ids, which are usually generated from their text.
    structural_ids = (
        ids if tag in _CONTAINER_TAGS or tag in ("ol", "table", "ul") else []
    )
    names = " ".join([*classes, *structural_ids, attributes.get("role", "")])
    hints = _BOILERPLATE_HINTS.intersection(
        map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
    )
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        hints |= {"hidden"}
    normalised_names = sorted(
        {_NUMBERED_TOKEN_PATTERN.sub("#", name.lower()) for name in classes or ids}
    )
    return ".".join([tag, *normalised_names]), hints


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating numeric references too long for Python to parse."""
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)) if "&" in text else text
