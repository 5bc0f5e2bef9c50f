"""Parse HTML into text blocks, each associated with its path of block-level tags."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre section summary table tbody "
    "tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav search td".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template textarea title "
    "video".split()
)
# Start tag -> (open sibling tags it implicitly closes, ancestor tags that limit the search scope).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
# Tags and role/class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion footer header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_INLINE_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement promo sponsor sponsored".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Hints assigned to an article's own header, where only the headings count as content.
TITLE_BOX = frozenset(["title"])

_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TRUNCATED_TAG_PATTERN = re.compile(r"<(?:[A-Za-z/!?]|$)")


@dataclass(eq=False)
class TagPath:
    """A group of elements with the same path of tags and classes. `hints` holds their boilerplate markers."""

    parent: "TagPath | None"
    tag: str
    hints: frozenset[str] = frozenset()
    is_article: bool = False
    in_article: bool = False
    elements: int = 0


@dataclass(frozen=True)
class Block:
    path: TagPath
    text: str
    link_chars: int


@dataclass
class _OpenElement:
    tag: str
    path: TagPath
    unseen: bool = False
    in_link: bool = False
    children: Counter = field(default_factory=Counter)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = TagPath(None, "body", elements=1)
        self.paths, self.blocks = {(): root}, []
        self._stack = [_OpenElement("body", root)]
        self._depths = defaultdict(list)
        self._parts, self._link_chars = [], 0

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth > 0:
            if self._stack[-1].path is not self._stack[-2].path:
                self.end_block()
            self._depths[self._stack.pop().tag].pop()

    def _path_below(
        self,
        parent: _OpenElement,
        tag: str,
        names: str,
        words: set[str],
        attributes: dict,
    ) -> TagPath:
        parent.children[tag] += 1
        # Containers and lists with no role, class or id can only be distinguished by sibling position.
        is_container = tag in CONTAINER_TAGS or tag in ("ol", "ul")
        position = (
            parent.children[tag]
            if is_container
            and not names
            and (tag != "div" or not parent.path.in_article)
            else 0
        )
        key = (parent.path, tag, re.sub(r"[-_]\d+\b", "", names), position)
        if key not in self.paths:
            hints = frozenset(words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS)
            if hints == {"header"} and (
                parent.path.in_article or words & _ARTICLE_WORDS
            ):
                hints = TITLE_BOX
            article_markers = {
                tag,
                attributes.get("role"),
                attributes.get("itemprop"),
            } & {"article", "main", "articleBody"}
            self.paths[key] = TagPath(
                parent.path,
                tag,
                hints,
                bool(article_markers),
                bool(article_markers) or parent.path.in_article,
            )
        self.paths[key].elements += 1
        return self.paths[key]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if tag in _IMPLICIT_CLOSE_RULES:
            sibling_depth, scope_depth = map(
                self._innermost, _IMPLICIT_CLOSE_RULES[tag]
            )
            self._close_from(sibling_depth if sibling_depth > scope_depth else 0)
        if is_block:
            unclosed_depth = self._innermost(
                ("p", *HEADING_TAGS) if tag == "p" or tag in HEADING_TAGS else ("p",)
            )
            if not self._stack[-1].unseen or self._stack[unclosed_depth].unseen:
                self._close_from(unclosed_depth)
        parent, attributes = self._stack[-1], dict(attrs)
        names = " ".join(filter(None, map(attributes.get, ("role", "class", "id"))))
        if tag in PROSE_TAGS and tag not in ("section", "ul", "ol", "table"):
            # Ignore heading and paragraph ids, which are anchors generated from their text.
            names = attributes.get("class") or ""
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_inline_ad = not is_block and not words.isdisjoint(_INLINE_BOILERPLATE_WORDS)
        is_ignored = parent.unseen or tag in _IGNORED_TAGS or is_hidden or is_inline_ad
        path = parent.path
        if is_block and not is_ignored:
            self.end_block()
            path = self._path_below(parent, tag, names, words, attributes)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._stack))
            self._stack.append(
                _OpenElement(
                    tag,
                    path,
                    is_ignored,
                    parent.in_link or (tag == "a" and "href" in attributes),
                )
            )

    def handle_endtag(self, tag):
        self._close_from(
            self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        )

    def handle_data(self, data):
        if not self._stack[-1].unseen:
            self._parts.append(data)
            self._link_chars += (
                len(" ".join(data.split())) if self._stack[-1].in_link else 0
            )

    def parse_marked_section(self, i, report=1):
        # Treat marked sections as comments, as browsers do. The base class raises on unknown ones.
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(self._stack[-1].path, text, self._link_chars))
        self._parts, self._link_chars = [], 0


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return tag paths (parents first) and visible blocks in document order. Tolerates malformed or truncated HTML."""
    if truncated_tag := _TRUNCATED_TAG_PATTERN.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _BlockParser()
    # Replace oversized numeric character references, which are invalid and can exceed Python's int conversion limit.
    parser.feed(re.sub(r"&#\d{32,};?", "\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    return list(parser.paths.values()), parser.blocks
