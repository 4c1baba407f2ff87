"""Parse an HTML page into text blocks, each with the tag path from the root to its element."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by their role in a page.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
CONTAINER_TAGS = frozenset(
    "address article body center details div fieldset header main section summary".split()
)
BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS

# Open elements that a start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate or main content.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog
    discussion foot footer masthead menu modal nav navbar navigation newsletter notice pagination popup related
    replies reply share sidebar signup social subscribe teaser toolbar widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*|\d\w*")
# A name such as "has-sidebar" describes the layout rather than the element.
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
_HIDDEN_STYLE = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)
# A number this long is not a valid code point and can exceed Python's integer conversion limit.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{99,}")


@dataclass(eq=False, slots=True)
class TagPath:
    """A tag path from the root, with aggregate statistics for its text blocks and its enclosing content markers."""

    tag: str
    parent: "TagPath | None" = None
    is_furniture: bool = False
    within: frozenset[str] = frozenset()
    elements: int = 0
    blocks: int = 0
    length: int = 0
    link_length: int = 0
    punctuation: int = 0
    children: dict = field(default_factory=dict)
    shape: int = field(init=False)

    def __post_init__(self) -> None:
        """Set ``shape`` to a hash of the tag sequence, ignoring classes and ids."""
        self.shape = hash((self.parent and self.parent.shape, self.tag))


class _Element(NamedTuple):
    tag: str
    own_path: TagPath
    inner_path: TagPath
    in_link: bool
    unseen: bool


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Tokenise an element's class, id and role, plus its tag name if it is a custom element."""
    names = " ".join(
        (
            tag if "-" in tag else "",
            *(attributes.get(name, "") for name in ("class", "id", "role")),
        )
    )
    return {
        word.lower() for word in _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", names))
    }


def _is_excluded(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is non-text, hidden, or an inline advert, which has no path of its own to classify."""
    if (
        tag in NON_TEXT_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return True
    return (
        tag not in BLOCK_TAGS
        and tag != "html"
        and not ADVERT_WORDS.isdisjoint(_extract_name_words(tag, attributes))
    )


class Page(HTMLParser):
    """A parsed page with its ``title``, ordered ``blocks`` and ``paths`` (parents first). Tolerates unclosed tags."""

    def __init__(self, html: str):
        super().__init__()
        root = TagPath("", elements=1)
        self.title = ""
        self.paths = [root]
        self.blocks: list[tuple[TagPath, str]] = []
        self._open = [_Element("", root, root, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._after_break = False
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("&#0", html))
        self.close()
        self._end_block()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in VOID_TAGS:
            return
        while tag in BLOCK_TAGS and self._open[-1].own_path.tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(self._open[-1].own_path.tag)

        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        paths = (
            self._paths_of(tag, attributes)
            if tag in BLOCK_TAGS
            else (parent.own_path, parent.inner_path)
        )
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._open.append(
            _Element(
                tag, *paths, in_link, parent.unseen or _is_excluded(tag, attributes)
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self.title += " ".join(data.split())
        if not element.unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if element.in_link:
                self._link_length += len(" ".join(data.split()))

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        link_length, self._link_length, self._pieces = self._link_length, 0, []
        if text:
            path = self._open[-1].own_path
            if 2 * link_length > len(text) and path.tag in ("div", "li", "td"):
                path = self._step(
                    path.parent, (path, "a"), "a", path.is_furniture, path.within
                )
            path.link_length += link_length
            path.blocks += 1
            path.length += len(text)
            path.punctuation += sum(map(text.count, ".,;:!?。，、"))
            self.blocks.append((path, text))

    def _paths_of(
        self, tag: str, attributes: dict[str, str]
    ) -> tuple[TagPath, TagPath]:
        """Return the path for an element's own text and the path that its children extend.

        They differ for a container with no class or id, since only its position distinguishes it from its siblings.
        """
        parent = self._open[-1].inner_path
        words = _extract_name_words(tag, attributes)
        content_markers = (
            parent.within
            | ({tag} & {"article", "main"})
            | ({"content"} if words & CONTENT_WORDS else set())
        )
        is_page_header = "header" in (tag, *words) and not content_markers
        is_boilerplate = tag in BOILERPLATE_TAGS or (
            tag != "body" and (is_page_header or bool(words & BOILERPLATE_WORDS))
        )
        name = (
            ""
            if tag in PROSE_TAGS
            else attributes.get("class")
            or attributes.get("id", "").rstrip("0123456789")
        )
        own_path = self._step(
            parent, (tag, name, is_boilerplate), tag, is_boilerplate, content_markers
        )
        if name or tag not in ("div", "td"):
            return own_path, own_path
        return own_path, self._step(
            parent, (own_path, own_path.elements), tag, is_boilerplate, content_markers
        )

    def _step(
        self,
        parent: TagPath,
        child_key: tuple,
        tag: str,
        is_boilerplate: bool,
        content_markers: frozenset[str],
    ) -> TagPath:
        if child_key not in parent.children:
            parent.children[child_key] = TagPath(
                tag, parent, is_boilerplate, content_markers
            )
            self.paths.append(parent.children[child_key])
        parent.children[child_key].elements += 1
        return parent.children[child_key]
