"""Parse a web page into elements and text runs, and classify each element from its markup."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser


def names(text: str) -> frozenset[str]:
    """Return the set of whitespace-separated names in `text`."""
    return frozenset(text.split())


HEADING_TAGS = names("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | names(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul"
)

_VOID_AND_ROOT_TAGS = names(
    "area base body br col embed frame head hr html img input link meta param source track wbr"
)
_NON_TEXT_TAGS = names(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video"
)
_BOILERPLATE_TAGS = _NON_TEXT_TAGS | names("aside dialog footer menu nav")
_BOILERPLATE_ROLES = names(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
# Keywords matched against an element's class or id.
_HEADER_WORDS = names("header masthead topbar")
_ARTICLE_WORDS = names("article entry post story")
_BOILERPLATE_WORDS = names(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright disqus foot footer gdpr menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply responses"
    " share sharing side sidebar signup social sponsor sponsored subscribe widget"
)
# A start tag closes an open element from the first set, unless one from the second is open in it.
_IMPLIED_END_TAGS = {
    "a": (names("a"), names("td th")),
    "li": (names("li"), names("menu ol ul")),
    "tr": (names("tr"), names("table")),
    **dict.fromkeys(("dd", "dt"), (names("dd dt"), names("dl"))),
    **dict.fromkeys(("td", "th"), (names("td th"), names("table"))),
    **dict.fromkeys(("p", *HEADING_TAGS), (HEADING_TAGS, _NON_TEXT_TAGS)),
}
# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
_MARKUP_START_PATTERN = re.compile("<[a-zA-Z/!?]")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the `words` in its class and id. Descendants inherit its flags."""

    tag: str
    parent: "Element | None" = None
    words: frozenset[str] = frozenset()
    name: str = ""
    is_furniture: bool = False
    in_link: bool = False
    block_children: int = 0


class Outline(HTMLParser):
    """Parses a page into ordered `elements` and `runs` of text fragments between block boundaries.

    `title` is the longest <h1> outside boilerplate. Missing and unmatched end tags are tolerated.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body")]
        self.runs: list[list[tuple[Element, str]]] = [[]]
        self._open = self.elements[:]
        self._heading_lengths: Counter[Element] = Counter()
        self._depths: dict[str, list[int]] = defaultdict(list)
        self.feed(html)
        # Unparsed input is either trailing text or a truncated tag or comment. Only flush text.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            self.close()
        self.title = self._longest_heading()
        self._judge_by_name()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(["p"], _NON_TEXT_TAGS)
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_run()
        if tag not in _VOID_AND_ROOT_TAGS:
            self._depths[tag].append(len(self._open))
            self.elements.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._open.append(self.elements[-1])

    def handle_endtag(self, tag: str) -> None:
        closes_blocks = tag in BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a"
        self._close(
            HEADING_TAGS if tag in HEADING_TAGS else [tag],
            () if closes_blocks else BLOCK_TAGS,
        )

    def handle_data(self, data: str) -> None:
        self.runs[-1].append((self._open[-1], data))
        if self._depths["h1"] and not self._open[-1].is_furniture:
            self._heading_lengths[self._open[self._depths["h1"][-1]]] += len(
                data.strip()
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do. The base class raises on unrecognized sections."""
        return self.parse_bogus_comment(i, report)

    def _end_run(self) -> None:
        if self.runs[-1]:
            self.runs.append([])

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        """Close the innermost open element matching `tags`, along with its open descendants."""
        depth = self._innermost(tags)
        if not depth or (
            depth < len(self._open) - 1 and depth < self._innermost(boundary_tags)
        ):
            return
        while len(self._open) > depth:
            closed_tag = self._open.pop().tag
            self._depths[closed_tag].pop()
            if closed_tag in BLOCK_TAGS:
                self._end_run()

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        parent.block_children += tag in BLOCK_TAGS
        class_and_id = _MODIFIER_CLASS_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        words = frozenset(
            map(str.lower, _IDENTIFIER_WORD_PATTERN.findall(class_and_id))
        )
        is_site_header = (
            (tag == "header" or not words.isdisjoint(_HEADER_WORDS))
            and _ARTICLE_WORDS.isdisjoint(words | parent.words)
            and not self._innermost(["article", "main"])
        )
        is_boilerplate = (
            parent.is_furniture
            or is_site_header
            or tag in _BOILERPLATE_TAGS
            or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        )
        in_link = parent.in_link or "href" in attributes
        return Element(
            tag, parent, words, class_and_id.strip(), is_boilerplate, in_link
        )

    def _longest_heading(self) -> Element | None:
        return max(self._heading_lengths, key=self._heading_lengths.get, default=None)

    def _judge_by_name(self) -> None:
        """Flag forms and elements with a boilerplate class or id, unless they wrap the article."""
        wrappers = set()
        main = next((e for e in self.elements if e.tag == "main"), None)
        for element in (main, self.title):
            while element:
                wrappers.add(element)
                element = element.parent
        for element in self.elements[1:]:
            is_likely_boilerplate = (
                element.tag == "form"
                or not element.words.isdisjoint(_BOILERPLATE_WORDS)
            )
            if element.parent.is_furniture or (
                is_likely_boilerplate and element not in wrappers
            ):
                element.is_furniture = True
