"""Parse an HTML page into text segments and their enclosing elements. Accepts any markup and runs in linear time."""

import html
import re
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate

import xxhash


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard: raw text (content is not page text), void (no content) and block-level.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_BLOCK_TAGS = _word_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul"
)

# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(["li"], _word_set("li")),
    **dict.fromkeys(["dd", "dt"], _word_set("dd dt")),
    **dict.fromkeys(["td", "th"], _word_set("td th")),
    **dict.fromkeys(["tr"], _word_set("td th tr")),
    **dict.fromkeys(
        ["tbody", "tfoot", "thead"], _word_set("caption tbody td tfoot th thead tr")
    ),
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = _word_set(
    "aside button dialog footer form menu nav select svg template"
)
_BOILERPLATE_WORDS = _word_set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu menubar modal nav navbar navigation "
    "newsletter notice pagination popup promo related share sidebar social sponsor sponsored subscribe"
)

_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>?
    | <({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Classes such as "has-sidebar" or "tag-cookies" describe the page, not the element.
_PAGE_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
# A decimal character reference this long is outside the Unicode range and may exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#0*+[0-9]{8,}+;?")
_LEADING_ZEROS = re.compile(r"&#0++(?=[0-9])")

_BLOCK_BREAK = None

# Slot shared by an article element and all of its descendants.
IN_ARTICLE = 0


@dataclass(slots=True)
class Element:
    """An HTML element spanning ``Page.pieces[start:end]``. Only blocks that contain text have a ``digest``.

    ``slot`` identifies the element's position in the layout: a hash of the tags and classes along its block path.
    """

    tag: str
    role: str | None
    slot: int
    start: int
    end: int = 0
    digest: int | None = None
    has_headline: bool = False
    holds_article: bool = False
    content: list[str] = field(default_factory=list)


class Page:
    """A parsed HTML page.

    ``pieces`` holds the text segments between tags, with None at block boundaries. ``elements`` is in closing order.
    """

    def __init__(self, markup: str):
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        root = Element("", None, digest(""), 0)
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        parts = _MARKUP.split(markup)
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while len(self._open) > 1:
            self._close_innermost()
        self.pieces.append(_BLOCK_BREAK)

    def subtrees(self) -> set[tuple[int, int]]:
        """Return (slot, digest) for each block with text. The digest covers the slot, nested blocks and all text."""
        return {
            (element.slot, element.digest)
            for element in self.elements
            if element.digest is not None
        }

    def main_text(self, template_digests: Container[int] = ()) -> tuple[str, int]:
        """Return the article text, one line per block, and the number of blocks removed as template subtrees.

        Content that appears only once on a site, such as a comment, cannot be part of a template. It is removed
        if its markup flags it as boilerplate, or if it is outside an article or main element that contains the
        headline or at least a quarter of the remaining text.
        """
        in_template = self._within(
            element for element in self.elements if element.digest in template_digests
        )
        in_landmark = self._within(self._having("article", "main"))
        headers = [
            element
            for element in self._having("header")
            if not in_landmark[element.start]
        ]
        in_boilerplate = self._within(
            e for e in (*self._having("furniture"), *headers) if not e.holds_article
        )
        keep_mask = [
            not (is_template or is_flagged)
            for is_template, is_flagged in zip(in_template, in_boilerplate)
        ]
        blocks = self._blocks(keep_mask)
        for role in ("article", "main"):
            landmarks = self._having(role)
            landmark_blocks = (
                self._blocks(map(min, keep_mask, self._within(landmarks)))
                if landmarks
                else []
            )
            has_headline = any(element.has_headline for element in landmarks)
            if landmark_blocks and (
                has_headline
                or 4 * sum(map(len, landmark_blocks)) >= sum(map(len, blocks))
            ):
                blocks = landmark_blocks
                break
        return "\n".join(blocks), len(self._blocks(in_template))

    def _having(self, *roles: str) -> list[Element]:
        return [element for element in self.elements if element.role in roles]

    def _within(self, elements: Iterable[Element]) -> list[int]:
        """Count how many of the given elements enclose each text segment."""
        depth_deltas = [0] * len(self.pieces)
        for element in elements:
            depth_deltas[element.start] += 1
            depth_deltas[element.end] -= 1
        return list(accumulate(depth_deltas))

    def _blocks(self, mask: Iterable[int]) -> list[str]:
        blocks, buffer = [], []
        for segment, is_selected in zip(self.pieces, mask):
            if segment is _BLOCK_BREAK and buffer:
                blocks.append(" ".join("".join(buffer).split()))
                buffer = []
            elif segment and is_selected:
                buffer.append(segment)
        return [block for block in blocks if block]

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _LEADING_ZEROS.sub("&#", _OVERLONG_REFERENCE.sub("�", text))
            )
        self.pieces.append(text)
        self._open_blocks[-1].content.append(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                innermost := self._open_blocks[-1].tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(innermost)
            self.pieces.append(_BLOCK_BREAK)
        if tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        role, slot = _get_role_and_slot(self._open_blocks[-1].slot, tag, attributes)
        element = Element(tag, role, slot, len(self.pieces), has_headline=tag == "h1")
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        """Close an element and its open descendants. An unmatched block end tag still inserts a line break."""
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.pieces.append(_BLOCK_BREAK)

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self.pieces)
        element.holds_article |= (
            element.role == "main" or element.role == "article" and element.has_headline
        )
        self._open[-1].has_headline |= element.has_headline
        self._open[-1].holds_article |= element.holds_article
        if element is self._open_blocks[-1]:
            self._open_blocks.pop()
            self.pieces.append(_BLOCK_BREAK)
            if words := "".join(element.content).split():
                element.digest = digest(" ".join([element.tag, *words]), element.slot)
                self._open_blocks[-1].content.append(f" <{element.digest}> ")
        if element.role or element.digest is not None:
            self.elements.append(element)
        return element.tag


def digest(text: str, seed: int = 0) -> int:
    """Return a non-negative hash that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text, seed) >> 1


@lru_cache(maxsize=4096)
def _get_role_and_slot(
    parent_slot: int, tag: str, attributes: str
) -> tuple[str | None, int]:
    """Return an element's role and slot. The slot uses only the first class word, as later ones often vary by page."""
    attrs = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes.lower())
    }
    role = _infer_role(tag, attrs)
    if role == "article" or parent_slot == IN_ARTICLE:
        return role, IN_ARTICLE
    return role, digest(
        f"{tag}.{re.match('[a-z]*', attrs.get('class', ''))[0]}", parent_slot
    )


def _infer_role(tag: str, attrs: dict[str, str]) -> str | None:
    """Classify an element from its markup as "main", "furniture" (boilerplate), "header", "article" or None."""
    if tag == "main" or attrs.get("role") == "main":
        return "main"
    if tag in ("html", "body"):
        return None
    # Ignore the id of a heading, which is usually a slug of its text.
    attr_names = (
        ("class", "role") if re.fullmatch("h[1-6]", tag) else ("class", "role", "id")
    )
    words = re.findall(
        "[a-z]+",
        _PAGE_MODIFIER_CLASS.sub(
            "", " ".join(attrs.get(name, "") for name in attr_names)
        ),
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    ):
        return "furniture"
    if tag == "header" or "header" in words:
        return "header"
    return "article" if "article" in (tag, attrs.get("role")) else None
