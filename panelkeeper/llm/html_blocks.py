"""Split an HTML page into text blocks and hash the element subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_digest

# Block-level elements, which start a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre"
    " section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, and the subset that produces a line break.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LINE_BREAK_TAGS = frozenset(("br", "hr"))
# Elements whose content is excluded from text extraction.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
# Tags, ARIA roles and class/id keywords that mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup"
    " promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Class name prefixes that describe a layout or a topic, as in "has-sidebar".
_MODIFIER_NAMES = frozenset("category has no tag with without".split())
# Class/id suffixes that only describe a position or a container, as in "ad-slot".
_CONTAINER_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container content form inner item"
    " items left link links list main message modal outer overlay panel posts primary right"
    " secondary section signup slot text thread top unit widget wrap wrapper".split()
)
# Keywords for secondary content, which can be longer than the article itself.
_SECONDARY_CONTENT_NAMES = frozenset("comment comments related replies".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Semantic zone of a block, as declared by the markup.
PLAIN, MAIN, ARTICLE = range(3)


@dataclass(slots=True, eq=False)
class _Region:
    """An element classified by its tag, role, class or id, excluding any nested regions.

    A boilerplate tag or role always excludes the element. A boilerplate class/id or a form only
    marks it as suspected boilerplate, because some pages wrap all of their content in one.
    """

    parent: "_Region | None" = None
    zone: int = PLAIN
    is_in_main: bool = False
    is_excluded: bool = False
    # The nearest suspected boilerplate region: either this region or an ancestor.
    suspect: "_Region | None" = None
    is_rival: bool = False
    prose: int = 0
    has_headline: bool = False

    def claim(self) -> float:
        """Return the main-content score: the text length, weighted by markup signals."""
        if self.is_rival:
            return self.prose / 1000
        markup_weight = 1 if self.zone == PLAIN else 1000 if self.has_headline else 20
        return self.prose * markup_weight / (5 if self.suspect else 1)


class _Block(NamedTuple):
    text: str
    region: _Region
    is_menu: bool


@dataclass(slots=True)
class _Element:
    tag: str
    region: _Region
    is_unseen: bool
    first_block: int
    # Hashes of the child nodes. An inline element shares its parent's list.
    content: list[bytes] = field(default_factory=list)
    # Hash of a block element's DOM path, such as /body[1]/div[3]/p[2].
    path: bytes = b""
    child_tags: dict[str, int] = field(default_factory=dict)

    def next_path(self, tag: str) -> bytes:
        position = self.child_tags[tag] = self.child_tags.get(tag, 0) + 1
        return xxh3_64_digest(self.path + f"/{tag}[{position}]".encode())


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self.subtrees: list[tuple[bytes, bytes, int, int]] = []
        self._open = [_Element("", _Region(), False, 0)]
        self._open_blocks = self._open[:]
        self._open_tags: Counter[str] = Counter()
        self._line: list[str] = []
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in _LINE_BREAK_TAGS and not self._open[-1].is_unseen:
                self._end_line()
            return
        is_block = tag in _BLOCK_TAGS
        if is_block and self._open[-1].tag not in _NON_CONTENT_TAGS:
            while self._open_blocks[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._open_blocks[-1].tag)
        parent, attributes = self._open[-1], dict(attrs)
        region = _resolve_region(tag, attributes, parent.region)
        is_hidden = (
            parent.is_unseen
            or tag in _NON_CONTENT_TAGS
            or bool(attrs)
            and _is_hidden(attributes)
        )
        if is_block:
            if not is_hidden:
                self._end_line()
            path = self._open_blocks[-1].next_path(tag)
            element = _Element(tag, region, is_hidden, len(self.blocks), path=path)
            self._open_blocks.append(element)
        else:
            element = _Element(tag, region, is_hidden, len(self.blocks), parent.content)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        inline = self._open[-1].region
        block = self._open_blocks[-1].region
        is_boilerplate = (
            inline.suspect is not block.suspect
            or inline.is_excluded > block.is_excluded
        )
        if not (self._open[-1].is_unseen or is_boilerplate):
            self._line.append(data)
            self._only_links &= self._open_tags["a"] > 0 or not data.strip(
                " \t\r\n|·•/>»-"
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers parse "<![" as the start of a comment, whereas the base class may raise.
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._end_element()
        self._end_line()

    def _end_element(self) -> str:
        element = self._open[-1]
        if element is self._open_blocks[-1]:
            if not element.is_unseen:
                self._end_line()
            self._open_blocks.pop()
            if element.content:
                digest = xxh3_64_digest(
                    b"".join([element.tag.encode(), *element.content])
                )
                self._open_blocks[-1].content.append(digest)
                span = element.first_block, len(self.blocks) - 1
                self.subtrees.append((digest, element.path, *span))
        self._open_tags[element.tag] -= 1
        return self._open.pop().tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._line).split()):
            parent = self._open_blocks[-1]
            is_menu = self._only_links and parent.region.zone == PLAIN
            self.blocks.append(_Block(text, parent.region, is_menu))
            parent.region.prose += 0 if is_menu else len(text)
            parent.region.has_headline |= parent.tag == "h1" and not self._only_links
            parent.content.append(xxh3_64_digest(text.encode()))
        self._line, self._only_links = [], True


def parse_page(html: str) -> dict:
    """Parse a page into ordered text ``blocks`` and hashed ``subtrees`` with their block ranges.

    A block is ``None`` if the markup places it outside the main content: in boilerplate such as a
    menu or footer, or outside the element that the page declares as its article. A subtree is
    ``declared`` if it contains any of that article. Every other subtree has a second hash,
    ``placed``, which also covers its DOM path, and a ``parity``: the XOR of its block hashes,
    which can be XORed out of ``page_parity``. Unclosed and unmatched tags are tolerated.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    blocks, is_declared = _select_main_blocks(parser.blocks)
    declared_prefix_sum, prefix_xor = [0], [0]
    for text in blocks:
        declared_prefix_sum.append(
            declared_prefix_sum[-1] + (is_declared and text is not None)
        )
        text_hash = _digest_to_long(xxh3_64_digest(text.encode())) if text else 0
        prefix_xor.append(prefix_xor[-1] ^ text_hash)
    subtrees = []
    for digest, path, first, last in parser.subtrees:
        has_declared = declared_prefix_sum[last + 1] > declared_prefix_sum[first]
        positional_hash = (
            None if has_declared else _digest_to_long(xxh3_64_digest(path + digest))
        )
        parity = None if has_declared else prefix_xor[last + 1] ^ prefix_xor[first]
        subtrees.append(
            (
                _digest_to_long(digest),
                first,
                last,
                has_declared,
                positional_hash,
                parity,
            )
        )
    return {"blocks": blocks, "subtrees": subtrees, "page_parity": prefix_xor[-1]}


def _digest_to_long(digest: bytes) -> int:
    return int.from_bytes(digest, "big", signed=True)


def _select_main_blocks(blocks: list[_Block]) -> tuple[list[str | None], bool]:
    """Return block texts (``None`` for boilerplate) and whether the page declares its main content.

    The highest-scoring region is main content regardless of its class or id, and its ancestors are
    no longer treated as suspected boilerplate. Other regions are kept if they are neither excluded
    nor suspected, and their semantic markup is at least as strong as that region's.
    """
    regions = dict.fromkeys(
        block.region for block in blocks if not block.region.is_excluded
    )
    is_declared = any(region.zone > PLAIN and not region.suspect for region in regions)
    candidates = [
        r for r in regions if not (is_declared and r.suspect and r.zone == PLAIN)
    ]
    best = max(candidates, key=_Region.claim, default=_Region())
    trusted_regions, region = {None}, best
    while region:
        trusted_regions.add(region)
        region = region.parent
    main_regions = {
        region
        for region in regions
        if region.suspect in trusted_regions
        and region.zone >= best.zone
        and region.is_in_main >= best.is_in_main
    }
    texts = [
        text if region in main_regions and not is_menu else None
        for text, region, is_menu in blocks
    ]
    return texts, best.zone > PLAIN


def _resolve_region(
    tag: str, attributes: dict[str, str | None], parent: _Region
) -> _Region:
    """Return a new region if the element's markup defines one, otherwise ``parent``."""
    if parent.is_excluded or tag in ("html", "body"):
        return parent
    role = attributes.get("role")
    keywords = _extract_class_keywords(attributes) if attributes else ()
    if "main" in (tag, role):
        return _Region(parent, max(parent.zone, MAIN), is_in_main=True)
    is_outside_article = parent.zone != ARTICLE
    is_page_header = is_outside_article and tag == "header"
    if is_page_header or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return _Region(parent, is_excluded=True)
    has_boilerplate_name = (
        not _BOILERPLATE_NAMES.isdisjoint(keywords)
        or is_outside_article
        and "header" in keywords
    )
    is_suspect = has_boilerplate_name or "form" in (tag, role)
    is_article = "article" in (tag, role)
    if not (is_suspect or is_article):
        return parent
    region = _Region(parent, ARTICLE if is_article else parent.zone, parent.is_in_main)
    region.suspect = region if is_suspect else parent.suspect
    region.has_headline = parent.has_headline and not is_article
    region.is_rival = parent.is_rival or not _SECONDARY_CONTENT_NAMES.isdisjoint(
        keywords
    )
    return region


def _extract_class_keywords(attributes: dict[str, str | None]) -> set[str]:
    """Return the last significant token of each class name and id: "price" for "share-price"."""
    keywords = set()
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        tokens = [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
        if tokens and tokens[0] not in _MODIFIER_NAMES:
            keywords.update(
                [token for token in tokens if token not in _CONTAINER_NAMES][-1:]
            )
    return keywords


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style
