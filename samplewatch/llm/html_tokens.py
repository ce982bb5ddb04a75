"""Tokenize HTML pages for template inference.

A token is the start or end of a block element, or a block of text. Its key includes a hash of its DOM
path, so the same tag or text under a different path is a different token. Inline markup, comments,
scripts and styles produce no tokens.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# Token kinds. Kinds >= ELEMENT start an element, and kinds >= BOX can contain an article.
# A BOX is an unnamed div or table cell, so its siblings may have any role.
TEXT, END, ELEMENT, HEADLINE, BOX, CONTAINER, MAIN, ARTICLE = range(8)

# Tags grouped by how their text content is treated.
_SKIPPED_TAGS = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object|video|audio|canvas"
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre figcaption caption address".split()
)
_LIST_TAGS = frozenset(
    "ul ol li dl dt dd table thead tbody tfoot tr th figure details summary hgroup".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form fieldset menu dialog".split()
)
_TAG_KINDS = {
    **dict.fromkeys(_PROSE_TAGS | _LIST_TAGS | _BOILERPLATE_TAGS, ELEMENT),
    **dict.fromkeys(["div", "section", "td", "center"], CONTAINER),
    "h1": HEADLINE,
    "main": MAIN,
    "article": ARTICLE,
}
_INLINE_CONTAINER_TAGS = frozenset("span a small ins label".split())
# Maps a start tag to the open elements it implicitly closes, since HTML makes their end tags optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that identify an article, the main content area, or boilerplate.
_ARTICLE_WORDS = frozenset("article post entry story".split())
_MAIN_WORDS = frozenset("main content".split())
_MASTHEAD_WORDS = frozenset("header masthead topbar logo banner".split())
_BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search footer contentinfo copyright
    sidebar aside complementary widget related recommended share sharing social tags
    notice alert cookie cookies consent gdpr popup modal dialog newsletter subscribe signup login
    ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo
    comment comments reply replies respond discussion
    """.split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Unclosed markup matches to the end of the page, which also keeps matching linear-time.
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_SKIPPED_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|[!?][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Numeric part of a class or id that is likely to vary between pages, as in "post-123".
_SERIAL_NUMBER = {
    "class": re.compile(r"[-_]\d{3,}"),
    "id": re.compile(r"[-_]\d+|\d{3,}"),
}
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Boilerplate confidence levels. _HINTED is cleared if the page's article starts inside the element.
_NOT, _HINTED, _SURELY = range(3)


@dataclass
class Page:
    """A tokenized page. ``prose`` is each text token's non-link character count, or 0 for boilerplate."""

    keys: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    prose: list[int] = field(default_factory=list)
    texts: dict[int, str] = field(default_factory=dict)


def tokenize(markup: str) -> Page:
    """Tokenize any string as HTML. Start and end tokens are always balanced, under a single root container."""
    tokenizer = _PageTokenizer()
    parts = _MARKUP.split(markup.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    tokenizer.read_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            tokenizer.end(tag.lower())
        elif tag:
            tokenizer.start(tag.lower(), attributes)
        if text:
            tokenizer.read_text(text)
    tokenizer.close("")
    return tokenizer.page


class _PageTokenizer:
    def __init__(self) -> None:
        self.page = Page([0], [CONTAINER], [0])
        self._tags = [""]
        self._paths = [0]
        self._furniture = [_NOT]
        self._open = Counter()
        self._pieces: list[str] = []
        self._unlinked = 0
        self._in_link = self._after_break = False
        # Tag of the open inline boilerplate element, pushed again for each nested element with the same tag.
        self._muted_by: list[str] = []

    def read_text(self, text: str) -> None:
        if not self._muted_by:
            self._pieces.append(text := html.unescape(text))
            if visible_length := len(text.strip(" \t\r\n\xa0|·")):
                self._after_break = False
                self._unlinked += 0 if self._in_link else visible_length

    def start(self, tag: str, attributes: str) -> None:
        if tag in _TAG_KINDS:
            self._end_block()
            while self._tags[-1] == "p" or self._tags[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(self._tags[-1])
            self._start_element(tag, _parse_attributes(attributes))
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _INLINE_CONTAINER_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if (
                tag in self._muted_by[-1:]
                or not self._muted_by
                and self._judge(tag, _parse_attributes(attributes))
            ):
                self._muted_by.append(tag)

    def end(self, tag: str) -> None:
        if self._open[tag]:
            self.close(tag)
        elif tag == "p":
            self._end_block()
        self._in_link &= tag != "a"
        if tag in self._muted_by[-1:]:
            self._muted_by.pop()

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        self._end_block()
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._tags.pop()
            self._open[closed_tag] -= 1
            self._furniture.pop()
            self._add(_extend_path_hash(self._paths.pop(), "</>"), END)

    def _start_element(self, tag: str, attributes: dict[str, str]) -> None:
        if self._furniture[-1] == _HINTED and (
            tag in ("h1", "main") or attributes.get("role") == "main"
        ):
            self._furniture = [_NOT] * len(self._furniture)
        boilerplate_level = max(self._furniture[-1], self._judge(tag, attributes))
        path_hash = _extend_path_hash(
            self._paths[-1], f"<{tag} {_role_name(attributes)}>"
        )
        self._add(
            path_hash,
            (
                ELEMENT
                if boilerplate_level == _SURELY
                else _classify_element(tag, attributes)
            ),
        )
        self._tags.append(tag)
        self._paths.append(path_hash)
        self._furniture.append(boilerplate_level)
        self._open[tag] += 1

    def _judge(self, tag: str, attributes: dict[str, str]) -> int:
        """Return the boilerplate level of an element's own markup. Headers inside an article count as content."""
        if not attributes and tag not in _BOILERPLATE_TAGS:
            return _NOT
        words = _name_words(attributes)
        if "hidden" in attributes or _INVISIBLE_STYLE.search(
            attributes.get("style", "")
        ):
            return _SURELY
        if tag == "header" or "header" in words:
            return _NOT if self._open["article"] or self._open["main"] else _SURELY
        if tag in _BOILERPLATE_TAGS and tag != "form" or words & _MASTHEAD_WORDS:
            return _SURELY
        return _HINTED if tag == "form" or words & _BOILERPLATE_WORDS else _NOT

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            is_menu = not self._unlinked and self._tags[-1] not in _PROSE_TAGS
            self.page.texts[len(self.page.keys)] = text
            prose_length = (
                0 if self._furniture[-1] or is_menu else max(self._unlinked, 1)
            )
            self._add(
                _extend_path_hash(self._paths[-1], f" {text}"), TEXT, prose_length
            )
        self._pieces, self._unlinked, self._after_break, self._muted_by = (
            [],
            0,
            False,
            [],
        )

    def _add(self, key: int, kind: int, prose_length: int = 0) -> None:
        self.page.keys.append(key)
        self.page.kinds.append(kind)
        self.page.prose.append(prose_length)


def _extend_path_hash(path_hash: int, segment: str) -> int:
    return xxh3_64_intdigest(segment.encode(), path_hash) >> 1


def _classify_element(tag: str, attributes: dict[str, str]) -> int:
    if _TAG_KINDS[tag] != CONTAINER:
        return _TAG_KINDS[tag]
    words = _name_words(attributes)
    if not words and tag != "section":
        return BOX
    return (
        ARTICLE
        if words & _ARTICLE_WORDS
        else MAIN if words & _MAIN_WORDS else CONTAINER
    )


def _role_name(attributes: dict[str, str]) -> str:
    """Return the first class, or else the id, without serial numbers. Later classes tend to vary between pages."""
    for attribute, serial_regex in _SERIAL_NUMBER.items():
        if names := attributes.get(attribute, "").split():
            return serial_regex.sub("", names[0])
    return ""


def _name_words(attributes: dict[str, str]) -> set[str]:
    return {
        word.lower()
        for name in ("class", "id", "role")
        for word in _NAME_PART.findall(attributes.get(name, ""))
    }


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse an attribute string, keeping only the attributes used to classify elements."""
    pairs = (
        ((name.lower(), "".join(value)) for name, *value in _ATTRIBUTE.findall(text))
        if text
        else ()
    )
    return {
        name: value
        for name, value in pairs
        if name in ("class", "id", "role", "style", "hidden")
    }
