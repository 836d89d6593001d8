"""Forgiving HTML tree building and element selection for stored web pages.

Pages in a crawl are rarely well-formed: paragraphs are left open, bodies are
cut off mid-tag and scripts carry markup-like strings.  This module builds a
small element tree with the standard library's ``html.parser`` under the same
rules a lenient scraper uses, so that selections agree with what such a
scraper sees:

* void elements close at once; no other end tag is ever implied;
* an end tag closes back to the nearest open element of that name, and a
  stray end tag (nothing of that name open) is ignored;
* whatever is still open at the end of input is closed there;
* a text node made only of ASCII whitespace collapses to one newline (if it
  holds one) or one space, except inside ``pre`` and ``textarea``;
* text inside ``script``, ``style``, ``template``, ``rt`` and ``rp`` is not
  element text, and comments or declarations end a text node without adding
  to it;
* a marked section of an unknown kind (``<![x[...``) is a comment up to the
  next ``>``.

Most markup needs none of that leniency.  A page whose tags are all well-formed
is split at its tags, and each distinct tag is read once for many pages; any
other page goes through ``html.parser`` whole.  Both give the same tree.

The functions here are plain Python over one page.  They run inside Arrow
batch tasks (``mapInArrow``); Spark distributes the pages.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Elements that never have content and close as soon as they open.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source "
    "track wbr basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose text is not part of the text of the elements around them.
HIDDEN_TEXT_ELEMENTS = frozenset(("script", "style", "template", "rt", "rp"))
# Elements inside which whitespace-only text is kept as it is.
PRESERVE_WHITESPACE_ELEMENTS = frozenset(("pre", "textarea"))
# The characters that count as whitespace when collapsing blank text nodes.
_ASCII_BLANKS = " \n\t\x0c\r"
# Character references with more digits than Python may be set to read as a number.
_LONG_REFERENCE = re.compile("&#([0-9]{640,})")
# Start tags, end tags and doctypes, without their brackets, that every parser reads alike.
_PLAIN_START = re.compile(r"""[a-zA-Z][a-zA-Z0-9-]*(?:[ \t\n\r\f]+[a-zA-Z_:][a-zA-Z0-9_:.-]*(?:="[^"]*"|='[^']*')?)*[ \t\n\r\f]*/?""")
# Its name, and one attribute: name and value in either kind of quotes.
_TAG_NAME = re.compile("[a-zA-Z][a-zA-Z0-9-]*")
_ATTRIBUTE = re.compile(r"""[ \t\n\r\f]+([a-zA-Z_:][a-zA-Z0-9_:.-]*)(?:="([^"]*)"|='([^']*)')?""")
_PLAIN_END = re.compile("/[a-zA-Z][a-zA-Z0-9-]*")
_DOCTYPE = re.compile("!doctype .*", re.I | re.S)
# Elements whose content is, or may be, read by other rules than markup.
_RAW_ELEMENTS = frozenset(("script", "style", "title", "iframe"))
_UNUSUAL_ELEMENTS = frozenset("template rt rp pre textarea xmp noembed noframes plaintext".split())
# Distinct tags that are remembered at a time.
_KNOWN_TAGS = 10_000


class Element:
    """One element of the tree: tag name, attributes, class tokens, children.

    Children are ``Element`` objects or ``str`` text nodes, in document order.
    """

    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag: str, attrs: dict[str, str], classes: list[str] | None = None):
        self.tag = tag
        self.attrs = attrs
        self.classes = classes
        self.children: list = []

    def iter_elements(self):
        """Yield every descendant element in document (pre-)order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                if node.children:
                    stack.extend(reversed(node.children))

    def text(self) -> str:
        """All descendant text joined with no separator."""
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0]
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.children:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack = [self.root]
        self.open_counts: dict[str, int] = {}
        self.pending: list[str] = []
        self.hidden = 0
        self.preserve = 0

    # text -----------------------------------------------------------------
    def _flush(self):
        if not self.pending:
            return
        data = "".join(self.pending)
        self.pending = []
        if self.hidden:
            return
        if not self.preserve and not data.strip(_ASCII_BLANKS):
            data = "\n" if "\n" in data else " "
        self.stack[-1].children.append(data)

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()
        if data.startswith("CDATA[") and not self.hidden:
            self.stack[-1].children.append(data[6:])

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # raised for unknown kinds, before anything is handled
            return self.parse_bogus_comment(i)

    # elements -------------------------------------------------------------
    def _push(self, tag, attrs):
        self._flush()
        values = {}
        for key, value in attrs:
            values[key] = "" if value is None else value
        cls = values.get("class")
        el = Element(tag, values, None if cls is None else cls.split())
        self.stack[-1].children.append(el)
        self.stack.append(el)
        self.open_counts[tag] = self.open_counts.get(tag, 0) + 1
        if tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden += 1
        if tag in PRESERVE_WHITESPACE_ELEMENTS:
            self.preserve += 1

    def _pop(self):
        el = self.stack.pop()
        self.open_counts[el.tag] -= 1
        if el.tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden -= 1
        if el.tag in PRESERVE_WHITESPACE_ELEMENTS:
            self.preserve -= 1

    def _close(self, tag):
        self._flush()
        if not self.open_counts.get(tag):
            return
        while len(self.stack) > 1:
            top = self.stack[-1].tag
            self._pop()
            if top == tag:
                break

    def handle_starttag(self, tag, attrs):
        self._push(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._close(tag)

    def handle_startendtag(self, tag, attrs):
        self._push(tag, attrs)
        self._close(tag)

    def handle_endtag(self, tag):
        self._close(tag)


def _shortened(reference: re.Match) -> str:
    """The same character: eight digits without leading zeros are already beyond all characters."""
    return "&#" + (reference[1].lstrip("0")[:8] or "0")


def _read_tag(tag: str) -> tuple | None:
    """Name, attributes, class tokens and kind of a plain tag; None for one that needs the lenient parser."""
    if _PLAIN_END.fullmatch(tag):
        return tag[1:].lower(), None, None, "end"
    if _DOCTYPE.fullmatch(tag):
        return tag, None, None, "none"
    if not _PLAIN_START.fullmatch(tag):
        return None
    if "&" in tag:
        el = _parse_leniently(f"<{tag}>").children[0]
    else:
        name = _TAG_NAME.match(tag)
        attrs = {a[1].lower(): a[2] or a[3] or "" for a in _ATTRIBUTE.finditer(tag, name.end())}
        el = Element(name[0].lower(), attrs, attrs["class"].split() if "class" in attrs else None)
    if el.tag in _UNUSUAL_ELEMENTS or el.tag in _RAW_ELEMENTS and tag.endswith("/"):
        return None
    kind = "raw" if el.tag in _RAW_ELEMENTS else "empty" if el.tag in VOID_ELEMENTS or tag.endswith("/") else "start"
    return el.tag, el.attrs, el.classes, kind


def _parse_plainly(text: str, known: dict, wanted=None) -> Element | None:
    """The tree of a page of plain tags only, or None; ``known`` remembers tags between pages.

    With ``wanted``, which tells of a name and class tokens whether such elements are looked for, the
    tree has only those. What is in others belongs to the wanted element around them, so texts stay whole.
    """
    root = Element("[document]", {})
    # Names of the open elements, and for each where its content goes.
    names, places = [root.tag], [root.children]
    place = root.children
    unread = None if wanted is None else root.children
    pieces = iter(text.split("<"))
    data = next(pieces)
    while True:
        if data and place is not unread:
            if "&" in data:
                data = unescape(data)
            if not data.strip(_ASCII_BLANKS):
                data = "\n" if "\n" in data else " "
            place.append(data)
        piece = next(pieces, None)
        if piece is None:
            return root
        tag, closed, data = piece.partition(">")
        read = known.get(tag)
        if read is None:
            if piece.startswith("!--"):
                while "-->" not in piece:
                    more = next(pieces, None)
                    if more is None:
                        return None
                    piece += "<" + more
                comment, _, data = piece[3:].partition("-->")
                if "--" in comment or comment.startswith((">", "->")) or "-->" not in piece[3:]:
                    return None
                continue
            read = _read_tag(tag) if closed else None
            if read is None:
                return None
            if len(known) >= _KNOWN_TAGS:
                known.clear()
            name, attrs, classes, kind = read
            read = known[tag] = name, attrs, classes, kind, attrs is not None and (wanted is None or wanted(name, classes))
        elif not closed:
            return None
        name, attrs, classes, kind, kept = read
        if kind == "end":
            if names[-1] == name:
                names.pop()
                places.pop()
            elif name in names:
                while names.pop() != name:
                    places.pop()
                places.pop()
            place = places[-1]
            continue
        if kind == "none":
            continue
        content = place
        if kept:
            el = Element(name, attrs, classes)
            place.append(el)
            content = el.children
        if kind == "start":
            names.append(name)
            places.append(content)
            place = content
        elif kind == "raw":
            inside, end = data, f"/{name}>"
            for piece in pieces:
                if piece.startswith(end):
                    break
                if name not in HIDDEN_TEXT_ELEMENTS or piece.startswith("!--") or piece[1:].lstrip().lower().startswith(name):
                    return None
            else:
                return None
            if name == "title" and inside:
                inside = unescape(inside)
                content.append(inside if inside.strip(_ASCII_BLANKS) else "\n" if "\n" in inside else " ")
            elif name == "iframe" and inside:
                return None
            data = piece[len(end) :]


def _parse_leniently(text: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(text)
    builder.close()
    builder._flush()
    return builder.root


def parse_html(text: str | None, known: dict | None = None, wanted=None) -> Element:
    """Build the element tree of one whole page, whatever its text.

    A caller with many pages passes the same dict as ``known`` each time, so that tags they share
    are read once. An error isn't caught: a tree of only the page's start would pass for the page.
    A caller that looks only for some elements says which by ``wanted`` (see ``wanted_by``), the same
    for all pages; others, and text outside of wanted ones, may then be missing from the tree.
    """
    text = text or ""
    if "&#" in text:
        text = _LONG_REFERENCE.sub(_shortened, text)
    return _parse_plainly(text, {} if known is None else known, wanted) or _parse_leniently(text)


# selection ----------------------------------------------------------------


def class_matches(classes: list[str] | None, wanted) -> bool:
    """Class rule of a selector.

    ``wanted`` is ``None`` (any element), a string or a compiled regex.  A
    string matches when it equals one class token or the whole token list
    joined by single spaces, so a one-word class matches any token and a
    multi-word class must equal the full class list in order.  A regex is
    searched (not anchored) in each token and in the joined list.
    """
    if wanted is None:
        return True
    if classes is None:
        return False
    if isinstance(wanted, str):
        if wanted in classes:
            return True
        return " ".join(classes) == wanted
    for token in classes:
        if wanted.search(token):
            return True
    return bool(wanted.search(" ".join(classes)))


def compile_class(cls: str | None, regex: bool = False):
    """Turn a selector's class text into the form ``class_matches`` takes."""
    if cls is None:
        return None
    return re.compile(cls) if regex else cls


def wanted_by(selectors):
    """Whether a name and class tokens match any of ``selectors``, (tag, class rule) pairs."""
    return lambda name, classes: any(name == tag and class_matches(classes, rule) for tag, rule in selectors)


def find_each(scope: Element, selectors: tuple, known: dict) -> list[list[Element]]:
    """Descendants of ``scope`` that match each of ``selectors``, (tag, class rule) pairs, in document order.

    The tree is walked once. ``known`` remembers what tags and class texts match, for the same selectors.
    """
    found = [[] for _ in selectors]
    stack = scope.children[::-1]
    while stack:
        el = stack.pop()
        if isinstance(el, str):
            continue
        if el.children:
            stack += el.children[::-1]
        key = el.tag, el.attrs.get("class")
        matches = known.get(key)
        if matches is None:
            if len(known) >= _KNOWN_TAGS:
                known.clear()
            matches = known[key] = [i for i, (tag, wanted) in enumerate(selectors) if el.tag == tag and class_matches(el.classes, wanted)]
        for i in matches:
            found[i].append(el)
    return found


def find_all(scope: Element, tag: str, wanted):
    """Descendants of ``scope`` with this tag and class rule, in document order."""
    for el in scope.iter_elements():
        if el.tag == tag and class_matches(el.classes, wanted):
            yield el


def find_first(scope: Element, tag: str, wanted) -> Element | None:
    for el in find_all(scope, tag, wanted):
        return el
    return None
