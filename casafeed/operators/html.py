"""One parse pass over stored HTML pages, run on the executors.

Each page is tokenized once: plain markup by a pattern that reads a text and its
tag at a time, and all from the first other markup on by the standard library's
html.parser, which gives the same events but takes longer. A small element stack
supplies what that tokenizer lacks: void elements, the implied
end of an open <p> when a block starts, and of an open <li> when the next one
starts. Comments, scripts and styles add no text and no elements.

The text of an element is its descendant text nodes, entities decoded, each
stripped of white space, empty ones dropped, joined with no separator.

The pass returns plain strings and arrays; every later step is a native Spark
expression over them. This module imports only the standard library and
PySpark because it is shipped to Python workers by value.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Start tags that close an open <p> in button scope.
P_CLOSERS = frozenset(
    """address article aside blockquote center details dialog dir div dl fieldset
    figcaption figure footer header hgroup main menu nav ol p search section summary
    ul h1 h2 h3 h4 h5 h6 pre listing form table hr xmp li dd dt plaintext""".split()
)
# Elements that bound the search for an open <p>.
BUTTON_SCOPE = frozenset(
    "button applet caption html table td th marquee object template".split()
)
# Elements that bound the search for an open <li>: special elements other than address, div, p.
LI_STOPPERS = frozenset(
    """applet area article aside base basefont bgsound blockquote body br button caption
    center col colgroup dd details dir dl dt embed fieldset figcaption figure footer form
    frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input keygen
    link listing main marquee menu meta nav noembed noframes noscript object ol param
    plaintext pre script search section select source style summary table tbody td
    template textarea tfoot th thead title tr track ul wbr xmp""".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))
# Elements whose content html.parser reads as text or as markup, depending on its release.
TEXT_TAGS = frozenset("iframe noembed noframes noscript plaintext textarea title xmp".split())

# Text up to a tag, and the tag: </name>, or <name> with attributes in double quotes that hold no references.
PLAIN_TAG = re.compile(r'''([^<]*+)<(?:/([a-z][a-z0-9]*+)|([a-z][a-z0-9]*+)((?:[ \t\n\r\f]++[a-z][a-z0-9-]*+="[^"&]*+")*+))>''')
PLAIN_ATTRIBUTE = re.compile(r'''([a-z][a-z0-9-]*+)="([^"]*+)"''')
# Text up to a comment or document type, and that.
PLAIN_COMMENT = re.compile(r"([^<]*+)<!(?:--(?!-?>)(?:[^-]|-(?!-))*+--|(?:DOCTYPE|doctype) [^<>]*+)>")
# What is left of an element without markup in it, after its start tag.
PLAIN_RAW = re.compile(r"(?:[^<]|<(?!!--|/\s*(?i:script|style)))*+</(script|style)>")
PLAIN_TITLE = re.compile(r"[^<]*+</title>")


class _Buf:
    """Text pieces of one captured element; compared by identity."""

    __slots__ = ("parts",)

    def __init__(self):
        self.parts = []

    def text(self):
        return "".join(self.parts)


class _Node:
    __slots__ = ("tag", "buffers", "item", "features", "location")

    def __init__(self, tag):
        self.tag = tag
        self.buffers = []
        self.item = None
        self.features = False
        self.location = False


class PageWalker(HTMLParser):
    """Collects element texts for the class tokens it is configured with.

    first_classes: text of the first element carrying each token.
    item_class, link_class: every item element, with the href state of its
        first descendant <a> carrying link_class.
    container_class, child_tag: text of the first container and of its
        descendant child_tag elements.
    group_class, member_tag: text of every member_tag element inside any
        element carrying group_class.
    """

    def __init__(self, first_classes=(), item_class=None, link_class=None,
                 container_class=None, child_tag=None, group_class=None, member_tag=None):
        super().__init__(convert_charrefs=True)
        self.first_classes = tuple(first_classes)
        self.item_class = item_class
        self.link_class = link_class
        self.container_class = container_class
        self.child_tag = child_tag
        self.group_class = group_class
        self.member_tag = member_tag
        self.stack = []
        self.open = {}  # indexes in the stack of the open elements of each tag
        self.p_bounds = []  # indexes of the open elements that bound the search for a <p>, and for an <li>
        self.li_bounds = []
        self.active = []
        self.pending = []
        self.raw_depth = 0
        self.firsts = [None] * len(self.first_classes)
        self.items = []
        self.searching = []
        self.container = None
        self.children = None
        self.in_container = 0
        self.in_group = 0
        self.members = []

    def read(self, html):
        """Read a whole page."""
        at = self._read_plain(html)
        self.feed(html[at:])
        self.close()
        self._flush()
        self._pop_to(0)

    def _read_plain(self, html):
        """Read plain markup up to the first other markup, and return where that starts."""
        at = 0
        while True:
            found = PLAIN_TAG.match(html, at)
            if found is None:
                found = PLAIN_COMMENT.match(html, at)
                if found is None:
                    return at
                if self.active:
                    self.handle_data(unescape(found[1]))
                    self._flush()
                at = found.end()
                continue
            text, end, start, attrs = found.groups()
            after = found.end()
            if start in RAW_TEXT_TAGS:
                rest = PLAIN_RAW.match(html, after)
                if rest is None or rest[1] != start:
                    return at
                after, end = rest.end(), start
            elif start in TEXT_TAGS and not (start == "title" and PLAIN_TITLE.match(html, after)):
                return at
            if text and self.active:
                self.pending.append(unescape(text))
            if start:
                self.handle_starttag(start, PLAIN_ATTRIBUTE.findall(attrs) if attrs else ())
            if end:
                self.handle_endtag(end)
            at = after

    # text nodes -----------------------------------------------------------
    def handle_data(self, data):
        self.pending.append(data)

    def _flush(self):
        if not self.pending:
            return
        text = "".join(self.pending).strip()
        self.pending = []
        if text and not self.raw_depth:
            for buf in self.active:
                buf.parts.append(text)

    # elements ------------------------------------------------------------
    def _pop_to(self, index):
        while len(self.stack) > index:
            node = self.stack.pop()
            self.open[node.tag].pop()
            for bounds in (self.p_bounds, self.li_bounds):
                if bounds and bounds[-1] == len(self.stack):
                    bounds.pop()
            self._close(node)

    def _push(self, node):
        index = len(self.stack)
        self.open.setdefault(node.tag, []).append(index)
        if node.tag in BUTTON_SCOPE:
            self.p_bounds.append(index)
        if node.tag in LI_STOPPERS:
            self.li_bounds.append(index)
        self.stack.append(node)

    def _close(self, node):
        for buf in node.buffers:
            self.active.remove(buf)
        if node.tag in RAW_TEXT_TAGS:
            self.raw_depth -= 1
        if node.item is not None and node.item in self.searching:
            self.searching.remove(node.item)
        if node.features:
            self.in_group -= 1
        if node.location:
            self.in_container -= 1

    def _implied_ends(self, tag):
        if tag in P_CLOSERS:
            self._end_within("p", self.p_bounds)
        if tag == "li":
            self._end_within("li", self.li_bounds)

    def _end_within(self, tag, bounds):
        """End the innermost open element of tag, unless a bounding element was opened in it."""
        found = self.open.get(tag)
        if found and (not bounds or found[-1] > bounds[-1]):
            self._pop_to(found[-1])

    def _capture(self, node):
        buf = _Buf()
        node.buffers.append(buf)
        self.active.append(buf)
        return buf

    def handle_starttag(self, tag, attrs):
        self._flush()
        if self.raw_depth:
            return
        self._implied_ends(tag)
        node = _Node(tag)
        classes = ()
        has_href = False
        href = None
        for name, value in attrs:
            if name == "class" and classes == ():
                classes = (value or "").split()
            elif name == "href" and not has_href:
                has_href = True
                href = value if value is not None else ""
        # Roles as a descendant come first, so an element is never its own descendant.
        if tag == "a" and self.searching and self.link_class in classes:
            for item in self.searching:
                if has_href:
                    item[1] = "ok"
                    item[2] = href
                else:
                    item[1] = "no_href"
            self.searching = []
        if self.in_container and tag == self.child_tag:
            self.children.append(self._capture(node))
        if self.in_group and tag == self.member_tag:
            self.members.append(self._capture(node))
        if classes:
            for i, token in enumerate(self.first_classes):
                if self.firsts[i] is None and token in classes:
                    self.firsts[i] = self._capture(node)
            if self.item_class is not None and self.item_class in classes:
                item = [self._capture(node), "no_card", None]
                node.item = item
                self.items.append(item)
                self.searching.append(item)
            if self.container is None and self.container_class in classes:
                self.container = self._capture(node)
                self.children = []
                node.location = True
                self.in_container += 1
            if self.group_class is not None and self.group_class in classes:
                node.features = True
                self.in_group += 1
        if tag in RAW_TEXT_TAGS:
            self.raw_depth += 1
        if tag in VOID_TAGS:
            self._close(node)
        else:
            self._push(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and not self.raw_depth:
            self.handle_endtag(tag)
        elif tag in RAW_TEXT_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        if self.open.get(tag):
            self._pop_to(self.open[tag][-1])

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def parse_marked_section(self, i, report=1):
        """Sections that the tokenizer does not know are comments up to the next '>'."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)


def _text(buf):
    return None if buf is None else buf.text()


def walk_detail(html, first_classes, container_class, child_tag, group_class, member_tag):
    """(firsts, container_text, container_children, members) of one detail page."""
    w = PageWalker(first_classes=first_classes, container_class=container_class,
                   child_tag=child_tag, group_class=group_class, member_tag=member_tag)
    w.read(html)
    children = None if w.children is None else [b.text() for b in w.children]
    return ([_text(b) for b in w.firsts], _text(w.container), children,
            [b.text() for b in w.members])


def walk_index(html, item_class, link_class):
    """List of (text, link_state, href) for every item element of one index page."""
    w = PageWalker(item_class=item_class, link_class=link_class)
    w.read(html)
    return [(buf.text(), state, href) for buf, state, href in w.items]


DETAIL_FIELDS = T.StructType(
    [
        T.StructField("firsts", T.ArrayType(T.StringType(), True), False),
        T.StructField("container_text", T.StringType(), True),
        T.StructField("container_children", T.ArrayType(T.StringType(), False), True),
        T.StructField("members", T.ArrayType(T.StringType(), False), False),
    ]
)

INDEX_ITEM = T.StructType(
    [
        T.StructField("text", T.StringType(), False),
        T.StructField("link_state", T.StringType(), False),
        T.StructField("href", T.StringType(), True),
    ]
)
INDEX_FIELDS = T.StructType([T.StructField("items", T.ArrayType(INDEX_ITEM, False), False)])


def _map_pages(df: DataFrame, html_col: str, fields: T.StructType, parse_one) -> DataFrame:
    """Replace html_col by the parsed fields, keeping every other column.

    Plain rows go to Python about a hundred at a time. An Arrow batch holds up to
    10,000 pages, and each worker keeps two of them.
    """
    keep = [c for c in df.columns if c != html_col]
    parse = F.udf(lambda h: None if h is None else parse_one(h), fields, useArrow=False)
    # Spark repeats deterministic functions where several later steps use their result.
    parsed = df.select(*keep, parse.asNondeterministic()(html_col).alias("_fields"))
    return parsed.select(*keep, "_fields.*")


def parse_detail_pages(df: DataFrame, first_classes, container_class, child_tag,
                       group_class, member_tag, html_col: str = "html") -> DataFrame:
    """Detail pages with html replaced by firsts, container_text, container_children, members."""
    first_classes = tuple(first_classes)

    def one(h):
        return walk_detail(h, first_classes, container_class, child_tag, group_class, member_tag)

    return _map_pages(df, html_col, DETAIL_FIELDS, one)


def parse_index_pages(df: DataFrame, item_class, link_class, html_col: str = "html") -> DataFrame:
    """Index pages with html replaced by items: array<struct<text, link_state, href>>."""

    def one(h):
        return (walk_index(h, item_class, link_class),)

    return _map_pages(df, html_col, INDEX_FIELDS, one)


# Ship this module to Python workers with the functions that use it, so the
# package need not be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
