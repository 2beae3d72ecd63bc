"""A forgiving element tree over the standard library's ``html.parser``.

Spark's ``xpath_*`` functions need well-formed XML and throw on ordinary HTML
(an unclosed ``<br>``, ``</p>`` inside a script).  This small tree keeps
document order, decodes entities, keeps text untrimmed and survives unclosed
tags, which is all the extraction rules need.  It runs inside the HTML stage,
one page at a time, on an executor.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block elements whose start closes an open <p>, as browsers do.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "index")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent
        # On the document node: elements by tag name, in document order.
        self.index: dict[str, list[Node]] | None = None

    # -- attributes -------------------------------------------------------
    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def has_class_prefix(self, prefix: str) -> bool:
        return any(c.startswith(prefix) for c in self.classes())

    # -- traversal --------------------------------------------------------
    def elements(self):
        """Descendant elements in document order (self excluded)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def text_pieces(self):
        """Descendant text nodes in document order."""
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                yield item
            else:
                stack.extend(reversed(item.children))

    def text(self) -> str:
        """All descendant text, entities decoded, untrimmed."""
        return "".join(self.text_pieces())

    def matches(self, tag: str | None, prefix: str | None = None) -> bool:
        return (tag is None or self.tag == tag) and (prefix is None or self.has_class_prefix(prefix))

    def _candidates(self, tag: str | None):
        if self.index is not None and tag is not None:
            return self.index.get(tag, ())
        return self.elements()

    def find(self, tag: str | None, prefix: str | None = None, pred=None) -> "Node | None":
        for node in self._candidates(tag):
            if node.matches(tag, prefix) and (pred is None or pred(node)):
                return node
        return None

    def find_all(self, tag: str | None, prefix: str | None = None, pred=None) -> list["Node"]:
        return [
            n for n in self._candidates(tag) if n.matches(tag, prefix) and (pred is None or pred(n))
        ]

    def child_elements(self) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node)]

    def has_ancestor(self, tag: str, prefix: str) -> bool:
        node = self.parent
        while node is not None:
            if node.matches(tag, prefix):
                return True
            node = node.parent
        return False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.root.index = {}
        self.stack = [self.root]

    def _close_to(self, index: int) -> None:
        del self.stack[index:]

    def _open_index(self, tag: str, stop: frozenset[str] = frozenset()) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in stop:
                break
        return -1

    def handle_starttag(self, tag, attrs):
        # Implied end tags for the elements pages commonly leave open.
        if tag == "li":
            i = self._open_index("li", frozenset({"ul", "ol"}))
            if i > 0:
                self._close_to(i)
        elif tag in ("td", "th"):
            i = max(self._open_index("td", frozenset({"tr", "table"})),
                    self._open_index("th", frozenset({"tr", "table"})))
            if i > 0:
                self._close_to(i)
        elif tag == "tr":
            i = self._open_index("tr", frozenset({"table"}))
            if i > 0:
                self._close_to(i)
        if tag in CLOSES_P:
            i = self._open_index("p", frozenset({"button", "table", "td", "th", "li"}))
            if i > 0:
                self._close_to(i)
        parent = self.stack[-1]
        node = Node(tag, dict(attrs), parent)
        parent.children.append(node)
        self.root.index.setdefault(tag, []).append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        parent = self.stack[-1]
        node = Node(tag, dict(attrs), parent)
        parent.children.append(node)
        self.root.index.setdefault(tag, []).append(node)

    def handle_endtag(self, tag):
        i = self._open_index(tag)
        if i > 0:
            self._close_to(i)

    def handle_data(self, data):
        # The parser may hand over one text in pieces, such as around a bare "<".
        children = self.stack[-1].children
        if data and children and isinstance(children[-1], str):
            children[-1] += data
        elif data:
            children.append(data)


def parse(html: str) -> Node:
    """Parse a page into a tree rooted at a ``#document`` node."""
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except (AssertionError, ValueError):
        # The tree built so far is kept: a page cut mid-tag still yields its prefix.
        pass
    return builder.root
