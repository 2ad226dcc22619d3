"""A minimal DOM tree built with the standard library's HTML parser."""

from html.parser import HTMLParser

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}


class Element:
    def __init__(self, tag, attrs, parent):
        self.tag, self.parent, self.children = tag, parent or self, []
        self.attrs = {name: value or "" for name, value in attrs}

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    def all(self, tag=None, *classes):
        elements = [
            node
            for node in self.walk()
            if isinstance(node, Element) and tag in (None, node.tag)
        ]
        return [
            node
            for node in elements
            if set(classes) <= set(node.attrs.get("class", "").split())
        ]

    def first(self, tag=None, *classes):
        return next(iter(self.all(tag, *classes)), None)

    @property
    def pieces(self):
        return [node for node in self.walk() if isinstance(node, str)]

    @property
    def text(self):
        return "".join(self.pieces)

    @property
    def hrefs(self):
        return [link.attrs["href"] for link in self.all("a") if "href" in link.attrs]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element(None, [], None)]
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        element = Element(tag, attrs, self.open[-1])
        self.open[-1].children.append(element)
        self.in_text = False
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        self.in_text = False
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_comment

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            siblings = self.open[-1].children
            siblings.append(siblings.pop() + data if self.in_text else data)
            self.in_text = True


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
