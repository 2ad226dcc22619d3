"""HTML parsing and element lookup for a single page. Attributes and text are decoded lazily."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from html import unescape
from itertools import chain

# HTML void elements, which cannot have children.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)                                                    # comment
      | (?i:(script|style)(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)) # script or style, with its content
      | (/?[A-Za-z][^\s/>]*+)({_TAG_BODY_PATTERN})>                               # start or end tag
      | [A-Za-z!?/][^>]*+>?                                                 # declaration, or a tag that was cut off
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:\A|["']|\s[^\s=]*)/\Z""", re.ASCII)


class Page:
    """A parsed HTML page with elements indexed in document order; element 0 is the document root.

    An end tag closes the innermost open element with the same name, along with its unclosed descendants.
    Unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        parts = _TOKEN_PATTERN.split(html)
        self._text_after = parts[0::4]
        self._inside_tag = tag_bodies = ["", *parts[3::4]]
        self._end = end = [len(tag_bodies)] * len(tag_bodies)
        self.parent = parent = [0] * len(tag_bodies)
        self._by_tag = by_tag = defaultdict(list)
        self._selected = {}
        self._attributes = {}

        tags = [""] + [tag and tag.lower() for tag in parts[2::4]]
        open_count = defaultdict(int)
        innermost = 0
        for index, tag in enumerate(tags):
            if not tag:
                continue
            if tag[0] != "/":
                by_tag[tag].append(index)
                parent[index] = innermost
                if tag in _VOID_TAGS or (
                    tag_bodies[index][-1:] == "/"
                    and _SELF_CLOSING_PATTERN.search(tag_bodies[index])
                ):
                    end[index] = index
                else:
                    open_count[tag] += 1
                    innermost = index
            elif open_count[target_tag := tag[1:]]:
                closed_tag = None
                while closed_tag != target_tag:
                    closed_tag = tags[innermost]
                    open_count[closed_tag] -= 1
                    end[innermost] = index
                    innermost = parent[innermost]

    def attributes(self, element: int) -> dict[str, str]:
        """Return an element's attributes keyed by lowercase name, keeping the last value of any duplicate."""
        tag_body = self._inside_tag[element]
        if tag_body not in self._attributes:
            matches = _ATTRIBUTE_PATTERN.findall(tag_body)
            self._attributes[tag_body] = {
                name.lower(): unescape(a or b or c) for name, a, b, c in matches
            }
        return self._attributes[tag_body]

    def pieces(self, element: int) -> list[str]:
        """Return all descendant text nodes of an element."""
        return [
            unescape(node)
            for node in self._text_after[element : self._end[element]]
            if node
        ]

    def text(self, element: int) -> str:
        """Concatenate an element's text nodes. HTML entities are never decoded across node boundaries."""
        raw_text = "".join(self._text_after[element : self._end[element]])
        return "".join(self.pieces(element)) if "&" in raw_text else raw_text

    def every(self, ancestor: int, selector: str) -> list[int]:
        """Return descendants matching a selector like ``tr``, ``.wide`` or ``tr.odd.wide``, in document order."""
        matches = self._select(selector)
        return matches[
            bisect_right(matches, ancestor) : bisect_left(matches, self._end[ancestor])
        ]

    def first(self, ancestor: int, selector: str) -> int | None:
        """Return the first descendant matching the selector, or None."""
        matches = self._select(selector)
        index = bisect_right(matches, ancestor)
        return (
            matches[index]
            if index < len(matches) and matches[index] < self._end[ancestor]
            else None
        )

    def _select(self, selector: str) -> list[int]:
        if selector not in self._selected:
            tag, *classes = selector.split(".")
            elements = (
                self._by_tag[tag.lower()]
                if tag
                else sorted(chain.from_iterable(self._by_tag.values()))
            )
            for class_name in classes:
                elements = [
                    element
                    for element in elements
                    if class_name in (tag_body := self._inside_tag[element])
                    or "&" in tag_body
                    if class_name in self.attributes(element).get("class", "").split()
                ]
            self._selected[selector] = elements
        return self._selected[selector]
