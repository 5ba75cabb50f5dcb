"""Parse possibly malformed HTML into a tree of text blocks.

Inline markup is flattened into the text. Elements identified as boilerplate by their tag, role,
class or id are removed.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

MAX_DEPTH = 100

# HTML elements by layout category, and those implicitly closed when a sibling starts.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = HEADINGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
IMPLICITLY_CLOSED_BY = {
    "p": BLOCKS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, and keywords in a role, class or id, that mark an element as boilerplate.
BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form header iframe menu nav noscript object select
    svg template video""".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_PAGE_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_OVERLONG_REFERENCE = re.compile(r"&#\d{32,};?")


@dataclass(slots=True, eq=False)
class Node:
    """A block element with its children, or a leaf with one block of ``text``."""

    tag: str
    name: str = ""
    furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    all_links: bool = False
    tags_below: frozenset[str] = frozenset()
    classes: str = ""


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    depth: int
    muted: bool


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, str]:
    """Return an element's first class or id (without digits), boilerplate flag and classes."""
    if not attributes:
        return "", tag in BOILERPLATE_TAGS, ""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = (
        []
        if tag in HEADINGS
        else re.findall(r"[a-z]+", _PAGE_MODIFIER_CLASS.sub("", names))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        is_hidden or tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)
    )
    return (
        re.sub(r"\d+", "", "".join(names.split()[:1])),
        is_boilerplate,
        values.get("class", ""),
    )


class _TreeBuilder:
    def __init__(self):
        self.stack = [_OpenElement("", Node("body"), 0, False)]
        self.n_open = Counter()
        self.run = []
        self.all_links = True

    def text(self, text: str) -> None:
        if not self.stack[-1].muted:
            self.run.append(html.unescape(text))
            self.all_links &= self.n_open["a"] > 0 or not any(map(str.isalnum, text))

    def end_run(self) -> None:
        if text := " ".join("".join(self.run).split()):
            self.stack[-1].block.children.append(
                Node("", text=text, all_links=self.all_links)
            )
        self.run, self.all_links = [], True

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.end_run()
            while tag in IMPLICITLY_CLOSED_BY.get(self.stack[-1].block.tag, ()):
                self.end(self.stack[-1].block.tag)
        if tag == "br":
            self.run.append(" ")
        if tag in VOID or tag not in BLOCKS and tag != "a" and attributes.endswith("/"):
            return
        _, block, depth, skip_text = self.stack[-1]
        name, is_boilerplate, classes = _classify_element(tag, attributes)
        if tag in BLOCKS and depth < MAX_DEPTH:
            block.children.append(Node(tag, name, is_boilerplate, classes=classes))
            self.stack.append(
                _OpenElement(tag, block.children[-1], depth + 1, skip_text)
            )
        else:
            self.stack.append(
                _OpenElement(tag, block, depth, skip_text or is_boilerplate)
            )
        self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "p":
            self.end_run()
        target_open_count = self.n_open[tag] - 1
        while self.n_open[tag] > target_open_count >= 0:
            if self.stack[-1].tag in BLOCKS:
                self.end_run()
            self.n_open[self.stack.pop().tag] -= 1


def _prune_tree(node: Node, in_article: bool) -> None:
    """Remove empty blocks and boilerplate, and collapse text-only blocks into leaves.

    An element that wraps the whole article, such as a page-wide form, is not treated as
    boilerplate. Headings in an article's own header are preserved.
    """
    retained = []
    for child in node.children:
        if child.children:
            _prune_tree(child, in_article or child.tag == "article")
        wraps_article = {
            "h1",
            "p",
        } <= child.tags_below and child.tag not in BOILERPLATE_TAGS - {"form"}
        if not child.furniture or wraps_article or "main" in child.tags_below:
            retained.append(child)
        elif in_article and (child.tag == "header" or "header" in child.name):
            retained += (
                grandchild
                for grandchild in child.children
                if grandchild.tag in HEADINGS
            )
    node.children = [child for child in retained if child.text or child.children]
    node.tags_below = frozenset(
        {node.tag}.union(*(child.tags_below for child in node.children))
    )
    if len(node.children) == 1 and not node.children[0].tag:
        text_node = node.children.pop()
        node.text, node.all_links = text_node.text, text_node.all_links


def parse_blocks(page: str) -> Node:
    """Parse a page into a block tree, decoding character references and collapsing whitespace.

    Missing end tags are inferred and unmatched ones are ignored. Elements nested deeper than
    ``MAX_DEPTH`` are flattened, but their text blocks are preserved.
    """
    builder = _TreeBuilder()
    leading_text, *parts = _MARKUP.split(
        _OVERLONG_REFERENCE.sub("\ufffd", page.removeprefix("\ufeff"))
    )
    builder.text(leading_text)
    for closing_slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if tag and (tag := tag.lower()) not in ("html", "head", "body"):
            if closing_slash:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
        if text:
            builder.text(text)
    builder.end_run()
    _prune_tree(root := builder.stack[0].block, in_article=False)
    return root
