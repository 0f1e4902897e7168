"""Extract visible text and links from HTML pages.

Text visibility depends on the enclosing open elements, which SQL expressions cannot track. Instead,
Arrow UDFs tokenize each page with one regex and maintain a stack of open elements in a single loop.
The regex never backtracks, and the parser accepts any input without raising.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from html import unescape
from itertools import accumulate, zip_longest

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

# Elements that are dropped with their contents.
HIDDEN_ELEMENTS = frozenset(("script", "style", "nav", "footer", "iframe"))
# Elements that HTML defines as having no contents and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_LINK_SCHEMA = (
    StructType()
    .add("href", "string")
    .add("anchor", "string")
    .add("at", "integer")
    .add("size", "integer")
)
_PAGE_SCHEMA = (
    StructType()
    .add("text", "string")
    .add("links", ArrayType(_LINK_SCHEMA))
    .add("shared_text", "binary")
)

_TAG_BODY_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?[^>=]*+)*+"""
_RAW_TEXT_PATTERN = rf"(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)>.*?"
_MARKUP = re.compile(
    rf"""<(?:
        (?i:script{_RAW_TEXT_PATTERN}(?:</\s*+script\s*+>|\Z) | style{_RAW_TEXT_PATTERN}(?:</\s*+style\s*+>|\Z))
      | (/?[A-Za-z][^\s/>]*+)(?:>|({_TAG_BODY_PATTERN})>?)
      | !--.*?(?:--\s*+>|\Z)
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def read_page(html: str, with_links: bool = True) -> tuple[str, list[tuple], bytes]:
    """Parse a page into its normalized text, visible links and a text buffer shared by nested links.

    An end tag closes every element opened since its start tag; an unmatched end tag is ignored.
    Unclosed links therefore nest, and their total anchor text grows quadratically with page size.
    To avoid this, a link that contains other links stores a byte offset and length into the shared
    buffer instead of its own anchor text.
    """
    tokens = iter(_MARKUP.split(html))
    text_nodes = [_decode_entities(next(tokens))]
    # Stack of expected end tags, their counts, and the depth of the outermost open hidden element.
    end_tag_stack = []
    end_tag_counts = defaultdict(int)
    hidden_depth = 0
    links, open_links = [], []
    for tag, attributes, text in zip(tokens, tokens, tokens):
        if not tag or (tag := tag.lower()) in VOID_ELEMENTS:
            pass
        elif tag[0] != "/":
            self_closing = (
                attributes and attributes[-1] == "/" and _is_self_closing(attributes)
            )
            if not self_closing:
                end_tag_stack.append(end_tag := "/" + tag)
                end_tag_counts[end_tag] += 1
                if tag in HIDDEN_ELEMENTS and not hidden_depth:
                    hidden_depth = len(end_tag_stack)
            if tag == "a" and attributes and with_links and not hidden_depth:
                links.append(
                    [
                        _extract_href(attributes),
                        len(text_nodes),
                        0 if self_closing else None,
                    ]
                )
                if not self_closing:
                    open_links.append((len(end_tag_stack), links[-1]))
        elif end_tag_counts[tag]:
            while (end_tag := end_tag_stack.pop()) != tag:
                end_tag_counts[end_tag] -= 1
            end_tag_counts[tag] -= 1
            if hidden_depth and hidden_depth > len(end_tag_stack):
                hidden_depth = 0
            while open_links and open_links[-1][0] > len(end_tag_stack):
                open_links.pop()[1][2] = len(text_nodes)
        if text and not hidden_depth:
            text_nodes.append(_decode_entities(text) if "&" in text else text)
    for _, link in open_links:
        link[2] = len(text_nodes)
    links = [link for link in links if link[0] is not None]
    return normalize_white_space(" ".join(filter(None, text_nodes))), *_build_link_rows(
        links, text_nodes
    )


def normalize_white_space(text: str) -> str:
    """Split on line breaks and double spaces, then join the trimmed non-empty parts with newlines."""
    return "\n".join(
        filter(None, map(str.strip, text.replace("  ", "\n").splitlines()))
    )


@F.arrow_udf(StringType())
def visible_text(html: pa.Array) -> pa.Array:
    """Return the visible text of each page, treating null as an empty page."""
    return _map_distinct_pages(
        html, lambda page: read_page(page, False)[0], StringType()
    )


@F.arrow_udf(_PAGE_SCHEMA)
def text_and_links(html: pa.Array) -> pa.Array:
    """Return the ``text``, ``links`` and ``shared_text`` of each page, treating null as an empty page."""
    return _map_distinct_pages(html, read_page, _PAGE_SCHEMA)


def _build_link_rows(
    links: list[list], text_nodes: list[str]
) -> tuple[list[tuple], bytes]:
    """Build a row from each link's href and text node range, plus the shared buffer if links nest."""
    rows, byte_offsets = [], None
    for (href, start, end), next_link in zip_longest(links, links[1:]):
        if next_link and next_link[1] < end:
            byte_offsets = byte_offsets or [
                0,
                *accumulate(len(node.encode()) for node in text_nodes),
            ]
            rows.append(
                (
                    href,
                    None,
                    byte_offsets[start],
                    byte_offsets[end] - byte_offsets[start],
                )
            )
        else:
            rows.append(
                (href, "".join(text_nodes[start:end]).strip().lower(), None, None)
            )
    return rows, "".join(text_nodes).encode() if byte_offsets else b""


def _map_distinct_pages(
    html: pa.Array, parse_fn: Callable, result_type: DataType
) -> pa.Array:
    pages = html.fill_null("").dictionary_encode()
    distinct_bodies = pages.dictionary.cast(pa.large_binary()).to_pylist()
    results = [parse_fn(body.decode(errors="replace")) for body in distinct_bodies]
    return pa.array(results, to_arrow_type(result_type)).take(pages.indices)


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are not valid code points anyway.
        return unescape(re.sub("&#[0-9]{100,}", "&#xFFFD", text))


def _extract_href(attributes: str) -> str | None:
    for name, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE.findall(attributes)
    ):
        if name.lower() == "href":
            return _decode_entities(double_quoted or single_quoted or unquoted)
    return None


def _is_self_closing(attributes: str) -> bool:
    """Return whether the trailing slash closes the tag rather than ending an unquoted attribute value."""
    return _ATTRIBUTE.sub(" ", attributes).endswith("/")
