"""Expressions for website keys, URL normalization and link resolution (RFC 3986, section 5.2)."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterloom.functions.text import trim_and_lower, strip

_URL_COMPONENTS = (
    r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*+:)?(//[^/?#]*+)?([^?#]*+)([^#]*+)(.*+)"
)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_LAST_TWO_HEXTETS = rf"(?:{_HEXTET}:{_HEXTET}|{_OCTET}(?:\.{_OCTET}){{3}})"
# Patterns allowed after "::" when at most 0, 1, ... 7 groups precede it.
_IPV6_TAILS = [
    f"(?:{_HEXTET}:){{{n}}}{_LAST_TWO_HEXTETS}" for n in range(5, -1, -1)
] + [_HEXTET, ""]
_IPV6 = "|".join(
    [f"(?:{_HEXTET}:){{6}}{_LAST_TWO_HEXTETS}", f"::{_IPV6_TAILS[0]}"]
    + [f"(?::|(?:{_HEXTET}:){{1,{n}}}):{_IPV6_TAILS[n]}" for n in range(1, 8)]
)
_VALID_AUTHORITY = rf"\A[^\[\]]*+(?:\[(?:{_IPV6})(?:%[^\[\]%]+)?\][^\[\]]*+)?\z"


class Address(NamedTuple):
    """URL components. Each includes its delimiter, so an empty string means the component is absent."""

    scheme: Column
    authority: Column
    path: Column
    query: Column
    fragment: Column

    @classmethod
    def of(cls, components_col: str) -> "Address":
        """Build an ``Address`` from an array column produced by ``split_url``."""
        return cls(*(F.col(components_col)[index] for index in range(len(cls._fields))))


def is_crawlable(website_col: str = "website") -> Column:
    """Return whether a website is crawlable, meaning it contains ``http`` anywhere. Never null."""
    return F.col(website_col).isNotNull() & F.col(website_col).contains("http")


def site_key(website: Column | str = "website") -> Column:
    """Strip surrounding whitespace and trailing slashes so that variants of a website share one key."""
    return F.regexp_replace(strip(website), r"/++\z", "")


def strip_fragment(url: Column | str) -> Column:
    """Remove the URL fragment, which is not sent to the server."""
    return F.substring_index(url, "#", 1)


def normalize_url(url: Column | str) -> Column:
    """Trim and lowercase a URL, and remove its fragment, HTTP(S) scheme and trailing slashes."""
    return F.regexp_replace(
        trim_and_lower(strip_fragment(url)), r"\Ahttps?://|/++\z", ""
    )


def split_url(url: Column | str) -> Column:
    """Split a URL into its five components, after removing the characters that browsers ignore."""
    cleaned = F.regexp_replace(url, r"\A[\x00-\x20]++|[\t\r\n]", "")
    return F.split(
        F.regexp_replace(cleaned, _URL_COMPONENTS, "$1\n$2\n$3\n$4\n$5"), "\n"
    )


def resolve_url(base: Address, link: Address) -> Address:
    """Resolve ``link`` against ``base``. The resulting path may still contain dot segments."""
    use_link_scheme = _has_different_scheme(base, link)
    use_link_path = has_own_path(base, link)
    use_link_authority = use_link_scheme | (link.authority != "")
    base_dir = F.when((base.path == "") & (base.authority != ""), "/").otherwise(
        F.regexp_extract(base.path, r"(?s)\A.*/", 0)
    )
    path = (
        F.when(~use_link_path, base.path)
        .when(use_link_authority | link.path.startswith("/"), link.path)
        .otherwise(F.concat(base_dir, link.path))
    )
    return Address(
        scheme=F.when(use_link_scheme, link.scheme).otherwise(base.scheme),
        authority=F.when(use_link_authority, link.authority).otherwise(base.authority),
        path=path,
        query=F.when(use_link_path | (link.query != ""), link.query).otherwise(
            base.query
        ),
        fragment=link.fragment,
    )


def has_own_path(base: Address, link: Address) -> Column:
    """Return whether a link sets its own path; if not, it inherits the base path, dot segments included."""
    return (
        _has_different_scheme(base, link) | (link.authority != "") | (link.path != "")
    )


def remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*+\z", ""))
            .otherwise(F.concat_ws("/", acc, segment))
        )

    terminated_path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    resolved_path = F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    return F.when(path.startswith("/") & path.contains("/."), resolved_path).otherwise(
        path
    )


def is_valid_authority(authority: Column) -> Column:
    """Return whether square brackets in an authority, if present, enclose a valid IPv6 address."""
    return authority.rlike(_VALID_AUTHORITY)


def _has_different_scheme(base: Address, link: Address) -> Column:
    return (link.scheme != "") & (F.lower(link.scheme) != F.lower(base.scheme))
