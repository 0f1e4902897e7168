"""Decode page bytes whose declared charset may be missing, wrong or only partly correct.

Unicode encodings are detected from the bytes. Any other charset except Windows-1252 must be
declared: there is no language detection, so undeclared Cyrillic or Shift JIS decodes as Windows-1252.
"""

import codecs
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

_DECODED_PAGE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("html", "charset", "evidence")]
)

# Check UTF-32 first, because the UTF-32-LE BOM starts with the UTF-16-LE BOM.
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF32_LE: "utf-32-le",
    codecs.BOM_UTF32_BE: "utf-32-be",
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
# Markup starts with ASCII, so match two ASCII characters as encoded in UTF-32 and UTF-16.
_WIDE_CHARSET_PREFIXES = {
    rb"(?:[\t-~]\0\0\0){2}": "utf-32-le",
    rb"(?:\0\0\0[\t-~]){2}": "utf-32-be",
    rb"(?:[\t-~]\0){2}": "utf-16-le",
    rb"(?:\0[\t-~]){2}": "utf-16-be",
}
_HEADER_CHARSET = re.compile(rb"""charset\s*+=\s*+["']?([\w.:-]++)""", re.IGNORECASE)
_META_CHARSET = re.compile(rb"<meta\s[^<>]*?" + _HEADER_CHARSET.pattern, re.IGNORECASE)
_NON_ASCII_RUN = re.compile(rb"([\x80-\xff]+)")

# Servers and editors declare these by default, so detection from the bytes is more reliable.
_DEFAULT_CHARSETS = ("utf-8", "ascii", "iso8859-1", "cp1252")
# A word's final accented letter plus closing punctuation, whose Windows-1252 bytes happen to be valid UTF-8.
_ACCENTED_WORD_ENDING = re.compile("[A-Za-z][ÉÊÍÓÔÚß][…’“”–—»\xa0]")


def decode_body(body: bytes, content_type: str | None = None) -> tuple[str, str, str]:
    """Return a page's text, charset and detection source: bom, bytes, header, meta or fallback."""
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return body.removeprefix(bom).decode(charset, "replace"), charset, "bom"
    utf8_text = _decode_or_none(body, "utf-8")
    # UTF-16 and ISO 2022 can also be valid UTF-8; NUL and escape bytes distinguish them.
    if utf8_text is not None and b"\x00" not in body and b"\x1b" not in body:
        return utf8_text, "utf-8", "bytes"
    declarations = {
        "header": _HEADER_CHARSET.search((content_type or "").encode()),
        "meta": _META_CHARSET.search(body),
    }
    for source, declaration in declarations.items():
        charset = declaration and _resolve_declared_charset(
            declaration[1].decode(), body
        )
        if charset and (text := _decode_or_none(body, charset)) is not None:
            return text, charset, source
    for prefix_pattern, charset in _WIDE_CHARSET_PREFIXES.items():
        if re.match(prefix_pattern, body):
            return body.decode(charset, "replace"), charset, "bytes"
    if utf8_text is not None:
        return utf8_text, "utf-8", "bytes"
    return *_decode_cp1252_or_mixed(body), "fallback"


def decode_body_column(body: str, content_type: str) -> Column:
    """Return ``decode_body`` as a struct of ``html``, ``charset`` and ``evidence``; null for a null body.

    Valid UTF-8, with or without a BOM, is decoded in the JVM. Only other bodies go to a Python UDF,
    because Spark's ``decode`` supports few charsets and fails the job on a malformed byte.
    """
    data = F.col(body)
    has_bom = F.startswith(data, F.lit(codecs.BOM_UTF8))
    has_nul_or_escape = F.contains(data, F.lit(b"\x00")) | F.contains(
        data, F.lit(b"\x1b")
    )
    is_utf8 = F.is_valid_utf8(data.cast("string")) & (has_bom | ~has_nul_or_escape)
    without_bom = F.when(
        has_bom, F.substr(data, F.lit(len(codecs.BOM_UTF8) + 1))
    ).otherwise(data)
    utf8_result = F.struct(
        without_bom.cast("string").alias("html"),
        F.lit("utf-8").alias("charset"),
        F.when(has_bom, "bom").otherwise("bytes").alias("evidence"),
    )
    # Spark evaluates a UDF for every row regardless of the branch, so pass null for UTF-8 rows.
    return F.when(is_utf8, utf8_result).otherwise(
        _decoded_in_python(F.when(~is_utf8, data), content_type)
    )


@F.arrow_udf(_DECODED_PAGE_SCHEMA)
def _decoded_in_python(body: pa.Array, content_type: pa.Array) -> pa.Array:
    pages = zip(body.to_pylist(), content_type.to_pylist())
    decoded = [
        None if data is None else decode_body(data, header) for data, header in pages
    ]
    return pa.array(decoded, to_arrow_type(_DECODED_PAGE_SCHEMA))


def _resolve_declared_charset(label: str, body: bytes) -> str | None:
    try:
        charset = codecs.lookup(label).name
    except LookupError:
        return None
    is_wide_without_nul = (
        charset.startswith(("utf-16", "utf-32")) and b"\x00" not in body
    )
    return None if charset in _DEFAULT_CHARSETS or is_wide_without_nul else charset


def _decode_cp1252_or_mixed(body: bytes) -> tuple[str, str]:
    """Decode as Windows-1252, except for non-ASCII runs that are embedded UTF-8."""
    chunks = _NON_ASCII_RUN.split(body)
    decoded_chunks = [chunk.decode("cp1252", "replace") for chunk in chunks]
    charset = "cp1252"
    for i in range(1, len(chunks), 2):
        utf8_text = _decode_or_none(chunks[i], "utf-8")
        if utf8_text and not _ACCENTED_WORD_ENDING.fullmatch(
            decoded_chunks[i - 1][-1:] + decoded_chunks[i]
        ):
            decoded_chunks[i], charset = utf8_text, "utf-8+cp1252"
    return "".join(decoded_chunks), charset


def _decode_or_none(data: bytes, charset: str) -> str | None:
    try:
        # Round-trip through UTF-8 to reject lone surrogates, which some codecs yield and tables cannot store.
        return data.decode(charset).encode().decode()
    except (UnicodeError, LookupError):
        return None
