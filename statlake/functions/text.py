"""Column expressions for text cleaning, strict numbers, object keys and URLs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, LF, VT, FF, CR, space, next line,
# no-break space, ogham space mark, U+2000 to U+200A, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CHARS = "".join(chr(code) for code in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
))

# A decimal number as the series files write it: optional sign, digits with an
# optional decimal point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exact decimal type for sums of values rounded to six places.
DECIMAL_SCALE = 6
DECIMAL_TYPE = f"decimal(28,{DECIMAL_SCALE})"


def strip_ws(col: Column | str) -> Column:
    """Trim all Unicode white space at both ends; null stays null."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE_CHARS))


def _checked(text: Column, parsed: Column, what: str) -> Column:
    """``parsed`` when ``text`` is null or a number, otherwise fail the task."""
    message = F.concat(F.lit(f"unreadable {what}: '"), text, F.lit("'"))
    return (F.when(text.isNull(), parsed)
            .when(text.rlike(NUMBER_PATTERN), parsed)
            .otherwise(F.raise_error(message)))


def strict_double(col: Column | str, what: str = "value", trimmed: bool = False) -> Column:
    """Parse text as a double after trimming; any non-number fails the job.

    With ``trimmed``, the column is already trimmed (trim it once in an
    earlier projection when several expressions read it).
    """
    text = (F.col(col) if isinstance(col, str) else col) if trimmed else strip_ws(col)
    return _checked(text, text.cast("double"), what)


def strict_decimal(col: Column | str, what: str = "value", trimmed: bool = False) -> Column:
    """Parse text as an exact decimal rounded to six places after trimming; fail on junk."""
    text = (F.col(col) if isinstance(col, str) else col) if trimmed else strip_ws(col)
    return _checked(text, text.cast(DECIMAL_TYPE), what)


def nonblank(col: Column | str) -> Column:
    """True when the (already trimmed) text is neither null nor empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "")


def url_folder(base_url: Column | str) -> Column:
    """A directory's object folder: its URL without a leading ``https://`` and a trailing ``/``.

    ``http://`` stays, so that the two schemes of a host never share objects; a local file's folder
    is its path.
    """
    c = F.col(base_url) if isinstance(base_url, str) else base_url
    return F.regexp_replace(F.regexp_replace(c, "^(https://|file:/+)", ""), "/$", "")


def object_key(folder: Column, name: Column) -> Column:
    """``folder/name``; a null part gives a null key (``concat``, not ``concat_ws``)."""
    return F.concat(folder, F.lit("/"), name)


def unsafe_name_reason(name: Column | str) -> Column:
    """'escapes' for names that leave their folder, 'hidden' for ones readers skip."""
    n = F.col(name) if isinstance(name, str) else name
    escapes = (n.contains("/") | n.contains("\\") | n.isin("", ".", ".."))
    hidden = n.startswith(".") | n.startswith("_")
    return F.when(escapes, F.lit("escapes")).when(hidden, F.lit("hidden"))


def is_storable_name(name: Column | str) -> Column:
    """True when a name can be an object key below its folder."""
    n = F.col(name) if isinstance(name, str) else name
    return ~(n.contains("/") | n.contains("\\") | n.isin("", ".", ".."))


# In the order of escaping: the ampersand first, and last when reading back.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\n": "&#10;", "\r": "&#13;"}


def html_escape(col: Column) -> Column:
    """Escape ``&``, ``<``, ``>`` and line breaks for an HTML cell; null becomes ''."""
    text = F.coalesce(col.cast("string"), F.lit(""))
    for plain, escaped in HTML_ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def html_unescape(col: Column) -> Column:
    """Reverse :func:`html_escape`."""
    for plain, escaped in reversed(HTML_ESCAPES.items()):
        col = F.replace(col, F.lit(escaped), F.lit(plain))
    return col


def percent_encode(col: Column) -> Column:
    """RFC 3986 percent-encoding: letters, digits and ``-._~`` stay as they are.

    ``url_encode`` follows HTML form rules, so its ``+`` for space, bare ``*``
    and encoded ``~`` are put right afterwards.
    """
    encoded = F.url_encode(col)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def query_string_url(base: Column, params: Column) -> Column:
    """``base?k=v&...`` from an array of (key, value) structs; just ``base`` when empty."""
    pairs = F.transform(params, lambda p: F.concat(percent_encode(p["key"]), F.lit("="),
                                                   percent_encode(p["value"])))
    return F.when(F.size(params) > 0, F.concat(base, F.lit("?"), F.array_join(pairs, "&"))
                  ).otherwise(base)
