"""Text cleaning and normalization."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    try_element_at,
    when,
)

from starwright.functions.columns import ColumnLike, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only plain spaces."""
    return btrim(as_column(text), lit(WHITE_SPACE))


def empty_to_null(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(as_column(text), lit(""))


def is_blank(text: ColumnLike) -> Column:
    """Check whether text is null, empty or only whitespace. The result is never null."""
    return strip(null_to_empty(text)) == ""


def tidy(text: ColumnLike) -> Column:
    """Trim text and collapse each run of whitespace to a single space. Return null if blank."""
    # The pattern skips single plain spaces, by far the most common case, to avoid unnecessary replacements.
    return empty_to_null(
        trim(regexp_replace(as_column(text), r"(?U)\s\s+|[\s&&[^ ]]", " "))
    )


def title_case(text: ColumnLike) -> Column:
    """Uppercase letters at the start or after any non-letter and lowercase the rest, e.g. ``O'Neil-Díaz``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each word and removed afterwards.
    """
    spaced = regexp_replace(as_column(text), r"(\P{L})(?=\p{L})", "$1 ")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def map_codes(
    text: ColumnLike, mapping: Mapping[str, str], default: Column | None = None
) -> Column:
    """Look up text in ``mapping``, ignoring case. Unmapped values return ``default``, or null if none is given."""
    map_literals = [
        lit(item)
        for raw_value, code in mapping.items()
        for item in (raw_value.lower(), code)
    ]
    code = try_element_at(create_map(*map_literals), lower(as_column(text)))
    return code if default is None else coalesce(code, default)


def canonical_uuid(text: ColumnLike) -> Column:
    """Normalize a UUID, with or without braces and hyphens, to lowercase hyphenated form. Return null if invalid."""
    hex_digits = lower(replace(btrim(as_column(text), lit("{}")), lit("-")))
    hyphenated = regexp_replace(
        hex_digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return when(hex_digits.rlike(r"^[0-9a-f]{32}\z"), hyphenated)
