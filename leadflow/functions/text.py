"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s only covers ASCII unless the Unicode flag is on; (?U) adds no-break space and friends.
_WS_RUN = r"(?U)\s+"
# The same characters, one by one: trimming by a list takes far less time than a pattern that is tried at every place.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Vietnamese letters with diacritics and their plain ASCII base letter, for accent-free ids.
_ACCENTED = (
    "àáạảãâầấậẩẫăằắặẳẵ" "èéẹẻẽêềếệểễ" "ìíịỉĩ" "òóọỏõôồốộổỗơờớợởỡ" "ùúụủũưừứựửữ" "ỳýỵỷỹ" "đ"
)
_PLAIN = (
    "aaaaaaaaaaaaaaaaa" "eeeeeeeeeee" "iiiii" "ooooooooooooooooo" "uuuuuuuuuuu" "yyyyy" "d"
)


def collapse_ws(c: Column) -> Column:
    """Collapse every run of Unicode white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(c, _WS_RUN, " "))


def blank(c: Column) -> Column:
    """True when the value is null or only white space."""
    return c.isNull() | (utrim(c) == F.lit(""))


def not_blank(c: Column) -> Column:
    return ~blank(c)


def label_key(c: Column) -> Column:
    """Lookup key of a typed label: white space collapsed, trimmed, upper case; null is ''."""
    return F.upper(collapse_ws(F.coalesce(c, F.lit(""))))


def name_key(c: Column) -> Column:
    """Matching key of a person's name: lower case, white space collapsed; blank is null."""
    k = F.lower(collapse_ws(c))
    return F.when(k != F.lit(""), k)


def slug(c: Column) -> Column:
    """Accent-free id: lower case, diacritics removed, other runs as '_', ends stripped."""
    # Decomposed letters carry their diacritics as marks of their own.
    s = F.translate(F.regexp_replace(F.lower(c), r"\p{M}+", ""), _ACCENTED, _PLAIN)
    s = F.regexp_replace(s, r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def utrim(c: Column) -> Column:
    """Trim Unicode white space (no-break space, tabs) from both ends."""
    return F.trim(c, F.lit(WHITE_SPACE))
