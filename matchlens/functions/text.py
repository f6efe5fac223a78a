"""String expressions for names as providers deliver them."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode (and Python's str.isspace) counts as white
# space: tab, no-break space, ideographic space and the rest.  Spark's trim
# removes only the ASCII space, so names are stripped with this set.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def strip_outer_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    Comparing with the whole set is slow, so only texts are trimmed whose first
    or last character may be white space by its code point.
    """
    c = F.col(col) if isinstance(col, str) else col

    def may_be_space(code: Column) -> Column:
        return ~code.between(0x21, 0x84) & ~code.between(0xA1, 0x167F)

    edges = may_be_space(F.ascii(c)) | may_be_space(F.ascii(F.substr(c, F.lit(-1))))
    return F.when(edges, F.btrim(c, F.lit(UNICODE_WHITESPACE))).otherwise(c)


def has_outer_whitespace(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c != strip_outer_whitespace(c)


def percent_decode(col: Column | str) -> Column:
    """Decode %XX escapes as UTF-8, keeping '+' as a plus sign.

    ``url_decode`` follows form encoding and turns '+' into a space, so a
    literal plus is escaped first.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
