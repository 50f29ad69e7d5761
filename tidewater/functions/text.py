"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's ``str.strip`` sees it: ASCII controls
# TAB to CR, the information separators U+001C to U+001F, SPACE, NEL,
# NO-BREAK SPACE, OGHAM SPACE MARK, the U+2000 to U+200A spaces, LINE and
# PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and
# IDEOGRAPHIC SPACE.  ``trim`` alone removes only the ASCII space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode white space at both ends (a linear trim, no regex)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c.cast("string"), F.lit(WHITE_SPACE))


def normalize_text(col: Column | str) -> Column:
    """Strip Unicode white space at both ends and lower-case; null stays null."""
    return F.lower(strip_unicode(col))
