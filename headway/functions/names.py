"""Operator display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The word removed from dataset names to give the display name (case-sensitive).
SCHEDULE_WORD = "Schedule"

# White space stripped from both ends of a display name: every character Python's
# str.isspace() accepts (ASCII controls 09-0D and 1C-1F, space, NEL, no-break space,
# ogham space, the U+2000-U+200A spaces, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space). Written with
# \x{...} escapes, which both Java and RE2 regular expressions understand.
WHITE_SPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
OUTER_WHITE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def strip_white_space(col: Column) -> Column:
    """Remove white space at both ends; inner white space stays."""
    return F.regexp_replace(col, OUTER_WHITE_SPACE, "")


def clean_operator_name(col: str | Column) -> Column:
    """Display name: delete every 'Schedule', then strip outer white space.

    Removal is a plain, left-to-right, non-overlapping replacement anywhere in the
    string, so 'Birch Schedule Shuttle' becomes 'Birch  Shuttle' with two spaces.
    """
    c = F.col(col) if isinstance(col, str) else col
    return strip_white_space(F.replace(c, F.lit(SCHEDULE_WORD), F.lit("")))
