"""Text and token expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The CJK Unified Ideographs kept by the Han filter: U+4E00 to U+9FA5.
HAN_RANGE = "一-龥"

# Java regexes with (?U) so that \s and \d are Unicode classes, as in Python.
_BLANK = r"(?U)^\s*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def han_only(text, char_class: str = HAN_RANGE) -> Column:
    """Delete every character outside ``char_class``; null text gives ''."""
    return F.regexp_replace(F.coalesce(_col(text), F.lit("")), f"[^{char_class}]", "")


def unicode_trim(s) -> Column:
    """Trim leading and trailing Unicode white space (tabs, CR, ideographic space...)."""
    return F.regexp_replace(_col(s), _EDGE_SPACE, "")


def is_blank(s) -> Column:
    """True for the empty string and strings of Unicode white space only."""
    return _col(s).rlike(_BLANK)


def drop_blank_tokens(tokens) -> Column:
    """Tokens without the blank ones, order and repeats kept."""
    return F.filter(_col(tokens), lambda t: ~is_blank(t))
