"""Patterns of the contact-number and relay rules.

The rules read the raw text, headers included.  Java regexes get (?U) so
that \\s and \\d cover Unicode white space and digits, as Python's do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# QQ contact number, loose form: two q/Q, optional spaces, ASCII colon, digits.
QQ_LOOSE = r"(?U)[qQ][qQ]\s*:\s*\d+"
# QQ contact number, strict form: q/Q q/Q ':' digit, adjacent.
QQ_STRICT = r"(?U)[qQ][qQ]:\d"
# Relay address as written in Received headers, brackets kept, no range check.
RELAY_IP = r"(?U)\(\[\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\]\)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def qq_loose(text) -> Column:
    """1 if the text carries a QQ number by the loose pattern, else 0 (null text: 0)."""
    return F.coalesce(_col(text).rlike(QQ_LOOSE), F.lit(False)).cast("int")


def qq_strict(text) -> Column:
    """1 if the text carries a QQ number by the strict pattern, else 0 (null text: 0)."""
    return F.coalesce(_col(text).rlike(QQ_STRICT), F.lit(False)).cast("int")


def relay_ip(text) -> Column:
    """First bracketed relay address of the text, or null."""
    return F.regexp_substr(_col(text), F.lit(RELAY_IP))
