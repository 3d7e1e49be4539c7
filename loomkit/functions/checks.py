"""Record checks: blankness and e-mail address shape."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a blank field may consist of: space, tab, newline, carriage
# return, NUL and vertical tab.
BLANK_PATTERN = "^[ \\t\\n\\r\\x00\\x0B]*\\z"

# One '@', a local part without whitespace, and a domain of two or more
# dot-separated labels made of ASCII letters, digits and hyphens.
EMAIL_PATTERN = "^[^@\\s]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+\\z"


def is_blank(value: Column) -> Column:
    """True when the value is missing or holds only blank characters."""
    return value.isNull() | value.rlike(BLANK_PATTERN)


def is_valid_email(value: Column) -> Column:
    """True when the value has the shape of an e-mail address; never NULL."""
    return F.coalesce(value.rlike(EMAIL_PATTERN), F.lit(False))


def rule_errors(rules: list[tuple[Column, str]]) -> Column:
    """The messages of all failed rules, in the given order.  Each rule is a
    ``(failed, message)`` pair; the result is never NULL."""
    return F.array_compact(F.array(*[F.when(failed, F.lit(msg)) for failed, msg in rules]))
