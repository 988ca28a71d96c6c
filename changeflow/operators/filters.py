"""Row filters of the analyses, as Column predicates.

All of them follow SQL three-valued logic: a NULL test result drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_human(bot: str = "bot") -> Column:
    """``bot = false``; rows with a NULL flag are not human."""
    return F.col(bot) == F.lit(False)


def is_bot(bot: str = "bot") -> Column:
    return F.col(bot) == F.lit(True)


def host_suffix(suffix: str = "wikipedia.org", column: str = "server_name") -> Column:
    """Case-sensitive suffix test with no dot required (``qzzwikipedia.org`` passes)."""
    return F.col(column).endswith(suffix)


def known_user(column: str = "user") -> Column:
    """A user name is present; the empty name passes."""
    return F.col(column).isNotNull()


def of_type(change_type: str, column: str = "type") -> Column:
    """Exact, case-sensitive change type."""
    return F.col(column) == F.lit(change_type)


def has_length(column: str = "length") -> Column:
    """The ``length`` struct is present (its parts may still be NULL)."""
    return F.col(column).isNotNull()


def size_delta(length: str = "length") -> Column:
    """Signed page-size change ``new - old`` in 64 bits; NULL if a part is NULL."""
    return F.col(f"{length}.new").cast("long") - F.col(f"{length}.old").cast("long")


def nonempty_payload(column: str = "data") -> Column:
    return F.length(F.col(column)) > 0
