"""Text predicates over user names and edit summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An IPv4 address: four dot-separated decimal numbers from 0 to 255.
_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_PATTERN = f"^{_OCTET}(\\.{_OCTET}){{3}}\\z"

# An IPv6 address: eight hex groups, or fewer with one '::' shortening.
_H = "[0-9A-Fa-f]{1,4}"
IPV6_PATTERN = (
    "^("
    f"({_H}:){{7}}{_H}"
    f"|({_H}:){{1,7}}:"
    f"|({_H}:){{1,6}}:{_H}"
    f"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    f"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    f"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    f"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    f"|{_H}:(:{_H}){{1,6}}"
    f"|:((:{_H}){{1,7}}|:)"
    ")\\z"
)

# Edit summaries that the wiki software writes for reverts and undos.
REVERT_PREFIXES = ("reverted edits by", "undid revision")
REVERT_PATTERN = "^\\s*(?i:" + "|".join(REVERT_PREFIXES) + ")"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ip_address(name: Column | str) -> Column:
    """True when the whole name is an IPv4 or IPv6 address (anonymous editor)."""
    n = _col(name)
    return n.rlike(IPV4_PATTERN) | n.rlike(IPV6_PATTERN)


def is_revert_comment(comment: Column | str) -> Column:
    """True when the summary starts, after white space, with a revert phrase (ASCII case ignored).

    A NULL summary is not a revert.
    """
    return F.coalesce(_col(comment).rlike(REVERT_PATTERN), F.lit(False))
