"""Control characters used as temporary markers during text cleaning.

Later rules can shorten the text after a link is matched, so link offsets cannot be computed until
cleaning is complete. Until then, each link is encoded inline as::

    OPEN target ANCHOR anchor CLOSE

These characters are invalid in XML, so they never occur in dump pages.
"""

OPEN = "\x01"
ANCHOR = "\x02"
CLOSE = "\x03"

PLACEHOLDER = "\x04"
"""Temporary marker inserted by one rule and removed by a later one."""

INTERNAL = "\x05"
"""Represents the wiki's URL prefix at the start of a target."""

MARKERS = OPEN + ANCHOR + CLOSE + PLACEHOLDER + INTERNAL
