"""HTML tag categories and helpers for text extraction."""

import re

# Block-level elements, which delimit a block of text.
BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul
    """.split())

# Empty elements that produce a line break.
BREAK_TAGS = frozenset(["br", "hr"])

# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is not rendered as body text.
NON_CONTENT_TAGS = frozenset("""
    audio button canvas datalist iframe noscript object script select style svg template textarea
    title video
    """.split())

_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def shorten_numeric_char_refs(html: str) -> str:
    """Shorten ``&#...;`` references to equivalent ones within Python's integer digit limit."""
    return _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html)
