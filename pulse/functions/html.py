"""HTML to plain text as Column expressions: text extraction, not a conforming parser.

Comments, scripts and styles are removed first (a script may contain '</p>'), the rest is
cut at tags, and each text node is entity-decoded in one left-to-right pass, trimmed and
dropped when empty. The nodes are joined by one space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulse.functions.text import strip_white_space

# Elements and markup whose content is never text.
NON_TEXT_PATTERN = (r"(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>"
                    r"|<style\b[^>]*>.*?</style\s*>")
# Cheap test for the markup above, so most texts skip the costlier removal.
NON_TEXT_START = r"(?i)<(?:!--|script|style)"
# A tag begins with a letter, '/', '!' or '?'; a '>' inside its quoted attributes doesn't end it,
# unless a quote is never closed.
TAG_PATTERN = (r"""<[a-zA-Z/!?][^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>"""
               r"""|<[a-zA-Z/!?][^>]*+>""")

# Named entities decoded, with their characters.
NAMED_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'"}

# One piece of a text node: an entity, a run without '&', or a lone '&'.
PIECE_PATTERN = r"&(?:amp|lt|gt|quot|#[0-9]+|#[xX][0-9a-fA-F]+);|[^&]+|&"


def _code_point_char(code: Column) -> Column:
    # A code point as one character: its UTF-32 big-endian bytes decoded.
    valid = (code >= 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))


def _decode_piece(piece: Column) -> Column:
    named = list(NAMED_ENTITIES.items())
    expr = F.when(piece == F.lit(named[0][0]), F.lit(named[0][1]))
    for entity, char in named[1:]:
        expr = expr.when(piece == F.lit(entity), F.lit(char))
    decimal = F.regexp_extract(piece, r"^&#0*([0-9]{1,7});$", 1)
    hexa = F.regexp_extract(piece, r"^&#[xX]0*([0-9a-fA-F]{1,6});$", 1)
    numeric = F.coalesce(
        _code_point_char(F.when(decimal != "", decimal.cast("bigint"))),
        _code_point_char(F.when(hexa != "", F.conv(hexa, 16, 10).cast("bigint"))),
        piece)
    return expr.when(piece.startswith("&#"), numeric).otherwise(piece)


def decode_entities(c: Column | str) -> Column:
    """Decode &amp; &lt; &gt; &quot; &#39; and numeric references in a single pass, so
    '&amp;lt;' becomes '&lt;' and never '<'. Unknown entities stay as written. Text
    without '&' is returned as it is, without being cut into pieces."""
    c = F.col(c) if isinstance(c, str) else c
    pieces = F.regexp_extract_all(c, F.lit(PIECE_PATTERN), F.lit(0))
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(F.instr(c, "&") > 0, decoded).otherwise(c)


def html_text(c: Column | str) -> Column:
    """Stripped, entity-decoded text nodes joined by one space; '' for empty input."""
    c = F.col(c) if isinstance(c, str) else c
    body = F.when(c.rlike(NON_TEXT_START),
                  F.regexp_replace(c, F.lit(NON_TEXT_PATTERN), F.lit(" <x> "))).otherwise(c)
    nodes = F.split(body, TAG_PATTERN)
    stripped = F.transform(nodes, lambda n: strip_white_space(decode_entities(n)))
    return F.array_join(F.filter(stripped, lambda n: n != ""), " ")
