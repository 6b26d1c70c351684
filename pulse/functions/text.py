"""Text expressions: normalisation, tokenising, character statistics and hashtags.

Regular expressions spell their character classes out instead of relying on ``\\s`` or
``\\w``, whose meaning differs between Java (ASCII-only unless flagged) and other engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: the ASCII controls tab to carriage return, NEL (U+0085) and every
# separator (category Z: spaces including no-break spaces, line and paragraph separators).
WHITE_SPACE = r"\t\n\x0B\f\r\x{85}\p{Z}"

# The same set as characters (Unicode White_Space code points), for trimming without regex.
WHITE_SPACE_CHARS = "".join(chr(cp) for cp in [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000])

# A hashtag is '#' followed by a maximal run of Unicode letters, decimal digits or '_'.
HASHTAG_PATTERN = r"#[\p{L}\p{Nd}_]+"

# The ASCII vowels, and the other ASCII letters (y included) as consonants.
VOWELS = "aeiou"
CONSONANTS = "bcdfghjklmnpqrstvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Keep only ASCII letters, ASCII digits and white space; lower-case; strip both ends.

    ``" The Elephant's 4 cats. "`` becomes ``"the elephants 4 cats"``. Inner white space is
    left as it is, so normalising twice changes nothing."""
    kept = F.regexp_replace(_col(c), F.lit(f"[^A-Za-z0-9{WHITE_SPACE}]"), F.lit(""))
    return strip_white_space(F.lower(kept))


def strip_white_space(c: Column | str) -> Column:
    """Remove Unicode white space (no-break spaces included) from both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def tokens(c: Column | str) -> Column:
    """Array of maximal runs of non-white-space characters; never an empty token."""
    return F.regexp_extract_all(_col(c), F.lit(f"[^{WHITE_SPACE}]+"), F.lit(0))


def word_count(c: Column | str) -> Column:
    """Number of maximal non-white-space runs, as an int."""
    return F.regexp_count(_col(c), F.lit(f"[^{WHITE_SPACE}]+")).cast("int")


def add_suffix(c: Column | str, suffix: str = "s") -> Column:
    """Append a literal: the plural of 'cat' is 'cats', of 'cats' 'catss'."""
    return F.concat(_col(c), F.lit(suffix))


def char_count(c: Column | str, ch: str) -> Column:
    """Occurrences of one character."""
    c = _col(c)
    return (F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))).cast("int")


def vowel_count(c: Column | str) -> Column:
    """ASCII vowels a, e, i, o, u in a lower-case word."""
    return F.regexp_count(_col(c), F.lit(f"[{VOWELS}]")).cast("int")


def consonant_count(c: Column | str) -> Column:
    """ASCII letters other than the vowels, 'y' included, in a lower-case word."""
    return F.regexp_count(_col(c), F.lit(f"[{CONSONANTS}]")).cast("int")


def more_consonants(c: Column | str) -> Column:
    """True when consonants strictly outnumber vowels; digits count as neither."""
    return consonant_count(c) > vowel_count(c)


def hashtags(c: Column | str) -> Column:
    """All hashtags in text order, repeats kept; '#a#b' gives '#a' and '#b'."""
    return F.regexp_extract_all(_col(c), F.lit(HASHTAG_PATTERN), F.lit(0))


def with_default(c: Column | str, default: str = "Unknown") -> Column:
    """Label a missing value."""
    return F.coalesce(_col(c), F.lit(default))


def one_line(c: Column | str) -> Column:
    """Text with its line breaks as spaces, so that a text file holds it as one line. In JSON
    they can only stand between tokens, where a space means the same."""
    return F.translate(_col(c), "\r\n", "  ")
