"""Text cleaning of titles and article bodies.

The order of the steps matters: line feeds are deleted (not replaced by
spaces), escaped apostrophes are unescaped, then suffixes or boilerplate
prefixes are removed, and only then is white space trimmed. A leading space
therefore hides a boilerplate prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boilerplate lines that forum feeds put in front of every post, tried in order.
BOILERPLATE_PREFIXES = (
    "Larkhaven Commons",
    "A community board for the town of Brindlewood and its neighbors.",
    "Welcome to the Harrowgate forum. Read the rules before posting! "
    "https://chat.harrowgate.example/join",
)

# Unicode white space plus the separators U+001C..U+001F, at either end.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def normalize_text(c: Column) -> Column:
    """Delete line feeds, then turn backslash-apostrophe into an apostrophe."""
    return F.replace(F.replace(c, F.lit("\n"), F.lit("")), F.lit("\\'"), F.lit("'"))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def collapse_space(c: Column) -> Column:
    """Replace each run of Unicode white space by one space and trim."""
    return strip_space(F.regexp_replace(c, _SPACE_RUN, " "))


def is_blank(c: Column) -> Column:
    """True when ``c`` holds only white space (or nothing); NULL stays NULL."""
    return strip_space(c) == ""


def clean_title(c: Column) -> Column:
    """Normalise, drop trailing spaces and hyphens (as a set), trim white space."""
    return strip_space(F.regexp_replace(normalize_text(c), r"[ \-]+\z", ""))


def matched_prefix(normalized: Column, prefixes: Sequence[str] = BOILERPLATE_PREFIXES) -> Column:
    """1-based position of the first prefix ``normalized`` starts with, else NULL."""
    expr = None
    for pos, prefix in enumerate(prefixes, start=1):
        cond = normalized.startswith(F.lit(prefix))
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr if expr is not None else F.lit(None).cast("int")


def strip_prefix(normalized: Column, prefixes: Sequence[str] = BOILERPLATE_PREFIXES) -> Column:
    """Remove the first matching prefix once from the start of ``normalized``."""
    expr = None
    for prefix in prefixes:
        cond = normalized.startswith(F.lit(prefix))
        rest = F.substring(normalized, len(prefix) + 1, 2_147_483_647)
        expr = F.when(cond, rest) if expr is None else expr.when(cond, rest)
    return normalized if expr is None else expr.otherwise(normalized)


def clean_content(c: Column, prefixes: Sequence[str] = BOILERPLATE_PREFIXES) -> Column:
    """Normalise, strip one leading boilerplate prefix, trim white space."""
    return strip_space(strip_prefix(normalize_text(c), prefixes))


def words(c: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters, in order."""
    return F.transform(F.regexp_extract_all(c, F.lit(r"\p{L}+"), 0), lambda w: F.lower(w))
