"""SQL text shared by the DuckDB statements of the operators.

These statements restate what an operator returns in plain SQL over the
stored tables, so tests can compare the Spark job against an independent engine.
"""

# A publish-date string parsed to an instant, or NULL: ISO 8601, RFC 822 with and
# without seconds, each with a required offset. ``{c}`` is the column.
PARSE_PUBLISHED_SQL = r"""
CASE
  WHEN regexp_matches({c}, '^\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(Z|[+-]\d{{2}}:?\d{{2}})$')
    THEN try_strptime(regexp_replace({c}, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')
  WHEN regexp_matches({c}, '^(?i:mon|tue|wed|thu|fri|sat|sun), \d{{2}} [A-Za-z]{{3}} \d{{4}} \d{{2}}:\d{{2}}:\d{{2}} (Z|[+-]\d{{2}}:?\d{{2}})$')
    THEN try_strptime(regexp_replace(substr({c}, 6), 'Z$', '+00:00'), '%d %b %Y %H:%M:%S %z')
  WHEN regexp_matches({c}, '^(?i:mon|tue|wed|thu|fri|sat|sun), \d{{2}} [A-Za-z]{{3}} \d{{4}} \d{{2}}:\d{{2}} (Z|[+-]\d{{2}}:?\d{{2}})$')
    THEN try_strptime(regexp_replace(substr({c}, 6), 'Z$', '+00:00'), '%d %b %Y %H:%M %z')
END"""


def parse_published_sql(column: str) -> str:
    return PARSE_PUBLISHED_SQL.format(c=column)


def published_style_sql(column: str) -> str:
    """``missing``, the first style that parses, or ``unparsed``."""
    whens = PARSE_PUBLISHED_SQL.format(c=column).strip()[len("CASE"):-len("END")].strip().split("  WHEN ")
    styles = ("iso", "rfc822", "rfc822_short")
    parts = []
    for style, when in zip(styles, [w for w in whens if w.strip()]):
        cond, parse = when.split("THEN", 1)
        cond = cond.replace("WHEN", "").strip()
        parts.append(f"WHEN {cond} AND ({parse.strip()}) IS NOT NULL THEN '{style}'")
    return f"(CASE WHEN {column} IS NULL THEN 'missing' " + " ".join(parts) + " ELSE 'unparsed' END)"


# A URL with a scheme and an authority, after dropping leading controls and spaces
# and removing tabs and line breaks; an unbalanced bracket in the authority fails.
def valid_url_sql(column: str) -> str:
    prepared = f"regexp_replace(regexp_replace({column}, '^[\\x00-\\x20]+', ''), '[\\t\\r\\n]', '', 'g')"
    head = "'^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]+)'"
    auth = f"regexp_extract({prepared}, {head}, 1)"
    return (f"coalesce(regexp_matches({prepared}, {head}) AND "
            f"(contains({auth}, '[') = contains({auth}, ']')), false)")


# One row per item_id of the pushed entries (copies share an item_id).
UNIQUE_ITEMS_SQL = "(SELECT DISTINCT ON (item_id) * FROM feed_items ORDER BY item_id)"

# Host of a URL: after '://' up to '/', '?', '#' or ':', lower-cased; '' without '://'.
HOST_SQL = "coalesce(lower(regexp_extract({c}, '://([^/?#:]*)', 1)), '')"

# Unicode white space trimmed at both ends.
STRIP_SQL = r"regexp_replace({c}, '^[\s\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+|[\s\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+$', '', 'g')"


def strip_sql(column: str) -> str:
    return STRIP_SQL.format(c=column)


def normalize_sql(column: str) -> str:
    return f"replace(replace({column}, chr(10), ''), '\\''', '''')"


def clean_title_sql(column: str) -> str:
    return strip_sql(f"regexp_replace({normalize_sql(column)}, '[ -]+$', '')")


# The three boilerplate prefixes, as SQL literals, in the order they are tried.
PREFIXES_SQL = (
    "'Larkhaven Commons'",
    "'A community board for the town of Brindlewood and its neighbors.'",
    "'Welcome to the Harrowgate forum. Read the rules before posting! https://chat.harrowgate.example/join'",
)


def prefix_pos_sql(column: str) -> str:
    n = normalize_sql(column)
    whens = " ".join(f"WHEN starts_with({n}, {p}) THEN {i}" for i, p in enumerate(PREFIXES_SQL, 1))
    return f"(CASE {whens} END)"


def clean_content_sql(column: str) -> str:
    n = normalize_sql(column)
    whens = " ".join(f"WHEN starts_with({n}, {p}) THEN substr({n}, length({p}) + 1)"
                     for p in PREFIXES_SQL)
    return strip_sql(f"(CASE {whens} ELSE {n} END)")
