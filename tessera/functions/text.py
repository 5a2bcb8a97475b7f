"""Column expressions for cleaning source code and splitting it into words.

Every function here maps Column -> Column and stays inside Spark's JVM
expression engine (regexp_replace, split, lower), so it is evaluated inside
whole-stage code generation and never leaves the executor for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's \s defines it: space, tab, line feed, carriage
# return, form feed and vertical tab.  Written out so the same class means
# the same thing in Spark (java.util.regex) and DuckDB (RE2).
WS_CLASS = " \\t\\n\\r\\f\\x0B"

# One left-to-right scan that removes Java comments while honouring string
# literals.  Group 1 keeps what must survive: a whole "..." literal (escapes
# honoured, an unterminated one runs to the end) or a '/' together with the
# next character, copied unexamined.  Everything else that matches is a
# comment: /* ... */ (or to the end), // up to the line feed (a carriage
# return before it goes too), or a '/' that ends the input.
JAVA_COMMENT_RE = (
    r'("[^"\\]*+(?:\\[\s\S][^"\\]*+)*+(?:"|\\?\z)|/[^*/])'
    r"|/\*[\s\S]*?(?:\*/|\z)"
    r"|//[^\n]*"
    r"|/\z"
)

# Comments without any notion of strings: a terminated block comment, or a
# line comment up to (not including) the next line feed or carriage return.
PLAIN_COMMENT_RE = r"/\*[\s\S]*?\*/|//[^\n\r]*"

# Camel-case boundaries: before an upper-case letter that follows an
# upper-case letter and precedes a lower-case one, and before an upper-case
# letter that follows any non-upper-case character.
CAMEL_BOUNDARY_RE = r"(?<=[A-Z])(?=[A-Z][a-z])|(?<=[^A-Z])(?=[A-Z])"


def text_or_empty(col: Column | str) -> Column:
    """Null text is treated as the empty document."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def strip_comments(col: Column) -> Column:
    """Remove Java block and line comments, keeping string literals intact."""
    return F.regexp_replace(col, JAVA_COMMENT_RE, "$1")


def strip_comments_plain(col: Column, repl: str = "") -> Column:
    """Replace every block and line comment by ``repl``; quotes mean nothing."""
    return F.regexp_replace(col, PLAIN_COMMENT_RE, repl.replace("\\", "\\\\").replace("$", "\\$"))


def keep_only(col: Column, keep: str) -> Column:
    """Turn every character outside the regex class body ``keep`` into one space."""
    return F.regexp_replace(col, f"[^{keep}]", " ")


def letters_only(col: Column) -> Column:
    """ASCII letters and white space survive; every other character becomes a space."""
    return keep_only(col, "a-zA-Z" + WS_CLASS)


def split_ws(col: Column) -> Column:
    """Array of the pieces between white-space runs (may hold empty strings)."""
    return F.split(col, f"[{WS_CLASS}]+")


def camel_split(col: Column) -> Column:
    """Insert one space at every camel-case boundary of a token."""
    return F.regexp_replace(col, CAMEL_BOUNDARY_RE, " ")


def runs_of(col: Column, keep: str) -> Column:
    """Array of the maximal runs of characters in the regex class body ``keep`` (may hold empty strings).

    These are the pieces that ``keep_only`` leaves between white space.  One
    split finds them much faster than replacing every other character first.
    """
    return F.split(col, f"[^{keep}]+")


def unicode_words(col: Column) -> Column:
    """Array of the maximal runs of Unicode letters (may hold empty strings).

    Lower-casing is left to the caller and done per word, after the split, so
    that a letter whose lower-case form is not a letter cannot cut a word.
    """
    return F.split(col, r"[^\p{L}]+")


def code_text(col: Column | str = "text") -> Column:
    """Comment-free, letters-only form of a source file."""
    return letters_only(strip_comments(text_or_empty(col)))


def code_words(col: Column | str = "text") -> Column:
    """Array of the pieces between white space in ``code_text`` (may hold empty strings), the input of tokenizing."""
    return runs_of(strip_comments(text_or_empty(col)), "a-zA-Z")
