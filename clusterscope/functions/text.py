"""Text normalisation of SQL statements and plan nodes, as JVM-side regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clusterscope.functions.columns import col

COMMENT = r"(?s)/\*.*?\*/"
# Possessive repeats: others recurse once for each repeat and overflow the stack on long texts.
STRING_LITERAL = r"'[^']*+(?:''[^']*+)*+'"
NUMBER = r"(?<![\p{L}\p{N}_])[0-9]+(?![\p{L}\p{N}_])"
PLACEHOLDER_LIST = r"\(\s*+\?(?:\s*+,\s*+\?)*+\s*+\)"

# First words that name a statement type; anything else is 'other'.
STATEMENT_TYPES = ("select", "with", "insert", "copy", "update", "delete")


def sql_fingerprint(text: str | Column) -> Column:
    """Normalised statement shape: comments removed, string and number literals replaced by
    ``?``, lists of placeholders collapsed to ``(?)``, lower case, single spaces, trimmed.
    Case, literal values and spacing runs do not change it."""
    s = F.rtrim(col(text))
    s = F.regexp_replace(s, COMMENT, "")
    s = F.regexp_replace(s, STRING_LITERAL, "?")
    s = F.regexp_replace(s, NUMBER, "?")
    s = F.regexp_replace(s, PLACEHOLDER_LIST, "(?)")
    s = F.lower(s)
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


def statement_type(text: str | Column) -> Column:
    """Type of a statement from its first word after leading blanks and comments."""
    body = F.regexp_replace(col(text), r"(?s)^(?:\s++|/\*.*?\*/)*+", "")
    word = F.lower(F.regexp_extract(body, r"^([\p{L}\p{N}_]+)", 1))
    return F.when(word.isin(*STATEMENT_TYPES), word).otherwise(F.lit("other"))


def plan_operator(plannode: str | Column) -> Column:
    """Operator of a plan node line: indentation and the ``->`` marker removed, cost
    annotation cut off (``  (cost=...)``), trailing blanks removed."""
    s = F.regexp_replace(col(plannode), r"^ *(?:-> *)?", "")
    return F.rtrim(F.substring_index(s, "  (", 1))
