r"""Chat conversations as one training text each, with the part to learn from marked.

A turn is rendered as ``<turn>role``, ``<says>``, the text and ``</turn>``, each on a new line. A
deterministic parser takes each of these three control strings for markup unless a backslash
stands before it, and takes one backslash from those that have any. Every turn is rendered as it
is and parsed again. If that doesn't give back its role and text exactly, the control strings
in them get one more backslash, and the turn is parsed once more. A turn that still differed
would raise an error, so all that is written can be read back.

The loss mask is a list of spans (start from 0, and length, in characters of the rendered text)
which cover the texts of assistant turns as rendered.

Defined cases: a NULL role or text is empty; turns are in order of turn, role and text, NULLs
first, and repeated rows stay; rows without a conv_id form one conversation; a conversation
without assistant turns has an empty mask; other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CONTROL = r"(\\*+)(</?turn>|<says>)"
ESCAPED = r"\\(\\*+(?:</?turn>|<says>))"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """One more backslash before each control string."""
    return F.regexp_replace(text, CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    """One backslash less before each control string that has any."""
    return F.regexp_replace(text, ESCAPED, "$1")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<turn>"), role, F.lit("\n<says>\n"), text, F.lit("\n</turn>\n"))


def parse(rendered: Column) -> Column:
    """The turns of a rendered text as a list of (role, text); NULLs where one is malformed."""
    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"(?<!\\)<(?:turn|says)>")
        role, text = parts[1], parts[2]
        good = F.size(parts) == 3
        return F.struct(
            F.when(good, unescape(F.substring(role, F.lit(1), F.length(role) - 1))).alias("role"),
            F.when(good, unescape(F.substring(text, F.lit(2), F.length(text) - 2))).alias("text"))

    # Also where no line ends after it, a plain control string is markup.
    pieces = F.split(rendered, r"(?<!\\)</turn>")
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def _reads_back(rendered: Column, role: Column, text: Column) -> Column:
    return parse(rendered) == F.array(F.struct(role.alias("role"), text.alias("text")))


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, shown): each turn with its rendered text."""
    role, text = F.col("role"), F.col("text")
    plain = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    tried = plain.withColumn("shown", F.struct(role, text))
    tried = tried.withColumn("shown", F.when(F.coalesce(_reads_back(render(role, text), role, text),
                                                        F.lit(False)), F.col("shown"))
                             .otherwise(F.struct(escape(role).alias("role"), escape(text).alias("text"))))
    rendered = render(F.col("shown.role"), F.col("shown.text"))
    return tried.select(
        "conv_id", "turn", "role", "text", F.length("shown.text").alias("n_chars"),
        F.when(F.coalesce(_reads_back(rendered, role, text), F.lit(False)), rendered)
        .otherwise(F.raise_error(F.lit("a turn can't be read back"))).alias("shown"))


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """(conv_id, formatted, loss) from turns (conv_id, turn, role, text). ``loss`` is a list of
    (start, length) of the texts by ``learned_role``."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = format_turns(turns).withColumn(
        "start", F.sum(F.length("shown").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
        - F.length("shown"))
    span = F.struct((F.col("start") + F.length("shown") - F.length(F.lit("\n</turn>\n"))
                     - F.col("n_chars")).alias("start"), F.col("n_chars").cast("long").alias("length"))
    parts = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "shown"))).alias("parts"),
        F.sort_array(F.collect_list(F.when(F.col("role") == learned_role, span))).alias("loss"))
    return parts.select("conv_id", F.array_join("parts.shown", "").alias("formatted"), "loss")


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, without escapes and with nothing between the spans."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
