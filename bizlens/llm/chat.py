r"""Chat transcripts as training text, checked by reading them back.

A user's turn becomes ``[INST] text [/INST]``, the assistant's `` text</s>`` and any other role's
``[ROLE name] text [/ROLE]``, with the name in URL encoding. A deterministic parser recovers the turns: a turn ends
with the first control string. Text that comes back changed is escaped, with a backslash inside its control strings
(``<\/s>``), and checked again. All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: What marks turns. Inside a text, any of it needs escaping; ``\2`` are the backslashes that it has already.
MARK = r"([\[<])(\\*)(/?INST\]|/?ROLE[ \]]|/?s>)"
ESCAPED = r"([\[<])\\(\\*)(/?INST\]|/?ROLE[ \]]|/?s>)"
#: A turn: how it begins, then everything up to the first control string.
TURN = r"(?s)(?:\[INST\]|\[ROLE [^\]]*\])? .*?(?:\[/?INST\]|\[/?ROLE[ \]]|</?s>)"
#: Times that a text is checked and escaped. Escaping leaves no control string, so that the second check finds nothing.
ROUNDS = 2


def _marks(role: Column) -> tuple[Column, Column]:
    """What stands before and after a text of ``role``."""
    before = F.when(role == "user", "[INST] ").when(role == "assistant", " ") \
        .otherwise(F.concat(F.lit("[ROLE "), F.url_encode(role), F.lit("] ")))
    after = F.when(role == "user", " [/INST]").when(role == "assistant", "</s>").otherwise(" [/ROLE]")
    return before, after


def rendered(role: Column, text: Column) -> Column:
    """One turn of the transcript."""
    before, after = _marks(role)
    return F.concat(before, text, after)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def turns_of(transcript: Column) -> Column:
    """Turns that the parser finds, as an array of ``role`` and ``text``; a turn that ends as none may has a null text."""
    def turn(found: Column) -> Column:
        role = F.when(found.startswith("[INST]"), "user").when(found.startswith(" "), "assistant") \
            .otherwise(F.url_decode(F.regexp_extract(found, r"^\[ROLE ([^\]]*)\]", 1)))
        before, after = _marks(role)
        body = found.substr(F.length(before) + 1, F.length(found) - F.length(before) - F.length(after))
        return F.struct(role.alias("role"), F.when(found.endswith(after), unescaped(body)).alias("text"))

    return F.transform(F.regexp_extract_all(transcript, F.lit(TURN), F.lit(0)), turn)


def readable(role: Column, text: Column) -> Column:
    """``text``, escaped as often as it takes until its rendered turn reads back as the text itself."""
    shown = text
    for _ in range(ROUNDS):
        same = turns_of(rendered(role, shown)) == F.array(F.struct(role.alias("role"), text.alias("text")))
        shown = F.when(same, shown).otherwise(escaped(shown))
    return shown


def transcripts(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> DataFrame:
    """Format every conversation of ``turns``, ordered by turn, for training on what the assistant says.

    Returns the id and ``segments``, an array of ``text`` and ``label``: put together, the texts are the transcript, and
    those with a true label count in the loss. Null texts and roles are empty. Turns that share a number follow each
    other by role and text, null first; repeated rows are repeated turns; rows without an id are one conversation.
    Turns are checked and escaped one by one; only finished ones are gathered, first within each task, so a
    conversation is never larger than its transcript, which is a single value.
    """
    one = turns.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{turn_col}`").alias("turn"),
                       F.coalesce(F.col(f"`{role_col}`"), F.lit("")).alias("role"),
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    shown = one.select("id", "turn", "role", readable(F.col("role"), F.col("text")).alias("text"))
    whole = shown.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def segments(turn: Column) -> Column:
        before, after = _marks(turn["role"])
        learned = turn["role"] == "assistant"
        return F.filter(F.array(*(F.struct(text.alias("text"), label.alias("label")) for text, label in (
            (F.when(learned, before).otherwise(F.concat(before, turn["text"], after)), F.lit(False)),
            (F.when(learned, turn["text"]), F.lit(True)), (F.when(learned, after), F.lit(False))))),
            lambda s: s["text"].isNotNull())

    return whole.select(F.col("id").alias(id_col), F.flatten(F.transform("turns", segments)).alias("segments"))


def transcript(segments: Column) -> Column:
    """Text of a conversation's ``segments``."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What counts in the loss, as it was said, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["label"]), lambda s: unescaped(s["text"])), "")
