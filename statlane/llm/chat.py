"""Chat training examples: one for each assistant turn, with all turns before it as context.

An example is one string, in which each turn reads ``<|user|>text<|/|>``.  A
``<|`` inside a text is written ``<||``, so that no text passes for a mark and
all come back unchanged.  Only the last text of an example, the reply, is
trained on.  All of it is plain DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|/|>"


def escaped(text: Column) -> Column:
    """A text without marks: every ``<|`` gets a second bar."""
    return F.replace(text, F.lit(OPEN), F.lit(OPEN + "|"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.replace(text, F.lit(OPEN + "|"), F.lit(OPEN))


def _swapped(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


#: Signs that end a role's mark, and how a role writes them.
_IN_ROLE = [("%", "%25"), ("|", "%7C"), ("/", "%2F")]


def chat_examples(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Examples of each conversation: ``conv_id, example, prompt, target``.

    There is one for each assistant turn, numbered from 0.  Its string is
    ``prompt`` followed by ``target``, the reply with its end mark.  Turns that
    no reply follows make a last example without a target (null), so that
    nothing of a conversation is lost.

    Turns stand in the order of their numbers, equal ones by role and text;
    repeated rows are turns of their own.  A null text or role is an empty one,
    and rows without a conversation id form one conversation.  No other column
    is looked at.  A conversation must fit in memory, as its last example does.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    chats = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def opened(x: Column) -> Column:
        return F.concat(F.lit(OPEN), _swapped(x["role"], _IN_ROLE), F.lit(CLOSE))

    lines = F.transform("turns", lambda x: F.concat(opened(x), escaped(x["text"]), F.lit(END)))
    last = F.size("turns")
    ends = F.filter(
        F.sequence(F.lit(1), last), lambda k: (F.element_at("turns", k)["role"] == "assistant") | (k == last)
    )
    each = chats.select("conv_id", "turns", lines.alias("lines"), F.posexplode(ends).alias("example", "k"))
    reply = F.element_at("turns", F.col("k"))
    answered = reply["role"] == "assistant"
    before = F.array_join(F.slice("lines", F.lit(1), F.col("k") - 1), "")
    return each.select(
        "conv_id",
        "example",
        F.concat(before, F.when(answered, opened(reply)).otherwise(F.element_at("lines", F.col("k")))).alias("prompt"),
        F.when(answered, F.concat(escaped(reply["text"]), F.lit(END))).alias("target"),
    )


def read_turns(formatted: Column) -> Column:
    """Turns of an example's string, as an array of ``role, text``."""
    back = [(new, old) for old, new in reversed(_IN_ROLE)]

    def turn(x: Column) -> Column:
        role = F.substring_index(F.substr(x, F.lit(len(OPEN) + 1)), CLOSE, 1)
        text = F.substr(x, F.char_length(role) + len(OPEN) + len(CLOSE) + 1)
        return F.struct(_swapped(role, back).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|/\|>"), lambda x: x != ""), turn)


def read_target(target: Column) -> Column:
    """The text that an example trains on; none for a null target."""
    return unescaped(F.substr(target, F.lit(1), F.char_length(target) - len(END)))


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations and report each as read back from its examples.

    Per conversation: number and SHA-256 of its turns, length and SHA-256 of
    the text trained on, and length of all its examples.
    """
    examples = chat_examples(turns).withColumn("formatted", F.concat("prompt", F.coalesce("target", F.lit(""))))
    chats = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("whole"),
        F.array_sort(F.collect_list(F.struct("example", read_target(F.col("target")).alias("reply")))).alias("replies"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"),
    )
    found = read_turns(F.col("whole"))
    said = F.array_join(F.transform(found, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform("replies", lambda x: F.coalesce(x["reply"], F.lit(""))), "")
    return chats.select(
        "conv_id", F.size(found).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
