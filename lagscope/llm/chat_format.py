"""Chat transcripts as training examples, one per assistant reply.

Prefix-target expansion: every assistant turn becomes an example of its own,
with all earlier turns as context and only that reply trainable.  A
conversation that does not end with an assistant turn gets one last example
without a reply, so every turn is found in the output.

A turn is written as <turn>role<text>text</turn>.  "&" and "<" inside a role
or text are written as "&amp;" and "&lt;", so no text can imitate a mark, and
`unescaped` gives back exactly what was written.

Turns are ordered by `turn` (null first), then role and text.  Null roles and
texts are empty.  Repeated rows are repeated turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<turn>", "<text>", "</turn>"
ASSISTANT = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def chat_examples(conversations: DataFrame) -> DataFrame:
    """conv_id, example (from 1), context, reply.

    `context` holds the earlier turns and the opening of the reply's turn;
    `reply` is the trainable part: the escaped text and its closing mark.  A
    last example without a reply has null there.
    """
    empty = F.lit("")
    turn = F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(MIDDLE)).alias("head"),
            F.concat(escaped(t["text"]), F.lit(CLOSE)).alias("body"),
            (t["role"] == ASSISTANT).alias("trainable"),
        ),
    )
    each = turns.select("conv_id", written.alias("turns")).select(
        "conv_id", "turns", F.posexplode("turns").alias("at", "last")
    )
    wanted = F.col("last.trainable") | (F.col("at") == F.size("turns") - 1)
    whole = F.transform(F.slice("turns", 1, F.col("at")), lambda t: F.concat(t["head"], t["body"]))
    before = F.array_join(whole, "")
    reply = F.when(F.col("last.trainable"), F.col("last.body"))
    unfinished = F.when(~F.col("last.trainable"), F.col("last.body")).otherwise(empty)
    return each.where(wanted).select(
        "conv_id",
        (F.col("at") + 1).alias("example"),
        F.concat(before, F.col("last.head"), unfinished).alias("context"),
        reply.alias("reply"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) written in a formatted string."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescaped(F.replace(F.substring_index(p, MIDDLE, 1), F.lit(OPEN))).alias("role"),
            unescaped(F.substring_index(p, MIDDLE, -1)).alias("text"),
        ),
    )


def reply_text(reply: Column) -> Column:
    """The text of a trainable reply, without its closing mark."""
    return unescaped(F.substring_index(reply, CLOSE, 1))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Per conversation, checksums of what its examples hold, read back from them.

    turns_sha256 covers role and text of all turns, loss_sha256 the text
    under the loss mask of all examples; loss_chars and formatted_chars count
    that text and the whole output.
    """
    examples = chat_examples(conversations)
    text = F.concat("context", F.coalesce("reply", F.lit("")))
    per_conversation = examples.groupBy("conv_id").agg(
        F.max_by(text, "example").alias("longest"),
        F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    turns = read_turns(F.col("longest"))
    said = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join(F.transform("replies", lambda r: reply_text(r["reply"])), "")
    return per_conversation.select(
        "conv_id", said.alias("said"), trained.alias("trained"), "formatted_chars"
    ).select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
