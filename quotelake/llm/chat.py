"""Format conversations for training, so that the turns can be read back exactly.

The template marks turns with control strings:

    user       [INST] text [/INST]
    assistant  <s>text</s>
    system     <<SYS>>text<</SYS>>
    others     [ROLE]role[AS]text[/ROLE]

A text may hold such strings itself. The formatted conversation is therefore
parsed again and compared with its source. Turns that come back changed are
escaped: a backslash goes into each control string, behind those that may already
be there, and the parser takes one out. The escaped form is parsed once more, and
a conversation that still differs stops the job.

All of it runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opening and closing string of each role's turns.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER, AS, OTHER_END = "[ROLE]", "[AS]", "[/ROLE]"

#: A control string in three parts: first character, backslashes, rest.
REST = r"/?(?:INST|ROLE|AS)\]|/?s>|</?SYS>>"
CONTROL = rf"([\[<])(\\*)({REST})"
ESCAPED = rf"([\[<])\\(\\*)({REST})"
#: One turn of formatted text.
TURN = r"(?s)\[INST\] .*? \[/INST\]|<s>.*?</s>|<<SYS>>.*?<</SYS>>|\[ROLE\].*?\[/ROLE\]"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(CONTROL), F.lit(r"$1\\$2$3"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(ESCAPED), F.lit("$1$2$3"))


def render(turn: Column) -> Column:
    """Formatted text of a turn, a struct of ``role`` and ``text``."""
    known = F.when(F.lit(False), "")
    for role, (opening, closing) in MARKS.items():
        known = known.when(turn["role"] == role, F.concat(F.lit(opening), turn["text"], F.lit(closing)))
    return known.otherwise(F.concat(F.lit(OTHER), turn["role"], F.lit(AS), turn["text"], F.lit(OTHER_END)))


def parse(piece: Column) -> Column:
    """Role and text of one formatted turn, without escapes."""

    def inside(opening: str, closing: str) -> Column:
        return F.substring(piece, F.lit(len(opening) + 1), F.length(piece) - len(opening) - len(closing))

    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), text.alias("text"))

    other = inside(OTHER, OTHER_END)
    cut = F.instr(other, AS)
    out = F.when(
        F.startswith(piece, F.lit(OTHER)),
        turn(_unescape(F.substring(other, F.lit(1), cut - 1)), _unescape(F.substring(other, cut + len(AS), F.length(other)))),
    )
    for role, (opening, closing) in MARKS.items():
        out = out.when(F.startswith(piece, F.lit(opening)), turn(F.lit(role), _unescape(inside(opening, closing))))
    return out


def read_back(formatted: Column) -> Column:
    """Turns of a formatted conversation: structs of ``role`` and ``text``."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), parse)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, turns, loss_spans``.

    ``turns`` (conv_id, turn, role, text) are put in order of ``turn``; rows
    with equal or null numbers follow role and text, nulls first, and repeated
    rows are turns of their own. A null role or text counts as empty, rows with a
    null ``conv_id`` form one conversation. ``loss_spans`` has the place of every
    assistant text in ``formatted``, as first character (from 0) and length, with
    escapes; ``turns`` is what the parser reads back.
    """
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("_rows"))
    source = ordered.select(
        "conv_id",
        F.transform(
            "_rows", lambda r: F.struct(F.coalesce(r["role"], F.lit("")).alias("role"), F.coalesce(r["text"], F.lit("")).alias("text"))
        ).alias("_source"),
    )
    # A turn is safe as it is if its own formatted text parses to itself alone.
    checked = source.withColumn(
        "_safe",
        F.transform("_source", lambda t: (F.size(read_back(render(t))) == 1) & F.coalesce(read_back(render(t))[0] == t, F.lit(False))),
    )
    pieces = checked.select(
        "conv_id",
        "_source",
        F.zip_with(
            "_source",
            "_safe",
            lambda t, safe: F.when(safe, render(t)).otherwise(
                render(F.struct(_known_or_escaped(t["role"]).alias("role"), _escape(t["text"]).alias("text")))
            ),
        ).alias("_pieces"),
    )
    formatted = pieces.withColumn("formatted", F.array_join("_pieces", "")).withColumn("turns", read_back(F.col("formatted")))
    wrong = F.concat(F.lit("conversation cannot be read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null")))
    exact = F.when(F.col("turns") == F.col("_source"), F.col("turns")).otherwise(F.raise_error(wrong).cast(formatted.schema["turns"].dataType))
    opening, closing = map(len, MARKS["assistant"])
    placed = F.aggregate(
        "_pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda state, piece: F.struct(
            (state["at"] + F.length(piece)).alias("at"),
            F.when(
                F.startswith(piece, F.lit(MARKS["assistant"][0])),
                F.array_append(
                    state["spans"],
                    F.struct((state["at"] + opening).alias("start"), (F.length(piece) - opening - closing).alias("length")),
                ),
            )
            .otherwise(state["spans"])
            .alias("spans"),
        ),
    )["spans"]
    return formatted.select("conv_id", "formatted", exact.alias("turns"), placed.alias("loss_spans"))


def _known_or_escaped(role: Column) -> Column:
    return F.when(role.isin(*MARKS), role).otherwise(_escape(role))


def training_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from the formatted conversations: turns and assistant texts, as counts and digests."""
    found = format_conversations(turns)
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(
        F.transform("loss_spans", lambda s: _unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), ""
    )
    return found.withColumn("_learnt", learnt).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("_learnt").cast("bigint").alias("loss_chars"),
        F.sha2("_learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
