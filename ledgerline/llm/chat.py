"""Turn chat records of many layouts into one template with a loss mask.

Data sets keep conversations as message lists, prompt and completion pairs, or
instructions. The fingerprint of a record is a hash of its nested field paths;
it selects the mapping that reads the record as a list of turns. A mapping is
a line in ``LAYOUTS``, so a new layout needs no code.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Where a
role or text itself holds ``<|``, a backslash goes between the two characters
(one more if there are some already), so texts never contain a control string
and can be read back exactly. The loss mask covers the assistant's texts.

Everything is a DataFrame expression; records are VARIANT values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: For each set of field paths, the SQL expression that gives the turns of a record ``r`` with these fields.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": "transform(variant_get(r, '$.messages', 'array<struct<role string, content string>>'), m -> struct(m.role, m.content))",
    "OBJECT<turns: ARRAY<OBJECT<role, text, turn>>>": "transform(variant_get(r, '$.turns', 'array<struct<role string, text string>>'), m -> struct(m.role, m.text))",
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": "transform(variant_get(r, '$.conversations', 'array<struct<from string, value string>>'), m -> struct(decode(m.from, 'human', 'user', 'gpt', 'assistant', m.from), m.value))",
    "OBJECT<completion, prompt>": "array(struct('user', variant_get(r, '$.prompt', 'string')), struct('assistant', variant_get(r, '$.completion', 'string')))",
    "OBJECT<prompt, response>": "array(struct('user', variant_get(r, '$.prompt', 'string')), struct('assistant', variant_get(r, '$.response', 'string')))",
    "OBJECT<instruction, output>": "array(struct('user', variant_get(r, '$.instruction', 'string')), struct('assistant', variant_get(r, '$.output', 'string')))",
    "OBJECT<input, instruction, output>": "array(struct('user', concat_ws('\\n\\n', variant_get(r, '$.instruction', 'string'), nullif(variant_get(r, '$.input', 'string'), ''))), struct('assistant', variant_get(r, '$.output', 'string')))",
}

_TURNS = "array<struct<role:string,text:string>>"


def fingerprint(paths: Column) -> Column:
    """The hash by which a set of field paths is looked up."""
    return F.xxhash64(paths)


def field_paths(record: Column) -> Column:
    """The nested field names of a VARIANT record, without the types of its values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9, ]*\))?", "")


def canonical_turns(record: str) -> Column:
    """The turns (role, text) of a VARIANT record; null if its layout is not in ``LAYOUTS``."""
    turns = F.lit(None).cast(_TURNS)
    for paths, mapping in LAYOUTS.items():
        read = F.expr(f"transform(array(`{record}`), r -> {mapping})[0]").cast(_TURNS)
        turns = F.when(fingerprint(field_paths(F.col(f"`{record}`"))) == fingerprint(F.lit(paths)), read).otherwise(turns)
    return turns


def escape(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``formatted``, the chat as one string, and ``loss``, the places of the assistant's texts in it.

    ``loss`` counts code points from 0, ends excluded. Null roles and texts
    count as empty. A null record, or one of an unknown layout, has a null
    result; it is not dropped. A chat without turns is an empty string.
    Columns named like the new ones are replaced.
    """
    turns = F.transform(
        canonical_turns(record),
        lambda t: F.struct(
            F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)).alias("head"),
            escape(t["text"]).alias("body"),
            (F.coalesce(t["role"], F.lit("")) == "assistant").alias("learned"),
        ),
    )
    records = records.withColumn("_turns", turns)

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["head"])
        end = begin + F.length(turn["body"])
        span = F.when(turn["learned"], F.array(F.struct(begin.alias("start"), end.alias("end")))).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
        return F.struct((end + len(END)).alias("at"), F.concat(state["spans"], span).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    formatted = F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    return records.withColumns({"formatted": formatted, "loss": F.aggregate("_turns", start, add)["spans"]}).drop("_turns")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted chat was made from."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>", -1), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring_index(F.substring(p, len(START) + 1, 1 << 30), SEPARATOR, 1)).alias("role"),
            unescape(F.substring_index(p, SEPARATOR, -1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask of a formatted chat, in order."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text) and read their contents back as digests.

    The rows of a conversation become one record, ordered by turn (null turns
    first, ties by role and text). Rows without a conversation id form one.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    records = rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(turns.alias("turns"))).alias("record"))
    chats = format_chats(records)
    read = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(read_loss(F.col("formatted"), F.col("loss")), "")
    return chats.select(
        "conv_id",
        F.size(read).cast("long").alias("n_turns"),
        F.sha2(F.array_join(read, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
