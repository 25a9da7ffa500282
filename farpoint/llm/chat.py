"""Turning differently shaped chat records into one turn layout and one text format.

Sources store conversations as prompt and response, as instruction, input and
output, or as message lists with their own key names.  Read together, such
records form one wide table in which each row fills its own columns.  A row's
schema fingerprint is the hash of the nested field paths it fills; a table of
declared layouts maps fingerprints to the expression that builds the turns.

The chat template marks each turn with control strings.  The same strings
inside a text are escaped reversibly, so a text can never open or close a turn.

Null texts are empty texts, null roles are the role ``unknown``.  Rows without
any filled field have no turns; a layout nobody declared gives null turns and
is reported by ``unknown_layouts``.  Repeated rows are formatted alike, and
columns that no layout names are kept as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
NO_TURNS = "array<struct<role:string,text:string>>"


def turn(role: str | Column, text: Column) -> Column:
    name = F.lit(role) if isinstance(role, str) else F.coalesce(role, F.lit("unknown"))
    return F.struct(name.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def single_turns(**texts: str) -> Callable[[], Column]:
    """Turns from one text column for each role, in order."""
    return lambda: F.array(*(turn(role, F.col(path)) for role, path in texts.items()))


def message_list(column: str, role: str, text: str) -> Callable[[], Column]:
    """Turns from a list of messages with the given key names."""
    return lambda: F.transform(column, lambda m: turn(m[role], m[text]))


@dataclass(frozen=True)
class Layout:
    """The nested field paths a record fills, and how they become turns."""

    paths: tuple[str, ...]
    turns: Callable[[], Column]


def instruction_with_input() -> Column:
    question = F.concat_ws("\n\n", "instruction", "input")
    return F.array(turn("user", question), turn("assistant", F.col("output")))


LAYOUTS = (
    Layout(("prompt", "response"), single_turns(user="prompt", assistant="response")),
    Layout(("system", "prompt", "response"), single_turns(system="system", user="prompt", assistant="response")),
    Layout(("instruction", "output"), single_turns(user="instruction", assistant="output")),
    Layout(("instruction", "input", "output"), instruction_with_input),
    Layout(("messages[].role", "messages[].content"), message_list("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"), message_list("conversations", "from", "value")),
)


def nested_paths(kind: DataType, path: str = "") -> Iterator[str]:
    """Leaf paths of a type: dots for struct fields, ``[]`` for list elements."""
    if isinstance(kind, StructType):
        for field in kind.fields:
            yield from nested_paths(field.dataType, f"{path}.{field.name}" if path else field.name)
    elif isinstance(kind, ArrayType):
        yield from nested_paths(kind.elementType, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Sequence[str] | Column) -> Column:
    """Hash of a set of field paths, the same for any order."""
    listed = paths if isinstance(paths, Column) else F.array(*map(F.lit, paths))
    return F.xxhash64(F.array_join(F.array_sort(listed), "\n"))


def filled_paths(records: DataFrame, columns: Sequence[str]) -> Column:
    """The nested field paths of the given columns that a row fills (its non-null columns)."""
    paths = [
        F.when(F.col(f"`{field.name}`").isNotNull(), F.lit(path))
        for field in records.schema.fields
        if field.name in columns
        for path in nested_paths(field.dataType, field.name)
    ]
    return F.array_compact(F.array(*paths)) if paths else F.array().cast("array<string>")


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Replace the columns that layouts name by ``layout`` (the fingerprint) and ``turns``."""
    known = {p.split("[]")[0].split(".")[0] for layout in layouts for p in layout.paths}
    present = [c for c in records.columns if c in known]
    there = {p for c in present for p in nested_paths(records.schema[c].dataType, c)}
    chosen = F.when(F.col("layout") == fingerprint(()), F.array().cast(NO_TURNS))
    for layout in layouts:
        if set(layout.paths) <= there:
            chosen = chosen.when(F.col("layout") == fingerprint(layout.paths), layout.turns().cast(NO_TURNS))
    marked = records.withColumn("layout", fingerprint(filled_paths(records, present)))
    return marked.withColumn("turns", chosen).drop(*present)


def unknown_layouts(turns: DataFrame) -> DataFrame:
    """Fingerprints that no declared layout has, with their number of rows."""
    return turns.filter("turns is null").groupBy("layout").count()


def escape(text: Column) -> Column:
    """Put a bar after each ``<|`` of a text, so no control string is left in it."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_turns(turns: DataFrame, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """Replace ``turns`` by ``pieces``: the formatted text in pieces, each with its loss mask.

    The pieces end to end are the formatted conversation.  Only the texts of
    ``learned`` roles are under the loss mask, not the markers around them.
    """

    def marked(t: Column) -> Column:
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK))
        return F.array(
            F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), t["role"].isin(*learned).alias("loss")),
            F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
        )

    return turns.withColumn("pieces", F.flatten(F.transform("turns", marked))).drop("turns")


def formatted_text() -> Column:
    return F.array_join(F.transform("pieces", lambda p: p["text"]), "")


def learned_text() -> Column:
    """The texts under the loss mask end to end, as they were before escaping."""
    under = F.filter("pieces", lambda p: p["loss"])
    return F.array_join(F.transform(under, lambda p: unescape(p["text"])), "")


def parse_text(formatted: Column) -> Column:
    """The turns of a formatted conversation, read back from its text alone."""
    marked = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")

    def read(t: Column) -> Column:
        role = F.replace(F.substring_index(t, "\n", 1), F.lit(BREAK), F.lit("\n"))
        name = F.substring(unescape(role), F.lit(len(START) + 1), F.length(role))
        text = F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))
        return F.struct(name.alias("role"), unescape(text).alias("text"))

    return F.transform(marked, read)


def group_turns(rows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One ``messages`` list for each conversation from a table with a row for each turn.

    Turns are ordered by ``turn``, equal numbers by role and text.
    """
    said = F.struct(
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    return rows.groupBy(conversation).agg(
        F.transform(
            F.sort_array(F.collect_list(said)),
            lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")),
        ).alias("messages")
    )


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and learned text, read back from the formatted output."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        formatted.withColumns({"formatted": formatted_text(), "learned": learned_text()})
        .withColumn("turns", parse_text(F.col("formatted")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
