"""One chat format from many layouts of prompts, instructions and messages.

A record's fingerprint is a hash of its nested field paths.  It selects a
declarative mapping that turns the record into turns of ``role`` and ``text``.
The turns of a conversation are then joined under one template, with spans
that mark what a model learns to say.

Only DataFrame functions are used.  Conversations are gathered one by one,
because each becomes one training text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.native import let, saved

TURN, END, BREAK = "<|turn|>", "<|end|>\n", "<|break|>"

# What chat templates treat as control strings: the first character, then the rest.
_HEAD = r"([<\[])"
_REST = r"(?=/?s>|/?INST\]|</?SYS>>|\|[a-z_]+\|>)"

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _turn(order: Column | int, role: Column | str, text: Column) -> Column:
    order = F.lit(order) if isinstance(order, int) else order
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(order.cast("long").alias("turn"), role.cast("string").alias("role"), text.alias("text"))


def _field(name: str, kind: str = "string") -> Column:
    return F.try_variant_get(F.col("_record"), f"$.{name}", kind)


def _messages(name: str, role: str, text: str) -> Column:
    listed = _field(name, f"array<struct<{role}:string,{text}:string>>")
    return F.transform(listed, lambda m, i: _turn(i, m[role], m[text]))


def _speakers() -> Column:
    """Messages whose speakers have names of their own for user and assistant."""
    named = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.transform(_messages("conversations", "from", "value"), lambda t: _turn(
        t["turn"], F.coalesce(named[F.coalesce(t["role"], F.lit(""))], t["role"]), t["text"]))


def _instruction() -> Column:
    more = F.when(F.length(_field("input")) > 0, F.concat(F.lit("\n\n"), _field("input")))
    return F.array(_turn(0, "user", F.concat(F.coalesce(_field("instruction"), F.lit("")), F.coalesce(more, F.lit("")))),
                   _turn(1, "assistant", _field("output")))


# The field paths that make up a layout, and how its turns are read.  Records that hold more fields match
# too, so of two layouts that share fields the one with more of them stands first.
LAYOUTS = {
    ("role", "text", "turn"): lambda: F.array(_turn(_field("turn", "long"), _field("role"), _field("text"))),
    ("messages.content", "messages.role"): lambda: _messages("messages", "role", "content"),
    ("conversations.from", "conversations.value"): _speakers,
    ("input", "instruction", "output"): _instruction,
    ("instruction", "output"): _instruction,
    ("prompt", "response"): lambda: F.array(
        _turn(0, "user", _field("prompt")), _turn(1, "assistant", _field("response"))),
}
FIELDS = {path.split(".")[0] for paths in LAYOUTS for path in paths}


def _holds(path: str) -> Column:
    """Whether ``_record`` has a field, null or not; after a dot, one of the objects in a list."""
    name, _, inner = path.partition(".")
    found = F.try_variant_get(F.col("_record"), f"$.{name}", "variant")
    return F.schema_of_variant(found).rlike(rf"^ARRAY<OBJECT<(.*, )?{inner}: ") if inner else found.isNotNull()


def _fingerprint(paths: tuple[str, ...]) -> Column:
    """Hash of those of ``paths`` that ``_record`` has."""
    return F.xxhash64(F.concat_ws(",", *[F.when(_holds(path), path) for path in paths]))


def _records(records: DataFrame, conv_id: str, record: Column | None) -> DataFrame:
    row = F.to_variant_object(F.struct(*[c for c in records.columns if c in FIELDS])) if record is None else record
    known = records.select(F.col(conv_id).alias("conv_id"), row.alias("_record"))
    matches = [F.when(_fingerprint(paths) == F.xxhash64(F.lit(",".join(paths))), at) for at, paths in enumerate(LAYOUTS)]
    return known.withColumn("_layout", F.coalesce(*matches))


def canonical_turns(records: DataFrame, conv_id: str = "conv_id", record: Column | None = None) -> DataFrame:
    """Turns ``(conv_id, turn, role, text)`` of records in any of ``LAYOUTS``.

    A record is the row's columns, or the variant ``record`` (for JSON lines:
    ``parse_json``); fields that its layout does not name are ignored.  Null
    texts and roles are empty.  :func:`unread_records` gives the records of no
    known layout.
    """
    turns = F.coalesce(*[F.when(F.col("_layout") == at, read()) for at, read in enumerate(LAYOUTS.values())])
    return _records(records, conv_id, record).select("conv_id", F.inline(turns)).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def unread_records(records: DataFrame, conv_id: str = "conv_id", record: Column | None = None) -> DataFrame:
    """Records that :func:`canonical_turns` cannot read: ``(conv_id, record, fields)``.

    ``record`` is the record as JSON and ``fields`` the type that it has.
    """
    return _records(records, conv_id, record).where(F.col("_layout").isNull()).select(
        "conv_id", F.to_json("_record").alias("record"), F.schema_of_variant("_record").alias("fields"))


def escape(text: Column) -> Column:
    r"""Put a backslash into control strings: ``</s>`` becomes ``<\/s>``, and that ``<\\/s>``."""
    return F.regexp_replace(text, _HEAD + r"(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _HEAD + r"\\(\\*)" + _REST, "$1$2")


def format_chats(turns: DataFrame) -> DataFrame:
    """One text per conversation: ``(conv_id, formatted, loss)``.

    ``loss`` lists the spans ``(start, length)`` in code points that hold what
    the assistant says.  Turns go by ``turn``, null first; equal ones by role
    and text, and repeated rows stay repeated.  Null ids form one conversation.
    """
    head = F.concat(F.lit(TURN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    pieces = turns.select(
        "conv_id", F.row_number().over(order).alias("at"), "role", head.alias("head"), escape(F.col("text")).alias("said"))
    whole = F.concat("head", "said", F.lit(END))
    before = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(whole)).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("said").alias("length")))
    return pieces.select("conv_id", "at", whole.alias("piece"), span.alias("span")).groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "piece"))), lambda p: p["piece"]), "")
        .alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss"))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``turns`` (role, text) and ``learned`` (texts under the mask)."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        said = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END))
        return F.struct(unescape(F.replace(role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(said).alias("text"))

    pieces = F.split("formatted", r"<\|turn\|>")
    return chats.select(
        "*", F.transform(F.slice(pieces, 2, F.size(pieces)), turn).alias("turns"),
        F.transform("loss", lambda s: unescape(F.substring(
            F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))).alias("learned"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what their formatted texts hold."""
    back = read_chats(saved(format_chats(canonical_turns(conversations))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        let(F.array_join("learned", ""), lambda x: F.struct(
            F.length(x).cast("long").alias("n"), F.sha2(x, 256).alias("sha"))).alias("_loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select("conv_id", "n_turns", "turns_sha256", F.col("_loss.n").alias("loss_chars"),
             F.col("_loss.sha").alias("loss_sha256"), "formatted_chars")
