"""Training text from conversations of many layouts.

Exports of chat data name and nest the same things differently. Every record
gets a fingerprint, the hash of the nested field paths that it fills, and the
fingerprint selects a declarative mapping from its layout to canonical turns.
Turns are then written in one template, in which only assistant texts count
towards the loss. Everything is column expressions.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role string, text string>>"
#: The template: START role SAYS text END, for each turn.
START, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Strings that steer a model in this or other common templates, parted after their first character.
CONTROL = r"([<\[])(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"
ESCAPED = CONTROL.replace(r"(\\*)", r"\\(\\*)")


class Layout(NamedTuple):
    """Field paths of one layout, and how they become turns.

    ``turns`` has (role, path) pairs, or one (None, path) for a list of
    messages whose role and text are the fields in ``message``. Paths in
    ``optional`` may be empty in a record. With ``renamed``, roles go by other
    names, those in ``ROLES``.
    """

    name: str
    turns: tuple[tuple[str | None, str], ...]
    optional: tuple[str, ...] = ()
    message: tuple[str, str] = ("", "")
    renamed: bool = False

    def fingerprints(self) -> list[str]:
        """Every set of paths that a record of this layout may fill, as ``fingerprint`` writes it."""
        paths = {f"{path}[].{field}" if role is None else path
                 for role, path in self.turns for field in (self.message if role is None else ("",))}
        needed = paths - set(self.optional)
        return [",".join(sorted(needed | set(extra)))
                for n in range(len(self.optional) + 1) for extra in combinations(self.optional, n)]


LAYOUTS = (
    Layout("messages", ((None, "messages"),), ("messages[].content", "messages[].role"), ("role", "content")),
    Layout("message texts", ((None, "messages"),), ("messages[].text",), ("role", "text")),
    Layout("speakers", ((None, "conversations"),), ("conversations[].value",), ("from", "value"), True),
    Layout("prompt", (("system", "system"), ("user", "prompt"), ("assistant", "response")), ("system", "response")),
    Layout("completion", (("user", "prompt"), ("assistant", "completion"))),
    Layout("instruction", (("user", "instruction"), ("user", "input"), ("assistant", "output")), ("input", "output")),
    Layout("question", (("user", "question"), ("assistant", "answer")), ("answer",)),
)
#: Names of the same role in different exports.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _filled_paths(schema: T.StructType, known: set[str]) -> list[Column]:
    """For each known path of the schema, the path if the record fills it, else null."""
    def filled(path: str, name: str) -> Column:
        return F.exists(f"`{path}`", lambda item: item[name].isNotNull())

    found = []
    for field in schema:
        kind = field.dataType
        if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
            for inner in kind.elementType:
                path = f"{field.name}[].{inner.name}"
                if path in known:
                    found.append(F.when(filled(field.name, inner.name), path))
        elif field.name in known:
            found.append(F.when(F.col(f"`{field.name}`").isNotNull(), field.name))
    return found


def fingerprint(df: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the sorted field paths that a record fills, of those any layout knows."""
    known = {path for layout in layouts for paths in layout.fingerprints() for path in paths.split(",")}
    paths = _filled_paths(df.schema, known)
    return F.xxhash64(F.array_join(F.array_sort(F.array_compact(F.array(*paths))), ",") if paths else F.lit(""))


def canonical_turns(df: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` (role and text, in order) to every record.

    Columns of these names are replaced. A record that no layout fits has null
    for both, so it can be found and mapped. Null texts are empty, null roles
    too; in layouts with fixed roles an absent optional field makes no turn.
    Fields outside the layouts are ignored. The first fitting layout counts.
    """
    schema = {field.name: field.dataType for field in df.schema}

    def turns(layout: Layout) -> Column | None:
        if any(role and path not in schema and path not in layout.optional or role is None and path not in schema
               for role, path in layout.turns):
            return None
        if layout.turns[0][0] is None:
            path, (role, text) = layout.turns[0][1], layout.message
            if not {role, text} <= set(schema[path].elementType.names):
                return None
            names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
            return F.transform(f"`{path}`", lambda m: F.struct(
                F.coalesce(names[m[role]] if layout.renamed else F.lit(None), m[role], F.lit("")).alias("role"),
                F.coalesce(m[text].cast("string"), F.lit("")).alias("text")))
        return F.array_compact(F.array(*[F.when(F.col(f"`{path}`").isNotNull(), F.struct(
            F.lit(role).alias("role"), F.col(f"`{path}`").cast("string").alias("text")))
            for role, path in layout.turns if path in schema]))

    layout_of, turns_of = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        value = turns(layout)
        if value is not None:
            fits = F.col("__fingerprint").isin([F.xxhash64(F.lit(paths)) for paths in layout.fingerprints()])
            layout_of, turns_of = F.when(fits, layout.name).otherwise(layout_of), F.when(fits, value).otherwise(turns_of)
    return (df.withColumn("__fingerprint", fingerprint(df, layouts))
            .withColumns({"layout": layout_of, "turns": turns_of}).drop("__fingerprint"))


def escape(text: Column) -> Column:
    """Put one backslash after the first character of each control string, so that none is left."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_chats(df: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``segments``, the conversation in the template as pieces of text with their loss mask.

    The pieces in order are the formatted conversation (``formatted_text``);
    those with ``loss`` are the assistants' texts and nothing else. Control
    strings inside roles and texts are escaped; ``read_turns`` and
    ``loss_texts`` give back the originals. A record without turns has no
    segments, one that no layout fits has null.
    """
    def pieces(turn: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit(START), escape(turn["role"]), F.lit(SAYS)), F.lit(False)),
                       piece(escape(turn["text"]), turn["role"] == "assistant"), piece(F.lit(END), F.lit(False)))

    return canonical_turns(df, layouts).withColumn("segments", F.flatten(F.transform("turns", pieces)))


def formatted_text(segments: Column | str) -> Column:
    return F.array_join(F.transform(segments, lambda piece: piece["text"]), "")


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation, read back from its text."""
    def turn(part: Column) -> Column:
        return F.struct(unescape(F.substring_index(part, SAYS, 1)).alias("role"), unescape(
            F.regexp_extract(part, r"(?s)\Q" + SAYS + r"\E(.*)\Q" + END + r"\E\z", 1)).alias("text"))
    return F.transform(F.filter(F.split(formatted, r"\Q" + START + r"\E"), lambda part, i: i > 0), turn)


def loss_texts(segments: Column | str) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(F.filter(segments, lambda piece: piece["loss"]), lambda piece: unescape(piece["text"]))


def gather_turns(rows: DataFrame) -> DataFrame:
    """Conversations from rows of single turns: ``conv_id`` and ``messages`` in order of ``turn``.

    A conversation becomes one record, so its size is bounded by what a model
    is trained on, not by the table. Turns of equal number are ordered by role
    and text; a null number comes first.
    """
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-2**63)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("messages"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations given as rows of turns, read them back, and return digests of what was read."""
    chats = format_chats(gather_turns(conversations)).select(
        "conv_id", "segments", formatted_text(F.col("segments")).alias("formatted"))
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                        F.array_join(loss_texts(F.col("segments")), "").alias("loss"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
