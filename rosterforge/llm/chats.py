"""Bring chats of different record layouts into one form and write them with a chat template.

Tables of mixed records hold the fields of several layouts, most of them NULL in any one row. The
names of the nested fields that a row does fill are hashed, and the hash selects the layout whose
mapping turns the row into turns of a role and a text. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    With ``role`` and ``text``, these are the fields of a turn: of each item of the list ``items``,
    or of the record itself if ``items`` is None. Else ``parts`` names for each role the fields that
    make up its text, joined by blank lines. ``optional`` fields may be NULL in a record; a part
    whose fields are all NULL is no turn. ``aliases`` maps the layout's role names to usual ones.
    """

    name: str
    items: str | None = None
    role: str | None = None
    text: str | None = None
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    optional: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        """Names of all fields of the layout; those of list items follow the list's name."""
        if self.parts:
            return {name for _, names in self.parts for name in names}
        inner = {self.role, self.text}
        return {f"{self.items}[]", *(f"{self.items}[].{x}" for x in inner)} if self.items else inner

    def fingerprints(self) -> set[str]:
        """The sets of filled fields, as text, that records of this layout can have."""
        free = set(self.optional) if self.parts else {p for p in self.paths() if not p.endswith("[]")}
        fixed = self.paths() - free
        return {",".join(sorted(fixed | set(some)))
                for n in range(len(free) + 1) for some in combinations(sorted(free), n)}


#: Layouts in common use. Where two fit a record, the first one counts.
LAYOUTS = (
    Layout("turn", role="role", text="text"),
    Layout("messages", items="messages", role="role", text="content"),
    Layout("conversations", items="conversations", role="from", text="value",
           aliases={"human": "user", "gpt": "assistant"}),
    Layout("instruction", parts=(("system", ("system",)), ("user", ("instruction", "input")),
                                 ("assistant", ("output",))), optional=("system", "input")),
    Layout("prompt", parts=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))),
           optional=("system",)),
    Layout("completion", parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
)


def _known_paths(schema: StructType, layouts: Sequence[Layout]) -> dict[str, Column]:
    """For each field of a layout that the table has, whether a row fills it."""
    types = {f.name: f.dataType for f in schema}
    out = {}
    for path in set().union(*(layout.paths() for layout in layouts)):
        items, inner = path.partition("[]")[::2] if "[]" in path else (path, "")
        if items not in types:
            continue
        column, inner = F.col(f"`{items}`"), inner.removeprefix(".")
        if not inner:
            out[path] = column.isNotNull()
        elif isinstance(types[items], ArrayType) and inner in types[items].elementType.fieldNames():
            # The list of this field's values, one for each item.
            out[path] = F.coalesce(F.exists(column[inner], F.isnotnull), F.lit(False))
    return out


def _turn(role: Column, text: Column, aliases: Mapping[str, str]) -> Column:
    role = F.coalesce(role.cast("string"), F.lit(""))
    known = role
    for name, usual in aliases.items():
        known = F.when(role == name, F.lit(usual)).otherwise(known)
    return F.struct(known.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))


def _mapped(layout: Layout) -> Column:
    """The turns of a record of this layout."""
    if layout.items:
        return F.transform(F.col(f"`{layout.items}`"),
                           lambda x: _turn(x[layout.role], x[layout.text], layout.aliases))
    if not layout.parts:
        return F.array(_turn(F.col(layout.role), F.col(layout.text), layout.aliases))
    said = [F.struct(F.lit(role).alias("role"), F.when(
        F.coalesce(*names).isNotNull(), F.concat_ws("\n\n", *names)).alias("text")) for role, names in layout.parts]
    return F.filter(F.array(*said), lambda turn: turn["text"].isNotNull())


def with_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``records`` with its ``layout`` and its ``turns`` (``role``, ``text``).

    NULL roles and texts count as empty. Both new columns are NULL where no layout fits, that is
    where a record fills fields of several ones or leaves out one that its layout needs. Fields that
    no layout names don't matter. Columns that are called like the new ones are replaced.
    """
    known = _known_paths(records.schema, layouts)
    usable = [x for x in layouts if x.paths() - set(x.optional) <= set(known)]
    filled = F.concat_ws(",", *[F.when(known[path], F.lit(path)) for path in sorted(known)])
    fingerprint = F.xxhash64(filled)
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for each in reversed(usable):
        fits = fingerprint.isin(*[F.xxhash64(F.lit(x)) for x in sorted(each.fingerprints())])
        missing = [n for _, names in each.parts for n in names if n not in records.columns]
        mapped = each if not missing else Layout(each.name, parts=tuple(
            (role, kept) for role, names in each.parts if (kept := tuple(n for n in names if n not in missing))))
        layout = F.when(fits, F.lit(each.name)).otherwise(layout)
        turns = F.when(fits, _mapped(mapped).cast(TURNS)).otherwise(turns)
    return records.withColumns({"layout": layout, "turns": turns})


# The template: <|im_start|>ROLE, a line end, TEXT, <|im_end|> and a line end for every turn.
START, END = "<|im_start|>", "<|im_end|>\n"


def _escaped(text: Column) -> Column:
    """``text`` without any "<|": a backslash is put before the bar, after those already there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


#: Characters that would break a turn's first line, and what stands for them. The first one comes first
#: when writing and last when reading.
ROLE_MARKS = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"))


def _role_line(role: Column) -> Column:
    for char, mark in ROLE_MARKS:
        role = F.replace(role, F.lit(char), F.lit(mark))
    return role


def _role_of(line: Column) -> Column:
    for char, mark in reversed(ROLE_MARKS):
        line = F.replace(line, F.lit(mark), F.lit(char))
    return line


def format_chats(records: DataFrame, key: str, order: str, learned: str = "assistant",
                 layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """One row per value of ``key``: the chat as ``pieces`` (``text``, ``loss``).

    The pieces joined are the formatted chat. Those with ``loss`` are what a model learns to say:
    the whole texts of the role ``learned``, one piece for each turn. A chat's records follow one
    another by ``order``, NULL first, and equal ones by their turns; repeated rows are repeated
    turns. Records without a known layout are left out. NULL keys make one chat. A chat is one
    training text, so its turns meet in one row.
    """
    said = with_turns(records, layouts).where("turns is not null") \
        .groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), "turns"))).alias("said"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn = lambda t: F.array(
        piece(F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n")), F.lit(False)),
        piece(_escaped(t["text"]), t["role"] == learned), piece(F.lit(END), F.lit(False)))
    return said.select(key, F.flatten(F.transform(F.flatten("said.turns"), turn)).alias("pieces"))


def formatted(pieces: Column) -> Column:
    """The formatted chat."""
    return F.array_join(pieces["text"], "")


def read_turns(chat: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted chat, as they were before escaping."""
    turns = F.split(chat, r"<\|im_end\|>\n", -1)
    line = lambda turn: F.substring_index(turn, "\n", 1)
    return F.transform(
        F.slice(turns, F.lit(1), F.size(turns) - 1),
        lambda turn: F.struct(
            _role_of(F.substr(line(turn), F.lit(len(START) + 1))).alias("role"),
            _unescaped(F.substr(turn, F.length(line(turn)) + 2)).alias("text")))


def read_learned(pieces: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: _unescaped(p["text"])), "")


def read_chats(chats: DataFrame) -> DataFrame:
    """Counts and digests of formatted chats (``conv_id``, ``pieces``), from what a reader gets back:
    turns, and the text under the loss mask."""
    return chats.select("conv_id", formatted(F.col("pieces")).alias("chat"),
                        read_learned(F.col("pieces")).alias("learned")) \
        .select("conv_id", F.length("chat").cast("long").alias("formatted_chars"), "learned",
                read_turns(F.col("chat")).alias("turns")) \
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                    t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                "formatted_chars")
