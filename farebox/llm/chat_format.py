"""Bring chat records of different layouts into turns, and write them as training text.

A record's layout is recognized by a fingerprint: the hash of the nested paths of its filled
fields. Each known fingerprint has a declared mapping to turns; a record whose filled fields
match none has null turns. Fields that no layout mentions are ignored, so records may carry
anything else. All of it is column expressions that run inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Marks of the ChatML template.
TURN_BEGIN, TURN_END = "<|im_start|>", "<|im_end|>"
_TURNS = "array<struct<role: string, text: string>>"


class One(NamedTuple):
    """A turn of a fixed role; its text is that of the fields, with empty lines between."""

    role: str
    fields: tuple[str, ...]

    def paths(self) -> list[str]:
        return list(self.fields)

    def turns(self) -> Column:
        texts = [F.col(f"record.`{field}`").cast("string") for field in self.fields]
        return F.array(F.struct(F.lit(self.role).alias("role"), F.concat_ws("\n\n", *texts).alias("text")))


class Each(NamedTuple):
    """A turn for each element of an array, whose roles may go by other names."""

    array: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        return [f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"]

    def turns(self) -> Column:
        def turn(element: Column) -> Column:
            role = element[self.role].cast("string")
            for name, known in self.roles:
                role = F.when(element[self.role] == name, known).otherwise(role)
            return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(element[self.text].cast("string"), F.lit("")).alias("text"))

        return F.transform(F.col(f"record.`{self.array}`"), turn)


Layout = tuple[One | Each, ...]
_PLAIN: list[Layout] = [
    (One("user", ("prompt",)), One("assistant", ("response",))),
    (One("user", ("prompt",)), One("assistant", ("completion",))),
    (One("user", ("question",)), One("assistant", ("answer",))),
    (One("user", ("instruction",)), One("assistant", ("output",))),
    (One("user", ("instruction", "input")), One("assistant", ("output",))),
    (Each("messages", "role", "content"),),
    (Each("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),),
]
#: Every layout may also have its system text in a field of its own.
LAYOUTS = _PLAIN + [(One("system", ("system",)), *layout) for layout in _PLAIN]


def field_paths(name: str, kind: T.DataType) -> list[str]:
    """Paths of all values in a field, with [] for each element of an array."""
    if isinstance(kind, T.StructType):
        return [path for field in kind for path in field_paths(f"{name}.{field.name}", field.dataType)]
    if isinstance(kind, T.ArrayType):
        return field_paths(f"{name}[]", kind.elementType)
    return [name]


def _fingerprint(fields: dict[str, list[str]], filled: bool) -> Column:
    """Hash of the paths in some top-level fields; with `filled`, of those that a record has."""
    names = [F.lit("\n".join(sorted(fields[name]))) for name in sorted(fields)]
    if filled:
        names = [F.when(F.col(f"record.`{name}`").isNotNull(), paths) for name, paths in zip(sorted(fields), names)]
    return F.xxhash64(F.array_join(F.array(*names), "\n")) if names else F.lit(None).cast("long")


def _by_field(paths: Sequence[str]) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    for path in paths:
        fields.setdefault(path.split("[")[0].split(".")[0], []).append(path)
    return fields


def chat_turns(records: DataFrame, keep: Sequence[str] = (), layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """The `keep` columns and `turns`, an array of `role` and `text`, of each row.

    All other columns are the record. Null roles and texts of messages are empty; a null field
    counts as one that the record doesn't have. Repeated rows stay.
    """
    wanted = {path for layout in layouts for part in layout for path in part.paths()}
    fields = {f.name: known for f in records.schema if f.name not in keep and (known := [p for p in field_paths(f.name, f.dataType) if p in wanted])}
    there = {path for paths in fields.values() for path in paths}
    record = F.struct(*[F.col(f"`{name}`") for name in fields] or [F.lit(None).alias("none")]).alias("record")
    known = records.select(*[F.col(f"`{name}`") for name in keep], record).withColumn("layout", _fingerprint(fields, filled=True))
    turns = F.lit(None).cast(_TURNS)
    for layout in layouts:
        paths = [path for part in layout for path in part.paths()]
        if there.issuperset(paths):
            mapped = F.concat(*[part.turns() for part in layout]).cast(_TURNS)
            turns = F.when(F.col("layout") == _fingerprint(_by_field(paths), filled=False), mapped).otherwise(turns)
    return known.select(*[F.col(f"`{name}`") for name in keep], turns.alias("turns"))


def gather_messages(turns: DataFrame) -> DataFrame:
    """Rows of `conv_id`, `turn`, `role` and `text` as one record of `messages` for each conversation.

    Turns are ordered by number, nulls first, and equal numbers by role and text.
    """
    message = F.struct("turn", "role", F.col("text").alias("content"))
    ordered = F.sort_array(F.collect_list(message))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content"))).alias("messages"))


def _escape(text: Column) -> Column:
    """Put a backslash into each of the template's marks, and one more into marks that have some."""
    return F.regexp_replace(text, r"<(\\*)\|(im_start|im_end)\|>", r"<\\$1|$2|>")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|(im_start|im_end)\|>", r"<$1|$2|>")


def format_chats(chats: DataFrame) -> DataFrame:
    """Replace `turns` by `formatted`, the text of all turns, and `loss`, the parts to learn.

    `loss` has the `begin` and `length`, in code points, of every assistant text. Marks of the
    template inside texts are escaped, so that `read_chats` returns the same turns. Null turns
    give nulls.
    """

    def written(turn: Column) -> Column:
        # The role ends with its line, so it is encoded as in a web address.
        head = F.concat(F.lit(TURN_BEGIN), F.url_encode(turn["role"]), F.lit("\n"))
        return F.struct(head.alias("head"), _escape(turn["text"]).alias("body"), (turn["role"] == "assistant").alias("learned"))

    def place(state: Column, turn: Column) -> Column:
        begin, length = state["at"] + F.char_length(turn["head"]), F.char_length(turn["body"])
        span = F.array(F.struct(begin.alias("begin"), length.alias("length")))
        loss = F.when(turn["learned"], F.concat(state["loss"], span)).otherwise(state["loss"])
        return F.struct((begin + length + len(TURN_END) + 1).alias("at"), loss.alias("loss"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin: int, length: int>>").alias("loss"))
    parts = chats.withColumn("_parts", F.transform("turns", written)).drop("turns")
    text = F.array_join(F.transform("_parts", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END + "\n"))), "")
    return parts.withColumns({"formatted": text, "loss": F.aggregate("_parts", start, place)["loss"]}).drop("_parts")


def read_chats(formatted: DataFrame) -> DataFrame:
    """Add the `turns` of `formatted` texts, and `learned`, all text under `loss`, as they were before formatting."""

    def turn(piece: Column) -> Column:
        line_end = F.locate("\n", piece)
        begin = F.lit(len(TURN_BEGIN) + 1)
        role = F.substr(piece, begin, line_end - begin)
        return F.struct(F.url_decode(role).alias("role"), _unescape(F.substr(piece, line_end + 1)).alias("text"))

    pieces = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda piece: piece != "")
    learned = F.transform("loss", lambda part: _unescape(F.substr(F.col("formatted"), part["begin"] + 1, part["length"])))
    return formatted.withColumns({"turns": F.transform(pieces, turn), "learned": F.array_join(learned, "")})


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Digest what `read_chats` returns, so that formatted texts can be compared with their source.

    `turns_sha256` is of each turn's role and text, both followed by a newline, `loss_sha256` of
    all text to learn; other columns but the texts stay.
    """
    texts = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(formatted).withColumns(
        {
            "n_turns": F.size("turns").cast("long"),
            "turns_sha256": F.sha2(texts, 256),
            "loss_chars": F.char_length("learned").cast("long"),
            "loss_sha256": F.sha2("learned", 256),
            "formatted_chars": F.char_length("formatted").cast("long"),
        }
    ).drop("formatted", "loss", "turns", "learned")
