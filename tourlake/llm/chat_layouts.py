"""Turning chat records of many JSON layouts into canonical turns, with built-in functions alone.

A record's schema is the set of its nested field paths, and its fingerprint is their hash. Each different
fingerprint is matched once against declarative layouts, and the records then find their layout by it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    flatten,
    lit,
    lower,
    map_entries,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tourlake.llm.steps import look_up_few, stored

# What chat data sets call the three usual roles.
ROLE_ALIASES = {
    "system": ("system", "developer"),
    "user": ("user", "human", "prompter"),
    "assistant": ("assistant", "gpt", "bot", "model"),
}


def _get_variant_field(value: Column, path: str, kind: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", kind)


def _make_turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class Turn:
    """One turn from the field at ``path``. A non-empty ``appendix`` follows after a blank line."""

    role: str
    path: str
    appendix: str | None = None
    optional: bool = False

    @property
    def needs(self) -> tuple[str, ...]:
        return () if self.optional else (self.path,)

    def turns(self, record: Column) -> Column:
        text = _get_variant_field(record, self.path)
        if self.appendix:
            text = concat_ws(
                "\n\n", text, nullif(_get_variant_field(record, self.appendix), lit(""))
            )
        turns = array(_make_turn_struct(lit(self.role), text))
        return F.filter(turns, lambda _: text.isNotNull()) if self.optional else turns


@dataclass(frozen=True)
class TurnList:
    """A turn for each element of the array at ``path``. Its text is a string or a list of text parts."""

    path: str
    role: str
    text: str
    renames_roles: bool = True

    @property
    def needs(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def turns(self, record: Column) -> Column:
        names = [
            lit(part)
            for role, own in ROLE_ALIASES.items()
            for name in own
            for part in (name, role)
        ]

        def turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            if self.renames_roles:
                role = coalesce(try_element_at(create_map(*names), lower(role)), role)
            listed = _get_variant_field(message, self.text, "array<variant>")
            parts = transform(listed, lambda part: _get_variant_field(part, "text"))
            return _make_turn_struct(
                role,
                coalesce(array_join(parts, ""), _get_variant_field(message, self.text)),
            )

        return transform(_get_variant_field(record, self.path, "array<variant>"), turn)


@dataclass(frozen=True)
class Layout:
    """Fits every schema that has the paths which its parts need. The parts give the turns, in order."""

    name: str
    parts: tuple[Turn | TurnList, ...]

    @property
    def needs(self) -> list[str]:
        return [path for part in self.parts for path in part.needs]

    def turns(self, record: Column) -> Column:
        return concat(*(part.turns(record) for part in self.parts))


_SYSTEM_TURN = Turn("system", "system", optional=True)

# Of several layouts that fit a schema, the first counts.
LAYOUTS = (
    Layout("turns", (TurnList("turns", "role", "text", renames_roles=False),)),
    Layout("messages", (_SYSTEM_TURN, TurnList("messages", "role", "content"))),
    Layout("contents", (_SYSTEM_TURN, TurnList("contents", "role", "parts"))),
    Layout("conversations", (_SYSTEM_TURN, TurnList("conversations", "from", "value"))),
    Layout(
        "prompt_messages",
        tuple(TurnList(path, "role", "content") for path in ("prompt", "completion")),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", "input"),
            Turn("assistant", "output"),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM_TURN,
            Turn("user", "instruction", "context"),
            Turn("assistant", "response"),
        ),
    ),
    Layout(
        "prompt_completion",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")),
    ),
    Layout(
        "prompt_response",
        (_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")),
    ),
    Layout(
        "question_answer",
        (_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")),
    ),
)


def records_from_rows(rows: DataFrame) -> DataFrame:
    """``conv_id`` and a JSON ``record`` for each conversation in a table of ``turn``, ``role`` and ``text``.

    Turns go by number, null last, and ties by role and text. Repeated rows all stay. A null role or text
    is empty, and the rows with a null ``conv_id`` are one conversation. Other columns are ignored.
    """
    ranked = struct(
        col("turn").isNull(),
        "turn",
        _make_turn_struct(col("role"), col("text")).alias("said"),
    )
    turns = sort_array(collect_list(ranked))["said"]
    return rows.groupBy("conv_id").agg(
        to_json(struct(turns.alias("turns"))).alias("record")
    )


def _children(node: Column) -> Column:
    def child(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    fields = map_entries(_get_variant_field(node["value"], "", "map<string,variant>"))
    elements = _get_variant_field(node["value"], "", "array<variant>")
    return coalesce(
        transform(
            fields,
            lambda pair: child(
                concat_ws(".", node["path"], pair["key"]), pair["value"]
            ),
        ),
        transform(
            elements,
            lambda element: child(concat_ws("", node["path"], lit("[]")), element),
        ),
        array(),
    )


def fingerprint_schemas(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """``conv_id``, the ``parsed`` record, its sorted ``paths`` as deep as layouts look, and their hash."""
    depth = max(
        path.count(".") + path.count("[]") + 1
        for layout in layouts
        for path in layout.needs
    )
    parsed = records.select("conv_id", try_parse_json("record").alias("parsed"))
    root = struct(lit(None).cast("string").alias("path"), col("parsed").alias("value"))
    walked = parsed.withColumns(
        {"level": array(root), "paths": array().cast("array<string>")}
    )
    for _ in range(depth):
        walked = walked.withColumn("level", flatten(transform("level", _children)))
        walked = walked.withColumn("paths", array_union("paths", "level.path"))
    paths = sort_array("paths")
    return walked.select(
        "conv_id", "parsed", paths.alias("paths"), xxhash64(paths).alias("fingerprint")
    )


def build_schema_catalog(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Each ``fingerprint`` with its ``paths``, its number of ``records`` and its ``layout``, if one fits."""
    schemas = fingerprint_schemas(records, layouts).groupBy("fingerprint")
    counted = schemas.agg(F.min("paths").alias("paths"), count("*").alias("records"))
    lacking = {
        layout.name: array_except(lit(layout.needs), "paths") for layout in layouts
    }
    fitting = (when(size(paths) == 0, name) for name, paths in lacking.items())
    return counted.withColumn("layout", coalesce(*fitting))


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """``conv_id``, ``fingerprint``, ``layout`` and ``turns`` (role and text) for each JSON ``record``.

    A record that is null, no JSON, or of no known layout stays, with null for layout and turns. Null
    roles and texts become empty, and long texts stay whole. Null ids and repeated rows pass through as
    they are. Other fields and columns are ignored, and an empty table gives no rows.
    """
    catalog = stored(
        build_schema_catalog(records, layouts).select("fingerprint", "layout").dropna()
    )
    matched = look_up_few(
        fingerprint_schemas(records, layouts), catalog, "fingerprint", "left"
    )
    mapped = (
        when(col("layout") == layout.name, layout.turns(col("parsed")))
        for layout in layouts
    )
    return matched.select(
        "conv_id", "fingerprint", "layout", coalesce(*mapped).alias("turns")
    )
