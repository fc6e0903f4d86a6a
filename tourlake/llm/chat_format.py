"""Writing conversations as training text with a loss mask, and reading that text back.

Everything here is made of built-in functions and runs in the JVM.
"""

import codecs
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    lit,
    log2,
    regexp_replace,
    sequence,
    sha2,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tourlake.llm.chat_layouts import LAYOUTS, Layout, extract_canonical_turns


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, its role, ``separator``, its text and ``closing``.

    In roles and texts, these three and the ``reserved`` strings, which other templates and tokenizers take
    for control tokens, get a backslash after their first character. A backslash that already stands after
    such a character is doubled, so that the escape can always be undone and most text stays as it is.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(string) < 2 or "\\" in string for string in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    @property
    def _first_character(self) -> str:
        return f"([{''.join(sorted({re.escape(string[0]) for string in self.control_strings}))}])"

    def escape(self, text: Column) -> Column:
        controls = (
            f"(?<={re.escape(string[0])}){re.escape(string[1:])}"
            for string in self.control_strings
        )
        return regexp_replace(
            text, rf"{self._first_character}(?=\\|{'|'.join(controls)})", r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"{self._first_character}\\", "$1")


def _prefix_sums(numbers: Column) -> Column:
    """The sum up to each element. Every pass doubles the reach, so n elements take log n passes."""

    def widened(totals: Column, step: Column) -> Column:
        reach = call_function("shiftleft", lit(1), step)
        return transform(
            totals, lambda total, at: total + coalesce(get(totals, at - reach), lit(0))
        )

    return aggregate(
        sequence(lit(0), log2(array_size(numbers) + 1).cast("int")), numbers, widened
    )


def _loss_spans(turns: Column, template: ChatTemplate) -> Column:
    """The ``start`` and ``length`` of each trained text, in code points from 0."""

    def span(turn: Column, end: Column) -> Column:
        length = F.length(turn["text"])
        place = struct(
            (end - len(template.closing) - length).alias("start"),
            length.alias("length"),
        )
        return when(turn["role"].isin(*template.trained_roles), place)

    markers = len(template.opening + template.separator + template.closing)
    sizes = transform(
        turns, lambda turn: markers + F.length(turn["role"]) + F.length(turn["text"])
    )
    return F.filter(
        zip_with(turns, _prefix_sums(sizes), span), lambda place: place.isNotNull()
    )


def _extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate
) -> Column:
    """The unescaped text under all spans. In UTF-32, a span is found without walking the text before it."""

    def from_wide(wide: Column) -> Column:
        def cut(span: Column) -> Column:
            units = substring(wide, 4 * span["start"] + 1, 4 * span["length"])
            return template.unescape(
                decode(concat(lit(codecs.BOM_UTF32_BE), units), "UTF-32")
            )

        return array_join(transform(spans, cut), "")

    # As the one element of an array, the text is encoded once and not once for each span.
    return transform(array(encode(formatted, "UTF-32")), from_wide)[0]


def format_turns(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace the column ``turns`` with ``formatted`` and ``loss_spans``. Null turns give nulls."""

    def escaped(turn: Column) -> Column:
        return struct(
            *(template.escape(turn[name]).alias(name) for name in ("role", "text"))
        )

    def written(turn: Column) -> Column:
        opening, separator, closing = map(lit, template.control_strings[:3])
        return concat(opening, turn["role"], separator, turn["text"], closing)

    safe = conversations.withColumn("turns", transform("turns", escaped))
    formatted = array_join(transform("turns", written), "")
    loss_spans = _loss_spans(col("turns"), template)
    return safe.withColumns({"formatted": formatted, "loss_spans": loss_spans}).drop(
        "turns"
    )


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """``conv_id``, ``fingerprint``, ``layout``, ``formatted`` and ``loss_spans`` for each JSON ``record``.

    ``canonical_turns`` says what becomes of odd records; one without a layout has null in the last three
    columns. An empty text has a span of length 0. A conversation is one value, so it must fit a task.
    """
    return format_turns(extract_canonical_turns(records, layouts), template)


def parse_formatted(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the unescaped ``turns`` of each ``formatted`` text, and the ``loss_text`` under its spans."""

    def turn(written: Column) -> Column:
        parts = split(
            substr(written, lit(len(template.opening) + 1)),
            re.escape(template.separator),
        )
        return struct(
            template.unescape(parts[0]).alias("role"),
            template.unescape(parts[1]).alias("text"),
        )

    written = array_remove(split("formatted", re.escape(template.closing)), "")
    loss_text = _extract_loss_text(col("formatted"), col("loss_spans"), template)
    return formatted.withColumns(
        {"turns": transform(written, turn), "loss_text": loss_text}
    )


def round_trip_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Counts and SHA-256 digests of what ``read_back`` finds, to hold against the source of the records."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parse_formatted(formatted, template).select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )
