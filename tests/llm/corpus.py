"""Builders for small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tourlake.session import create_local_dataframe

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "doc",
    "edition",
    "row",
    "key",
    "line",
    "count",
    "pool",
    "fingerprint",
    "leaks",
    "stays",
    "a.b",
]


class TextGenerator:
    """Generates synthetic text from random syllables."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ne ru sa ti vo be du fa go"
    ):
        self.draw = random.Random(seed)
        self._syllables = syllables.split()

    def words(self, num_words: int) -> list[str]:
        return [
            "".join(self.draw.choices(self._syllables, k=self.draw.randint(1, 4)))
            for _ in range(num_words)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Apply ``num_edits`` random word insertions, deletions or substitutions to the text."""
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.draw.randrange(len(words))
            num_removed, num_added = self.draw.choice([(0, 1), (1, 0), (1, 1)])
            words[index : index + num_removed] = self.words(num_added)
        return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(
    first_id: int = 1_000, long_words: int = 120_000
) -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, empty and very long texts, unusual characters, exact duplicates and duplicate IDs."""
    generator = TextGenerator(seed=first_id)
    texts = [
        None,
        "",
        " \t\r\n\v\f\n",
        "Ein Wort",
        "ÄÖÜ äöü\N{NO-BREAK SPACE}ß 旅行 \N{PALM TREE}\0 e\N{COMBINING ACUTE ACCENT} \x85 <|endoftext|> it's  ",
        "x" * 70_000,
        "\n".join(generator.text(long_words // 4) for _ in range(4)),
    ]
    duplicate_row = first_id + 50, generator.text(60)
    null_id_rows = [(None, generator.text(60)), (None, generator.text(60))]
    duplicate_id_rows = [
        (-first_id, generator.text(60)),
        (-first_id, generator.text(60)),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *null_id_rows,
        *duplicate_id_rows,
    ]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and the ``COLLIDING_COLUMNS``."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def with_colliding_columns(rows) -> list[tuple]:
    """Extend ``(doc_id, text)`` rows to match the output of ``make_documents_df``."""
    return [(*row, *COLLIDING_COLUMNS) for row in rows]
