"""Helpers for building small test corpora. All texts, including the toxic words, are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from loadloom.session import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "the ing er on th and st ly".split(),
    "de": "sch ung ein keit ber ach zu ü".split(),
    "ru": "про сто ник ова ли ть же мы".split(),
    "hi": "का नम स्ते भा रत है की में".split(),
}
TOXIC_WORDS = "grumbuk zarfix vodwomp".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12345 !!! 6.7",
    "x",
    "Tabs\tand\r\nbreaks,\x0b form\x0cfeeds\u00a0and\u2003wide  spaces. ",
    "İstanbul ΟΔΟΣ e\u0301 \U0001f600 你好，世界 \x00 it's <|endoftext|> <s>",
    "a" * 3_000,
    " ".join(f"word{i % 9_973}" for i in range(30_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "score name key row page lot count ids lines host line rank group family size tile level width".split()


def documents(
    spark: SparkSession,
    texts: Sequence,
    ids: Sequence | None = None,
    **columns: Sequence,
) -> DataFrame:
    """Create a documents DataFrame. By default, IDs start at 0 and ``lang`` and ``source`` are null."""
    langs, sources = (
        columns.get(name, [None] * len(texts)) for name in ("lang", "source")
    )
    char_counts = [None if text is None else len(text) for text in texts]
    return create_local_df(
        spark,
        list(
            zip(
                ids or range(len(texts)),
                texts,
                langs,
                sources,
                char_counts,
                strict=True,
            )
        ),
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns({**extra_columns, "odd.name": create_map(lit(1), lit(2))})


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def add_toxic_words(rng: random.Random, text: str) -> str:
    return " ".join([text, *rng.choices(TOXIC_WORDS, k=3 + len(text) // 300)])


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict mapping the first column, which must be unique, to a tuple of the remaining columns."""
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def find_connected_components(adjacency: dict[Hashable, Iterable]) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += adjacency[node]
    return roots
