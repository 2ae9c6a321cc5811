"""Synthetic texts and documents for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# The syllables of three synthetic languages.
SYLLABLES = {
    "north": "sk al vi nd or th ul fj ei mm".split(),
    "south": "ma ri ço la pe ño zi ta bu é".split(),
    "east": "ка ли но пре ст во ду ми за ще".split(),
}

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row size score kept digest signature node shard slot copies draw key weight group bound n_tokens token_ids "
    "lang_pred place rate point quota class_id terms chain"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    """Generate random text with 25 words per line and a full stop at the end of each line."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 25]) + "." for start in range(0, n_words, 25)
    )


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Return the text with ``n_changes`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of the leading ``DOCUMENT_SCHEMA`` columns; the remaining columns are null."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate texts, rows and ids."""
    rng = random.Random(5)
    duplicate_text = generate_text(rng, 60)
    return [
        (1, None, "north", "a"),
        (2, "", "north", "a"),
        (3, " \t\n\x0b\x0c\r", "south", None),
        (4, "12 + 34 = 46!", None, "b"),
        (5, duplicate_text, "north", "b"),
        (5, duplicate_text, "north", "b"),
        (6, duplicate_text, None, None),
        (6, generate_text(rng, 40, "south"), "south", "a"),
        (None, generate_text(rng, 50, "east"), "east", "a"),
        (None, None, None, None),
        (7, generate_text(rng, 60_000), "north", "é"),
        (8, "x" * 30_000, None, "a"),
        (-9, "nul\x00 no\xa0break wide　space 😀 İß <|endoftext|> <s>\r\n", None, "a"),
    ]


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` so that the sort is null-safe."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
