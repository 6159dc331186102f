"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = {
    "north": "sk vor hj ald grim ul fjo rn ey".split(),
    "south": "ma li to na pe ri sa lu che".split(),
    "east": "жа ри ко ва ни ст ум ле бо".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score fingerprint component_id first root words i hash label turn digest n_tokens row leaks guess verdict "
    "position length size shard slot count key part row_key _row_key _salt _leaks _group _KEY item_id dotted.name "
    "_slot _bits _quota _source_key _result source_key lot weight epochs threshold copies form output restored"
).split()


def generate_text(seed: int, n_words: int, lang: str = "south") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None, str | None]]:
    """Return ``(doc_id, text, lang)`` rows with nulls, blanks, ties, duplicate rows and IDs, and a very long text."""
    duplicate_row = (7, generate_text(7, 40), "south")
    return [
        (1, None, "south"),
        (2, "", None),
        (3, " \t\r\n\v\f", "north"),
        (4, "12 + 34 = 46!", "south"),
        (5, "One", None),
        (
            6,
            "  ÄÖ Straße İstanbul ΟΔΟΣ é ́a b\x1c\0 😀 漢字 it's <|endoftext|> <s> ",
            "north",
        ),
        duplicate_row,
        duplicate_row,
        (8, duplicate_row[1], "south"),
        (9, generate_text(9, 30, "north"), "north"),
        (9, generate_text(10, 30, "east"), "east"),
        (None, generate_text(11, 30), "south"),
        (None, None, None),
        (-(2**63), generate_text(12, 60_000), "south"),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a two-partition DataFrame from ``(doc_id, text[, lang])`` rows, with a column for each conflicting name."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "tags": create_map(lit("a"), lit(1))
    }
    return (
        spark.createDataFrame(table).repartition(2, "doc_id").withColumns(extra_columns)
    )
