"""Small synthetic corpora, and the edge case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "ing", "ly"],
    "bb": ["sch", "ein", "ung", "keit", "ü", "ber", "ge", "ach", "ß", "tz", "ie", "ä"],
    "cc": ["ción", "ñ", "ado", "rr", "ez", "os", "ue", "ja", "ll", "í", "mi", "ga"],
    "dd": [
        "山",
        "川",
        "の",
        "は",
        "日本",
        "です",
        "を",
        "語",
        "した",
        "人",
        "に",
        "と",
    ],
}

# Column names that the operators use for intermediate values and output.
CLASHING_NAMES = """
    key row rest words hashes start length fingerprint context lines filled covered firsts first digest labels label
    draw signature set_id node block score predicted counts ids decoded spans mentions secrets kept n_words
    n_tokens n_removed removed count lang_pred before page bits word mask
""".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n "),
    (9004, "word"),
    (9005, "twice the very same row\nof three\nshort lines"),
    (9005, "twice the very same row\nof three\nshort lines"),
    (9006, "one id"),
    (9006, "one id with another text"),
    (None, "a row without an id"),
    (-7, "ΟΔΥΣΣΕΥΣ İstanbul é 😀 x\x1cy\x00z  1234 !?"),
]


def make_prose(seed: int, n_words: int, lang: str = "aa", line_words: int = 12) -> str:
    """Generate deterministic sentences in a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    lines = (
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_low_quality_text(seed: int, n_words: int) -> str:
    """Generate test text deliberately degraded with all caps, symbols or repeated words."""
    words = make_prose(seed, n_words).split()
    match seed % 3:
        case 0:
            return " ".join(f"{word.upper()}!!" for word in words)
        case 1:
            return " ".join(f"{word}###" for word in words)
        case _:
            return " ".join(f"{word} {word}" for word in words)


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, extra string columns and a column per name in `CLASHING_NAMES`."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string()}
        | dict.fromkeys(extra_columns, pa.string())
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: F.lit("clash") for name in CLASHING_NAMES})
    )


def make_labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def sorted_rows(rows: DataFrame | list) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(_to_builtin, rows), key=repr)


def _to_builtin(value):
    if isinstance(value, tuple):
        return tuple(map(_to_builtin, value))
    return list(map(_to_builtin, value)) if isinstance(value, list) else value
