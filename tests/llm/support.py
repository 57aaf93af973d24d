"""Helpers for generating synthetic text and small test corpora."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": "string", "lang": "string", "source": "string"}
)

SYLLABLES = {
    "ka": "ka ki ko ta ti to na ni no ma mi".split(),
    "ru": "ра ро ру ст ни ли во да же пе".split(),
    "th": "th er on an re he in ed nd ble tion".split(),
}

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "doc key result text_crc32 id version data run runs node label group load payload digest "
    "content origin place number position draw identity cut weight count toxic kind owner start "
    "language licensing toxicity repeats domain n_tokens epoch shard slot kept component_id"
).split()


def words(seed, count, lang="th"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed, num_words, lang="th"):
    """Generate ``num_words`` random words, grouped into eight-word sentences."""
    all_words = words(seed, num_words, lang)
    return " ".join(
        f"{' '.join(all_words[i : i + 8])}." for i in range(0, num_words, 8)
    )


def apply_random_edits(text, seed, edits):
    """Apply ``edits`` random word substitutions, deletions or insertions to ``text``."""
    rng, tokens = random.Random(seed), text.split(" ")
    for word in words(f"new {seed}", edits, "ka"):
        i = rng.randrange(len(tokens))
        tokens[i : i + 1] = rng.choice([[word], [], [word, tokens[i]]])
    return " ".join(tokens)


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "th", "a"),
    (3, " \t\n ", "th", "a"),
    (4, "12 345 !?", None, "a"),
    (5, "x", "th", None),
    (6, generate_text(1, 60), "th", "a"),
    (6, generate_text(1, 60), "th", "a"),
    (6, generate_text(2, 60), "th", "b"),
    (7, generate_text(1, 60), "th", "b"),
    (None, generate_text(2, 60), "th", "b"),
    (None, generate_text(3, 60, "ka"), "ka", "b"),
    (None, None, None, None),
    (-8, f"😀 \x00 İ ß {generate_text(4, 60, 'ru')}", "ru", "c"),
    (9, generate_text(5, 190_000), "th", "c"),
    (10, "a" * 40_000, None, "c"),
]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; trailing fields are optional."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def read_sample_rows(dataset, table_name):
    return pq.read_table(Path(dataset.path) / f"{table_name}.parquet").to_pylist()


def with_conflicting_columns(df):
    """Add all ``CONFLICTING_COLUMNS``, plus a map column, which Spark cannot hash or compare."""
    meta = create_map(lit("origin"), lit("test"))
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS} | {"meta": meta}
    )


def extra_columns_preserved(rows, *excluded):
    return all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in excluded
    )
