"""Helpers for building small test corpora. All languages, texts and toxic terms are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length
from pyspark.sql.types import StructType

from panelkeeper.operators.frames import create_literal_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung ge be er en ch keit ä ö ver".split(),
    "fr": "eau ou é ai que ment oi eux le on è ré".split(),
    "es": "ción os ar que ado ll ñ ez mente co ra í".split(),
}
# Inputs that commonly break byte-level text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12345 !!",
    "naïve  café\N{NO-BREAK SPACE}\N{NO-BREAK SPACE}ÉTÉ \N{EM SPACE}ß İ",
    "日本語のテキスト　です 🙂🙂 \x00\x1f end ",
    "a <|endoftext|> b\n\n <|endoftext|>c<|endoftext|>",
    "it 's it's\r\n\r\n  'll \n x\n",
]
# Names that operators use for intermediate or output columns.
_CONFLICTING_COLUMNS = (
    "count size score text_id class_id salt salts uses bucket leader part parts digest first model"
    " language keep perplexity lang_pred draw machine host content blocks shard block rank place"
    " toxic word row rate seed weight order task sequence_id n_tokens source_key"
).split()


def prose(rng: Random, lang: str = "en", words: int = 80) -> str:
    syllables = SYLLABLES[lang]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]

    def generate_word() -> str:
        letters = "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        return letters + rng.choice([""] * 10 + [",", "."])

    return " ".join(generate_word() for _ in range(words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["th"], [f"new{rng.getrandbits(30)}"]])
    return " ".join(words)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return create_literal_df(spark, records, schema)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    rows_with_defaults = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    docs_df = table(
        spark,
        "doc_id long, text string, lang string, source string",
        rows_with_defaults,
    )
    return with_conflicting_columns(
        docs_df.withColumn("n_chars", length("text").cast("long"))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in (*_CONFLICTING_COLUMNS, "a.b"))
    )


def run_corpus_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run ``query`` in DuckDB against the Parquet files in ``data_dir``."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return conn.sql(query).to_arrow_table()
