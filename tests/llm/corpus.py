"""Helpers for small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random
from itertools import accumulate, product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir
from tillscope.llm.queries import load_reference_sql

SYLLABLES = "ka lo mi re su ta ne vo pi da gu be zo fé ül ña".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(VOCABULARY) + 3)))
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00\x01",
    "\ufeffÜnï cödé\u3000日本語 😀\U000e0001 é İ ΑΣ.",
    "  two  spaces  ",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from synthetic words with Zipf-distributed frequencies."""
    return " ".join(
        random.Random(seed).choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with out-of-vocabulary tokens."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**9)}x"
    return " ".join(words)


def make_table(
    spark: SparkSession, partitions: int = 3, **columns: pa.Array
) -> DataFrame:
    """Create a DataFrame from the given Arrow columns."""
    return spark.createDataFrame(pa.table(columns)).coalesce(partitions)


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with sequential IDs from 0 unless `ids` is given."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return make_table(spark, doc_id=doc_ids, text=pa.array(texts, pa.string()))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, each set to the string literal `extra`."""
    return df.withColumns(dict.fromkeys(names, lit("extra")))


def load_sample_rows(table_name: str, scale_factor: str = "sf0.001") -> list[dict]:
    """Load all rows of a sample table as dictionaries."""
    return pq.read_table(f"{data_dir(scale_factor)}/{table_name}.parquet").to_pylist()


def run_reference_sql(query_name: str, table_names: str, input_dir: str) -> list[tuple]:
    """Run a query's reference SQL in DuckDB over the space-separated `table_names` in `input_dir`."""
    with duckdb.connect() as connection:
        for table in table_names.split():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'"
            )
        return connection.execute(load_reference_sql(query_name)).fetchall()
