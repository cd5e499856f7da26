"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stewardry.catalog import read_job_sql
from tests.support import to_multiset, sample_dir

# Names of the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row turn draw lane number place origin copies size length start word bits digest prefix "
    "fingerprint component block home shard slot serial floor toxic page original payload odd.name"
).split()


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
):
    """Create a DataFrame from ``rows`` with at most three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` to ``df``, each with its own name as its value."""
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate a reproducible text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_docs() -> list[tuple]:
    """Return documents with null IDs, null, blank and very long texts, and duplicates.

    The duplicates cover IDs, texts and entire rows.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Word"),
        (5, "word"),
        (6, random_text(1, 60)),
        (6, random_text(1, 60)),
        (7, random_text(1, 60)),
        (7, random_text(2, 60)),
        (None, random_text(2, 60)),
        (None, random_text(3, 60)),
        (None, random_text(3, 60)),
        (None, None),
        (-(2**63), "\x00 nul, ÄÖ and 漢字 🙂 " * 9),
        (2**63 - 1, "\x00 NUL, äö and 漢字 🙂 " * 9),
        (8, random_text(4, 40_000)),
        (9, random_text(4, 40_000) + "."),
    ]


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    table = pq.read_table(Path(sample_dir(scale), f"{table_name}.parquet"))
    return list(zip(*[table[name].to_pylist() for name in columns]))


def assert_query_matches_sql(
    spark: SparkSession, query, table_name: str, data_dir: str
) -> None:
    """Assert that a single-table query matches its reference SQL in columns, types and rows."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        expected = pa.table(connection.sql(read_job_sql(query)).arrow())
    actual = query(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual.to_pylist()) == to_multiset(expected.to_pylist())
