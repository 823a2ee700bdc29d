"""Test data builders and simple reference implementations for the corpus operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lendwatch.frames import create_local_df

# Names that the operators use for temporary columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "_key",
    "_match",
    "_result",
    "_place",
    "_shard",
    "node",
    "tile",
    "a.b",
)


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples, coalesced to two partitions."""
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with `CONFLICTING_COLUMNS` added."""
    return with_conflicting_columns(
        make_dataframe(spark, rows, "doc_id long, text string")
    )


def make_embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (vec_id, embedding, label) DataFrame with `CONFLICTING_COLUMNS` added."""
    return with_conflicting_columns(
        make_dataframe(spark, rows, "vec_id long, embedding array<double>, label int")
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text from a vocabulary of a few hundred synthetic words."""
    rng = random.Random(seed)
    syllables = ("ka", "lo", "min", "ter", "sü", "ban", "ri")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def reference_connected_components(nodes: Iterable, edges: list[tuple]) -> dict:
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
