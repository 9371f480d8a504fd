"""Test corpus builders and brute-force reference helpers. All text is synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.sources.tables import table_path
from tests.support import assert_rows, table

# Column names that the operators use internally.
CLASHING_NAMES = """
    fingerprint node id size count key words position shingle bucket tile side depth path copies
    score statistics target weight rank n_links component_id n_words start length host layout
    matches tie_break row turn slot
""".split()


def random_words(seed: int, count: int, vocabulary: int = 100_000) -> list[str]:
    """Return `count` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(words: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(
            rng.randrange(10**9), rng.randrange(2)
        )
    return words


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return table(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names that operators must not read, drop or fail on."""
    return df.withColumns(
        {name: lit(f"own {name}") for name in (*CLASHING_NAMES, "a.b")}
    )


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Compare all index pairs and return each node's degree and its component's minimum id."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if has_edge(a, b):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    component_ids = [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]
    return list(zip(degrees, component_ids))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a result has the columns and rows that DuckDB gives over the corpus tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(query).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected)
