"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections import defaultdict
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally and that could collide with input columns.
COLLIDING_COLUMNS = (
    "id row node doc version key size score payload component group block kept line lines vector length "
    "dimension shard weight copies target candidates odd.name"
).split()


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in COLLIDING_COLUMNS})


def preserves_colliding_columns(row) -> bool:
    return all(row[name] == f"my {name}" for name in COLLIDING_COLUMNS)


def generate_words(seed: Hashable, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def generate_text(seed: Hashable, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words)).capitalize() + "."


def perturb_text(text: str, seed: Hashable, num_changes: int) -> str:
    words = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(words)), num_changes),
        generate_words(("new", seed), num_changes),
    ):
        words[index] = word
    return " ".join(words)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    neighbours = defaultdict(set)
    component_by_node = {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack.extend(neighbours[node])
    return component_by_node


def read_sample_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(sql: str, data_dir: Path, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{data_dir / table_name}.parquet')"
        )
        return pa.table(connection.sql(sql))


def get_executed_plan(df: DataFrame) -> str:
    """Return the final physical plan of a DataFrame that has already been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
