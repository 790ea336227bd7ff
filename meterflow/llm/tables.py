"""The corpus tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, widening numeric types to the declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )
