"""Read and write the contents of a job's output directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from meterflow import storage

_MARKER_FILE = "_METERFLOW"

# These options make strings and timestamps round-trip exactly, regardless of the session time zone.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*columns).limit(0)


class OutputStore:
    """Named tables, CSV reports and state files in one output directory.

    A rerun overwrites the previous run's outputs. To avoid overwriting unrelated files, the directory must be new,
    empty or contain this library's marker file. If ``folder`` is omitted, a new directory is created under the
    cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(
            folder or f"{storage.shared_folder(spark)}/meterflow-{uuid.uuid4().hex}"
        ).rstrip("/")
        if not storage.exists(spark, self.path(_MARKER_FILE)):
            if storage.has_entries(spark, self.folder):
                raise FileExistsError(
                    f"{self.folder} holds other files; choose a new or empty output folder"
                )
            storage.touch(spark, self.path(_MARKER_FILE))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Overwrite a Parquet table."""
        writer = df.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.path(name), mode="overwrite")

    def write_partitions(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Overwrite only the partitions of a Parquet table that are present in ``df``."""
        writer = df.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path(name), mode="overwrite")

    def append_batch(
        self, name: str, df: DataFrame, batch_id: int, *partition_by: str
    ) -> None:
        """Append a batch in its own partitions, so a replay overwrites it instead of creating duplicates."""
        if partition_by:
            self.write_partitions(
                name,
                df.withColumn("batch_id", lit(batch_id)),
                *partition_by,
                "batch_id",
            )
        else:
            # A partitioned write would needlessly sort all rows by the constant batch ID.
            self.write(f"{name}/batch_id={batch_id}", df.drop("batch_id"))

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not storage.exists(self.spark, self.path(name)):
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        self.write(name, df)
        return self.read(name, df.schema)

    def publish_csv(
        self, name: str, df: DataFrame, *, compression: str = "none"
    ) -> DataFrame:
        """Overwrite a directory of CSV files with headers and read it back."""
        writer = df.write.options(**_CSV_OPTIONS, **_CSV_TIME_FORMATS)
        writer.csv(self.path(name), mode="overwrite", compression=compression)
        # Nulls are written as empty fields and empty strings as ""; by default both would be read as null.
        reader = self.spark.read.schema(df.schema).options(
            **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
        )
        return reader.csv(self.path(name), mode="FAILFAST")

    def read_json(self, name: str) -> dict | None:
        """Read a state file, or return None if it does not exist."""
        return storage.read_json(self.spark, self.path(name))

    def require_json(self, name: str) -> dict:
        """Read a state file, raising ``FileNotFoundError`` if it does not exist."""
        content = self.read_json(name)
        if content is None:
            raise FileNotFoundError(self.path(name))
        return content

    def write_json(self, name: str, content: dict) -> None:
        """Atomically overwrite a state file."""
        storage.write_json(self.spark, self.path(name), content)
