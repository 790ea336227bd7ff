"""Merge-on-read tables whose write cost scales with the size of the change rather than the table.

A table is a stack of Parquet layers. Each merge appends a layer with the new rows and a tombstone for each deleted
key; reads take a key's rows from the newest layer that contains it. Layers are compacted once the newer ones outgrow
an older one, which keeps both the layer count and write amplification logarithmic.

A small manifest file lists the layers, and a merge commits by atomically replacing it. An interrupted merge therefore
leaves the table unchanged. A table supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc
from pyspark.sql.types import BooleanType, DataType, DateType, StructField, StructType

from meterflow import storage
from meterflow.functions import clock
from meterflow.operators.joins import join_lookup
from meterflow.sources.outputs import OutputStore, create_empty_df

# A layer is compacted with all newer layers once they total at least this multiple of its row count.
_GROWTH_FACTOR = 3
_TOMBSTONE_FIELD = StructField("_removed", BooleanType())


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the expression that derives it from a row's key."""

    name: str
    data_type: DataType
    value: Column


def partition_by_local_date(ts_col: str, zone: str) -> Partitioning:
    return Partitioning("local_date", DateType(), clock.local_date(ts_col, zone))


def partition_by_month(date_col: Column | str) -> Partitioning:
    return Partitioning("month_start", DateType(), trunc(date_col, "month"))


class CommitManifest:
    """The manifest file for one or more tables. Tables that share a manifest are committed together atomically."""

    def __init__(self, outputs: OutputStore, name: str):
        self._outputs = outputs
        self._file = f"merges/{name}.json"
        self.committed: dict[str, dict] = outputs.read_json(self._file) or {}
        if not all(isinstance(state, dict) for state in self.committed.values()):
            raise ValueError(
                f"{outputs.path(self._file)} lists no layers; choose a new output folder"
            )
        self.tables = dict(self.committed)

    def roll_back(self) -> None:
        """Discard all uncommitted merges."""
        self.tables = dict(self.committed)

    def commit(self) -> None:
        self._outputs.write_json(self._file, self.tables)
        self.committed = dict(self.tables)


class MergeTable:
    """A table in an output directory that supports upserts by ``keys``. Keys may be null and need not be unique.

    Every merge increases the table's ``version``. Callers that supply their own versions, such as batch IDs, get
    exactly-once semantics: a version that has already been applied is skipped. Each merge is auto-committed unless
    the caller passes a manifest as ``ledger`` and commits it explicitly.

    The directories of compacted layers are reused, so a DataFrame read from the table must be checkpointed if it
    needs to stay valid for more than one subsequent merge.
    """

    def __init__(
        self,
        outputs: OutputStore,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
        ledger: CommitManifest | None = None,
    ):
        self._outputs = outputs
        self._name = name
        self._schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._keys = list(keys)
        self._partitioning = [partitioning] if partitioning else []
        self._ledger = ledger or CommitManifest(outputs, name)
        self._commits_itself = ledger is None

    @property
    def version(self) -> int | None:
        return self._ledger.tables.get(self._name, {}).get("version")

    @property
    def is_new(self) -> bool:
        return self.version is None

    def holds(self, version: int | None) -> bool:
        """Return whether the merge with this version has already been applied."""
        return version is not None and not self.is_new and version <= self.version

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``near`` is given, prune to the partitions that contain its keys."""
        partition_filter = lit(True)
        for partition in (
            self._partitioning if near is not None and self._layers else ()
        ):
            # Safe to collect: partition values are days or months, so their count does not grow with the row count.
            partition_filter = col(partition.name).isin(
                [row[0] for row in near.select(partition.value).distinct().collect()]
            )
        return (
            self._resolve(self._layers, partition_filter)
            .filter(~col("_removed"))
            .drop("_removed")
        )

    def upsert(
        self, df: DataFrame, version: int | None = None, *, tasks: int | None = None
    ) -> None:
        """Insert the rows of ``df``, replacing all stored rows with matching keys."""
        self.replace(None, df, version, tasks=tasks)

    def replace(
        self,
        stale_keys: DataFrame | None,
        df: DataFrame,
        version: int | None = None,
        *,
        tasks: int | None = None,
    ) -> None:
        """Upsert ``df`` and delete any other stored rows whose keys are in ``stale_keys``.

        For bulk loads, ``tasks`` sets the number of tasks used to range-partition the rows before writing.
        """
        if self.holds(version):
            return
        changes = self._conform(df).withColumn("_removed", lit(False))
        if stale_keys is not None and self._layers:
            tombstones = stale_keys.select(*self._keys, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._record(
            self._compacted(
                [*self._layers, *self._write(changes, self._layers, tasks)]
            ),
            version,
        )

    def clear(self) -> None:
        """Delete all rows."""
        self._record([], None)

    def accumulate(
        self,
        partial_aggs: DataFrame,
        agg_exprs: Sequence[Column],
        version: int | None = None,
    ) -> None:
        """Merge checkpointed partial aggregates, one row per key, into the stored aggregates using ``agg_exprs``."""
        if self._layers and not self.holds(version):
            stored_aggs = self.read(near=partial_aggs).select("*", self._key())
            stored_aggs = join_lookup(
                stored_aggs,
                self._conform(partial_aggs).select(self._key()),
                ["_key"],
                "left_semi",
            )
            partial_aggs = (
                self._conform(stored_aggs)
                .union(self._conform(partial_aggs))
                .groupBy(*self._keys)
                .agg(*agg_exprs)
            )
        self.upsert(partial_aggs, version)

    @property
    def _layers(self) -> list[dict]:
        return self._ledger.tables.get(self._name, {}).get("layers", [])

    def _key(self) -> Column:
        """Pack the key columns into a null-safe join key: unlike plain columns, null struct fields compare equal."""
        return struct(*self._keys).alias("_key")

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self._schema.names).to(self._schema)

    def _resolve(self, layers: list[dict], partition_filter: Column) -> DataFrame:
        """Return each key's rows and tombstones from the newest layer that contains the key."""
        layer_schema = StructType([*self._schema, _TOMBSTONE_FIELD])
        if not layers:
            return create_empty_df(self._outputs.spark, layer_schema)
        base_df, *delta_dfs = (
            self._scan(layer["folder"])
            .filter(partition_filter)
            .select(*layer_schema.names, self._key(), lit(level).alias("_height"))
            for level, layer in enumerate(layers)
        )
        if delta_dfs:
            changes = reduce(DataFrame.union, delta_dfs)
            latest_levels = changes.groupBy("_key").agg(F.max("_height").alias("_top"))
            base_df = join_lookup(
                base_df.union(changes), latest_levels, ["_key"], "left"
            ).filter("_top IS NULL OR _height = _top")
        return base_df.select(*layer_schema.names)

    def _scan(self, folder: str) -> DataFrame:
        partition_fields = (
            StructField(partition.name, partition.data_type)
            for partition in self._partitioning
        )
        return self._outputs.read(
            f"{self._name}/{folder}",
            StructType([*self._schema, _TOMBSTONE_FIELD, *partition_fields]),
        )

    def _write(
        self, df: DataFrame, layers: list[dict], tasks: int | None = None
    ) -> list[dict]:
        """Write a layer to a directory unused by ``layers`` and the committed table. Return no entry if it is empty."""
        committed_layers = self._ledger.committed.get(self._name, {}).get("layers", [])
        used_folders = {layer["folder"] for layer in (*layers, *committed_layers)}
        # Avoid Hive-style partition names, or the layers could be read as one plain table, including superseded rows.
        folder = next(
            name for index in count() if (name := f"layer-{index}") not in used_folders
        )
        for partition in self._partitioning:
            # Shuffle so that a small partition is written as one file and a large one is split across tasks.
            df = df.withColumn(partition.name, partition.value)
            if tasks:
                df = df.repartitionByRange(tasks, partition.name, *self._keys)
            else:
                df = df.hint("rebalance", partition.name)
        self._outputs.write(
            f"{self._name}/{folder}",
            df,
            *(partition.name for partition in self._partitioning),
        )
        row_count = self._scan(folder).count()
        return [{"folder": folder, "rows": row_count}] if row_count else []

    def _compacted(self, layers: list[dict]) -> list[dict]:
        for level, layer in enumerate(layers):
            if (
                sum(newer_layer["rows"] for newer_layer in layers[level + 1 :])
                >= _GROWTH_FACTOR * layer["rows"]
            ):
                merged_df = self._resolve(layers[level:], lit(True))
                return [
                    *layers[:level],
                    *self._write(
                        merged_df if level else merged_df.filter(~col("_removed")),
                        layers,
                    ),
                ]
        return layers

    def _record(self, layers: list[dict], version: int | None) -> None:
        if version is None:
            version = 0 if self.is_new else self.version + 1
        state = {
            "version": version,
            "schema": self._schema.toDDL(),
            "keys": self._keys,
            "layers": layers,
        }
        self._ledger.tables[self._name] = state
        if self._commits_itself:
            self._ledger.commit()


def read_merge_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the committed rows of the named merge table in a job's output directory."""
    if not storage.exists(spark, f"{output_dir}/merges/{name}.json"):
        raise FileNotFoundError(f"no table {name} is kept in {output_dir}")
    outputs = OutputStore(spark, output_dir)
    state = CommitManifest(outputs, name).committed[name]
    return MergeTable(outputs, name, state["schema"], state["keys"]).read()
