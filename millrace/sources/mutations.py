"""Copy-on-write deletes and upserts on Parquet tables.

Parquet files are immutable, so each operation rewrites the affected partitions to a new directory in a single job and
then updates their locations in the catalog. The swap is atomic per partition, and an interrupted run is safe to retry.
Superseded directories are retained for in-flight readers; cleanup is left to the storage retention policy.
Concurrent writers to the same table are not supported.

A *keyed table*, created by `upsert`, is hash-partitioned by key. Its current partition locations are also recorded in
a commit log next to the data, so a session with an empty catalog can recover the table's state.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import sql_literal
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import max_row_per_key
from millrace.plans.lineage import cached
from millrace.sources.catalog import (
    create_table,
    default_location,
    partition_columns,
    require_table,
)
from millrace.sources.storage import hadoop_path

BUCKET_COLUMN = "key_bucket"


def delete_where(spark: SparkSession, table: str, condition: Column | str) -> DataFrame:
    """Delete rows matching `condition` and return the table. Rows where the condition is null are kept.

    For a partitioned table, only partitions that contain matching rows are rewritten.
    """
    require_table(spark, table)
    df = spark.table(table)
    partition_cols = partition_columns(spark, table)
    should_delete = (
        F.expr(condition) if isinstance(condition, str) else condition
    ).eqNullSafe(True)
    if affected_partitions := _collect_partition_specs(
        df.filter(should_delete), partition_cols
    ):
        new_locations = _rewrite_partitions(
            df.filter(
                _partition_name(partition_cols).isin(*affected_partitions)
                & ~should_delete
            ),
            table,
            partition_cols,
            affected_partitions,
        )
        if partition_cols == [BUCKET_COLUMN]:
            commit = _read_latest_commit(spark, table)
            _write_commit(
                spark, table, commit | {"folders": commit["folders"] | new_locations}
            )
        _set_partition_locations(spark, table, new_locations)
    return spark.table(table)


def upsert(
    df: DataFrame,
    table: str,
    keys: Sequence[str],
    version_cols: Sequence[str],
    buckets: int = 16,
    replace: bool = False,
) -> DataFrame:
    """Upsert `df` into a keyed table, keeping the row with the highest `version_cols` per key, and return the table.

    Conflicts are resolved by version rather than arrival order, so batches may be replayed or arrive out of order.
    Only buckets containing an incoming key are rewritten, and for small batches their unchanged rows are not shuffled.
    `buckets` applies only when the table is created. If `replace` is true, all existing rows are overwritten.
    """
    spark = df.sparkSession
    commit = _read_latest_commit(spark, table) or {
        "number": 0,
        "buckets": buckets,
        "folders": {},
    }
    if not spark.catalog.tableExists(table):
        create_table(
            spark, table, df.schema.toNullable().toDDL(), f"{BUCKET_COLUMN} int"
        )
    if partition_columns(spark, table) != [BUCKET_COLUMN]:
        raise ValueError(f"Table {table} is not a keyed table")
    bucket_locations = {
        f"{BUCKET_COLUMN} = '{bucket}'": None for bucket in range(commit["buckets"])
    } | commit["folders"]
    partition_clauses = (
        f"PARTITION ({spec})"
        + (f" LOCATION {sql_literal(location)}" if location else "")
        for spec, location in bucket_locations.items()
    )
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_clauses)}")

    target_df = spark.table(table)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(commit["buckets"])).cast("int")
    with cached(
        df.to(target_df.drop(BUCKET_COLUMN).schema).withColumn(BUCKET_COLUMN, bucket)
    ) as source_df:
        affected_partitions = _collect_partition_specs(
            (
                spark.range(commit["buckets"]).toDF(BUCKET_COLUMN)
                if replace
                else source_df
            ),
            [BUCKET_COLUMN],
        )
        target_df = target_df.filter(
            _partition_name([BUCKET_COLUMN]).isin(
                [] if replace else list(affected_partitions)
            )
        )
        source_keys_df = source_df.select(*keys).distinct()
        latest_df = max_row_per_key(
            lookup_join(target_df, source_keys_df, keys, how="left_semi").unionByName(
                source_df
            ),
            keys,
            version_cols,
        )
        merged_df = lookup_join(
            target_df, source_keys_df, keys, how="left_anti"
        ).unionByName(latest_df.hint("rebalance", BUCKET_COLUMN))
        new_locations = _rewrite_partitions(
            merged_df, table, [BUCKET_COLUMN], affected_partitions
        )
    _write_commit(spark, table, commit | {"folders": commit["folders"] | new_locations})
    _set_partition_locations(spark, table, new_locations)
    return spark.table(table).drop(BUCKET_COLUMN)


def _partition_name(partition_cols: Sequence[str]) -> Column:
    """Hash a row's partition values into a path-safe name. Filters on it support partition pruning."""
    return F.md5(
        F.to_json(
            F.array(*[F.col(name).cast("string") for name in partition_cols], F.lit(""))
        )
    )


def _collect_partition_specs(
    df: DataFrame, partition_cols: Sequence[str]
) -> dict[str, str]:
    """Map the name of each partition in `df` to its SQL spec. The collect is bounded by the table's partition count."""
    partitions_df = df.select(
        [F.col(name).cast("string") for name in partition_cols]
    ).distinct()
    return {
        name: ", ".join(
            f"{column} = {'NULL' if value is None else sql_literal(value)}"
            for column, value in zip(partition_cols, partition_values)
        )
        for name, *partition_values in partitions_df.select(
            _partition_name(partition_cols), *partition_cols
        ).collect()
    }


def _rewrite_partitions(
    df: DataFrame,
    table: str,
    partition_cols: Sequence[str],
    partition_specs: dict[str, str],
) -> dict[str, str]:
    """Write `df` as a new version of the given partitions and return their new locations, keyed by partition spec."""
    spark = df.sparkSession
    version_dir = f"{_versions(spark, table)}/{uuid.uuid4().hex}"
    if not partition_cols:
        df.write.parquet(version_dir)
        return {"": version_dir}
    df.withColumn("_part", _partition_name(partition_cols)).drop(
        *partition_cols
    ).write.partitionBy("_part").parquet(version_dir)
    locations = {
        spec: f"{version_dir}/_part={name}" for name, spec in partition_specs.items()
    }
    for filesystem, path in (
        hadoop_path(spark, location) for location in locations.values()
    ):
        filesystem.mkdirs(path)
    return locations


def _set_partition_locations(
    spark: SparkSession, table: str, locations: dict[str, str]
) -> None:
    for spec, location in locations.items():
        target = f"{table} PARTITION ({spec})" if spec else table
        spark.sql(f"ALTER TABLE {target} SET LOCATION {sql_literal(location)}")
    spark.catalog.refreshTable(table)


def _versions(spark: SparkSession, table: str) -> str:
    return f"{default_location(spark, table)}.versions"


def _read_latest_commit(spark: SparkSession, table: str) -> dict | None:
    filesystem, pattern = hadoop_path(spark, f"{_versions(spark, table)}/record-*.json")
    commit_paths = [
        status.getPath().toString() for status in filesystem.globStatus(pattern) or []
    ]
    return (
        json.loads(spark.read.text(max(commit_paths)).first().value)
        if commit_paths
        else None
    )


def _write_commit(spark: SparkSession, table: str, commit: dict) -> None:
    """Write a keyed table's next commit to a temporary file, then rename it so partial commits are never visible."""
    commit = commit | {"number": commit["number"] + 1}
    filesystem, temp_path = hadoop_path(
        spark, f"{_versions(spark, table)}/unfinished-{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path)
    stream.write(json.dumps(commit).encode())
    stream.close()
    _, commit_path = hadoop_path(
        spark, f"{_versions(spark, table)}/record-{commit['number']:012d}.json"
    )
    if not filesystem.rename(temp_path, commit_path):
        raise OSError(f"Could not record the new state of {table}")
