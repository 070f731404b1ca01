"""Hashes that are reproducible across SQL engines, and deterministic splits based on them."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column
from millrace.functions.times import MICROSECOND_TIMESTAMP_FORMATS


def portable_hash(key: ColumnOrName) -> Column:
    """Cast the key to a string and return the first 15 hex digits of its MD5 as a non-negative bigint."""
    return F.conv(
        F.substring(F.md5(as_column(key).cast("string")), 1, 15), 16, 10
    ).cast("bigint")


def hash_bucket(key: ColumnOrName, buckets: int) -> Column:
    """Hash the key to a bucket from 0 to `buckets - 1`."""
    return portable_hash(key) % buckets


def hash_split(
    key: ColumnOrName, weights: Mapping[str, int], every_n: int = 1
) -> Column:
    """Assign a key to a named split. Equal keys get the same split, and new keys do not change existing assignments.

    `weights` maps each split to its number of buckets, such as `{"train": 70, "eval": 30}`. When splitting a
    `hash_sample`, pass its `every_n`: otherwise the sample's fixed remainder would leave some buckets empty.
    """
    split_by_bucket = F.concat(
        *[F.array_repeat(F.lit(name), weight) for name, weight in weights.items()]
    )
    return F.get(
        split_by_bucket,
        (hash_bucket(key, sum(weights.values()) * every_n) / every_n).cast("int"),
    )


def hash_sample(key: ColumnOrName, every_n: int) -> Column:
    """Check whether a key belongs to the deterministic one-in-`every_n` sample."""
    return hash_bucket(key, every_n) == 1 % every_n


def feature_cross(*features: ColumnOrName, buckets: int | None = None) -> Column:
    """Concatenate categorical features into a cross such as `3_17`, optionally hashed into `buckets` buckets."""
    cross = F.concat_ws("_", *features)
    return cross if buckets is None else hash_bucket(cross, buckets).cast("int")


def row_digest(*columns: ColumnOrName) -> Column:
    """Compute a 32-byte SHA-256 digest of the columns, so wide rows can be compared without shuffling them."""
    return F.unhex(
        F.sha2(F.to_json(F.struct(*columns), MICROSECOND_TIMESTAMP_FORMATS), 256)
    )
