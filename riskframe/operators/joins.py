"""Size-aware joins that broadcast small tables and otherwise salt hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from riskframe.cluster import (
    BROADCAST_BYTES,
    TASK_ROWS,
    get_parallelism,
    ensure_materialized,
)

_SHARD_COLUMN = "_shard"
_SMALL_TABLE_MAX_ROWS = 10_000
# Rows are counted in this many hash buckets, so hot key detection uses bounded memory.
_KEY_SLOTS = 1 << 18
# Approximate partition size for lookup tables that are too large to broadcast.
_TARGET_PARTITION_BYTES = 32 << 20


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame with its measured row count and size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if small enough, or else a sort-merge hint.

        Spark's own estimate is based on compressed file sizes and ignores arrays and exploded rows.
        """
        return F.broadcast(self.rows) if self.is_small else self.rows.hint("merge")


def materialize_with_size(df: DataFrame) -> SizedTable:
    """Materialize ``df`` and compute its size."""
    return compute_table_size(ensure_materialized(df))


def materialize_small_with_size(df: DataFrame) -> SizedTable:
    """Like ``materialize_with_size``, for narrow tables usually small enough to inline in the plan."""
    head = df.limit(_SMALL_TABLE_MAX_ROWS + 1).toArrow()
    if len(head) > _SMALL_TABLE_MAX_ROWS:
        return materialize_with_size(df)
    local_df = df.sparkSession.createDataFrame(head, df.schema)
    return SizedTable(local_df, len(head), head.nbytes + 16 * len(head))


def compute_table_size(df: DataFrame) -> SizedTable:
    """Compute the size of an already materialized DataFrame."""
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return SizedTable(
        df,
        *df.selectExpr("count(*)", f"coalesce(sum(16L + {row_size_sql}), 0)").first(),
    )


def _byte_size_sql(value_sql: str, dtype: DataType) -> str:
    """Build a SQL expression for a value's size in bytes in Spark's row format."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"8 + coalesce(octet_length({value_sql}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16",
                *(_byte_size_sql(f"{value_sql}.`{f.name}`", f.dataType) for f in dtype),
            ]
        )
    if isinstance(dtype, ArrayType):
        item_size_sql = _byte_size_sql("item", dtype.elementType)
        if "item" in item_size_sql:
            return f"16 + coalesce(aggregate({value_sql}, 0L, (n, item) -> n + {item_size_sql}), 0)"
        return f"16 + coalesce(bigint(array_size({value_sql})), 0) * ({item_size_sql})"
    return "8"


def _salt_hot_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], salt: Column
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys so each group of ``df`` fits in one task; return both sides and the join keys.

    A hot key's rows in ``df`` are distributed across shards by ``salt``, and its rows in ``other``
    are replicated to each shard. The few keys in its hash bucket are salted too; all other keys
    keep a single shard.
    """
    # Cast keys to a common type, since equal values of different types can hash differently.
    key_schema = df.select(*keys).union(other.select(*keys)).schema
    cast_keys = (
        F.col(key).cast(field.dataType) for key, field in zip(keys, key_schema)
    )
    bucket = F.pmod(F.xxhash64(*cast_keys), F.lit(_KEY_SLOTS)).alias("_slot")
    required_shards = F.ceil(F.count("*") / TASK_ROWS.of(df.sparkSession)).alias(
        "_n_shards"
    )
    hot_buckets = materialize_small_with_size(
        df.groupBy(bucket).agg(required_shards).where("_n_shards > 1")
    )
    if hot_buckets.n_rows == 0:
        return df, other, list(keys)

    def with_shard(side: DataFrame, shard: Column) -> DataFrame:
        joined = side.select("*", bucket).join(hot_buckets.for_join(), "_slot", "left")
        return joined.select(*side.columns, shard.alias(_SHARD_COLUMN))

    n_shards = F.coalesce("_n_shards", F.lit(1))
    return (
        with_shard(df, F.pmod(F.xxhash64(salt), n_shards)),
        with_shard(other, F.explode(F.sequence(F.lit(0), n_shards - 1))),
        [*keys, _SHARD_COLUMN],
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to a lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if not isinstance(lookup, SizedTable):
        lookup = materialize_with_size(lookup)
    if lookup.is_small:
        return df.join(lookup.for_join(), list(keys), how)
    # Salt by input partition ID: unlike a row hash it also spreads exact duplicates, and unlike
    # a random number it is stable across task retries.
    left, right, join_keys = _salt_hot_keys(
        df, lookup.rows, keys, salt=F.spark_partition_id()
    )
    # A shuffle hash join builds on the lookup partition and streams the left side without a sort.
    n_partitions = max(
        get_parallelism(df.sparkSession), lookup.n_bytes // _TARGET_PARTITION_BYTES
    )
    left, right = (side.repartition(n_partitions, *join_keys) for side in (left, right))
    return left.join(right.hint("shuffle_hash"), join_keys, how).drop(_SHARD_COLUMN)


def salted_cogroup(
    df: DataFrame, other: DataFrame, keys: Sequence[str], salt: Column, n_salts: int
) -> PandasCogroupedOps:
    """Cogroup so each call gets all of a key's rows in ``other`` and a bounded shard of ``df``.

    ``salt`` must be unique within a key and have at most ``n_salts`` distinct values, so
    ``n_salts`` is also an upper bound on the rows per key.
    """
    rows_per_task = TASK_ROWS.of(df.sparkSession)
    if n_salts > rows_per_task:
        df, other, keys = _salt_hot_keys(df, other, keys, salt)
    n_partitions = max(get_parallelism(df.sparkSession), n_salts // rows_per_task)
    left, right = (
        side.repartition(n_partitions, *keys).groupBy(*keys) for side in (df, other)
    )
    return left.cogroup(right)
