"""A hash-bucketed table that streaming jobs update by overwriting individual buckets."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.sources.folders import (
    exists,
    publish_version,
    read_json,
    list_versions,
    write_json,
)


@dataclass(frozen=True)
class BucketedTable:
    """A copy-on-write table, hash-partitioned on ``column`` into ``n_buckets`` buckets.

    Each version contains full copies of only the changed buckets, plus a manifest of every bucket's
    current location. Writes are therefore atomic, and reads never need to merge versions.
    """

    spark: SparkSession
    folder: str
    schema: str
    column: str
    n_buckets: int

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, schema: str, column: str, n_buckets: int
    ) -> Self:
        """Create an empty table if none exists. An existing table keeps its layout."""
        if not exists(spark, f"{folder}/layout.json"):
            layout = {"schema": schema, "column": column, "n_buckets": n_buckets}
            write_json(spark, f"{folder}/layout.json", layout)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        return cls(spark, folder, **read_json(spark, f"{folder}/layout.json"))

    def buckets_of(self, df: DataFrame) -> set[int]:
        return {bucket for (bucket,) in df.select(self._bucket()).distinct().collect()}

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets, or the whole table if ``buckets`` is None."""
        paths = [
            f"{self.folder}/{version}/rows/bucket={bucket}"
            for bucket, version in self._places().items()
            if buckets is None or bucket in buckets
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def rewrite(self, buckets: Collection[int], df: DataFrame, batch_id: int) -> None:
        """Overwrite ``buckets`` with ``df``, whose columns must be in schema order.

        A stream may replay its last batch on restart, so repeating the last committed ``batch_id``
        is a no-op.
        """
        label = f"batch{batch_id}"
        if not buckets or next(list_versions(self.spark, self.folder), "").endswith(
            f"-{label}"
        ):
            return
        manifest = {
            bucket: version
            for bucket, version in self._places().items()
            if bucket not in buckets
        }
        renamed_df = df.toDF(*StructType.fromDDL(self.schema).names)
        # The rebalance hint yields one file per bucket, unless a bucket is too large for one task.
        bucketed_df = renamed_df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )

        def write_version(path: str) -> None:
            bucketed_df.write.parquet(f"{path}/rows", partitionBy="bucket")
            written_buckets = (
                bucket
                for bucket in buckets
                if exists(self.spark, f"{path}/rows/bucket={bucket}")
            )
            manifest.update(dict.fromkeys(written_buckets, path.rpartition("/")[2]))
            write_json(self.spark, f"{path}/places.json", manifest)

        publish_version(self.spark, self.folder, label, write_version)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.n_buckets))

    def _places(self) -> dict[int, str]:
        """Read the latest manifest, which maps each non-empty bucket to its current version."""
        latest_path = next(list_versions(self.spark, self.folder), None)
        manifest = (
            read_json(self.spark, f"{latest_path}/places.json") if latest_path else {}
        )
        return {int(bucket): version for bucket, version in manifest.items()}
