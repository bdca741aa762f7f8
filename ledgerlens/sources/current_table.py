"""A current-state table keyed by transaction id, merged from deliveries.

The table is stored as immutable bucket files: ``<root>/b=<bucket>/v=<version>/``. A small manifest
(``<root>/_manifests/<number>.json``) names the live version of every bucket. Each merge adds the next one
after its buckets are written, and readers take the newest, so a stop at any point leaves a whole table. A merge reads and rewrites only the buckets its batch touches, so the
cost of a merge follows the batch, not the table. Because the merge keeps, per key, the delivery with
the greatest ``received_at``, merging is idempotent, commutative and associative: replays after a
restart and any batch boundaries give the same table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import fs


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``; exact copies collapse to one.

    A hash aggregate with map-side partial aggregation: a key repeated many times is combined before
    the shuffle.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    packed = F.struct(F.col(order_col).alias("__o"), *[F.col(c) for c in others])
    agg = df.groupBy(key).agg(F.max(packed).alias("__r"))
    return agg.select(
        key, F.col("__r.__o").alias(order_col), *[F.col("__r")[c].alias(c) for c in others]
    ).select(*df.columns)


class CurrentStateTable:
    """Latest delivery per key, bucketed by a hash of the key."""

    def __init__(self, spark: SparkSession, root: str, key: str, order_col: str, buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.order_col = order_col
        self.buckets = buckets

    def manifest(self) -> dict:
        newest = max(fs.list_files(self.spark, f"{self.root}/_manifests", ".json"), default=None)
        return json.loads(fs.read_text(self.spark, newest)) if newest else {"number": 0, "buckets": {}}

    def _bucket(self, df: DataFrame):
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def read(self, schema_like: DataFrame | None = None) -> DataFrame | None:
        m = self.manifest()
        paths = [f"{self.root}/b={b}/v={v}" for b, v in sorted(m["buckets"].items(), key=lambda kv: int(kv[0]))]
        if not paths:
            if schema_like is not None:
                return schema_like.limit(0)
            return None
        return self.spark.read.parquet(*paths)

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of deliveries; only buckets present in the batch are rewritten."""
        batch = batch.withColumn("__b", self._bucket(batch))
        touched = sorted(r["__b"] for r in batch.select("__b").distinct().collect())
        if not touched:
            return
        m = self.manifest()
        live = m["buckets"]
        old_paths = [f"{self.root}/b={b}/v={live[str(b)]}" for b in touched if str(b) in live]
        cols = [c for c in batch.columns if c != "__b"]
        merged = batch.select(*cols)
        if old_paths:
            old = self.spark.read.parquet(*old_paths).select(*cols)
            merged = merged.unionByName(old)
        merged = latest_per_key(merged, self.key, self.order_col)
        version = uuid.uuid4().hex
        staged = f"{self.root}/_staged/{version}"
        (
            merged.withColumn("__b", self._bucket(merged))
            .repartition("__b")
            .write.mode("overwrite")
            .partitionBy("__b")
            .parquet(staged)
        )
        # Move each written bucket into its own immutable version folder, then publish the manifest.
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path
        fsys = hpath(staged).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        new_live = dict(live)
        for b in touched:
            src = hpath(f"{staged}/__b={b}")
            if not fsys.exists(src):
                continue
            dst_parent = hpath(f"{self.root}/b={b}")
            fsys.mkdirs(dst_parent)
            fsys.rename(src, hpath(f"{self.root}/b={b}/v={version}"))
            new_live[str(b)] = version
        number = m["number"] + 1
        fs.write_text(self.spark, f"{self.root}/_manifests/{number:012d}.json", json.dumps({"number": number, "buckets": new_live}), replace=False)
