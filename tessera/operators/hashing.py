"""Feature hashing of terms into a fixed number of buckets, with Spark's own ``HashingTF``."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BUCKETS = 1 << 18


def hashed_counts(tf: DataFrame, doc: str = "file_id", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """(doc, bucket, n): summed term counts per hash bucket; every distinct term is hashed once."""
    hasher = HashingTF(numFeatures=num_buckets, inputCol="terms", outputCol="hashed")
    hashed = hasher.transform(tf.select("term").distinct().withColumn("terms", F.array("term")))
    buckets = hashed.select("term", F.unwrap_udt("hashed")["indices"][0].alias("bucket"))
    return (tf.join(buckets, "term").groupBy(doc, "bucket")
            .agg(F.sum("tf").cast("double").alias("n")))


def hashed_idf(counts: DataFrame, n_docs: int, doc: str = "file_id") -> DataFrame:
    """(doc, bucket, weight) = n x ln((N + 1) / (df(bucket) + 1))."""
    df = counts.filter(F.col("n") != 0).groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return (counts.join(df, "bucket", "left")
            .select(doc, "bucket", (F.col("n") * F.log(F.lit(n_docs + 1) / (F.coalesce("df", F.lit(0)) + 1)))
                    .alias("weight")))
