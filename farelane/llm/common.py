"""What several corpus operators need: stored steps, kept columns, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.session import fresh_dir


class Scratch:
    """Steps of one run, written as Parquet to the shared checkpoint folder.

    A written step cuts the lineage, so a lost executor costs a reread and not
    a recomputation.  ``drop`` removes steps that nothing reads any more; it
    touches only folders that this object has written.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._root = fresh_dir(spark, label)
        self._paths: dict[int, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/step-{len(self._paths)}"
        self._paths[len(self._paths)] = path
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        stored.scratch_path = path
        return stored

    def drop(self, *steps: DataFrame) -> None:
        written = set(self._paths.values())
        for step in steps:
            path = getattr(step, "scratch_path", None)
            if path in written:
                jvm = self._spark.sparkContext._jvm
                folder = jvm.org.apache.hadoop.fs.Path(path)
                conf = self._spark.sparkContext._jsc.hadoopConfiguration()
                folder.getFileSystem(conf).delete(folder, True)


def packed(df: DataFrame, **named: str) -> DataFrame:
    """All input columns in one struct ``row``, beside the columns worked on.

    Work columns get names of the operator's own choice, so no input column can
    clash with them.
    """
    return df.select(F.struct("*").alias("row"),
                     *[F.col(f"`{source}`").alias(name) for name, source in named.items()])


def unpacked(df: DataFrame, results: dict[str, object]) -> DataFrame:
    """The input columns again, then the results; a result replaces an input
    column of the same name in its place."""
    taken = {name.lower(): name for name in results}
    inputs = df.schema["row"].dataType.names
    old = {name.lower() for name in inputs}
    columns = [results[taken[c.lower()]].alias(c) if c.lower() in taken else F.col(f"row.`{c}`")
               for c in inputs]
    columns += [value.alias(name) for name, value in results.items() if name.lower() not in old]
    return df.select(*columns)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` of every node on an edge ``(a, b)``; the component
    is the least node reachable.

    Alternating large-star and small-star steps: each rewires edges towards
    the least neighbour, using only a minimum per node and a join, so a node
    with very many edges is never gathered in one task.  The number of steps
    grows with the logarithm of the longest path.
    """
    now = scratch.store(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct())
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.withColumnRenamed("m", "b")).distinct())
        following = scratch.store(small)
        scratch.drop(now)
        now = following
        parents = now.select(F.col("a").alias("b")).distinct()
        roots_left = now.join(parents, "b", "left_semi").limit(1).count()
        if not roots_left and not now.groupBy("a").count().where("count > 1").limit(1).count():
            break
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
