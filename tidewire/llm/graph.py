"""Connected groups in a table of links, found with joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.session import run_folder, shared_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, so that lost executors cost no rework."""
    shared_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` from a new Parquet table in the shared folder; for tables that are joined round after round.

    Spark plans with the table's true size.  Sizes guessed for a checkpoint are
    products of those before it, and after some rounds have millions of digits.
    """
    return Rounds(df.sparkSession).write(df)


class Rounds:
    """A table that is written anew in every round; once the next one is complete, the one before it goes."""

    def __init__(self, spark: SparkSession):
        self.spark, self.path = spark, None

    def write(self, df: DataFrame) -> DataFrame:
        """``df`` from a new Parquet table.  Whatever still reads the table of the round before must not run any more."""
        before, self.path = self.path, run_folder(self.spark, "round")
        df.write.parquet(self.path)
        if before:
            place = self.spark._jvm.org.apache.hadoop.fs.Path(before)
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        return self.spark.read.parquet(self.path)


def _toward_least(edges: DataFrame) -> DataFrame:
    """Each row ``(a, b)`` with the least ``b`` of its ``a``, or ``a`` itself if that is less."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return edges.join(least, "a")


def connected(links: DataFrame) -> DataFrame:
    """Groups of ids that links ``(a, b)`` join, directly or over other ids.

    Returns ``(id, root)`` for every linked id but the roots; the root is the
    least id of its group.  Links are turned toward ever smaller ids until
    nothing changes, which takes a few rounds for flat groups and a logarithmic
    number for long chains.
    """
    rounds = Rounds(links.sparkSession)
    edges = rounds.write(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        seen = mark
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _toward_least(large.distinct())
        edges = rounds.write(small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))))
                             .select("col.a", "col.b").where("a <> b").distinct())
