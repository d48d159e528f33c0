"""A token labeller learned from stored tagger output.

The model is a table: for each exact token, each lower-cased token and each
word shape, the label it most often carried in training. Prediction backs
off from exact token to lower-cased token to shape. Training is three
aggregates; prediction is three equi-joins (the shape table has four rows
and is broadcast). The model is saved and loaded as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTITY_LABELS = ["PERSON", "ORGANIZATION", "LOCATION"]


def word_shape(token) -> F.Column:
    """'D' digits, 'C' capitalised, 'L' lower-case start, 'P' anything else."""
    t = F.col(token) if isinstance(token, str) else token
    first = F.substring(t, 1, 1)
    return (
        F.when(t.rlike(r"\A[0-9]+\z"), F.lit("D"))
        .when((F.upper(first) == first) & (F.lower(first) != first), F.lit("C"))
        .when((F.lower(first) == first) & (F.upper(first) != first), F.lit("L"))
        .otherwise(F.lit("P"))
    )


def train(tokens: DataFrame) -> DataFrame:
    """Model rows (kind, key, label, support) from (token, label) rows."""
    keyed = tokens.where(F.col("token").isNotNull() & F.col("label").isNotNull()).select(
        F.explode(F.array(
            F.struct(F.lit("exact").alias("kind"), F.col("token").alias("key")),
            F.struct(F.lit("lower").alias("kind"), F.lower("token").alias("key")),
            F.struct(F.lit("shape").alias("kind"), word_shape("token").alias("key")),
        )).alias("k"), "label",
    ).select("k.kind", "k.key", "label")
    counts = keyed.groupBy("kind", "key", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("kind", "key").agg(
        F.max_by("label", F.struct("n", F.col("label"))).alias("label"), F.sum("n").alias("support")
    )


def save(model: DataFrame, path: str) -> None:
    """Write the model; an existing model at ``path`` is an error."""
    model.write.mode("error").partitionBy("kind").parquet(path)


def load(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("kind", "key", "label", "support")


def predict(model: DataFrame, tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Adds ``predicted``: the exact token's label, else the lower-cased
    token's, else the word shape's, else 'O'."""
    def part(kind, name):
        return model.where(F.col("kind") == kind).select(F.col("key").alias(f"_{name}"), F.col("label").alias(f"_{name}_label"))

    t = F.col(token_col)
    out = (
        tokens.withColumn("_exact", t).withColumn("_lower", F.lower(t)).withColumn("_shape", word_shape(t))
        .join(part("exact", "exact"), "_exact", "left")
        .join(part("lower", "lower"), "_lower", "left")
        .join(F.broadcast(part("shape", "shape")), "_shape", "left")
    )
    pred = F.coalesce("_exact_label", "_lower_label", "_shape_label", F.lit("O"))
    return out.withColumn("predicted", pred).drop("_exact", "_lower", "_shape", "_exact_label", "_lower_label", "_shape_label")


def quality(predicted: DataFrame, label_col: str = "label") -> DataFrame:
    """Held-out accuracy over all tokens and recall over entity tokens."""
    is_ent = F.col(label_col).isin(ENTITY_LABELS)
    hit = F.col("predicted") == F.col(label_col)
    return predicted.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.avg(hit.cast("double")).alias("accuracy"),
        F.sum(is_ent.cast("bigint")).alias("entity_tokens"),
        (F.sum((is_ent & hit).cast("double")) / F.sum(is_ent.cast("double"))).alias("entity_recall"),
    )
