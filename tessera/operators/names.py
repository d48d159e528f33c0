"""Whole names from the tokens that an entity tagger labelled one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.entities import entity_type


def entity_names(usable: DataFrame) -> DataFrame:
    """Per file, type and name: mentions, short_mentions (surnames that stand for the
    name) and first_pos. ``usable`` has each file's ``sentences`` once.

    Neighbouring tokens of one type and sentence form a name. A person's single token
    counts under the longer name that ends in it, if the file has exactly one such name.
    Every step groups by file, as the responses already are."""
    tokens = F.flatten(F.transform("sentences", lambda s, i: F.transform(s, lambda t: F.struct(
        i.alias("sentence"), t["originalText"].alias("token"), entity_type(t["ner"]).alias("entity_type")))))
    mentions = usable.select("file_id", F.posexplode_outer(tokens).alias("pos", "t")).select("file_id", "pos", "t.*").where(
        F.col("token").isNotNull() & F.col("entity_type").isNotNull())
    of_type = Window.partitionBy("file_id", "entity_type", "sentence").orderBy("pos")
    # Places of neighbours grow as their row numbers do.
    runs = mentions.withColumn("run", F.col("pos") - F.row_number().over(of_type)).groupBy("file_id", "entity_type", "sentence", "run").agg(
        F.array_sort(F.collect_list(F.struct("pos", "token"))).alias("t"))
    named = runs.select(
        "file_id", "entity_type", F.array_join("t.token", " ").alias("name"), F.element_at("t", -1)["token"].alias("last"),
        F.element_at("t", 1)["pos"].alias("pos"), (F.size("t") > 1).alias("long"))
    same_end = Window.partitionBy("file_id", "entity_type", "last")
    full = F.when(F.col("long"), F.col("name"))
    first, final = F.min(full).over(same_end), F.max(full).over(same_end)
    short = ~F.col("long") & (F.col("entity_type") == "person") & F.coalesce(first == final, F.lit(False))
    counted = named.select("file_id", "entity_type", "pos", "name", first.alias("full"), short.alias("short"))
    return counted.groupBy("file_id", "entity_type", F.when(F.col("short"), F.col("full")).otherwise(F.col("name")).alias("name")).agg(
        F.count("*").alias("mentions"), F.count_if("short").alias("short_mentions"), F.min("pos").alias("first_pos"))
