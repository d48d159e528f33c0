"""How much cases rely on one another, from the citations in their text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

# A neutral citation such as '[1999] FCT 12'.
CITATION = r"\[[0-9]{4}\] [A-Z]+ [0-9]+"
DAMPING = 0.85
PRECISION = 1e-13


def citation_links(cases: DataFrame) -> DataFrame:
    """(citing, cited) once per pair of different cases where a sentence of the first
    holds a citation that the title of the second holds."""
    def found(text):
        return F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(CITATION), 0))).alias("citation")

    said = cases.select(F.col("filename").alias("citing"), F.explode("sentence").alias("s")).select("citing", found(F.col("s"))).distinct()
    titles = cases.select(F.col("filename").alias("cited"), found(F.col("title")))
    return said.join(titles, "citation").where("citing != cited").select("citing", "cited").distinct()


def citation_rank(cases: DataFrame) -> DataFrame:
    """One row per case (filename, title, sentence): cites, cited_by, score.

    Scores are the stationary shares of a reader who follows a random citation of the
    case at hand with a chance of 0.85 and else, or if it cites none, turns to any
    case. Up to a factor that solution is x = 1 + 0.85 * (what citing cases pass on),
    so cases without citations need no sum of their own in each round. Every round
    moves only what the last one added, until nothing of weight is left."""
    checkpoint_root(cases.sparkSession)
    links = citation_links(cases).checkpoint()
    cites = links.groupBy(F.col("citing").alias("filename")).agg(F.count("*").alias("cites"))
    cited_by = links.groupBy(F.col("cited").alias("filename")).agg(F.count("*").alias("cited_by"))
    counted = cases.select("filename").join(cites, "filename", "left").join(cited_by, "filename", "left").na.fill(0).checkpoint()
    passed = links.join(cites.withColumnRenamed("filename", "citing"), "citing").select(
        F.col("citing").alias("filename"), "cited", (F.lit(DAMPING) / F.col("cites")).alias("share")).checkpoint()
    added = counted.select("filename", F.lit(1.0).alias("x"))
    total, least = added, PRECISION * counted.count()
    while True:
        added = added.join(passed, "filename").groupBy(F.col("cited").alias("filename")).agg(F.sum(F.col("x") * F.col("share")).alias("x")).checkpoint()
        if (added.agg(F.sum("x")).first()[0] or 0.0) <= least:
            break
        total = total.unionByName(added).groupBy("filename").agg(F.sum("x").alias("x")).checkpoint()
    whole = F.broadcast(total.agg(F.sum("x").alias("whole")))
    return counted.join(total, "filename").join(whole).select("filename", "cites", "cited_by", (F.col("x") / F.col("whole")).alias("score"))
