"""A named-entity labeller that reads context, learned from stored tagger output.

Each word is described by itself, its form and both neighbours, and a multinomial
logistic regression over these hashed features gives its label. So one word may be
labelled differently in different places, and words never seen in training get a
label from their surroundings. Features, training and labelling run in the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

LABELS = ["O", "PERSON", "ORGANIZATION", "LOCATION"]
FEATURES = 1 << 18
ROUNDS = 25
EDGE = "\x02"


def _form(word: Column, place: Column) -> Column:
    """First words tell nothing by their capital, so they have a form of their own."""
    start = F.substring(word, 1, 1)
    return (
        F.when(word == EDGE, EDGE).when(start.rlike(r"\p{N}"), "digit").when(place == 0, "first")
        .when(start.rlike(r"\p{Lu}"), "capital").otherwise("lower")
    )


def with_context(sentences: DataFrame) -> DataFrame:
    """One row per element of ``words`` of each sentence: the other columns, token_pos,
    token and the features that describe it."""
    rest = [c for c in sentences.columns if c != "words"]
    edge = F.array(F.lit(EDGE))
    # Shifted copies side by side: an array read inside a lambda would be built again for each element.
    near = F.arrays_zip(F.concat(edge, "words").alias("before"), F.col("words").alias("token"), F.concat(F.slice("words", F.lit(2), F.size("words")), edge).alias("after"))
    rows = sentences.select(*rest, F.posexplode_outer(near).alias("token_pos", "w")).select(*rest, "token_pos", "w.*").filter("token is not null")
    place = F.col("token_pos")
    forms = [_form(F.col("before"), place - 1), _form(F.col("token"), place), _form(F.col("after"), place + 1)]
    before, word, after = (F.lower(c) for c in ("before", "token", "after"))
    described = {
        "word": [word], "before": [before], "after": [after], "form": [forms[1]], "forms": forms,
        "pair before": [before, word], "pair after": [word, after], "end": [forms[1], F.right(word, F.lit(3))],
    }
    features = F.array(*[F.concat_ws(" ", F.lit(name), *parts) for name, parts in described.items()])
    return rows.select(*rest, "token_pos", "token", features.alias("features"))


def _vectors(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="features", outputCol="vector").transform(rows).drop("features")


def examples(sentences: DataFrame) -> DataFrame:
    """(vector, label) per word to learn from. Each round of training sends one gradient
    over all features from every partition, so there are no more of them than cores."""
    told = F.get("labels", F.col("token_pos"))
    number = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in LABELS]), told) - 1, F.lit(0))
    rows = with_context(sentences).withColumn("label", F.greatest(number, F.lit(0)).cast("double"))
    return _vectors(rows).select("vector", "label").coalesce(sentences.sparkSession.sparkContext.defaultParallelism)


def train(sentences: DataFrame) -> LogisticRegressionModel | None:
    """Learn from sentences with ``words`` and their ``labels``, two arrays of equal
    length. Labels other than those of ``LABELS`` count as O. None if there is no
    word to learn from."""
    rows = examples(sentences).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.isEmpty():
            return None
        learner = LogisticRegression(featuresCol="vector", family="multinomial", maxIter=ROUNDS, regParam=1e-6, standardization=False)
        return learner.fit(rows)
    finally:
        rows.unpersist()


def label_words(sentences: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """One row per element of ``words``: the other columns, token_pos, token and
    label. Without a model every label is O."""
    rows = with_context(sentences)
    if model is None:
        return rows.drop("features").withColumn("label", F.lit("O"))
    found = model.setFeaturesCol("vector").setPredictionCol("number").setProbabilityCol("").setRawPredictionCol("").transform(_vectors(rows))
    return found.withColumn("label", F.get(F.array(*[F.lit(x) for x in LABELS]), F.col("number").cast("int"))).drop("vector", "number")
