"""Toxicity scores from boosted trees over dense text features.

The lexicon of insults is learned: word beginnings that many toxic and hardly
any other labelled texts hold. Features are its density and variety, how often
its words stand near a word that addresses the reader, and the rates of
capitals, punctuation and disguised spelling. Gradient-boosted trees combine
them, and an isotonic regression turns their output into a probability. The trees
see each labelled text through a lexicon learned from other texts, and other
texts again calibrate them, so no step flatters the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import carried, durable, text_bytes

# Bound of the labelled sample.
LABELLED_DOCUMENTS = 20_000
SAMPLE_TASKS = 8
# A word beginning joins the lexicon if this share of toxic texts holds it, and toxic texts this many times as often as others.
# So the lexicon has at most a hundred times as many entries as a toxic text has different beginnings.
MIN_SHARE = 0.01
MIN_RATIO = 10.0
BEGINNINGS = (4, 5, 6, 7, 8)
THRESHOLD = 0.3
CACHED_WORDS = 400_000
# Words that address the reader in English, German, French and Spanish.
ADDRESS = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
DISGUISE = str.maketrans("013457@$!|", "oieastasil")
# Kinds of words; higher bits hold how typical a word is of toxic texts.
INSULT, ADDRESSES, CAPITALS, DISGUISED, STRENGTH = 1, 2, 4, 8, 16
FEATURES = ["density", "weighted", "strongest", "found", "variety", "near_address", "address", "capitals", "disguised", "exclamations", "punctuation", "words"]


def plain(word: bytes) -> tuple[str, bool]:
    """A word's letters in lower case, look-alike signs undone, and whether it
    was disguised: it had such signs, or stops, between letters."""
    text = word.decode("utf-8", "replace").lower()
    if text.isalpha():
        return text, False
    core = text.strip("\"'.,;:!?()[]{}&%#$*-_|<>/\\")
    if core.isalpha() or not any(map(str.isalpha, core)):
        return "".join(filter(str.isalpha, core)), False
    return "".join(filter(str.isalpha, core.translate(DISGUISE))), True


def beginnings(word: str) -> list[str]:
    """The word, marked by a stop, and its shorter beginnings."""
    return [word[:n] for n in BEGINNINGS if len(word) > n] + [f"{word}."]


class TextFeatures:
    """Computes the features of texts; knows each word's kind after one look."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.kinds: dict[bytes, int] = {}

    def kind(self, word: bytes) -> int:
        text, disguised = plain(word)
        strength = max(self.lexicon.get(b, 0) for b in beginnings(text))
        return (
            STRENGTH * round(10 * strength)
            + INSULT * (strength > 0)
            + ADDRESSES * (text in ADDRESS)
            + CAPITALS * (len(text) > 1 and word.isupper())
            + DISGUISED * disguised
        )

    def row(self, text: bytes) -> list[float]:
        words = text.split()
        if len(self.kinds) > CACHED_WORDS:
            self.kinds = {}
        for w in set(words).difference(self.kinds):
            self.kinds[w] = self.kind(w)
        kinds = np.fromiter(map(self.kinds.__getitem__, words), dtype=np.int32, count=len(words))
        n = max(1, len(words))
        insults, address = np.flatnonzero(kinds & INSULT), np.flatnonzero(kinds & ADDRESSES)
        after = np.searchsorted(address, insults)
        bounds = np.concatenate([[-1000], address, [len(words) + 1000]])
        near = np.minimum(insults - bounds[after], bounds[after + 1] - insults) <= 5
        marks = sum(text.count(c) for c in (b",", b".", b"?", b";", b":", b"*", b"#", b"$"))
        strengths = kinds[insults] // STRENGTH
        return [
            1000 * len(insults) / n,
            100 * float(strengths.sum()) / n,
            float(strengths.max(initial=0)),
            float(len(insults)),
            float(len({plain(w)[0] for w in {words[i] for i in insults}})),
            1000 * float(near.sum()) / n,
            len(address) / n,
            float((kinds & CAPITALS > 0).sum()) / n,
            float((kinds & DISGUISED > 0).sum()) / n,
            text.count(b"!") / n,
            marks / n,
            float(np.log1p(len(words))),
        ]


def features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` with feature columns in place of the column ``text``."""
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TextFeatures(lexicon)
        for b in rows:
            found = np.array([made.row(t) for t in text_bytes(b.column("text"))]).reshape(-1, len(FEATURES))
            yield pa.record_batch([*[b.column(f.name) for f in kept], *map(pa.array, found.T)], names=[*[f.name for f in kept], *FEATURES])
        pa.default_memory_pool().release_unused()  # workers stay after their task

    return docs.mapInArrow(run, T.StructType([*kept, *[T.StructField(f, T.DoubleType()) for f in FEATURES]]))


def learn_lexicons(labelled: DataFrame) -> tuple[dict[str, float], ...]:
    """Word beginnings typical of toxic texts in ``labelled`` (text, label,
    half), and how much they are: those learned from half 0, from half 1, and from both."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            for text, label, half in zip(text_bytes(b.column("text")), *(b.column(c).to_pylist() for c in ("label", "half")), strict=True):
                found = list({s for w in set(text.split()) for s in beginnings(plain(w)[0])})
                kind = pa.array([2 * half + label] * len(found), pa.int32())
                yield pa.record_batch([pa.array(found, pa.string()), kind], names=["stem", "kind"])

    sizes = {(r["half"], r["label"]): r["count"] for r in labelled.groupBy("half", "label").count().collect()}
    stems = labelled.select("text", "label", "half").mapInArrow(run, "stem string, kind int")
    counts = stems.groupBy("stem").agg(*[F.count_if(F.col("kind") == k).alias(f"n{k}") for k in range(4)])

    def strength(halves: tuple[int, ...]) -> Column:
        toxic, other = (sum((F.col(f"n{2 * h + label}") for h in halves), F.lit(0)) for label in (1, 0))
        all_toxic, all_other = (sum(sizes.get((h, label), 0) for h in halves) for label in (1, 0))
        ratio = (toxic + 0.5) / (all_toxic + 1) / ((other + 0.5) / (all_other + 1))
        return F.when((toxic >= max(2, MIN_SHARE * all_toxic)) & (ratio >= MIN_RATIO), F.ln(ratio))

    strengths = [strength(h).alias(f"s{i}") for i, h in enumerate([(0,), (1,), (0, 1)])]
    rows = counts.select("stem", *strengths).filter("coalesce(s0, s1, s2) is not null").collect()
    return tuple({r["stem"]: r[f"s{i}"] for r in rows if r[f"s{i}"]} for i in range(3))


@dataclass
class ToxicityModel:
    """A fitted lexicon, trees and calibration; ``trees`` is None if the labels
    named one class only, and then every score is ``rate``."""

    lexicon: dict[str, float]
    trees: PipelineModel | None
    calibration: IsotonicRegressionModel | None
    rate: float

    def score(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",), text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
        """(row, score, predicted) per row of ``docs``, where ``row`` holds its
        columns named by ``carry``; null texts count as empty."""
        source = docs.select(carried(carry), F.col(text).cast("string").alias("text"))
        if self.trees is None:
            scored = source.select("row", F.lit(float(self.rate)).alias("score"))
        else:
            raw = _margins(self.trees.transform(features(source, self.lexicon)))
            scored = self.calibration.transform(raw).select("row", F.col("prediction").alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _margins(scored: DataFrame) -> DataFrame:
    return scored.withColumn("margin", vector_to_array("probability")[1]).drop("prediction")


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", limit: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Fit on about ``limit`` whole labelled texts, chosen by a hash of the key.
    Rows with a null label are left out; repeated texts count once."""
    rows = labelled.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    rows = rows.filter(F.col("label").isin(0, 1))
    total = rows.count()
    draw = F.pmod(F.xxhash64("key", F.lit("toxicity")), F.lit(1_000_000)) * F.lit(total / 1e6 / limit)
    halves = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")
    sample = durable(rows.filter(draw < 1).dropDuplicates(["text"]).withColumn("half", halves).coalesce(SAMPLE_TASKS))
    rate = sample.agg(F.avg("label")).first()[0] or 0.0
    first, second, lexicon = learn_lexicons(sample)
    rest = sample.withColumn("checks", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(10)) < 3).drop("key")
    rest = durable(features(rest.filter("half = 0"), second).union(features(rest.filter("half = 1"), first)))
    fit, check = rest.filter("not checks"), rest.filter("checks")
    if fit.select("label").distinct().count() < 2 or check.isEmpty():
        return ToxicityModel(lexicon, None, None, rate)
    trees = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            GBTClassifier(labelCol="label", featuresCol="features", maxDepth=4, maxIter=20, stepSize=0.3, seed=7),
        ]
    ).fit(fit)
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label").fit(_margins(trees.transform(check)))
    return ToxicityModel(lexicon, trees, calibration, rate)
