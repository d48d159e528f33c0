"""Entity tagging: dictionary matching over case sentences, and the stored
output of an external tagger (JSON responses).

Dictionary tagging is a broadcast hash join of candidate token runs against
the normalised phrase list; overlap resolution is a per-sentence fold, so no
token-level join is needed. Tagger responses are parsed with ``from_json``
under a declared schema, and a file's usable response is picked with one
``max_by`` aggregate keyed by file_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import WORD_TOKEN, word_tokens
from tessera.operators.common import broadcast_if_small

# Entity labels in priority order: a phrase with several labels takes the
# first, and a tagger label containing several names takes the first match.
ENTITY_LABELS = ["PERSON", "ORGANIZATION", "LOCATION"]
ENTITY_TYPES = ["person", "organization", "location"]


def clean_dictionary(dictionary: DataFrame) -> DataFrame:
    """One row per normalised phrase (lower-case word tokens joined by one
    space) with its label and the number of kept entries."""
    label = F.upper(F.trim(F.col("label")))
    phrase = F.array_join(F.transform(word_tokens("phrase"), lambda t: F.lower(t)), " ")
    rank = F.when(label == "PERSON", 0).when(label == "ORGANIZATION", 1).when(label == "LOCATION", 2)
    kept = dictionary.select(phrase.alias("phrase"), label.alias("label"), rank.alias("rank")).where(
        F.col("rank").isNotNull() & (F.col("phrase") != "")
    )
    return kept.groupBy("phrase").agg(
        F.min_by("label", "rank").alias("label"), F.count(F.lit(1)).alias("entries")
    )


def tag_sentences(sentences: DataFrame, phrases: DataFrame) -> DataFrame:
    """Label every word token of every sentence.

    ``sentences``: (file_id, sentence_pos, sentence); ``phrases``: the
    output of :func:`clean_dictionary`. A match is a run of tokens equal,
    lower-cased, to a phrase. The longest match not overlapping an already
    chosen one is taken first, ties by earliest start; its tokens get its
    label and all others 'O'. Rows: file_id, sentence_pos, token_pos,
    token, label.

    Phrases are found by their first word and then confirmed by the words after
    it. Sentences are hash-partitioned once by (file_id, sentence_pos); the
    look-up, the per-sentence aggregate and the join back all reuse that
    partitioning, so the text crosses the network once.
    """
    words = F.split("phrase", " ")
    known = phrases.select("label", F.size(words).alias("len"), F.get(words, F.lit(0)).alias("word"), words.alias("phrase"))
    longest = known.agg(F.max("len")).first()[0] or 1
    toks = word_tokens("sentence")
    # The keys are never NULL; saying so up front keeps the optimizer from
    # adding the filter to only one branch, so both branches share one
    # exchange (and one parse) instead of computing the sentences twice.
    sent = (
        sentences.where(F.col("file_id").isNotNull() & F.col("sentence_pos").isNotNull())
        .select("file_id", "sentence_pos", toks.alias("tokens"))
        .repartition("file_id", "sentence_pos")
    )
    lowered = sent.select("file_id", "sentence_pos", F.transform("tokens", lambda t: F.lower(t)).alias("lw"))
    # posexplode_outer: a plain explode adds a size filter to this branch alone,
    # which would end the sharing.
    starts = lowered.select("file_id", "sentence_pos", "lw", F.posexplode_outer("lw").alias("start", "word")).select(
        "file_id", "sentence_pos", "start", "word", F.slice("lw", F.col("start") + 1, longest).alias("ahead"))
    matches = starts.join(broadcast_if_small(known), "word").where(F.slice("ahead", 1, F.col("len")) == F.col("phrase"))
    chosen = matches.groupBy("file_id", "sentence_pos").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("len")).alias("neg_len"), "start", "len", "label"))).alias("m")
    ).select(
        "file_id", "sentence_pos",
        F.aggregate(
            "m",
            F.array().cast("array<struct<neg_len:int,start:int,len:int,label:string>>"),
            lambda acc, x: F.when(
                F.exists(acc, lambda a: (a["start"] < x["start"] + x["len"]) & (x["start"] < a["start"] + a["len"])),
                acc,
            ).otherwise(F.concat(acc, F.array(x))),
        ).alias("chosen"),
    )
    labelled = sent.join(chosen, ["file_id", "sentence_pos"], "left").select(
        "file_id", "sentence_pos", "tokens",
        F.transform(
            "tokens",
            lambda t, i: F.coalesce(
                F.get(F.filter(F.coalesce("chosen", F.array()), lambda c: (i >= c["start"]) & (i < c["start"] + c["len"])), 0)["label"],
                F.lit("O"),
            ),
        ).alias("labels"),
    )
    return labelled.select(
        "file_id", "sentence_pos",
        F.posexplode(F.arrays_zip(F.col("tokens").alias("token"), F.col("labels").alias("label"))).alias("token_pos", "z"),
    ).select("file_id", "sentence_pos", "token_pos", F.col("z.token").alias("token"), F.col("z.label").alias("label"))


def _field_equals(field: str, value: str):
    """A one-argument predicate on a struct field, for array filters."""
    return lambda x: x[field] == F.lit(value)


def entity_lists(tags: DataFrame, distinct: bool = True) -> DataFrame:
    """Per file_id: person, organization and location tokens in order of
    appearance (sentence, then token), each once when ``distinct``."""
    ent = tags.where(F.col("label") != "O").groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("sentence_pos", "token_pos", "token", "label"))).alias("e")
    )
    cols = []
    for label, name in zip(ENTITY_LABELS, ENTITY_TYPES):
        lst = F.transform(F.filter("e", _field_equals("label", label)), lambda x: x["token"])
        cols.append((F.array_distinct(lst) if distinct else lst).alias(name))
    return ent.select("file_id", *cols)


# Declared shape of a stored tagger response; other keys are ignored.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("sentences", T.ArrayType(T.StructType([
        T.StructField("tokens", T.ArrayType(T.StructType([
            T.StructField("originalText", T.StringType()),
            T.StructField("ner", T.StringType()),
        ]))),
    ]))),
    T.StructField("_corrupt_record", T.StringType()),
])


# Nothing but strict JSON is valid.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Adds ``valid`` (the response is one valid JSON value), ``sentences`` (the
    token objects of each sentence) and ``tokens`` (those of all sentences in order),
    both NULL when not valid."""
    # The parser stops after the first value; inside brackets it has to read on to the mark.
    whole = F.from_json(F.concat(F.lit("["), F.col("response"), F.lit(',"\\u0002"]')), "array<string>", STRICT_JSON)
    valid = F.coalesce((F.size(whole) == 2) & (F.get(whole, F.lit(1)) == "\x02"), F.lit(False))
    j = F.from_json(F.col("response"), RESPONSE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    sentences = F.transform(F.coalesce(F.col("_j.sentences"), F.array()), lambda s: F.coalesce(s["tokens"], F.array()))
    return responses.withColumn("_j", j).select(
        *responses.columns, valid.alias("valid"), F.when(valid, sentences).alias("sentences"), F.when(valid, F.flatten(sentences)).alias("tokens")
    )


def flatten_annotations(parsed: DataFrame) -> DataFrame:
    """One row per token of every valid response: response_id, file_id, pos,
    token (originalText), label (ner), both from the same token object."""
    return parsed.where("valid").select(
        "response_id", "file_id", F.posexplode_outer("tokens").alias("pos", "t")
    ).where(F.col("pos").isNotNull()).select("response_id", "file_id", "pos", F.col("t.originalText").alias("token"), F.col("t.ner").alias("label"))


def usable_responses(parsed: DataFrame, content: str = "tokens") -> DataFrame:
    """Per file_id, its latest valid response (ties by larger response_id), with its
    ``tokens`` or ``sentences``."""
    return parsed.where("valid").groupBy("file_id").agg(
        F.max_by(F.struct("response_id", content), F.struct("tagged_at", "response_id")).alias("r")
    ).select("file_id", "r.*")


def labelled_sentences(usable: DataFrame) -> DataFrame:
    """(file_id, words, labels) per sentence of each usable response that has
    ``sentences``. Tokens that are no words, such as full stops, are left out."""
    words = F.filter("s", lambda t: t["originalText"].rlike(rf"\A(?:{WORD_TOKEN})\z"))
    rows = usable.select("file_id", F.explode_outer("sentences").alias("s")).where(F.col("s").isNotNull()).select("file_id", words.alias("w"))
    return rows.select("file_id", F.col("w.originalText").alias("words"), F.col("w.ner").alias("labels"))


def entity_type(label):
    """person, organization or location, as the label says, else NULL."""
    return (
        F.when(label.contains("PERSON"), F.lit("person"))
        .when(label.contains("ORGANIZATION"), F.lit("organization"))
        .when(label.contains("LOCATION"), F.lit("location"))
    )


def entity_mentions(usable: DataFrame) -> DataFrame:
    """Person, organization and location tokens of each usable response."""
    return (
        usable.select("file_id", F.posexplode_outer("tokens").alias("pos", "t"))
        .where(F.col("pos").isNotNull())
        .select("file_id", "pos", F.col("t.originalText").alias("token"), entity_type(F.col("t.ner")).alias("entity_type"))
        .where(F.col("token").isNotNull() & F.col("entity_type").isNotNull())
    )


def response_entity_lists(usable: DataFrame, distinct: bool = True) -> DataFrame:
    """Per file_id, each type's mention tokens in token order, computed
    within the response row (no shuffle)."""
    typed = F.transform("tokens", lambda t: F.struct(t["originalText"].alias("token"), entity_type(t["ner"]).alias("ty")))
    cols = []
    for name in ENTITY_TYPES:
        lst = F.transform(F.filter(F.filter("_typed", _field_equals("ty", name)), lambda x: x["token"].isNotNull()),
                          lambda x: x["token"])
        cols.append((F.array_distinct(lst) if distinct else lst).alias(name))
    return usable.select("file_id", typed.alias("_typed")).select("file_id", *cols)


def validate_responses(parsed: DataFrame) -> DataFrame:
    """Status of each stored response and whether a later one supersedes it."""
    w = Window.partitionBy("file_id").orderBy("tagged_at", "response_id")
    count = F.when(F.col("valid"), F.size("tokens").cast("bigint"))
    missing = F.exists(F.coalesce("tokens", F.array()), lambda t: t["originalText"].isNull())
    status = (
        F.when(~F.col("valid"), F.lit("unparseable"))
        .when(count == 0, F.lit("no_tokens"))
        .when(missing, F.lit("missing_text"))
        .otherwise(F.lit("ok"))
    )
    return parsed.select(
        "response_id", "file_id", count.alias("token_count"), status.alias("status"),
        F.lead("response_id").over(w).isNotNull().alias("superseded"),
    )


def agreement(reference: DataFrame, predicted: DataFrame) -> DataFrame:
    """tp, fp, fn, precision and recall per entity type between two sets of
    per-file entity lists (reference A, predicted B), tokens exact."""
    j = reference.alias("a").join(predicted.alias("b"), "file_id", "left")
    parts = []
    for name in ENTITY_TYPES:
        a = F.coalesce(F.col(f"a.{name}"), F.array().cast("array<string>"))
        b = F.coalesce(F.col(f"b.{name}"), F.array().cast("array<string>"))
        parts.append(F.struct(
            F.lit(name).alias("entity_type"),
            F.size(F.array_intersect(a, b)).alias("tp"),
            F.size(F.array_except(b, a)).alias("fp"),
            F.size(F.array_except(a, b)).alias("fn"),
        ))
    agg = j.select(F.explode(F.array(*parts)).alias("p")).groupBy(F.col("p.entity_type").alias("entity_type")).agg(
        F.sum("p.tp").cast("bigint").alias("tp"), F.sum("p.fp").cast("bigint").alias("fp"), F.sum("p.fn").cast("bigint").alias("fn")
    )

    def ratio(num, den):
        return F.when(den > 0, num / den)

    return agg.select(
        "entity_type", "tp", "fp", "fn",
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
    )


def tag_with_model(sentences: DataFrame, label_tokens) -> DataFrame:
    """Label sentence tokens with a caller's model.

    ``label_tokens(list_of_token_lists) -> list_of_label_lists`` is called
    once per Arrow batch of sentences inside the tasks (``mapInPandas``), so
    a model is loaded and applied per batch, never per row. Tokens are the
    same word tokens dictionary tagging uses; the output has the same
    columns: file_id, sentence_pos, token_pos, token, label.
    """
    import pandas as pd

    toks = sentences.select("file_id", "sentence_pos", word_tokens("sentence").alias("tokens"))

    def run(batches):
        for pdf in batches:
            token_lists = [list(t) for t in pdf["tokens"]]
            labels = label_tokens(token_lists)
            yield pd.DataFrame({"file_id": pdf["file_id"], "sentence_pos": pdf["sentence_pos"],
                                "tokens": token_lists, "labels": [list(x) for x in labels]})

    labelled = toks.mapInPandas(run, "file_id bigint, sentence_pos int, tokens array<string>, labels array<string>")
    return labelled.select(
        "file_id", "sentence_pos",
        F.posexplode(F.arrays_zip(F.col("tokens").alias("token"), F.col("labels").alias("label"))).alias("token_pos", "z"),
    ).select("file_id", "sentence_pos", "token_pos", F.col("z.token").alias("token"), F.col("z.label").alias("label"))
