"""The case store: load order, upserts keyed by file name, ingest reports,
change logs and the analytics over current cases.

A *load* is one selected case file of one batch. Loads apply in order of
(loaded_at, batch_id, file_id); a file name's current version is its last
well-formed load. Because "last by a key" is a ``max_by`` aggregate, the
store can be computed in one pass over all loads, or kept incrementally
(:class:`CaseStore`), and both give the same rows whatever the order in which
batches were seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import format_quoted_list, normalise_space_lower, tokenize_whitespace, word_ngrams
from tessera.operators.cases import parse_cases, select_case_files
from tessera.operators.entities import ENTITY_TYPES, entity_lists, tag_sentences

LOAD_ORDER = ["loaded_at", "batch_id", "file_id"]
CONTENT_FIELDS = ["title", "austlii", "catchphrase", "sentence"]
STORE_FIELDS = ["title", "austlii", "catchphrase", "sentence", "person", "location", "organization"]

STORE_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("austlii", T.StringType()),
    T.StructField("catchphrase", T.ArrayType(T.StringType())),
    T.StructField("sentence", T.ArrayType(T.StringType())),
    T.StructField("person", T.ArrayType(T.StringType())),
    T.StructField("location", T.ArrayType(T.StringType())),
    T.StructField("organization", T.ArrayType(T.StringType())),
])


def loads(case_files: DataFrame, *others: str) -> DataFrame:
    """Every selected file, parsed: file_id, batch_id, filename, loaded_at,
    status, the content fields, xml and the columns ``others``."""
    sel = select_case_files(case_files).where("selected")
    return parse_cases(sel).select("file_id", "batch_id", "filename", "loaded_at", "status", *CONTENT_FIELDS, "xml", *others)


def current_loads(all_loads: DataFrame, *by: str) -> DataFrame:
    """Per file name (and ``by``), its last well-formed load (whole row), by load order."""
    cols = [c for c in all_loads.columns]
    return (
        all_loads.where(F.col("status") == "ok")
        .groupBy("filename", *by)
        .agg(F.max_by(F.struct(*cols), F.struct(*LOAD_ORDER)).alias("r"))
        .select("r.*")
    )


def upsert_summary(all_loads: DataFrame) -> DataFrame:
    """Per file name with a current version: that load's ids and time, and
    the counts of well-formed and rejected loads."""
    ok = F.col("status") == "ok"
    return (
        all_loads.groupBy("filename")
        .agg(
            F.max_by(F.when(ok, F.struct(*LOAD_ORDER)), F.when(ok, F.struct(*LOAD_ORDER))).alias("cur"),
            F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("loads"),
            F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("rejected_loads"),
        )
        .where(F.col("loads") > 0)
        .select("filename", F.col("cur.file_id").alias("file_id"), F.col("cur.batch_id").alias("batch_id"),
                F.col("cur.loaded_at").alias("loaded_at"), "loads", "rejected_loads")
    )


def ingest_report(all_loads: DataFrame, *steps: str) -> DataFrame:
    """Per load: 'rejected', 'created' (no earlier well-formed load of the
    name) or 'updated'. A window per file name; partitions are one name's
    loads, so no key is hot. Loads apply in the order of ``steps``, if given, and then
    in load order."""
    w = Window.partitionBy("filename").orderBy(*steps, *LOAD_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    earlier_ok = F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).over(w)
    return all_loads.select(
        *steps, "file_id", "batch_id", "filename",
        F.when(F.col("status") != "ok", F.lit("rejected"))
        .when(F.coalesce(earlier_ok, F.lit(0)) == 0, F.lit("created"))
        .otherwise(F.lit("updated")).alias("status"),
    )


def enrich(versions: DataFrame, phrases: DataFrame) -> DataFrame:
    """Adds person, location and organization lists by dictionary tagging
    of each version's sentences; keyed by file_id."""
    sentences = versions.select(
        "file_id", F.posexplode_outer("sentence").alias("sentence_pos", "sentence")
    ).where(F.col("sentence_pos").isNotNull())
    lists = entity_lists(tag_sentences(sentences, phrases))
    empty = F.array().cast("array<string>")
    return versions.join(lists, "file_id", "left").select(
        *versions.columns, *[F.coalesce(F.col(t), empty).alias(t) for t in ENTITY_TYPES]
    )


def build_store(case_files: DataFrame, phrases: DataFrame) -> DataFrame:
    """The current store: one row per file name with a well-formed load."""
    return store_from_loads(loads(case_files), phrases)


def store_from_loads(all_loads: DataFrame, phrases: DataFrame) -> DataFrame:
    """The current store from already parsed loads."""
    return enrich(current_loads(all_loads), phrases).select("filename", *STORE_FIELDS)


def change_log(case_files: DataFrame, phrases: DataFrame) -> DataFrame:
    """For each well-formed load that replaced an earlier version: which
    stored fields differ from the version it replaced."""
    return change_log_from_loads(loads(case_files), phrases)


def change_log_from_loads(all_loads: DataFrame, phrases: DataFrame) -> DataFrame:
    """:func:`change_log` from already parsed loads."""
    ok = enrich(all_loads.where(F.col("status") == "ok"), phrases)
    w = Window.partitionBy("filename").orderBy(*LOAD_ORDER)
    prev = F.lag(F.struct("file_id", *STORE_FIELDS)).over(w)
    with_prev = ok.select("file_id", "filename", *STORE_FIELDS, prev.alias("p")).where(F.col("p").isNotNull())
    changed = F.filter(
        F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"p.{f}")), F.lit(f)) for f in STORE_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return with_prev.select("file_id", "filename", F.col("p.file_id").alias("replaced_file_id"), changed.alias("changed_fields"))


def upsert(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of current versions to a store: rows of the batch
    replace rows of the same file name; other rows are kept."""
    return store.join(batch.select("filename"), "filename", "left_anti").unionByName(batch.select(*store.columns))


def cases_to_json(store: DataFrame) -> DataFrame:
    """Each case as one JSON object with real arrays."""
    return store.select("filename", F.to_json(F.struct("filename", *STORE_FIELDS)).alias("doc"))


def legacy_lists(store: DataFrame) -> DataFrame:
    """List fields rendered as ['a','b'] text."""
    lists = ["catchphrase", "sentence", "person", "location", "organization"]
    return store.select("filename", "title", "austlii", *[format_quoted_list(c).alias(c) for c in lists])


def entity_counts(store: DataFrame) -> DataFrame:
    """Per (entity_type, entity): the number of cases listing it."""
    ents = F.array(*[F.struct(F.lit(t).alias("entity_type"), F.col(t).alias("items")) for t in ENTITY_TYPES])
    return (
        store.select("filename", F.explode(ents).alias("e"))
        .select("filename", F.col("e.entity_type").alias("entity_type"), F.explode("e.items").alias("entity"))
        .distinct()
        .groupBy("entity_type", "entity").agg(F.count(F.lit(1)).alias("cases"))
    )


def entity_cooccurrence(store: DataFrame, min_cases: int = 2) -> DataFrame:
    """(person, organization) pairs named together in at least ``min_cases``
    cases. Names in fewer cases cannot be in such a pair, so each case's
    lists are first cut to names that pass, which bounds the pairs formed
    per case by the names that matter."""
    counts = entity_counts(store).where(F.col("cases") >= min_cases)
    people = store.select("filename", F.explode(F.array_distinct("person")).alias("person")).join(
        counts.where(F.col("entity_type") == "person").select(F.col("entity").alias("person")), "person", "left_semi")
    orgs = store.select("filename", F.explode(F.array_distinct("organization")).alias("organization")).join(
        counts.where(F.col("entity_type") == "organization").select(F.col("entity").alias("organization")),
        "organization", "left_semi")
    return (
        people.join(orgs, "filename")
        .groupBy("person", "organization").agg(F.count(F.lit(1)).alias("cases"))
        .where(F.col("cases") >= min_cases)
    )


def catchphrase_counts(store: DataFrame) -> DataFrame:
    """Cases per catchphrase, ignoring case and white-space differences."""
    return (
        store.select("filename", F.explode("catchphrase").alias("c"))
        .select("filename", normalise_space_lower("c").alias("catchphrase"))
        .where(F.col("catchphrase") != "")
        .distinct()
        .groupBy("catchphrase").agg(F.count(F.lit(1)).alias("cases"))
    )


def sentence_ngrams(store: DataFrame, n: int = 2, min_support: int = 3) -> DataFrame:
    """N-gram index over the store's sentences; each sentence is a line."""
    occ = store.select("filename", F.explode("sentence").alias("s")).select(
        "filename", tokenize_whitespace("s").alias("_t")
    ).select("filename", F.explode(word_ngrams(F.col("_t"), n)).alias("ngram"))
    return (
        occ.groupBy("ngram")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.array_sort(F.collect_set("filename")).alias("filenames"))
        .where(F.col("occurrences") >= min_support)
    )

# Store rows with the place of their load in the load order.
VERSION_SCHEMA = T.StructType(
    [T.StructField("loaded_at", T.TimestampType()), T.StructField("batch_id", T.LongType()),
     T.StructField("file_id", T.LongType())] + list(STORE_SCHEMA.fields)
)
