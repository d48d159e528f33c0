"""Search over the case store: a positional inverted index and term, entity,
phrase and BM25-ranked queries.

Requests are rows ``(request_id, kind, query, field, top_k)``, so any number
of searches run as one join against the postings. Query terms are the word
tokens of the lower-cased query; the request side is small and broadcast
after a size check, the postings side is never shuffled for it.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import WORD_TOKEN
from tessera.operators.common import broadcast_if_small

FIELDS = ["filename", "title", "austlii", "catchphrase", "sentence", "person", "location", "organization"]
LIST_FIELDS = {"catchphrase", "sentence", "person", "location", "organization"}
ENTITY_FIELDS = ["person", "location", "organization"]
# Position gap between list items, so phrases never span two items.
ITEM_GAP = 100
K1 = 1.2
B = 0.75


def _terms(text):
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN), 0)


def field_terms(store: DataFrame, key: str = "filename") -> DataFrame:
    """One row per token of every field: (key, field, pos, term).

    Each item that holds a token is followed by ``ITEM_GAP`` empty places in one flat
    array, so a token's position is its place there, and no offsets are summed."""
    items = F.array(*[
        F.struct(F.lit(f).alias("field"), (F.col(f) if f in LIST_FIELDS else F.array(F.col(f))).alias("items"))
        for f in FIELDS
    ])
    rows = store.select(F.col(key).alias("_key"), F.explode(items).alias("x"))
    tokens = F.transform(F.coalesce("x.items", F.array().cast("array<string>")), lambda it: _terms(F.coalesce(it, F.lit(""))))
    gap = F.array_repeat(F.lit(None).cast("string"), ITEM_GAP)
    flat = F.flatten(F.transform(F.filter(tokens, lambda t: F.size(t) > 0), lambda t: F.concat(t, gap)))
    # posexplode_outer: a plain explode of a computed column makes the optimizer add a
    # size filter that evaluates the whole expression again.
    return rows.select(F.col("_key").alias(key), F.col("x.field").alias("field"), F.posexplode_outer(flat).alias("pos", "term")).where(F.col("term").isNotNull())


def postings(store: DataFrame, key: str = "filename", only: DataFrame | None = None) -> DataFrame:
    """Rows (field, term, key, tf, positions), of the terms in ``only`` if given. All
    rows of one key come from one store row, so the map-side partial aggregate already
    completes each key before the exchange."""
    occ = field_terms(store, key)
    if only is not None:
        occ = occ.join(broadcast_if_small(only.select("term").distinct()), "term", "left_semi")
    return occ.groupBy("field", "term", key).agg(F.count(F.lit(1)).alias("tf"), F.array_sort(F.collect_list("pos")).alias("positions"))


def write_postings(post: DataFrame, path: str) -> None:
    """Write postings partitioned by field, sorted by term within files. Tasks
    take ranges of postings, so many share a large field or a common term."""
    order = ["field", "term", "filename"]
    post.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("field").parquet(path)


def term_statistics(post: DataFrame) -> DataFrame:
    """Document frequency and collection frequency per (field, term)."""
    return post.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("cf"))


def request_terms(requests: DataFrame, kinds, ordered: bool = False) -> DataFrame:
    """One row per (request, term). ``ordered`` keeps order and repeats
    (k is the 0-based term index); otherwise terms are distinct."""
    req = requests.where(F.col("kind").isin(list(kinds))).select(
        "request_id", "kind", "field", "top_k", _terms("query").alias("terms")
    )
    if ordered:
        return req.select("request_id", "kind", "field", "top_k", F.size("terms").alias("m"),
                          F.posexplode("terms").alias("k", "term"))
    d = F.array_distinct("terms")
    return req.select("request_id", "kind", "field", "top_k", F.size(d).alias("m"), F.explode(d).alias("term"))


def _searched(allowed):
    """Whether a request asks for the field of a posting; no field means all ``allowed``."""
    post_field, asked = F.col("field"), F.col("req_field")
    return post_field.isin(list(allowed)) & F.coalesce(asked == post_field, F.lit(True))


def _hits(post: DataFrame, terms: DataFrame, allowed) -> DataFrame:
    asked = broadcast_if_small(terms.withColumnRenamed("field", "req_field"))
    return post.join(asked, "term").where(_searched(allowed))


def search_terms(post: DataFrame, requests: DataFrame) -> DataFrame:
    """'any': some term occurs in a searched field; 'all': every term occurs
    in at least one searched field."""
    hits = _hits(post, request_terms(requests, ["any", "all"]), FIELDS)
    per = hits.groupBy("request_id", "kind", "m", "filename").agg(F.count_distinct("term").alias("found"))
    return per.where((F.col("kind") == "any") | (F.col("found") == F.col("m"))).select("request_id", "filename")


def search_entities(post: DataFrame, requests: DataFrame) -> DataFrame:
    """Cases where one entity field holds every query term."""
    hits = _hits(post, request_terms(requests, ["entity"]), ENTITY_FIELDS)
    per = hits.groupBy("request_id", "m", "filename", "field").agg(F.count_distinct("term").alias("found"))
    return per.where(F.col("found") == F.col("m")).select("request_id", "filename").distinct()


def search_phrase(post: DataFrame, requests: DataFrame) -> DataFrame:
    """Cases where one searched field has the query terms at consecutive
    positions, in order (repeats kept)."""
    hits = _hits(post, request_terms(requests, ["phrase"], ordered=True), FIELDS)
    starts = hits.select("request_id", "filename", "field", "m", "k", F.explode("positions").alias("pos")).select(
        "request_id", "filename", "field", "m", "k", (F.col("pos") - F.col("k")).alias("start")
    )
    per = starts.groupBy("request_id", "filename", "field", "m", "start").agg(F.count_distinct("k").alias("found"))
    return per.where(F.col("found") == F.col("m")).select("request_id", "filename").distinct()


def field_lengths(post: DataFrame) -> DataFrame:
    """Tokens per field of each case: (field, filename, dl)."""
    return post.groupBy("field", "filename").agg(F.sum("tf").alias("dl"))


def term_score(n_rows: int, df: Column, tf: Column, dl: Column, avgdl: Column) -> Column:
    """What a term adds to the BM25 score (k1 = 1.2, b = 0.75) of a field that holds it."""
    idf = F.log(1 + (F.lit(n_rows) - df + 0.5) / (df + 0.5))
    tf = tf.cast("double")
    return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * dl / avgdl))


def relevance(post: DataFrame, lengths: DataFrame, n_rows: int, terms: DataFrame, allowed=FIELDS) -> DataFrame:
    """BM25 score of each case that holds a term of a request, per field;
    a case's score is its best field's: (request_id, top_k, filename, score).

    Only the postings of requested terms are counted and scored. A field's mean length
    is over all ``n_rows`` cases, empty fields included."""
    hits = _hits(post, terms, allowed)
    held = post.join(broadcast_if_small(terms.select("term").distinct()), "term", "left_semi")
    dfs = held.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    means = lengths.groupBy("field").agg((F.sum("dl") / F.lit(max(n_rows, 1))).alias("avgdl"))
    scored = hits.join(dfs, ["field", "term"]).join(lengths, ["filename", "field"]).join(F.broadcast(means), "field")
    part = term_score(n_rows, F.col("df"), F.col("tf"), F.col("dl"), F.col("avgdl"))
    per_field = scored.groupBy("request_id", "top_k", "filename", "field").agg(F.sum(part).alias("score"))
    return per_field.groupBy("request_id", "top_k", "filename").agg(F.max("score").alias("score")).where(F.col("score") > 0)


def search_ranked(post: DataFrame, store: DataFrame, requests: DataFrame, lengths: DataFrame | None = None) -> DataFrame:
    """Top-k cases per ranked request by :func:`relevance`. ``lengths`` are the stored
    field lengths, if there are any."""
    lengths = field_lengths(post) if lengths is None else lengths
    best = relevance(post, lengths, store.count(), request_terms(requests, ["ranked"]))
    w = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("filename").asc())
    # A literal bound (the largest top_k asked for) lets Spark keep only that
    # many rows per request in each task before the window's shuffle, so a
    # request matching most of the store never sorts all its matches in one
    # task; the per-request top_k then cuts further.
    max_k = requests.where(F.col("kind") == "ranked").agg(F.max("top_k")).first()[0] or 0
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(int(max_k)))
    return ranked.where(F.col("top_k").isNotNull() & (F.col("rank") <= F.col("top_k"))).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "filename", F.col("score").cast("double").alias("score")
    )


def unranked_matches(post: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, filename) of every request that is not ranked."""
    return search_terms(post, requests).unionByName(search_entities(post, requests)).unionByName(search_phrase(post, requests))


def answer_requests(post: DataFrame, store: DataFrame, requests: DataFrame, lengths: DataFrame | None = None) -> DataFrame:
    """Every request of every kind in one result: request_id, kind,
    filename, and rank and score for ranked requests."""
    kinds = requests.select("request_id", "kind")
    plain = unranked_matches(post, requests).join(kinds, "request_id").select(
        "request_id", "kind", "filename", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("double").alias("score"))
    ranked = search_ranked(post, store, requests, lengths).join(kinds, "request_id").select("request_id", "kind", "filename", "rank", "score")
    return plain.unionByName(ranked)


def new_matches(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Which requests each version of a case newly matches: (request_id, file_id,
    filename, batch_id, loaded_at).

    ``versions`` are store rows with their place in the load order; a version counts
    against the one before it of the same file name. Those with ``stored`` true only
    serve as predecessors. The requests stand still and the versions come to them: of
    the versions' terms only those that a request asks for are kept."""
    asked = requests.withColumn("kind", F.when(F.col("kind") == "ranked", "any").otherwise(F.col("kind")))
    terms = request_terms(asked, ["any", "all", "phrase", "entity"])
    post = postings(versions, "file_id", terms).withColumnRenamed("file_id", "filename")
    found = unranked_matches(post, asked).select("request_id", F.col("filename").alias("file_id"))
    before = F.lag("file_id").over(Window.partitionBy("filename").orderBy("loaded_at", "batch_id", "file_id"))
    loads = versions.select("file_id", "filename", "batch_id", "loaded_at", "stored", before.alias("replaced")).where(~F.col("stored"))
    return found.join(loads, "file_id").join(found.select("request_id", F.col("file_id").alias("replaced")), ["request_id", "replaced"], "left_anti").select(
        "request_id", "file_id", "filename", "batch_id", "loaded_at")


def search_report(post: DataFrame, store: DataFrame, requests: DataFrame, lengths: DataFrame | None = None) -> DataFrame:
    """Per request, whatever its kind: matches, and the match with the highest
    relevance (best_filename, best_score). Scores within a relative 1e-9 of the highest
    tie; the first file name wins."""
    lengths = field_lengths(post) if lengths is None else lengths
    n_rows = store.count()
    scores = relevance(post, lengths, n_rows, request_terms(requests, ["any", "all", "phrase", "ranked"])).unionByName(
        relevance(post, lengths, n_rows, request_terms(requests, ["entity"]), ENTITY_FIELDS))
    ranked = scores.join(requests.where(F.col("kind") == "ranked"), "request_id", "left_semi").select("request_id", "filename")
    matched = scores.join(unranked_matches(post, requests).unionByName(ranked), ["request_id", "filename"], "left_semi").select("request_id", "filename", "score")
    top = matched.groupBy("request_id").agg(F.count(F.lit(1)).alias("matches"), F.max("score").alias("top"))
    best = matched.join(top, "request_id").where(F.col("score") >= F.col("top") * (1 - 1e-9)).groupBy("request_id").agg(
        F.first("matches").alias("matches"), F.min(F.struct("filename", "score")).alias("best"))
    return requests.select("request_id", "kind").join(best, "request_id", "left").select(
        "request_id", "kind", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.col("best.filename").alias("best_filename"), F.col("best.score").alias("best_score"))


def keep_report(report: DataFrame, path: str) -> None:
    """Add the rows of a run's search report, with its ``as_of``, to the history at ``path``."""
    report.withColumn("run", F.lit(time.time_ns())).write.mode("append").parquet(path)


def report_history(spark: SparkSession, path: str) -> DataFrame:
    """All kept reports. Of several runs with one ``as_of`` the last replaces the others."""
    rows = spark.read.parquet(path)
    last = rows.groupBy("as_of").agg(F.max("run").alias("run"))
    return rows.join(F.broadcast(last), ["as_of", "run"], "left_semi").drop("run")


def write_answers(answers: DataFrame, path: str) -> None:
    """Write search results clustered by request_id (hash-partitioned, each
    request's rows together and ordered by rank, then file name)."""
    answers.repartition("request_id").sortWithinPartitions("request_id", "rank", "filename").write.mode("error").parquet(path)
