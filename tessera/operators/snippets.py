"""The sentence of each found case that shows best why it was found."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import WORD_TOKEN, word_tokens
from tessera.operators.common import broadcast_if_small
from tessera.operators.search import request_terms

KINDS = ["any", "all", "phrase", "entity", "ranked"]


def mark_terms(sentence: Column, terms: Column) -> Column:
    """``sentence`` with <em> and </em> around each word token that is one of the
    lower-case ``terms``; nothing else changes."""
    marked = F.transform(word_tokens(sentence), lambda t: F.when(
        F.array_contains(terms, F.lower(t)), F.concat(F.lit("<em>"), t, F.lit("</em>"))).otherwise(t))
    between = F.split(sentence, WORD_TOKEN, -1)
    return F.array_join(F.zip_with(between, marked, lambda gap, token: F.concat(gap, F.coalesce(token, F.lit("")))), "")


def snippets(answers: DataFrame, store: DataFrame, requests: DataFrame) -> DataFrame:
    """Per search result (request_id, filename) with a query term in any sentence:
    sentence_pos, matched_terms and snippet.

    For phrase requests sentences with the whole phrase come first; then the one with
    most distinct terms, then the first. Sentences are chosen by position, and only
    those chosen are fetched and marked."""
    sentences = store.select("filename", F.posexplode_outer("sentence").alias("sentence_pos", "sentence")).where(F.col("sentence").isNotNull())
    asked = request_terms(requests, KINDS, ordered=True).select("request_id", "kind", "m", "k", "term")
    words = sentences.select("filename", "sentence_pos", F.posexplode_outer(F.transform(word_tokens("sentence"), F.lower)).alias("place", "term"))
    hits = words.where(F.col("term").isNotNull()).join(broadcast_if_small(asked), "term")
    # Words of the query that stand in its order share one start.
    starts = hits.groupBy("request_id", "filename", "sentence_pos", "kind", "m", (F.col("place") - F.col("k")).alias("start")).agg(
        F.count_distinct("k").alias("in_order"), F.collect_set("term").alias("terms"))
    whole = F.max((F.col("kind") == "phrase") & (F.col("in_order") == F.col("m")))
    found = starts.groupBy("request_id", "filename", "sentence_pos").agg(whole.alias("whole"), F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    rank = F.struct((~F.col("whole")).alias("partly"), (-F.size("terms")).alias("fewer"), "sentence_pos", "terms")
    best = found.join(answers.select("request_id", "filename"), ["request_id", "filename"], "left_semi").groupBy("request_id", "filename").agg(F.min(rank).alias("b"))
    chosen = best.select("request_id", "filename", "b.sentence_pos", "b.terms")
    return chosen.join(sentences, ["filename", "sentence_pos"]).select(
        "request_id", "filename", "sentence_pos", F.size("terms").alias("matched_terms"), mark_terms(F.col("sentence"), F.col("terms")).alias("snippet"))
