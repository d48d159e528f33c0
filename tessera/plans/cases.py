"""Case-store jobs over ``case_files``, ``entity_dictionary``,
``tagger_responses`` and ``search_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cases as C
from tessera.operators import entities as E
from tessera.operators import search as S
from tessera.operators import store as ST
from tessera.operators.case_store import CaseStore
from tessera.operators.citations import citation_rank
from tessera.operators.names import entity_names as names_of_responses
from tessera.operators.related import related_cases
from tessera.operators.snippets import snippets
from tessera.operators.suggestions import suggest_catchphrases
from tessera.session import scratch_folder
from tessera.sources.tables import read_table, spread


def _case_files(spark, root):
    return spread(read_table(spark, root, "case_files"))


def _parsed_selected(spark, root) -> DataFrame:
    return ST.loads(_case_files(spark, root))


def _loads(spark, root) -> DataFrame:
    """Selected files parsed once and checkpointed, without the raw XML, for
    jobs with several branches over them."""
    from tessera.session import checkpoint_root

    checkpoint_root(spark)
    return _parsed_selected(spark, root).drop("xml").checkpoint()


def _ok(spark, root) -> DataFrame:
    return _parsed_selected(spark, root).where(F.col("status") == "ok")


def _phrases(spark, root) -> DataFrame:
    return E.clean_dictionary(read_table(spark, root, "entity_dictionary"))


def _store(spark, root) -> DataFrame:
    return ST.store_from_loads(_loads(spark, root), _phrases(spark, root))


def _postings(spark, root) -> tuple[DataFrame, DataFrame]:
    """The store and its postings, each written once to the checkpoint
    folder, so the searches that read them several times do not rebuild
    them."""
    from tessera.session import checkpoint_root

    checkpoint_root(spark)
    store = _store(spark, root).checkpoint()
    return store, S.postings(store).checkpoint()


def _requests(spark, root) -> DataFrame:
    return read_table(spark, root, "search_requests")


def _responses(spark, root) -> DataFrame:
    return E.parse_responses(spread(read_table(spark, root, "tagger_responses")))


def scan_xml_files(spark: SparkSession, root: str) -> DataFrame:
    """Which loaded files are case files to read."""
    return C.select_case_files(_case_files(spark, root)).select("file_id", "batch_id", "filename", "selected")


def parse_xml_cases(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of each selected file, or 'rejected'."""
    return _parsed_selected(spark, root).select(
        "file_id", "batch_id", "filename", "status", "title", "austlii", "catchphrase", "sentence"
    )


def case_metadata(spark: SparkSession, root: str) -> DataFrame:
    """File name, title and URL of each well-formed case file."""
    return _ok(spark, root).select("file_id", "filename", "title", "austlii")


def case_catchphrases(spark: SparkSession, root: str) -> DataFrame:
    """One row per catchphrase element."""
    return C.case_catchphrases(_ok(spark, root))


def case_catchphrases_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Catchphrases split by line, as old indexes hold them."""
    return C.catchphrases_by_line(_ok(spark, root)).select("file_id", F.col("catchphrase_lines").alias("catchphrase"))


def case_sentences(spark: SparkSession, root: str) -> DataFrame:
    """One row per sentence, control characters removed."""
    return C.case_sentences(_ok(spark, root))


def case_body_text(spark: SparkSession, root: str) -> DataFrame:
    """All sentence text of a case as one string."""
    return C.body_text(_ok(spark, root))


def tag_entities(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary labels for every word of every case sentence."""
    sentences = C.case_sentences(_ok(spark, root)).select("file_id", F.col("pos").alias("sentence_pos"), "sentence")
    return E.tag_sentences(sentences, _phrases(spark, root))


def entity_dictionary_clean(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary normalised to one label per phrase."""
    return _phrases(spark, root)


def flatten_annotations(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of every parseable tagger response."""
    return E.flatten_annotations(_responses(spark, root))


def entity_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Entity tokens of each file's usable tagger response."""
    return E.entity_mentions(E.usable_responses(_responses(spark, root)))


def case_entities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entity tokens per file, in order of first appearance."""
    return E.response_entity_lists(E.usable_responses(_responses(spark, root)), distinct=True)


def case_entities_all(spark: SparkSession, root: str) -> DataFrame:
    """Every entity token per file in order, repeats kept."""
    return E.response_entity_lists(E.usable_responses(_responses(spark, root)), distinct=False)


def entity_names(spark: SparkSession, root: str) -> DataFrame:
    """Whole names per tagged file, with surnames counted under the full name."""
    return names_of_responses(E.usable_responses(_responses(spark, root), "sentences"))


def tagger_response_validation(spark: SparkSession, root: str) -> DataFrame:
    """Status of each stored tagger response."""
    return E.validate_responses(_responses(spark, root))


def tagger_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of dictionary tagging against the stored tagger."""
    ok = _ok(spark, root)
    reference = E.response_entity_lists(E.usable_responses(_responses(spark, root))).join(
        ok.select("file_id"), "file_id", "left_semi")
    sentences = C.case_sentences(ok).select("file_id", F.col("pos").alias("sentence_pos"), "sentence")
    predicted = E.entity_lists(E.tag_sentences(sentences, _phrases(spark, root)))
    return E.agreement(reference, predicted)


def index_cases(spark: SparkSession, root: str) -> DataFrame:
    """The current, entity-enriched case store."""
    return _store(spark, root)


def upsert_cases(spark: SparkSession, root: str) -> DataFrame:
    """Which load of each file name is current, with load counts."""
    return ST.upsert_summary(_parsed_selected(spark, root))


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Created, updated or rejected, per selected load."""
    return ST.ingest_report(_parsed_selected(spark, root))


def case_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Which stored fields each update changed."""
    return ST.change_log_from_loads(_loads(spark, root), _phrases(spark, root))


def cases_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each current case as a JSON document."""
    return ST.cases_to_json(_store(spark, root))


def cases_legacy_lists(spark: SparkSession, root: str) -> DataFrame:
    """List fields in the legacy quoted-list text form."""
    return ST.legacy_lists(_store(spark, root))


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cases naming each person, organization and location."""
    return ST.entity_counts(_store(spark, root))


def entity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Person and organization pairs named together in two or more cases."""
    return ST.entity_cooccurrence(_store(spark, root), 2)


def catchphrase_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cases per normalised catchphrase."""
    return ST.catchphrase_counts(_store(spark, root))


def case_sentence_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Bigrams of store sentences occurring at least three times."""
    return ST.sentence_ngrams(_store(spark, root), 2, 3)


def build_postings(spark: SparkSession, root: str) -> DataFrame:
    """Positional inverted index of every field of the store."""
    return S.postings(_store(spark, root))


def term_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Document and collection frequency per (field, term)."""
    return S.term_statistics(S.postings(_store(spark, root)))


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Any-term and all-terms requests."""
    _, post = _postings(spark, root)
    return S.search_terms(post, _requests(spark, root))


def search_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entity requests."""
    _, post = _postings(spark, root)
    return S.search_entities(post, _requests(spark, root))


def search_phrase(spark: SparkSession, root: str) -> DataFrame:
    """Phrase requests."""
    _, post = _postings(spark, root)
    return S.search_phrase(post, _requests(spark, root))


def search_ranked(spark: SparkSession, root: str) -> DataFrame:
    """BM25 top-k requests."""
    store, post = _postings(spark, root)
    return S.search_ranked(post, store, _requests(spark, root))


def answer_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request of every kind."""
    store, post = _postings(spark, root)
    return S.answer_requests(post, store, _requests(spark, root))


def case_search_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Which saved searches each load of a case newly matches."""
    versions = ST.enrich(_loads(spark, root).where("status = 'ok'"), _phrases(spark, root)).withColumn("stored", F.lit(False))
    return S.new_matches(versions.checkpoint(), _requests(spark, root))


def case_search_report(spark: SparkSession, root: str) -> DataFrame:
    """Matches and best case of each search request, as of the latest load."""
    store, post = _postings(spark, root)
    as_of = read_table(spark, root, "case_files").agg(F.max("loaded_at").alias("as_of"))
    return S.search_report(post, store, _requests(spark, root)).join(F.broadcast(as_of))


def search_snippets(spark: SparkSession, root: str) -> DataFrame:
    """The best sentence of each search result, with the words searched for marked."""
    store, post = _postings(spark, root)
    requests = _requests(spark, root)
    return snippets(S.answer_requests(post, store, requests), store, requests)


def search_index_updates(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Size and changes of the stored search index after each batch. The store in
    ``folder`` is brought up to date, from the first batch it does not hold; without a
    folder a new one is built."""
    kept = CaseStore(spark, folder or scratch_folder(spark, "case-index"), _phrases(spark, root))
    kept.apply_pending(_case_files(spark, root))
    return kept.index_updates()


def case_related(spark: SparkSession, root: str) -> DataFrame:
    """For each current case, the ten others most like it in content."""
    store, post = _postings(spark, root)
    return related_cases(post, store.count())


def case_citation_rank(spark: SparkSession, root: str) -> DataFrame:
    """How much the current cases rely on each other, by their citations."""
    return citation_rank(_store(spark, root).checkpoint())


def case_catchphrase_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Catchphrases of other cases that occur in cases without any."""
    return suggest_catchphrases(_store(spark, root).checkpoint())


def _labelled_tokens(spark, root) -> DataFrame:
    """Tokens and labels of every usable tagger response."""
    from tessera.operators.entities import usable_responses

    usable = usable_responses(_responses(spark, root))
    return (
        usable.select("file_id", F.posexplode_outer("tokens").alias("pos", "t"))
        .where(F.col("pos").isNotNull())
        .select("file_id", "pos", F.col("t.originalText").alias("token"), F.col("t.ner").alias("label"))
        .where(F.col("token").isNotNull() & F.col("label").isNotNull())
    )


def _held_out():
    """Files whose id is a multiple of ten are held out from training."""
    return F.pmod(F.col("file_id"), F.lit(10)) == 0


def train_entity_tagger(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Learn a labeller from files whose id is not a multiple of ten and
    label the tokens of the others. With ``model_path`` the model is saved."""
    from tessera.operators import tagger_model as TM

    toks = _labelled_tokens(spark, root)
    model = TM.train(toks.where(~_held_out()))
    if model_path:
        TM.save(model, model_path)
        model = TM.load(spark, model_path)
    held = toks.where(_held_out())
    return TM.predict(model, held).select("file_id", "pos", "token", F.col("predicted").alias("label"))


def tagger_model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy and entity recall of the learned labeller."""
    from tessera.operators import tagger_model as TM

    toks = _labelled_tokens(spark, root)
    model = TM.train(toks.where(~_held_out()))
    return TM.quality(TM.predict(model, toks.where(_held_out())))


def tag_entities_model(spark: SparkSession, root: str) -> DataFrame:
    """Label the word tokens of every case sentence by word and context, as learned
    from the tagger responses to files whose id is not a multiple of ten."""
    from tessera.functions.text import word_tokens
    from tessera.operators import context_tagger

    responses = _responses(spark, root).where(~_held_out())
    model = context_tagger.train(E.labelled_sentences(E.usable_responses(responses, "sentences")))
    sentences = C.case_sentences(_ok(spark, root)).select("file_id", F.col("pos").alias("sentence_pos"), word_tokens("sentence").alias("words"))
    return context_tagger.label_words(sentences, model)
