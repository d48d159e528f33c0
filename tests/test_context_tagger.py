"""The labeller that reads context: its labels, its split and its quality."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import context_tagger, entities
from tessera.plans import cases


def test_neighbours_decide(spark):
    """Made-up sentences where the same word is a person or a place."""
    told = [(["then", "Vale", "said", "so"], ["O", "PERSON", "O", "O"]), (["they", "met", "in", "Vale"], ["O", "O", "O", "LOCATION"]),
            (["it", "rained", "on", "Monday"], ["O", "O", "O", "DATE"])]
    model = context_tagger.train(spark.createDataFrame(told * 20, "words array<string>, labels array<string>"))
    new = spark.createDataFrame([(1, ["then", "Vale", "said"]), (2, ["lost", "in", "Vale"]), (3, []), (4, ["on", "Monday"])], "id int, words array<string>")
    got = {(r.id, r.token): r.label for r in context_tagger.label_words(new, model).collect()}
    assert got[1, "Vale"] == "PERSON" and got[2, "Vale"] == "LOCATION" and got[4, "Monday"] == "O"
    assert len(got) == 8
    assert context_tagger.train(spark.createDataFrame([], "words array<string>, labels array<string>")) is None
    assert {r.label for r in context_tagger.label_words(new, None).collect()} == {"O"}


def test_training_data_has_no_more_parts_than_cores(spark):
    """A made-up sentence in many partitions."""
    told = spark.createDataFrame([(["they", "met"], ["O", "O"])] * 200, "words array<string>, labels array<string>")
    cores = spark.sparkContext.defaultParallelism
    found = context_tagger.examples(told.repartition(5 * cores))
    assert found.rdd.getNumPartitions() <= cores
    assert found.count() == 400


def test_quality_on_files_never_learned_from(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.1")
    learned = []
    train = context_tagger.train
    monkeypatch.setattr(context_tagger, "train", lambda s: learned.append(s) or train(s))
    tags = cases.tag_entities_model(spark, root).persist()
    assert learned[0].where("file_id % 10 = 0").isEmpty()
    assert {r.label for r in tags.select("label").distinct().collect()} == {"PERSON", "ORGANIZATION", "LOCATION", "O"}
    assert tags.groupBy("token").agg(F.count_distinct("label").alias("n")).where("n > 1").count() > 0
    told = cases.case_entities(spark, root).join(tags.where("file_id % 10 = 0").select("file_id").distinct(), "file_id")
    found = entities.entity_lists(tags)
    rows = entities.agreement(told, found).collect()
    right, wrong, missed = (sum(r[c] for r in rows) for c in ("tp", "fp", "fn"))
    assert right + missed >= 1000
    assert right / (right + missed) >= 0.85 and right / (right + wrong) >= 0.85
    tags.unpersist()


@pytest.mark.parametrize(("response", "valid"), [
    ('{"a":1,"a":2,"sentences":[]}', True), ("{}", True), ("null", True), ("", False), ("{'a':1}", False), ("1],[2", False), ("1,2", False), ('{"a":', False), (None, False)])
def test_valid_responses(spark, response, valid):
    row = spark.createDataFrame([(response,)], "response string")
    assert entities.parse_responses(row).first().valid is valid
