"""How tables are dealt out to tasks."""

from tessera.sources import tables


def test_parts_of_text_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(tables, "TEXT_A_TASK", 100)
    files = spark.createDataFrame([(f"{i}", "a b " * 10) for i in range(100)], "path string, content string")
    assert tables.spread_text(files, "content").rdd.getNumPartitions() == 40
    assert tables.spread_text(files.limit(0), "content").count() == 0
