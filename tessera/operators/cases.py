"""XML court cases: file selection, well-formedness and typed fields.

A case file holds one ``<case>`` root with ``name`` (title), ``AustLII``
(source URL), ``catchphrases/catchphrase*`` and ``sentences/sentence*``.
A standard XML parser reads the files one by one, so a task's memory does not
grow with their number; a file that is not a single well-formed ``<case>``
document is rejected, never fatal.
"""

from __future__ import annotations

from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import base_name, strip_control_chars

PARSED = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("austlii", T.StringType()),
    T.StructField("catchphrase", T.ArrayType(T.StringType())),
    T.StructField("sentence", T.ArrayType(T.StringType())),
])


def _root(xml: str | None) -> ElementTree.Element | None:
    """The root of a well-formed ``<case>`` document, else None."""
    try:
        root = ElementTree.fromstring(xml or "")
    except (ElementTree.ParseError, ValueError):
        return None
    return root if root.tag == "case" else None


def _text(element: ElementTree.Element | None) -> str:
    """All text inside an element, that of inline markup included."""
    return "" if element is None else "".join(element.itertext())


def select_case_files(case_files: DataFrame) -> DataFrame:
    """Adds filename (base name) and ``selected``: a '.xml' name (case
    sensitive) directly in the batch folder, not starting with '_' or '.'."""
    p = F.col("path")
    selected = (~p.contains("/")) & p.endswith(".xml") & (~p.startswith("_")) & (~p.startswith("."))
    return case_files.select("*", base_name("path").alias("filename"), selected.alias("selected"))


def parse_cases(selected: DataFrame) -> DataFrame:
    """Typed fields of each selected file. Adds status ('ok' or 'rejected')
    and title, austlii, catchphrase, sentence (NULL when rejected).

    Texts keep the text of inline markup; sentences lose characters below
    U+0020; empty catchphrases are dropped; a missing container is []."""

    @F.udf(PARSED, useArrow=False)
    def parse(xml: str | None) -> tuple:
        root = _root(xml)
        if root is None:
            return "rejected", None, None, None, None
        phrases = [_text(e) for e in root.iterfind("catchphrases/catchphrase")]
        return "ok", _text(root.find("name")), _text(root.find("AustLII")), [p for p in phrases if p], [
            _text(e) for e in root.iterfind("sentences/sentence")]

    # Not repeated where a status filter is pushed down.
    parsed = selected.withColumn("_c", parse.asNondeterministic()("xml"))
    columns = {f: F.col(f"_c.{f}") for f in PARSED.names}
    columns["sentence"] = F.transform("_c.sentence", strip_control_chars)
    return parsed.withColumns(columns).drop("_c")


def catchphrases_by_line(cases: DataFrame) -> DataFrame:
    """Catchphrases as older indexes hold them: the whole text of
    the first container cut at LF, empty pieces dropped, indentation kept."""

    @F.udf("string", useArrow=False)
    def container(xml: str | None) -> str:
        root = _root(xml)
        return "" if root is None else _text(root.find("catchphrases"))

    return cases.select("*", F.filter(F.split(container("xml"), "\n", -1), lambda x: x != "").alias("catchphrase_lines"))


def case_sentences(cases: DataFrame) -> DataFrame:
    """One row per sentence: file_id, pos (0-based), sentence.

    The outer explode keeps the optimizer from inferring a size filter that
    would parse each document a second time."""
    return cases.select("file_id", F.posexplode_outer("sentence").alias("pos", "sentence")).where(F.col("pos").isNotNull())


def case_catchphrases(cases: DataFrame) -> DataFrame:
    """One row per catchphrase: file_id, pos (0-based), catchphrase."""
    return cases.select("file_id", F.posexplode_outer("catchphrase").alias("pos", "catchphrase")).where(
        F.col("pos").isNotNull()
    )


def body_text(cases: DataFrame) -> DataFrame:
    """All sentence text of a case as one string, sentences fused."""
    return cases.select("file_id", F.array_join("sentence", "").alias("body"))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files set aside as not well-formed: file_id, path and content."""
    return parsed.where(F.col("status") == "rejected").select("file_id", "batch_id", "path", "xml")
