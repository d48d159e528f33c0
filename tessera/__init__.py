"""tessera: text, log and case-document analytics on Spark.

Three families of jobs, each written as DataFrame-to-DataFrame functions:

* word n-gram indexes over text corpora (``operators.ngrams``),
* exact payload statistics over raw web access logs (``operators.logs``),
* an entity-enriched, searchable store of XML court cases
  (``operators.cases``, ``operators.entities``, ``operators.store``,
  ``operators.search``).

``plans`` wires the operators to tables stored as Parquet in one folder and
``streaming`` keeps the same results current as input arrives.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
