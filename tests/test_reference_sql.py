"""Each job against its DuckDB reference SQL on the sf0.01 tables and the
small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tessera.plans import cases, corpus, logs, streams
from tests.compare import SQL_DIR, duck_rows, reference_sql, spark_rows

JOBS = {}
for module in (corpus, logs, streams):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            JOBS[name] = fn

try:
    from tessera.plans import cases as _cases

    for name in dir(_cases):
        fn = getattr(_cases, name)
        if callable(fn) and getattr(fn, "__module__", "") == _cases.__name__ and not name.startswith("_"):
            JOBS[name] = fn
except ImportError:
    pass

NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    got = spark_rows(JOBS[name](spark, root))
    want = duck_rows(reference_sql(name), root)
    assert len(got) == len(want)
    assert got == want
