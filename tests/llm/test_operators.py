"""The corpus operators against brute force, exact round trips and held-out
texts, on small made-up rows that include odd ones."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import bin_packing, bit_sliced, hnsw, language_id, queries, sequence_packing, simhash, source_mix, substring_dedup, token_store, toxicity
from tessera.llm.tokens import encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string, size int"


def made_up_texts():
    """Invented sentences with copies, near copies, a shared passage and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]
    texts += texts[:5] * 3
    texts += [f"{t} {passage}\t{t[::-1]}" for t in texts[10:20]]
    texts += [t + " more" for t in texts[20:30]]
    return [*texts, None, "", " \n ", "x " * 5000, " é ", "Same same SAME", passage, passage]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None, "k", "r", 1) for i, t in enumerate(made_up_texts())]
    rows += [rows[3], rows[3], (None, "no id here", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, texts, empty):
    windows = Counter()
    for _, t in texts:
        w = t.encode().split()
        windows.update(tuple(w[i : i + 35]) for i in range(len(w) - 34))
    want = []
    for k, t in texts:
        w = t.encode().split()
        gone = set()
        for i in range(len(w) - 34):
            if windows[tuple(w[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        want.append((k, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    out = substring_dedup.remove_repeats(docs, block_bytes=20_000).select("row.doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(want, key=str)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_near_duplicates(docs, texts, empty):
    found = simhash.near_duplicates(docs).collect()
    prints = {t: simhash.fingerprint(t.encode()) for _, t in texts}
    assert Counter((r.key, r.fp) for r in found) == Counter((k, prints[t]) for k, t in texts)
    root = {p: p for p in prints.values()}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    smallest = {}
    for k, t in texts:
        if k is not None:
            smallest[root[prints[t]]] = min(k, smallest.get(root[prints[t]], k))
    assert all(r.component == smallest.get(root[r.fp]) for r in found)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(root[prints[r.text or ""]] for r in kept.collect()) == Counter(set(root.values()))
    assert simhash.keep_one_of_each(empty).count() == 0


def test_near_duplicates_pass_no_table_through_the_driver(docs):
    found = simhash.near_duplicates(docs)
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_kept_documents_pass_no_table_through_the_driver(docs):
    kept = simhash.keep_one_of_each(docs)
    kept.collect()
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizer(name):
    enc = encoder(tokenizer_file(name))
    odd = [None, " ", "a   b", " a ", "\n \n a\n b", "<|endoftext|> a  <|endoftext|>", "it's 12 é̈", "ΣΑΣ İ ß", "a.b, c!! ...", "a\x1c \x1db"]
    texts = odd + made_up_texts()
    whole = [enc.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(i, enc.dtype).tolist() for i in enc.encode(pa.array(texts))] == whole


def test_token_store_round_trip(spark, docs, texts, empty, tmp_path):
    path, file = str(tmp_path / "store"), tokenizer_file("byte_bpe_50k.json")
    token_store.write_tokens(docs, path, file, shard_bytes=4_000)
    tokenizer = encoder(file).tokenizer
    ids = {t: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for _, t in texts}
    crc = {t: zlib.crc32(np.array(i, "<u4").tobytes()) for t, i in ids.items()}
    got = sorted(token_store.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.key for r in got] == sorted((k for k, _ in texts), key=lambda k: (k is not None, k or 0))
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()
    assert Counter((r.key, r.n_tokens, r.ids_crc32) for r in got) == Counter((k, len(ids[t]), crc[t]) for k, t in texts)
    fetched = {r.key: r.ids for r in token_store.fetch(spark, path, [3, 50, 10**9]).collect()}
    assert fetched == {k: ids[dict(texts)[k]] for k in (3, 50)}
    assert token_store.tokens_round_trip(empty, file).count() == 0


def test_packing(docs, texts, empty):
    file = tokenizer_file("word_bpe_49k.json")
    enc, pieces = encoder(file), defaultdict(list)
    for r in sequence_packing.pack(docs, file, length=64).collect():
        ids = np.frombuffer(r.ids, enc.dtype).tolist()
        assert len(ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        pieces[r.sequence_id].append((r.offset, ids))
    stream = []
    for s in sorted(pieces):
        for offset, ids in sorted(pieces[s]):
            assert s * 64 + offset == len(stream)
            stream += ids
    whole = [[*enc.tokenizer.encode(t, add_special_tokens=False).ids, 1] for _, t in texts]
    assert len(stream) == sum(map(len, whole)) and Counter(stream) == Counter(i for ids in whole for i in ids)
    assert sequence_packing.pack(empty, file).count() == 0


def test_source_mix(docs, texts, empty):
    rows = source_mix.mix(docs).collect()
    sizes = {k: len(t.encode().split()) for k, t in texts}
    taken, total = Counter(), sum(len(t.encode().split()) for _, t in texts)
    for r in rows:
        assert r.size == sizes[r.row.doc_id] and r.taken <= 2 * r.size
        taken[r.source] += r.taken
    targets = {r.source: r.target for r in rows}
    assert len(rows) == len(texts) and abs(sum(targets.values()) - 1.5 * total) < 1e-6
    assert all(abs(taken[s] - t) <= max(sizes.values()) for s, t in targets.items())
    assert sorted(map(str, source_mix.mix(docs.repartition(5)).collect())) == sorted(map(str, rows))
    assert source_mix.mix(empty).count() == 0
    assert source_mix.share_out([10, 100, 100], [3, 1, 2], 315, 2) == [20, 295 / 3, 590 / 3]


def test_source_mix_with_weights(spark):
    """Weights 1, 3 and 1000: the last are certain, the others share the rest."""
    docs = spark.range(8000).selectExpr("id doc_id", "concat('word ', id) text", "if(id < 4000, 'a', null) source", "element_at(array(1, 3, 1, 3, 1, 3, 1, 1000), int(id % 8) + 1) weight")
    rows = source_mix.mix(docs, carry=("doc_id", "weight"), share=0.5, weights=(1.0,), weight="weight").collect()
    for source in ("a", None):
        taken = Counter(r.row.weight for r in rows if r.source == source and r.copies == 1)
        assert sum(taken.values()) == 2000 and taken[1000] == 500
        assert abs(taken[1] - 2000 * 1500 / 6500) < 80 and abs(taken[3] - 1500 * 4500 / 6500) < 80


def test_sharding(docs, texts, empty):
    rows = bin_packing.shard_documents(docs, shards=4).collect()
    assert Counter(r.key for r in rows) == Counter(k for k, _ in texts)
    slots, where = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        where[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in where.values())
    loads = Counter()
    for r in rows:
        loads[r.shard] += r.size
    assert max(loads.values()) <= 1.05 * sum(loads.values()) / 4
    assert bin_packing.shard_documents(empty).count() == 0
    assert bin_packing.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]


def test_shards_beside_large_groups(spark):
    """A third of all bytes are copies of one text."""
    copies = spark.range(1000).selectExpr("id doc_id", "repeat('x', 99) text")
    others = spark.range(1000, 3000).selectExpr("id doc_id", "lpad(id, 99, 'y') text")
    loads = {r.shard: r["sum(size)"] for r in bin_packing.shard_documents(copies.union(others)).groupBy("shard").sum("size").collect()}
    assert sorted(loads) == list(range(16)) and max(loads.values()) == 100_000
    rest = sorted(loads.values())[:-1]
    assert rest[-1] <= 1.05 * sum(rest) / 15 and rest[0] >= 0.95 * sum(rest) / 15


@pytest.mark.parametrize(("large", "spread"), [([], 1.01), ([50_000], 1.01), ([50_000, 9_000, 9_000], 1.01), ([900] * 17, 2)])
def test_no_shard_stays_empty(large, spread):
    sizes, loads = large + [10] * 200, [0] * 16
    for size, shard in zip(sizes, bin_packing.balanced(sizes, 16), strict=True):
        loads[shard] += size
    shared = [load for load in loads if load not in large]
    assert min(loads) > 0 and max(shared) <= spread * min(shared) + 10


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(700, 12)) * 0.2)]
    rows += [(1000 + i, rows[40][1]) for i in range(300)]
    odd = [(2000, None), (2020, [0.0] * 12), (2040, [None] * 12), (2060, [float("nan")] * 12), (2080, [1.0]), (None, rows[0][1]), rows[5]]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), rows


def best(scores, ids, own, k):
    return sorted(((-s, i) for s, i in zip(scores.tolist(), ids.tolist(), strict=True) if i != own))[:k]


def test_nearest_vectors(vectors):
    df, rows = vectors
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = defaultdict(list)
    for r in hnsw.search_nearest(df, df.filter("vec_id % 20 = 0"), shard_rows=300).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    want = {i: best((points * points[at]).sum(axis=1), ids, i, 20) for at, i in enumerate(ids.tolist()) if i % 20 == 0}
    assert found.keys() == want.keys()
    assert sum(len(set(found[i]) & set(want[i])) for i in want) >= 0.95 * 20 * len(want)
    assert hnsw.search_nearest(df.limit(0), df.limit(0)).count() == 0


def test_bit_sliced_search(vectors):
    df, rows = vectors
    ids, points = np.array([r[0] for r in rows]), np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    found = defaultdict(list)
    for r in bit_sliced.search_top(df, df.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    zero = {2020: np.zeros(12, int)}
    ids, points = np.append(ids, 2020), np.vstack([points, zero[2020]])
    assert found == {i: best(points @ points[at], ids, i, 5) for at, i in enumerate(ids.tolist()) if i % 50 == 0}
    assert bit_sliced.search_top(df.limit(0), df.limit(0)).count() == 0


def test_bit_sliced_search_with_large_components(spark):
    """Some vectors are a million times longer than others."""
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=6) * 2.0 ** (i % 21)).tolist()) for i in range(200)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    points = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    found = defaultdict(list)
    for r in bit_sliced.search_top(df, df.filter("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    want = {q: [(-sum(a * b for a, b in zip(p, points[q], strict=True)), i) for i, p in points.items() if i != q] for q in range(0, 200, 10)}
    assert found == {q: sorted(scores)[:5] for q, scores in want.items()}
    too_large = spark.createDataFrame([(1, [2.0**40]), (2, [2.0**10])], df.schema)
    with pytest.raises(Exception, match="OverflowError"):
        bit_sliced.search_top(too_large, too_large).collect()


def test_language_of_held_out_texts(spark, sf001, docs, empty):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = [r for r in queries.identify_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.95 * len(rows)
    models = language_id.train(docs)
    odd = {r.key: (r.lang_pred, r.score) for r in language_id.identify(docs, models).collect()}
    blank = [r.doc_id for r in docs.collect() if not any(map(str.isalpha, r.text or ""))]
    assert len(blank) == 3 and all(odd[k] == ("und", 0) for k in blank)
    assert language_id.identify(empty, models).count() == 0
    assert language_id.train(empty) is None and language_id.identify(empty, None).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_variety_counts_insults_of_the_whole_text():
    """Made-up text; the insults are placeholders."""
    row = toxicity.TextFeatures({"zzgrub.": 1.0, "qqslop.": 1.0}).row(b"zzgrub " * 1000 + b"qqslop")
    assert row[toxicity.FEATURES.index("variety")] == 2


def test_toxicity_of_held_out_texts(spark, docs, empty):
    """Made-up texts; the insults are placeholders."""
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("ta", "ri", "mo", "lu", "ne") for b in ("kor", "lin", "sat", "vem", "dub")]
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        text = rng.choices(words, k=40) + rng.choices(["zzgrub", "qqslop"], k=4) * toxic
        rows.append((i, " ".join(rng.sample(text, len(text))), int(toxic)))
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(made.filter("doc_id < 450"))
    out = model.score(made.filter("doc_id >= 450")).select("row.doc_id", "predicted").collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in out) >= 0.97 * len(out)
    assert model.score(docs).filter("score is null or score < 0 or score > 1").count() == 0
    assert model.score(docs).count() == docs.count() and model.score(empty).count() == 0
    assert toxicity.train(made.limit(0)).score(made).count() == len(rows)
