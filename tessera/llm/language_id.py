"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model over the characters of
words. The models share sorted arrays of n-gram hashes, with a column per
language, so that one binary search serves every language. A text gets the
language with the lowest cross-entropy per character. The softmax of the
negative cross-entropies, at a temperature fitted on texts that the models did
not see, is the confidence; texts below a chosen confidence are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_bytes

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
# Bound of the sample that the models are fitted on, and its share kept for the temperature.
DOCUMENTS_PER_LANGUAGE = 400
CALIBRATION_SHARE = 0.25
CACHED_WORDS = 600_000
START, END = 2, 3


def letters(word: bytes) -> str:
    """The letters of a word in lower case."""
    text = word.decode("utf-8", "replace").lower()
    return text if text.isalpha() else "".join(filter(str.isalpha, text))


def _grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each length that end at each character, the
    positions of the characters to predict, and the word of each of them. Words
    get start characters before them and an end character after."""
    pad = chr(START) * (ORDER - 1)
    text = "".join(pad + w + chr(END) for w in words)
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    hashes = [np.zeros(len(codes), dtype=np.uint64)]
    for k in range(ORDER):
        earlier = np.concatenate([np.zeros(k, np.uint64), codes])[: len(codes)]
        h = (hashes[-1] ^ (earlier + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        hashes.append(h ^ (h >> np.uint64(32)))
    at = np.flatnonzero(codes != START)
    return hashes, at, (np.cumsum(codes == END) - (codes == END))[at]


def _context(hashes: list[np.ndarray], k: int, at: np.ndarray) -> np.ndarray:
    """Hashes of the characters before those of the n-grams of length ``k``."""
    return hashes[k - 1][at - 1] if k > 1 else hashes[0][at]


def _rows(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    """Values of the wanted hashes in a sorted hash array."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    out = values[at]
    out[keys[at] != wanted] = default
    return out


def _fit_one(counts: dict[str, int]) -> list[tuple[np.ndarray, ...]]:
    """For each order: n-gram hashes with their discounted shares, and context
    hashes with the weight that each leaves to the next lower order."""
    words = list(counts)
    hashes, at, word = _grams(words)
    weight = np.array([counts[w] for w in words], dtype=np.float64)[word]
    out: list[tuple[np.ndarray, ...]] = []
    for k in range(ORDER, 0, -1):
        keys, first, inverse = np.unique(hashes[k][at], return_index=True, return_inverse=True)
        seen = np.bincount(inverse, weights=weight)
        at = at[first]
        names, inverse = np.unique(_context(hashes, k, at), return_inverse=True)
        total, kinds = np.bincount(inverse, weights=seen), np.bincount(inverse)
        kept = np.maximum(seen - DISCOUNT, 0) / total[inverse]
        out.insert(0, (keys, kept, names, 1 - np.bincount(inverse, weights=kept) if len(kinds) else kinds))
        weight = np.ones(len(at))  # a lower order counts the different n-grams that end in its own
    return out


class LanguageModels:
    """The character models of several languages."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        self.temperature = 1.0
        fitted = [_fit_one(counts[lang]) for lang in self.languages]
        self.orders = [(self._merged(fitted, k, 0, 0.0), self._merged(fitted, k, 2, 1.0)) for k in range(ORDER)]
        self.alphabet = len(self.orders[0][0][0]) + 1
        self.seen: dict[bytes, int] = {}
        self.costs = np.zeros((CACHED_WORDS, len(self.languages) + 1))

    @staticmethod
    def _merged(fitted: list, k: int, column: int, default: float) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(np.concatenate([f[k][column] for f in fitted]))
        columns = [_rows(f[k][column], f[k][column + 1], keys, default) for f in fitted]
        return keys, np.stack(columns, axis=1)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("seen", "costs")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state | {"seen": {}, "costs": np.zeros((CACHED_WORDS, len(state["languages"]) + 1))}

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Per word: its cost in nats under each language, and its characters."""
        hashes, at, word = _grams(words)
        p = np.full((len(at), len(self.languages)), 1.0 / self.alphabet)
        for k, (shares, weights) in enumerate(self.orders, start=1):
            p = _rows(*shares, hashes[k][at], 0.0) + _rows(*weights, _context(hashes, k, at), 1.0) * p
        costs = [np.bincount(word, weights=-np.log(column), minlength=len(words)) for column in p.T]
        return np.stack([*costs, np.bincount(word, minlength=len(words))], axis=1)

    def cross_entropies(self, texts: list[bytes]) -> np.ndarray:
        """Cross-entropy per character of each text under each language; NaN
        for texts without letters."""
        out = np.zeros((len(texts), len(self.languages) + 1))
        for at in range(0, len(texts), 64):
            part = [t.split() for t in texts[at : at + 64]]
            new = list(set().union(*part).difference(self.seen))
            if len(self.seen) + len(new) > CACHED_WORDS:
                self.seen = {}
                new = list(set().union(*part))
            if len(new) > len(self.costs):
                self.costs = np.zeros((len(new), self.costs.shape[1]))
            base = len(self.seen)
            for i in range(0, len(new), 50_000):
                plain = [letters(w) for w in new[i : i + 50_000]]
                costs = self.word_costs(plain) if plain else self.costs[:0]
                costs[[not w for w in plain]] = 0
                self.costs[base + i : base + i + len(plain)] = costs
            self.seen.update(zip(new, range(base, base + len(new)), strict=True))
            for i, words in enumerate(part):
                rows = np.fromiter(map(self.seen.__getitem__, words), dtype=np.int64, count=len(words))
                out[at + i] = self.costs[rows].sum(axis=0)
        with np.errstate(invalid="ignore"):
            return out[:, :-1] / out[:, -1:]

    def confidences(self, entropies: np.ndarray) -> np.ndarray:
        """Probability of each language; NaN where there are no letters."""
        p = np.exp((entropies.min(axis=1, keepdims=True) - entropies) / self.temperature)
        return p / p.sum(axis=1, keepdims=True)

    def fit_temperature(self, entropies: np.ndarray, truth: np.ndarray) -> None:
        """The temperature at which the right languages get the highest likelihood."""
        if len(truth):
            best = []
            for t in np.geomspace(0.01, 2, 60):
                self.temperature = float(t)
                p = self.confidences(entropies)[np.arange(len(truth)), truth]
                best.append((float(-np.log(np.maximum(p, 1e-9)).mean()), float(t)))
            self.temperature = min(best)[1]


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModels | None:
    """Models fitted on about ``per_language`` whole documents of each language,
    chosen by a hash of the key. Rows with a null text or language are left out.
    None if no text with a letter has a known language."""
    known = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).cast("string").alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64(F.coalesce("key", F.lit(""))), F.lit(1_000_000)) / 1e6
    share, kept = F.lit(1.0), F.lit(0.0)
    for name, n in sizes.items():
        same = F.col("lang") == name
        share = F.when(same, F.lit(min(1.0, per_language / n))).otherwise(share)
        kept = F.when(same, F.lit(CALIBRATION_SHARE if n >= 8 else 0.0)).otherwise(kept)
    sample = known.withColumn("checks", draw < share * kept).filter(draw < share)
    fitted = sample.filter("not checks")
    # As in :func:`letters`, a word is what stands between white space, without its other signs.
    words = fitted.select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
    words = words.select("lang", F.regexp_replace("word", r"\P{L}+", "").alias("word")).filter("word != ''")
    counts: dict[str, dict[str, int]] = {}
    for row in words.groupBy("lang", "word").count().collect():
        counts.setdefault(row["lang"], {})[row["word"]] = row["count"]
    if not counts:
        return None
    models = LanguageModels(counts)
    checked = sample.filter("checks").filter(F.col("lang").isin(models.languages))
    entropies = checked.select("text", "lang").mapInArrow(_entropies(models), "lang string, entropies array<double>").collect()
    rows = [(models.languages.index(r[0]), r[1]) for r in entropies if not np.isnan(r[1]).any()]
    models.fit_temperature(np.array([r[1] for r in rows]).reshape(-1, len(models.languages)), np.array([r[0] for r in rows], dtype=int))
    return models


def _entropies(models: LanguageModels):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            found = models.cross_entropies(text_bytes(b.column("text")))
            yield pa.record_batch([b.column("lang"), pa.array(found.tolist(), pa.list_(pa.float64()))], names=["lang", "entropies"])

    return run


def identify(docs: DataFrame, models: LanguageModels | None, key: str = "doc_id", text: str = "text", min_score: float = 0.5) -> DataFrame:
    """(key, lang_pred, score) per row of ``docs``.

    ``und`` marks texts that are null, have no letter (both with score 0) or
    whose confidence is below ``min_score``, and without ``models`` every text.
    Ties go to the first language by name. Repeated rows and null keys are kept;
    other columns are ignored. An empty table gives no row.
    """
    if models is None:
        return docs.select(F.col(key).cast("long").alias("key"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNKNOWN], dtype=object)
        for b in rows:
            p = m.confidences(m.cross_entropies(text_bytes(b.column("text"))))
            empty = np.isnan(p[:, 0])
            p[empty] = 0
            best, score = p.argmax(axis=1), p.max(axis=1)
            best[empty | (score < min_score)] = len(m.languages)
            yield pa.record_batch([b.column("key"), pa.array(names[best], pa.string()), pa.array(score)], names=["key", "lang_pred", "score"])

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, "key long, lang_pred string, score double")
