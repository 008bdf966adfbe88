"""Language identification with character models.

Each language gets an interpolated Kneser-Ney model of letter sequences: up to four letters long, words
apart by one space, case folded, digits and punctuation left out. The models share sorted arrays of
hashed sequences, so one binary search serves all languages. A text belongs to the language whose model
spends the fewest nats per letter on it, if these are no more than calibration texts of that language
led to expect; else the prediction stands but is marked as rejected.

Models are fitted on a sample of at most ``sample_per_language`` different labelled texts (about; texts are picked
by a hash of their content), whole texts each. A null text, or one without letters, is ``und`` with score
0, and rejected. Without any labelled text every prediction is ``und``.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.columns import in_chunks, read_documents, with_text_columns

ORDER = 4
SAMPLE_PER_LANGUAGE = 1500
UNKNOWN = "und"
#: How far above the calibration texts' mean a text may lie, in standard deviations, and at least in nats.
SLACK_DEVIATIONS, SLACK_NATS = 6.0, 1.0
TYPICAL_LETTERS = 200


@lru_cache(maxsize=1)
def _letter_codes() -> tuple[np.ndarray, np.ndarray]:
    """For every code point its folded letter in 16 bits, or a space; and whether it is a letter. Vowel signs and accents
    that follow a letter are part of the word, but no letters."""
    codes, is_letter = np.full(0x110000, 32, np.uint16), np.zeros(0x110000, bool)
    for c in range(len(codes)):
        x = chr(c)
        is_letter[c] = x.isalpha()
        if is_letter[c] or unicodedata.category(x)[0] == "M":
            low = ord(x.lower()[0])
            codes[c] = low if low < 0xD800 else 0xD800 + low % 0x2000
    return codes, is_letter


def letters(text: str) -> np.ndarray:
    """The text's letters with one space before, between and after words; empty without letters."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    codes, is_letter = _letter_codes()
    if not is_letter[points].any():
        return np.zeros(0, np.uint16)
    codes = np.concatenate((codes[points], [np.uint16(32)]))
    space = codes == 32
    return np.concatenate(([np.uint16(32)], codes[~(space & np.concatenate(([True], space[:-1])))]))


def _sequences(codes: np.ndarray) -> np.ndarray:
    """For each letter but the first, it and the three before it in one integer, the newest lowest."""
    c = np.concatenate((np.full(ORDER - 2, 32, np.uint64), codes.astype(np.uint64)))
    n = len(codes) - 1
    return sum(c[k:k + n] << np.uint64(16 * (ORDER - 1 - k)) for k in range(ORDER))


def _tail(keys: np.ndarray, size: int) -> np.ndarray:
    return keys & np.uint64((1 << 16 * size) - 1)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class LanguageModels:
    """Log probabilities of known sequences, and what unknown ones keep of their shorter forms."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)  # by length 1 to 4
    logs: list[np.ndarray] = field(default_factory=list)  # [sequence, language]
    contexts: list[np.ndarray] = field(default_factory=list)
    keeps: list[np.ndarray] = field(default_factory=list)  # [context, language]
    unseen: np.ndarray | None = None  # of a letter that no language has
    limits: np.ndarray | None = None
    sharpness: float = 10.0

    @classmethod
    def fit(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        """``counts``: by language the distinct four-letter sequences and how often each occurs."""
        self = cls(sorted(counts))
        for size in range(1, ORDER + 1):
            each = []
            for name in self.languages:
                keys, n = counts[name]
                if size < ORDER:  # Kneser-Ney: in how many different places, not how often
                    keys, n = np.unique(np.unique(_tail(keys, size + 1)) & np.uint64((1 << 16 * size) - 1),
                                        return_counts=True)
                each.append((keys, n.astype(float)))
            self._add_length(size, each)
        return self

    def _add_length(self, size: int, each: list[tuple[np.ndarray, np.ndarray]]) -> None:
        table = np.unique(np.concatenate([k for k, _ in each]))
        contexts = np.unique(table >> np.uint64(16))
        row, shorter = np.searchsorted(contexts, table >> np.uint64(16)), None
        if size > 1:
            shorter = np.exp(self.log_probabilities(_tail(table, size - 1), size - 1))
        logs = np.empty((len(table), len(each)), np.float32)
        keeps = np.empty((len(contexts), len(each)), np.float32)
        for k, (keys, n) in enumerate(each):
            ones, twos = max(1, (n == 1).sum()), (n == 2).sum()
            discount = min(0.95, max(0.1, ones / (ones + 2 * twos)))
            count = np.zeros(len(table))
            count[np.searchsorted(table, keys)] = n
            total = np.bincount(row, count, len(contexts))
            kinds = np.bincount(row, count > 0, len(contexts))
            keep = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            below = shorter[:, k] if size > 1 else 1 / (len(table) + 1)
            own = np.maximum(count - discount, 0) / np.maximum(total[row], 1)
            logs[:, k], keeps[:, k] = np.log(own + keep[row] * below), np.log(keep)
            if size == 1:
                self.unseen = np.zeros(len(each), np.float32) if self.unseen is None else self.unseen
                self.unseen[k] = np.log(keep[0] / (len(table) + 1))
        self.keys.append(table)
        self.logs.append(logs)
        self.contexts.append(contexts)
        self.keeps.append(keeps)

    def log_probabilities(self, keys: np.ndarray, size: int = ORDER) -> np.ndarray:
        """Of each sequence's last letter after the others, for every language."""
        if not size:
            return np.tile(self.unseen, (len(keys), 1))
        at, known = _find(self.keys[size - 1], keys)
        out = self.logs[size - 1][at]
        if len(rest := np.flatnonzero(~known)):
            if size == 1:
                out[rest] = self.unseen
                return out
            context, seen = _find(self.contexts[size - 1], keys[rest] >> np.uint64(16))
            out[rest] = self.log_probabilities(_tail(keys[rest], size - 1), size - 1) + np.where(
                seen[:, None], self.keeps[size - 1][context], 0)
        return out

    def costs(self, text: str) -> tuple[np.ndarray, int]:
        """Nats per letter under each model, and the number of letters; 0 without any."""
        codes = letters(text)
        if not len(codes):
            return np.zeros(len(self.languages)), 0
        return -self.log_probabilities(_sequences(codes)).mean(0, dtype=float), len(codes) - 1

    def calibrate(self, texts: list[tuple[str, str]]) -> None:
        """Sets from labelled texts what is too costly for each language, and how sure a lead makes."""
        seen = [(self.languages.index(lang), *self.costs(text)) for lang, text in texts]
        seen = [(k, c, n) for k, c, n in seen if n]
        self.limits = np.full(len(self.languages), np.inf)
        for k in range(len(self.languages)):
            if own := [c[k] for j, c, n in seen if j == k and n >= TYPICAL_LETTERS]:
                self.limits[k] = np.mean(own) + max(SLACK_NATS, SLACK_DEVIATIONS * np.std(own))
        loss = {s: -sum(np.log(max(self.shares(c, n, s)[k], 1e-9)) for k, c, n in seen) for s in (0.1, 0.3, 1, 3, 10)}
        self.sharpness = min(loss, key=loss.get)

    def shares(self, costs: np.ndarray, n: int, sharpness: float) -> np.ndarray:
        x = np.exp((costs.min() - costs) * sharpness * min(n, TYPICAL_LETTERS))
        return x / x.sum()

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its share of the belief, and whether the text is accepted as that language. Short
        texts vary more, so their limit is wider."""
        costs, n = self.costs(text) if self.languages else (None, 0)
        if not n:
            return UNKNOWN, 0.0, False
        best = int(costs.argmin())
        spread = max(1.0, (TYPICAL_LETTERS / n) ** 0.5)
        mean_limit = self.limits[best] if self.limits is not None else np.inf
        return self.languages[best], float(self.shares(costs, n, self.sharpness)[best]), bool(costs[best] <= mean_limit * spread)


def fit_language_models(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModels:
    """Fits on ``text`` and ``lang``. Sequences are counted in Spark; what comes to the driver is bounded by
    the sample: a row for each language and distinct sequence, and the tenth of the texts that calibrates."""
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    # Copies count once: they would be drawn or left out together.
    different = labelled.select("lang", F.xxhash64("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels([])
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.withColumn("draw", draw / share[F.col("lang")]).where("draw < 1").distinct()

    def count(batches):
        import pyarrow as pa

        for batch in batches:
            langs, texts = (np.array(c.to_pylist(), object) for c in batch.columns[:2])
            for lang in np.unique(langs.astype(str)):
                for chunk in in_chunks(texts[langs == lang]):
                    keys, n = np.unique(np.concatenate([np.empty(0, np.uint64), *(
                        _sequences(c) for t in chunk if len(c := letters(t)))]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(n)], names=["lang", "key", "n"])

    counted = sample.where("draw >= 0.1").mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(
        F.sum("n").alias("n")).toArrow()
    lang = np.array(counted["lang"].to_pylist(), object)
    keys, n = counted["key"].to_numpy().view(np.uint64), counted["n"].to_numpy()
    counts = {}
    for name in sorted(set(lang.tolist())):
        order = np.argsort(keys[lang == name])
        counts[name] = keys[lang == name][order], n[lang == name][order]
    if not counts:
        return LanguageModels([])
    models = LanguageModels.fit(counts)
    models.calibrate([(r["lang"], r["text"]) for r in sample.where("draw < 0.1").select("lang", "text").collect()
                      if r["lang"] in counts])
    return models


def with_language(docs: DataFrame, models: LanguageModels, text_col: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return with_text_columns(docs, "lang_pred string, score double, accepted boolean",
                             lambda: lambda texts: list(zip(*map(shared.value.predict, texts))) or [[], [], []],
                             text_col, keep)


def is_held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether the document is in the fold that models must not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its predicted language; a quarter of the documents is kept from the models."""
    docs = read_documents(spark, data_dir, "doc_id", "lang", "text").withColumn("held_out", is_held_out("doc_id", 4, 2))
    return with_language(docs, fit_language_models(docs.where("not held_out")), keep=["doc_id", "held_out"])
