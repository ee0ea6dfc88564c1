"""A language model of word pairs and the probability it gives to texts.

The model is interpolated Kneser-Ney with three discounts per order.  It is counted
over all texts in Spark and kept as sorted arrays of hashes in the shared folder;
Python workers map these files into memory and look up what their texts need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonetide.llm.batches import map_texts, slices
from tonetide.llm.mapped import mapped_array, store_array
from tonetide.llm.words import Words, mix
from tonetide.shared import job_dir

#: Stand for the place before the first word and for the end of a text.
START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
#: Pairs that a task holds before it passes on their counts.
HELD = 2_000_000
#: A count from here on is kept in full beside the one-byte counts.
LARGE = 255

_HASHES = ("before", "word")
#: What is known of a word: its occurrences before another token, how many
#: different tokens follow it once, twice, three times, four times and more often,
#: and how many different ones precede it.
_STATS = 7


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens and of what stands before each, and the number of
    tokens per text: its words, A-Z in lower case, and one end."""
    w = Words(texts, lower=True)
    before = np.insert(w.hashes, w.bounds[:-1], START)
    return before, np.insert(w.hashes, w.bounds[1:], END), np.diff(w.bounds) + 1


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before) + word)


def _firsts(sorted_values: np.ndarray) -> np.ndarray:
    """Where each distinct value begins."""
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)])


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``keys`` and the sums of their rows of ``values``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = _firsts(keys)
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


def _held_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of all texts of a task, ``HELD`` or somewhat more at a time."""
    held, n = [], 0
    for batch in batches:
        for a, b in slices(batch.column(0)):
            before, word, _ = word_pairs(batch.column(0).slice(a, b - a))
            held.append((before, word))
            n += len(word)
            if n >= HELD:
                yield tuple(np.concatenate(x) for x in zip(*held))
                held, n = [], 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def frequent_words(texts: DataFrame, buckets: int) -> np.ndarray:
    """Hashes of at most 4 * ``buckets`` words, with every word whose share of the
    tokens is 1 / (2 * ``buckets``) or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for before, _ in _held_pairs(batches):
            words, n = summed(before, np.ones(len(before), np.int64))
            often = n * 4 * buckets >= len(before)
            yield pa.RecordBatch.from_pydict(
                {"word": pa.array([None, *words[often].view(np.int64).tolist()], pa.int64()), "n": [len(before), *n[often].tolist()]}
            )

    found = texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = found.where("word is null").agg(F.sum("n")).first()[0] or 0
    often = found.where(F.col("word").isNotNull() & (F.col("n") * 4 * buckets >= total)).select("word").collect()
    return np.sort(np.array([r.word for r in often], dtype=np.int64).view(np.uint64))


def _by_bucket(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The rows of each bucket, packed into one."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    columns = {c: x[order] for c, x in columns.items()}
    edges = [*_firsts(bucket).tolist(), len(bucket)]
    for a, b in zip(edges[:-1], edges[1:]):
        packed = {c: pa.array([x[a:b].tobytes()], pa.binary()) for c, x in columns.items()}
        yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket[a]], pa.int32())} | packed)


def _merged(packed: DataFrame, buckets: int, merge: Callable[[int, list[np.ndarray]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``merge`` gets the rows of each bucket, also of those without any."""
    names = packed.columns[1:]
    none = packed.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"), *[F.lit(b"").alias(c) for c in names])
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(table: pa.Table) -> pa.Table:
        columns = [np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint64 if c in _HASHES else np.int64) for c in names]
        return pa.Table.from_batches(merge(table.column("bucket")[0].as_py(), columns), arrow)

    return packed.unionAll(none).groupBy("bucket").applyInArrow(run, schema)


def _spectrum(times: list[int]) -> list[int]:
    """How many n-grams occur once, twice and more often, from how many do one to
    four times and more often."""
    return [times[0], times[1], sum(times[2:])]


def discounts(times: list[int]) -> np.ndarray:
    """What is taken from counts of 1, 2 and more, by how many n-grams occur once to
    four times.  Fixed values serve where too few occur to tell."""
    one, two, three, four = times[:4]
    if not (one and two and three):
        return np.array([0.5, 1.0, 1.5])
    y = one / (one + 2 * two)
    found = np.array([1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three])
    return np.clip(found, 0.0, [1.0, 2.0, 3.0])


def _taken(counts: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.append(0.0, by)[np.minimum(counts, 3).astype(np.int64)]


@dataclass
class LanguageModel:
    """Where the arrays lie, and what holds for all words."""

    path: str
    buckets: int
    frequent: np.ndarray
    n_tokens: int = 0
    n_words: int = 0  # different tokens
    n_pairs: int = 0  # different pairs
    pair_discounts: np.ndarray | None = None
    word_discounts: np.ndarray | None = None
    spare: float = 1.0  # probability that all words leave to an even share

    def bucket_of(self, before: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Pairs after one word lie in one bucket; those after a frequent one in all."""
        spread = np.zeros(len(before), dtype=bool)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, before), len(self.frequent) - 1)
            spread = self.frequent[at] == before
        return (np.where(spread, keys, mix(before)) % np.uint64(self.buckets)).astype(np.int32)

    def word_bucket(self, words: np.ndarray) -> np.ndarray:
        return (words % np.uint64(self.buckets)).astype(np.int32)

    def _find(self, kind: str, buckets: np.ndarray, keys: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Rows of the arrays ``kind`` for ``keys``, zero where there is none."""
        out = np.zeros((len(keys), *value.shape), dtype=value.dtype)
        order = np.lexsort((keys, buckets))
        edges = np.searchsorted(buckets[order], np.arange(self.buckets + 1))
        for b in np.flatnonzero(np.diff(edges)).tolist():
            rows = order[edges[b] : edges[b + 1]]
            stored = mapped_array(self.path, f"{kind}-keys-{b}")
            if len(stored):
                at = np.minimum(np.searchsorted(stored, keys[rows]), len(stored) - 1)
                hit = stored[at] == keys[rows]
                out[rows[hit]] = mapped_array(self.path, f"{kind}-{b}")[at[hit]]
        return out

    def counts(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """How often each pair occurs."""
        keys = pair_keys(before, word)
        buckets = self.bucket_of(before, keys)
        n = self._find("pairs", buckets, keys, np.zeros((), np.uint8)).astype(np.int64)
        large = np.flatnonzero(n == LARGE)
        n[large] = self._find("large", buckets[large], keys[large], np.zeros((), np.int64))
        return n

    def words(self, words: np.ndarray) -> np.ndarray:
        """What is known of each word, in rows of ``_STATS`` numbers."""
        return self._find("words", self.word_bucket(words), words, np.zeros(_STATS, np.int64))

    def scores(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each token and log10 of its probability after ``before``."""
        known, place = np.unique(np.concatenate([before, word]), return_inverse=True)
        stats = self.words(known)
        n, once, twice, *more, preceding = stats.T.astype(float)
        alone = np.maximum(preceding - _taken(preceding, self.word_discounts), 0) / max(self.n_pairs, 1) + self.spare / (self.n_words + 1)
        taken = np.stack([once, twice, sum(more)], axis=1) @ self.pair_discounts
        v, w = place[: len(before)], place[len(before) :]
        pairs = self.counts(before, word)
        seen = np.maximum(n[v], 1)
        probability = np.where(
            n[v] > 0, np.maximum(pairs - _taken(pairs, self.pair_discounts), 0) / seen + taken[v] / seen * alone[w], alone[w]
        )
        # An end is never followed; it occurs once for each start.
        count = np.where(word == END, self.words(np.array([START]))[0, 0], stats[w, 0])
        return count, np.log10(probability)


def fit_language_model(texts: DataFrame, bucket_bytes: int = 16 << 20) -> LanguageModel:
    """Count the pairs of all ``texts`` (one column) and store the model.

    Tasks add up pairs before they pass them on, in buckets of about
    ``bucket_bytes`` of text.  The pairs after one word share a bucket, so that its
    followers are counted there; those after a frequent word are spread over all
    buckets, whose sums are added.  The model grows with the number of different
    pairs, about 10 bytes for each; no pair is dropped.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    buckets = int(size // bucket_bytes) + 1
    model = LanguageModel(job_dir(spark, "language_model"), buckets, frequent_words(texts, buckets))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for before, word in _held_pairs(batches):
            keys = pair_keys(before, word)
            order = np.argsort(keys)
            first = _firsts(keys[order])
            n = np.diff(np.append(first, len(keys)))
            by_word = np.argsort(before[order[first]])
            rows, n = order[first][by_word], n[by_word]
            yield from _by_bucket(model.bucket_of(before[rows], keys[rows]), {"before": before[rows], "word": word[rows], "n": n})

    def merge_pairs(bucket: int, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        before, word, n = columns
        keys = pair_keys(before, word)
        order = np.argsort(keys)
        first = _firsts(keys[order])
        n = np.add.reduceat(n[order], first) if len(first) else n
        before, word, keys = (x[order[first]] for x in (before, word, keys))
        large = n >= LARGE
        store_array(model.path, f"pairs-keys-{bucket}", keys)
        store_array(model.path, f"pairs-{bucket}", np.minimum(n, LARGE).astype(np.uint8))
        store_array(model.path, f"large-keys-{bucket}", keys[large])
        store_array(model.path, f"large-{bucket}", n[large])
        follows = np.zeros((len(n), _STATS), dtype=np.int64)
        follows[:, 0] = n
        follows[np.arange(len(n)), np.minimum(n, 5)] = 1
        x, stats = summed(before, follows)
        y, preceding = summed(word, np.ones(len(word), np.int64))
        x, stats = summed(np.concatenate([x, y]), np.concatenate([stats, np.eye(1, _STATS, _STATS - 1, np.int64) * preceding[:, None]]))
        yield from _by_bucket(model.word_bucket(x), {"word": x, "stats": stats})

    def merge_words(bucket: int, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words, stats = summed(columns[0], columns[1].reshape(-1, _STATS))
        store_array(model.path, f"words-keys-{bucket}", words)
        store_array(model.path, f"words-{bucket}", stats)
        preceding = np.bincount(np.minimum(stats[:, -1], 5), minlength=6)[1:]
        yield pa.RecordBatch.from_pydict({"sums": pa.array([[*stats.sum(axis=0).tolist(), *preceding.tolist()]])})

    pairs = texts.mapInArrow(count, "bucket int, before binary, word binary, n binary")
    words = _merged(pairs, buckets, merge_pairs, "bucket int, word binary, stats binary")
    sums = _merged(words, buckets, merge_words, "sums array<bigint>")
    found = sums.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).sort("at").collect()
    model.n_tokens, *followers, model.n_pairs = (r.n for r in found[:_STATS])
    preceding = [r.n for r in found[_STATS:]]
    model.n_words = sum(preceding)
    model.pair_discounts, model.word_discounts = discounts(followers), discounts(preceding)
    if model.n_pairs:
        model.spare = float(np.dot(_spectrum(preceding), model.word_discounts)) / model.n_pairs
    return model


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that the model has seen), ``base_score`` and ``score``: log10 of the text's
    probability by smoothed counts of single tokens, and by the model.

    Perplexity is 10 ** (-score / n_tokens).  A null or empty text is an end alone.
    Rows that share an id or lack one are documents of their own.  Other columns are
    dropped.
    """

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        before, word, sizes = word_pairs(batch.column(1))
        n, score = model.scores(before, word)
        base = np.log10((n + 0.1) / (model.n_tokens + 0.1 * (model.n_words + 1)))
        first = np.cumsum(sizes) - sizes
        known, base, score = (np.add.reduceat(x, first) for x in ((n > 0).astype(np.int64), base, score))
        return {id_col: batch.column(0), "n_tokens": sizes, "n_known": known, "base_score": base, "score": score}

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens bigint, n_known bigint, base_score double, score double"
    return map_texts(docs.select(id_col, text_col), run, schema)


def held_out() -> Column:
    """Every tenth document, by the hash of its id; none without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of all documents; every tenth teaches the model nothing."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(docs.where(~held_out()).select("text"))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
