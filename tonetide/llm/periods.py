"""Stretches of a text that repeat the same words over and over."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.llm.batches import map_texts
from tonetide.llm.words import Words, mix

_RUN = "struct<start: bigint, length: bigint, period: bigint>"


class Factors:
    """Names for all stretches of 2^k words that occur more than once, equal for
    equal stretches.  A stretch that occurs once has a name of its own below 0."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.names: list[np.ndarray] = []
        self._add(np.arange(self.n, dtype=np.int64), words)

    def _add(self, at: np.ndarray, keys: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        group = np.cumsum(new) - 1
        again = np.bincount(group, minlength=1)[group] > 1
        #: Where repeated stretches begin, by name and place.
        self.at, self.group = at[again], group[again]
        names = -1 - np.arange(self.n, dtype=np.int32)
        names[self.at] = self.group
        self.names.append(names)

    def double(self) -> None:
        """Name the stretches of twice the length by their halves."""
        names, half = self.names[-1], 1 << (len(self.names) - 1)
        at = np.sort(self.at)
        at = at[at + half < self.n]
        at = at[names[at + half] >= 0]
        self._add(at, names[at].astype(np.int64) * self.n + names[at + half])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and from ``b`` on are the same (a < b)."""
        length = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            left = np.arange(len(a))
            while len(left):
                left = left[b[left] + length[left] < self.n]
                same = self.names[k][a[left] + length[left]] == self.names[k][b[left] + length[left]]
                left = left[same]
                length[left] += 1 << k
                if k < len(self.names) - 1:
                    break
        return length


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from low[i] to high[i] - 1, each with its i."""
    sizes = high - low
    i = np.repeat(np.arange(len(sizes)), sizes)
    return i, np.arange(len(i)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[i]


def _proposals(factors: Factors, words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods, from ``size`` to twice that, of possible runs.

    A run of period p repeats its first ``size`` words p words later.  Occurrences
    of a stretch that are at most half its length apart form an arithmetic
    progression, and all but its first follow the same word.  A run can't be
    extended to the left, so one of its two occurrences is the first of its
    progression.  Firsts are so far apart that pairs with one stay in proportion to
    the text, even where one word fills it.
    """
    place = factors.group * (4 * factors.n) + factors.at
    gap = np.append(4 * factors.n, np.diff(place))[: len(place)]
    first = np.flatnonzero(2 * gap > size)
    pairs = []
    for low, high in ((size, 2 * size), (1 - 2 * size, 1 - size)):
        i, j = _ranges(np.searchsorted(place, place[first] + low), np.searchsorted(place, place[first] + high))
        pairs.append((factors.at[first[i]], factors.at[j]))
    a, b = (np.concatenate(x) for x in zip(pairs[0], pairs[1][::-1]))
    ends_here = (a == 0) | (words[a - 1] != words[b - 1])
    return a[ends_here], (b - a)[ends_here]


def find_runs(words: np.ndarray, least: int, longest: int | None = None) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run in ``words``, in this
    order: stretches of at least ``least`` words and two periods whose words recur
    after ``period`` words, the smallest such number, and that no neighbouring word
    extends.  ``longest`` bounds the length of a run where that is known."""
    if not len(words):
        return np.zeros((0, 3), dtype=np.int64)
    factors, size, found = Factors(words), 1, []
    while len(factors.at) and 2 * size <= (longest or len(words)):
        found.append(_proposals(factors, words, size))
        size *= 2
        factors.double()
    if not found:
        return np.zeros((0, 3), dtype=np.int64)
    start, period = (np.concatenate(x) for x in zip(*found))
    common = factors.common(start, start + period)
    runs = np.stack([start, common + period, period], axis=1)[(common >= period) & (common + period >= least)]
    runs = runs[np.lexsort(runs.T[::-1])]
    # A multiple of the period gives the same stretch again.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]


def periodic_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find runs of repeated words in every text and collapse each to one period.

    Words are runs of bytes other than white space, numbered from 0.  A run is a
    stretch of at least ``least`` words that repeats a period at least twice, as
    long as it goes.  Returns per document: the id, ``n_words``, ``runs`` (``start``,
    ``length`` and smallest ``period``, in this order) and ``collapsed``: the words
    that lie in no run after its first period, joined by single spaces.

    The texts of a slice are searched together; their work grows with n log n even
    where a single word fills a text.  A null or empty text has no runs and collapses
    to an empty one.  Rows that share an id or lack one are documents of their own.
    Other columns are dropped.
    """

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        w = Words(batch.column(1))
        sizes = np.diff(w.bounds)
        own = np.repeat(mix(np.arange(1, len(sizes) + 1, dtype=np.uint64)), sizes)  # texts share no words
        runs = find_runs(w.hashes ^ own, least, int(sizes.max(initial=0)))
        edges = np.zeros(len(w.hashes) + 1, dtype=np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(edges[:-1]) == 0
        of = np.searchsorted(runs[:, 0], w.bounds)
        out: dict[str, list] = {"runs": [], "collapsed": []}
        for i, text in enumerate(batch.column(1).to_pylist()):
            a, b = w.bounds[i], w.bounds[i + 1]
            mine = runs[of[i] : of[i + 1]]
            words = (text or "").encode().split()
            if len(mine):
                words = [words[j] for j in np.flatnonzero(kept[a:b]).tolist()]
            out["runs"].append([{"start": s - int(a), "length": n, "period": p} for s, n, p in mine.tolist()])
            out["collapsed"].append(b" ".join(words).decode())
        return out | {id_col: batch.column(0), "n_words": sizes}

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_words bigint, runs array<{_RUN}>, collapsed string"
    return map_texts(docs.select(id_col, text_col), run, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """``periodic_runs`` in short: the number of runs, the longest one, and digests of
    all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("s"), r["period"].alias("p"))))
    line = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    length, period = -F.col("top.n"), F.col("top.p")
    return (
        periodic_runs(docs)
        .withColumn("top", longest)
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            F.col("top.s").alias("start"),
            length.alias("length"),
            period.alias("period"),
            F.floor(1000 * length / period).alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of repeated words in all documents."""
    return run_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
