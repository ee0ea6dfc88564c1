"""Quality rules: counts per document and an isolation forest over their rates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.llm.batches import map_texts
from tonetide.llm.cuts import best_cut
from tonetide.llm.words import Words

_SPACE = " \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What else the forest looks at: bytes of a kind, single-character words,
#: words equal to the one before, lines.
MORE = ("n_upper", "n_marks", "n_single", "n_same", "n_lines")
_KINDS = {
    "n_symbols": b"#*$%&|<>",
    "n_upper": bytes(range(65, 91)),
    "n_marks": b"!?\"'()[]{}=_/\\@+~^`;:",
}


def _repeated_words(windows: np.ndarray, size: int) -> int:
    """Words that lie in a window whose content occurs more than once."""
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    if len(times) == len(windows):
        return 0
    edges = np.zeros(len(windows) + size, dtype=np.int64)
    hit = np.flatnonzero(times[which] > 1)
    edges[hit] += 1
    edges[hit + size] -= 1
    return int((np.cumsum(edges) > 0).sum())


def rule_counts(texts: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """``COUNTS`` and ``MORE`` for each text; null counts as empty.

    n_words         runs of characters other than white space
    word_chars      code points in words
    n_symbols       characters of ``#*$%&|<>``
    n_dup_lines     lines with a word that equal an earlier line
    n_repeat_words  words within ``window``-word runs found more than once
    """
    w = Words(texts)
    starts, ends = w.offsets[:-1], w.offsets[1:]

    def total(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[ends] - sums[starts]

    member = {k: np.isin(np.arange(256), list(v)) for k, v in _KINDS.items()}
    spaces = np.isin(w.data, list(_SPACE.encode()))
    out = {k: total(m[w.data]) for k, m in member.items()}
    out["n_words"] = np.diff(w.bounds)
    out["word_chars"] = total(~spaces & ((w.data & 0xC0) != 0x80))
    single = np.concatenate([[0], np.cumsum(w.ends - w.starts == 1)])
    out["n_single"] = single[w.bounds[1:]] - single[w.bounds[:-1]]
    same = np.concatenate([[0, 0][: len(w.hashes) + 1], np.cumsum(w.hashes[1:] == w.hashes[:-1])])
    out["n_same"] = same[w.bounds[1:]] - same[np.minimum(w.bounds[:-1] + 1, w.bounds[1:])]
    runs = w.runs(window)
    out["n_repeat_words"] = np.array(
        [
            _repeated_words(runs[a : b - window + 1], window) if b - a > window else 0
            for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist())
        ],
        dtype=np.int64,
    )
    lines = [[x for x in (t or "").split("\n") if x.strip(_SPACE)] for t in texts.to_pylist()]
    out["n_lines"] = np.array([len(x) for x in lines], dtype=np.int64)
    out["n_dup_lines"] = np.array([len(x) - len(set(x)) for x in lines], dtype=np.int64)
    return out


def rates(counts: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest splits on: a row of rates for each text."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return np.stack(
        [
            counts["word_chars"] / words,
            counts["n_symbols"] / chars,
            counts["n_upper"] / chars,
            counts["n_marks"] / chars,
            counts["n_single"] / words,
            counts["n_same"] / words,
            counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
            counts["n_repeat_words"] / words,
        ],
        axis=1,
    )


def _usual_path(n: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random binary search tree of n points ends."""
    n = np.asarray(n, dtype=float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), n > 1)


@dataclass
class IsolationForest:
    """Trees of random splits; ``threshold`` is the score of an anomaly."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    path: np.ndarray
    usual: float
    depth: int
    threshold: float = 1.0

    @classmethod
    def fit(cls, x: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 1) -> IsolationForest:
        rng = np.random.default_rng(seed)
        sample = min(sample, len(x))
        depth = max(1, int(np.ceil(np.log2(max(2, sample)))))
        nodes = 2 ** (depth + 1) - 1
        feature = np.zeros((trees, nodes), dtype=np.int16)
        split = np.full((trees, nodes), np.inf)
        child = np.tile(np.arange(nodes, dtype=np.int32), (trees, 1))
        path = np.zeros((trees, nodes))
        for t in range(trees):
            todo = [(0, x[rng.choice(len(x), sample, replace=False)], 0)]
            while todo:
                node, rows, level = todo.pop()
                low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
                varied = np.flatnonzero(high > low)
                if level == depth or not len(varied):
                    path[t, node] = level + _usual_path(len(rows))
                    continue
                f = rng.choice(varied)
                at = rng.uniform(low[f], high[f])
                feature[t, node], split[t, node], child[t, node] = f, at, 2 * node + 1
                right = rows[:, f] > at
                todo += [(2 * node + 1, rows[~right], level + 1), (2 * node + 2, rows[right], level + 1)]
        return cls(feature, split, child, path, float(max(_usual_path(sample), 1)), depth)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """0 to 1 per row; the shorter the mean path, the higher."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for t in range(len(self.feature)):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                right = x[rows, self.feature[t][node]] > self.split[t][node]
                node = self.child[t][node] + right
            total += self.path[t][node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_rows: int = 20_000,
    care: float = 5.0,
) -> IsolationForest | None:
    """A forest grown on the rule rates of labelled documents, its threshold
    set on the same rows (label 1: good).

    At most ``most_rows`` labelled rows are used, those with the smallest hash
    of the id.  ``care`` is how much worse it is to lose a good document than to
    keep a bad one.  Of rows that share an id one counts.  None if no labelled document
    exists.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("good"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_rows)
    )
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("id")).select("id", "good", text_col)

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        return {"id": batch.column(0), "good": batch.column(1), "rates": list(rates(rule_counts(batch.column(2))))}

    kind = labels.schema[id_col].dataType.simpleString()
    found = map_texts(rows, run, f"id {kind}, good int, rates array<double>")
    found = found.groupBy("id", "good").agg(F.min("rates").alias("rates")).toPandas()
    if not len(found):
        return None
    found = found.sort_values(["good", "rates"], key=lambda c: c.map(str), kind="stable")
    x, good = np.stack(found["rates"].to_numpy()), found["good"].to_numpy() == 1
    forest = IsolationForest.fit(x)
    forest.threshold = best_cut(forest.scores(x), good, care)
    return forest


def quality_rules(
    docs: DataFrame, model: IsolationForest | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: the id, ``COUNTS``, ``base_failed`` (fewer than 20 words,
    or over 30 % of them in repeated 8-word runs), ``anomaly`` (the forest's
    score) and ``kept`` (neither failed nor anomalous).

    A null or empty text has no words and fails.  Without a model only the base
    rules decide.  Other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        counts = rule_counts(batch.column(1))
        failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
        forest = shared.value
        scores = forest.scores(rates(counts)) if forest else np.zeros(len(failed))
        return {c: counts[c] for c in COUNTS} | {
            id_col: batch.column(0),
            "base_failed": failed,
            "anomaly": scores,
            "kept": ~failed & (scores < (forest.threshold if forest else np.inf)),
        }

    kind = docs.schema[id_col].dataType.simpleString()
    counts = "".join(f"{c} bigint, " for c in COUNTS)
    return map_texts(
        docs.select(id_col, text_col), run, f"`{id_col}` {kind}, {counts}base_failed boolean, anomaly double, kept boolean"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdicts for all documents, by the labels given."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return quality_rules(docs, fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
