"""Removing long strings that occur earlier in the corpus.

A string of ``length`` bytes that also starts earlier is removed wherever it
occurs again.  Looking at every start would mean a row per byte, so starts are
grouped by an anchor: of all ``GRAM``-byte grams in the string the one with the
smallest hash.  Equal strings have equal anchors, and neighbouring starts mostly
share theirs, which leaves about one row for 30 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tonetide.llm.batches import map_texts
from tonetide.llm.mapped import StoredRows, store_rows
from tonetide.llm.words import ByteHashes, mix, text_bytes

#: Bytes of an anchor's gram.
GRAM = 40
#: Starts in a block of a run whose content isn't clear as a whole.
BLOCK = 8


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring starts that share an anchor: ``doc`` (position of
    the text), ``start`` within it, ``n`` starts, ``lead`` (from the first start
    to the anchor), ``core`` and ``content`` (hashes of the gram and of all bytes
    that the run's strings cover)."""
    n = len(data)
    none = np.zeros(0, dtype=np.int64)
    if n < length:
        return dict.fromkeys(("doc", "start", "n", "lead"), none) | dict.fromkeys(("core", "content"), none.view(np.uint64))
    hashes = ByteHashes(data)
    least = hashes.ranks(gram)
    where, span, reach = np.arange(len(least), dtype=np.int32), 1, length - gram + 1

    def joined(least, where, shift):
        later = least[shift:] < least[:-shift]
        return np.where(later, least[shift:], least[:-shift]), np.where(later, where[shift:], where[:-shift])

    while 2 * span <= reach:
        least, where = joined(least, where, span)
        span *= 2
    if span < reach:
        least, where = joined(least, where, reach - span)
    valid = np.zeros(len(where), dtype=bool)
    first = np.zeros(len(where), dtype=bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= length:
            valid[a : b - length + 1] = first[a] = True
    first[1:] |= where[1:] != where[:-1]
    starts = np.flatnonzero(first & valid)
    stops = np.flatnonzero(np.append(first[1:] | ~valid[1:], True) & valid) + 1
    doc = np.searchsorted(offsets, starts, side="right") - 1
    return {
        "doc": doc,
        "start": starts - offsets[doc],
        "n": stops - starts,
        "lead": where[starts] - starts,
        "core": hashes.of(where[starts], where[starts] + gram),
        "content": hashes.of(starts, stops - 1 + length),
    }


_RUN = "core bigint, content bigint, id id, start bigint, n int, lead int"


def _table(ids: pa.Array, found: dict[str, np.ndarray]) -> dict[str, list]:
    """Arrow columns of runs; ``ids`` has the id of each text.  Equal contents only
    have equal hashes here if their cores are equal too."""
    found = found | {"content": mix(mix(found["core"]) + found["content"])}
    cols = {c: pa.array(found[c].view(np.int64)) for c in ("core", "content", "start")}
    cols |= {c: pa.array(found[c].astype(np.int32)) for c in ("n", "lead")}
    return cols | {"id": ids.take(pa.array(found["doc"]))}


def _runs(docs: DataFrame, kind: str, length: int, columns: str = _RUN, cores: StoredRows | None = None) -> DataFrame:
    """``anchored_runs`` of all texts, or only some of the columns, or only runs whose
    core is among ``cores``."""

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        found = anchored_runs(*text_bytes(batch.column(1)), length, GRAM)
        if cores:
            again = cores.find(found["core"].view(np.int64))[0] > 0
            found = {c: x[again] for c, x in found.items()}
        return _table(batch.column(0), found)

    return map_texts(docs, run, columns.replace("id id", f"id {kind}"))


def _settled(runs: DataFrame) -> DataFrame:
    """Runs with equal content repeat as a whole, all but the earliest; these
    come back with ``again`` true.  An earliest run comes back with ``again``
    false if others share its core but not all of its content."""
    place = F.struct("id", "start")
    earliest = runs.groupBy("core", "content").agg(F.min(place).alias("first"), F.count("*").alias("c")).checkpoint()
    several = earliest.groupBy("core").agg(F.count("*").alias("contents")).where("contents > 1")
    known = earliest.join(several, "core", "left").where("c > 1 or contents > 1")
    contents = F.coalesce("contents", F.lit(1)).alias("contents")
    known = known.select("content", F.col("first.id").alias("id"), F.col("first.start").alias("start"), contents)
    stored = store_rows(known, "repeated_runs", at_most=earliest.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times, found = stored.find(batch.column("content").to_numpy())
            batch = batch.filter(pa.array(times > 0))
            first_id, first_start, contents = found.reshape(-1, 3).T
            own_id, own_start = (batch.column(c).to_numpy() for c in ("id", "start"))
            again = (own_id > first_id) | ((own_id == first_id) & (own_start > first_start))
            columns = [batch.column(c) for c in ("id", "start", "n", "lead")]
            out = pa.RecordBatch.from_arrays([*columns, pa.array(again)], names=["id", "start", "n", "lead", "again"])
            yield out.filter(pa.array(again | (contents > 1)))

    return runs.select("content", "id", "start", "n", "lead").mapInArrow(run, "id bigint, start bigint, n int, lead int, again boolean").checkpoint()


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """``id``, ``start`` and ``n``: runs of n starts whose string of ``length``
    bytes also starts earlier.  ``docs`` has the id and the text.

    Runs with an anchor of their own can't repeat and are dropped where they are found,
    by a look into the stored set of anchors that occur more than once.  What isn't
    settled by comparing whole runs lies at the edges of repeated passages.  It is
    divided into blocks, whose strings share a longer core, and in the end into
    single starts.
    """
    kind = docs.schema[docs.columns[0]].dataType.simpleString()
    shared = _runs(docs, kind, length, "core bigint").groupBy("core").count().where("count > 1").select("core").checkpoint()
    runs = _runs(docs, kind, length, cores=store_rows(shared, "repeated_anchors")).checkpoint()
    found = _settled(runs)
    out = found.where("again")
    for block in (BLOCK, 1):
        found = _settled(_pieces(docs, found.where("not again"), kind, length, block).checkpoint())
        out = out.unionAll(found.where("again"))
    return out.select("id", "start", "n")


def _pieces(docs: DataFrame, runs: DataFrame, kind: str, length: int, block: int) -> DataFrame:
    """Divide runs where the distance to the anchor is a multiple of ``block``,
    so that runs with a common anchor are cut alike.  The core of a piece is what
    all strings of a whole block have in common."""
    stored = store_rows(runs.select("id", "start", "n", "lead"), "repeat_edges")

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        sizes, found = stored.find(batch.column(0).to_numpy())
        start, n, lead = found.reshape(-1, 3).T
        doc = np.repeat(np.arange(len(sizes)), sizes)
        data, offsets = text_bytes(batch.column(1))
        high, low = lead // block, (lead - n + 1) // block
        parts = high - low + 1
        back = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        doc, start, n, lead, high = (np.repeat(x, parts) for x in (doc, start, n, lead, high))
        bottom = (high - back) * block  # least distance to the anchor in the block
        first = np.minimum(lead, bottom + block - 1)
        last = np.maximum(lead - n + 1, bottom)
        anchor = offsets[doc] + start + lead
        hashes = ByteHashes(data)
        found = {
            "doc": doc,
            "start": start + lead - first,
            "n": first - last + 1,
            "lead": first,
            "core": hashes.of(anchor - bottom, anchor - bottom - block + 1 + length),
            "content": hashes.of(anchor - first, anchor - last + length),
        }
        return _table(batch.column(0), found)

    return map_texts(docs, run, _RUN.replace("id id", f"id {kind}"))


def _kept(text: bytes, runs: np.ndarray, length: int) -> tuple[bytes, int]:
    """What is left of ``text``, and how many stretches were removed."""
    if not len(runs):
        return text, 0
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    start, n = runs.T
    np.add.at(edges, start, 1)
    np.add.at(edges, start + n - 1 + length, -1)
    removed = np.cumsum(edges[:-1]) > 0
    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), spans


def _in_order(docs: DataFrame) -> DataFrame:
    """``docs`` (doc, text) with a ``place`` first that orders the rows and is
    different for each.  The id serves where it is a whole number, present and unique.
    Otherwise the rows are sorted, numbered and stored, as a later reading may number
    them differently."""
    whole = isinstance(docs.schema["doc"].dataType, IntegralType)
    if whole and docs.groupBy("doc").count().where("count > 1 or doc is null").isEmpty():
        return docs.select(F.col("doc").cast("bigint").alias("place"), "doc", "text")
    # The last key only lets equal rows go to different tasks.
    order = [F.col("doc").isNull(), F.col("doc"), F.xxhash64("text"), F.monotonically_increasing_id()]
    return docs.sort(*order).select(F.monotonically_increasing_id().alias("place"), "doc", "text").checkpoint()


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that is covered by a string of ``length`` bytes which
    also starts earlier: in a document with a smaller id, or in the same one.
    Rows that share an id are documents of their own, in the order of their texts'
    hashes, and rows without an id come after all others.

    Strings are judged on the input, may overlap and never cross documents.
    Returns per document the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed stretches) and ``kept``, the remaining bytes.  A character may lose
    some of its bytes at the edge of a stretch.  A null text counts as empty.
    Other columns are dropped.

    Texts never move: what is found about them is stored in sorted files, which the
    tasks that read the texts map into memory.
    """
    docs = _in_order(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")))
    stored = store_rows(repeated_starts(docs.select("place", "text"), length), "repeats")

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        texts = [(t or "").encode() for t in batch.column(2).to_pylist()]
        times, found = stored.find(batch.column(0).to_numpy())
        runs = np.split(found.reshape(-1, 2), np.cumsum(times)[:-1])
        kept = [_kept(t, r, length) for t, r in zip(texts, runs)]
        return {
            id_col: batch.column(1),
            "n_bytes": [len(t) for t in texts],
            "n_removed": [len(t) - len(k) for t, (k, _) in zip(texts, kept)],
            "n_spans": [spans for _, spans in kept],
            "kept": [k for k, _ in kept],
        }

    kind = docs.schema["doc"].dataType.simpleString()
    return map_texts(docs, run, f"`{id_col}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
