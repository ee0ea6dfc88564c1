"""Arrays in the shared folder that Python workers map into memory."""

from __future__ import annotations

import io
import tempfile
import uuid
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonetide.llm.batches import forget_after_job
from tonetide.shared import job_dir

#: Keys in a file, about.
FILE_KEYS = 4_000_000


def store_array(path: str, name: str, array: np.ndarray) -> None:
    """Write a file under a name of its own, then give it its final one, so that a
    task that runs twice leaves one whole file.  Both runs write the same."""
    store, folder = FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)
    data = io.BytesIO()
    np.save(data, array)
    draft = f"{folder}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(data.getbuffer())
    if store.get_file_info(f"{folder}/{name}").type == FileType.NotFound:
        store.move(draft, f"{folder}/{name}")
    else:
        store.delete_file(draft)


@lru_cache(maxsize=None)
def mapped_array(path: str, name: str) -> np.ndarray:
    """The stored array, mapped into memory; copied to a nameless local file first
    where the shared folder isn't mounted."""
    store, folder = FileSystem.from_uri(path)
    if isinstance(store, LocalFileSystem):
        return np.load(f"{folder}/{name}", mmap_mode="r")
    with tempfile.NamedTemporaryFile() as copy, store.open_input_stream(f"{folder}/{name}") as file:
        while part := file.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


forget_after_job(mapped_array.cache_clear)


@dataclass
class StoredRows:
    """Whole numbers by a 64-bit key, in sorted files; a key may have any number of rows."""

    path: str
    files: int

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many rows each key has, and all of them in the order of ``keys``."""
        file = keys % self.files
        order = np.lexsort((keys, file))
        edges = np.searchsorted(file[order], np.arange(self.files + 1))
        times, of, found = np.zeros(len(keys), dtype=np.int64), [], []
        for i in np.flatnonzero(np.diff(edges)).tolist():
            rows, stored = order[edges[i] : edges[i + 1]], mapped_array(self.path, f"keys-{i}")
            first, last = (np.searchsorted(stored, keys[rows], side) for side in ("left", "right"))
            times[rows] = n = last - first
            of.append(np.repeat(rows, n))
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
            found.append(mapped_array(self.path, f"rows-{i}")[place].astype(np.int64))
        if not found:
            return times, np.zeros((0, 0), dtype=np.int64)
        return times, np.concatenate(found)[np.argsort(np.concatenate(of), kind="stable")]


def store_rows(rows: DataFrame, job: str, at_most: int | None = None) -> StoredRows:
    """Store the first column of ``rows`` as keys and all others as their numbers.  The
    rows are counted first, unless ``at_most`` tells how many there may be."""
    spark = rows.sparkSession
    names = rows.columns
    found = StoredRows(job_dir(spark, job), (rows.count() if at_most is None else at_most) // FILE_KEYS + 1)
    none = spark.range(found.files).select(F.col("id").alias("file"), *[F.lit(None).cast("bigint").alias(c) for c in names])

    def write(table: pa.Table) -> pa.Table:
        file = table.column("file")[0].as_py()
        keys, *others = (table.column(c).drop_null().to_numpy() for c in names)
        order = np.argsort(keys, kind="stable")
        values = np.stack(others, axis=1)[order] if others else np.zeros((len(keys), 0))
        small = np.abs(values).max(initial=0) < 1 << 31
        store_array(found.path, f"keys-{file}", keys[order])
        store_array(found.path, f"rows-{file}", values.astype(np.int32 if small else np.int64))
        return table.select(["file"]).slice(0, 1)

    dealt = rows.select(F.pmod(names[0], F.lit(found.files)).alias("file"), *[F.col(c).cast("bigint") for c in names])
    dealt.unionAll(none).groupBy("file").applyInArrow(write, "file bigint").count()
    return found
