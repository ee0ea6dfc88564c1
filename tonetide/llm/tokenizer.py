"""Byte-level BPE encoding and decoding with a given rank file."""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tonetide.llm.batches import forget_after_job, map_texts

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces whose ids a Python worker remembers before it starts afresh; the last
#: lot stays at hand, so common pieces are never encoded again.
REMEMBERED = 300_000
_NONE = 1 << 60


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: merge the leftmost pair of the lowest rank until
    no pair has a rank.

    A segment tree over the byte positions holds the smallest (rank, position)
    of every range, so its root is the next pair to merge.  A merge changes the
    pairs of its live neighbours; each change walks from a leaf towards the
    root until a range keeps its smallest pair.
    """
    n = len(piece)
    size = 1 << max(0, (n - 1).bit_length())
    rank_of = ranks.get
    parts = [piece[i : i + 1] for i in range(n)]
    following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
    tree = [_NONE] * (2 * size)
    for i in range(n - 1):
        rank = rank_of(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank << 32 | i
    for i in range(size - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    while (best := tree[1]) != _NONE:
        i = best & 0xFFFFFFFF
        j = following[i]
        part = parts[i] = parts[i] + parts[j]
        after = following[i] = following[j]
        tree[size + j] = tree[size + i] = _NONE
        changed = [size + i, size + j]
        if after < n:
            previous[after] = i
            rank = rank_of(part + parts[after])
            if rank is not None:
                tree[size + i] = rank << 32 | i
        before = previous[i]
        if before >= 0:
            rank = rank_of(parts[before] + part)
            tree[size + before] = _NONE if rank is None else rank << 32 | before
            changed.append(size + before)
        for node in changed:
            while node > 1:
                a, b = tree[node], tree[node ^ 1]
                node >>= 1
                least = a if a < b else b
                if tree[node] == least:
                    break
                tree[node] = least
    out, i = [], 0
    while i < n:
        out.append(ranks[parts[i]])
        i = following[i]
    return out


class ByteTokenizer:
    """Encodes text to token ids, packed as little-endian 32-bit integers, and
    decodes them.  ``rank_file`` has a base64 token and its rank per line."""

    def __init__(self, rank_file: str, split: str = SPLIT):
        with open(rank_file, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(split)
        self.own_split = split == SPLIT
        self.space_in_run = regex.compile(r"\s ")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_piece(self, piece: str) -> bytes:
        if ids := self.older.get(piece):
            return ids
        data = piece.encode()
        whole = self.ranks.get(data)
        ids = [whole] if whole is not None else merge_piece(data, self.ranks)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _remember(self, text: str, ids: bytes) -> bytes:
        if len(text) <= 64:
            if len(self.known) >= REMEMBERED:
                self.older, self.known = self.known, {}
            self.known[text] = ids
        return ids

    def _encode_stretch(self, text: str) -> bytes:
        known = self.known
        if ids := known.get(text):
            return ids
        if ids := self.older.get(text):
            return self._remember(text, ids)
        pieces = self.split.findall(text)
        if len(pieces) == 1:
            return self._remember(text, self.encode_piece(text))
        out = []
        for piece in pieces:
            ids = known.get(piece)
            out.append(self._remember(piece, self.encode_piece(piece)) if ids is None else ids)
        return self._remember(text, b"".join(out))

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``; none for null or an empty text.

        The split pattern never matches across a space that ends no run of
        white space but begins one, so a text without longer runs is cut at its
        spaces first and each stretch is looked up as a whole.
        """
        if not text:
            return b""
        if not self.own_split or text[0] == " " or self.space_in_run.search(text):
            return b"".join(
                [self.known.get(p) or self._remember(p, self.encode_piece(p)) for p in self.split.findall(text)]
            )
        first, *rest = text.split(" ")
        known, encode = self.known, self._encode_stretch  # a lot that is replaced meanwhile stays right
        return encode(first) + b"".join([known.get(s := " " + p) or encode(s) for p in rest])

    def decode_bytes(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def tokenizer(rank_file: str, split: str = SPLIT) -> ByteTokenizer:
    """One tokenizer per Python worker and file."""
    return ByteTokenizer(rank_file, split)


forget_after_job(tokenizer.cache_clear)


def encode_column(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``token_ids`` (packed 32-bit integers) in
    place of the text.  A null or empty text has no ids."""
    others = [c for c in docs.columns if c not in (text_col, "n_tokens", "token_ids")]
    schema = docs.select(*[f"`{c}`" for c in others]).schema.add("n_tokens", "long").add("token_ids", "binary")

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        own = tokenizer(rank_file)
        ids = [own.encode(t) for t in batch.column(len(others)).to_pylist()]
        cols = {name: batch.column(i) for i, name in enumerate(others)}
        return cols | {"n_tokens": [len(i) // 4 for i in ids], "token_ids": ids}

    return map_texts(docs.select(*[f"`{c}`" for c in others], f"`{text_col}`"), run, schema)


def decode(encoded: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """The id column and ``text`` of encoded documents; bytes that are no UTF-8
    (ids cut within a character) become replacement characters."""

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        own = tokenizer(rank_file)
        texts = [None if ids is None else own.decode_bytes(ids).decode(errors="replace") for ids in batch.column(1).to_pylist()]
        return {id_col: batch.column(0), "text": texts}

    kind = encoded.schema[id_col].dataType.simpleString()
    return map_texts(encoded.select(id_col, ids_col), run, f"`{id_col}` {kind}, text string")


def token_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_tokens``, and the SHA-256 of its packed ids and of the
    bytes they decode to, which shows that nothing is lost."""

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        own = tokenizer(rank_file)
        ids = [own.encode(t) for t in batch.column(1).to_pylist()]
        return {
            id_col: batch.column(0),
            "n_tokens": [len(i) // 4 for i in ids],
            "ids_sha256": [hashlib.sha256(i).hexdigest() for i in ids],
            "decoded_sha256": [hashlib.sha256(own.decode_bytes(i)).hexdigest() for i in ids],
        }

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(
        docs.select(id_col, text_col),
        run,
        f"`{id_col}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )


def rank_file_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), rank_file_path())
