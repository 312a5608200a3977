"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For every prefix of a byte string, the BPE encoding ends in exactly one token.
The encoder stores that last token per prefix: token ``t`` ends prefix ``i``
when it is a suffix of the prefix and may follow the last token of the shorter
prefix before it, that is, when BPE leaves the two tokens' joined bytes as just
these two.  Walking back through the stored tokens gives the encoding of any
prefix, so appended bytes only add entries, and after an edit only the entries
from the edit onwards are computed again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.common import prepare_workers, release_memory
from parcelmart.sources.tables import read_table

#: Split pattern of the public byte-level vocabularies; each match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries of each kind that a worker remembers from text to text; beyond that the oldest half goes.
CACHED_PIECES = 800_000
#: The same where other work shares the worker's memory.
FEW_CACHED_PIECES = 40_000

#: Longer pieces are not remembered, so that a worker's memory stays bounded.
REMEMBERED_CHARS = 64

#: Characters of text that a worker splits at once.
BATCH_CHARS = 1_000_000

_WORD_STARTS = re.compile(r"(?= \S)")
_LOOSE_SPACE = re.compile(r" (?:\s|$)")


class PrefixEncoder:
    """BPE over one rank table, with the pair checks it has made so far."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self._joins: dict[tuple[int, int], bool] = {}
        self._spines: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def _merged(self, data: bytes, leave: int = 1) -> list[bytes]:
        """Plain BPE by repeated merging, down to ``leave`` parts; used on single tokens only."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > leave:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks) + 1), i) for i in range(len(parts) - 1))
            if rank > len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _spine(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of ``token`` while it is merged, each with the rank that ends it.

        ``side`` is 0 for the left edge and -1 for the right one.
        """
        known = self._spines.get((token, side))
        if known is None:
            data = self.bytes_of[token]
            known = [(token, len(self.ranks) + 1)]
            if len(data) > 1:
                parts = self._merged(data, 2)
                if len(parts) == 2:
                    (inner, _), *rest = self._spine(self.ranks[parts[side]], side)
                    known += [(inner, token), *rest]
            self._spines[token, side] = known
        return known

    def may_follow(self, before: int, token: int) -> bool:
        """Whether ``token`` can stand right after ``before`` (-1: at the start) in an encoding.

        It cannot if, at some moment of merging, the two tokens at the shared
        edge would rather merge with each other.  Of equal merges the leftmost
        comes first.
        """
        known = self._joins.get((before, token))
        if known is None:
            known = True
            if before < 0:
                known = self._merged(self.bytes_of[token]) == [self.bytes_of[token]]
            else:
                for a, a_ends in self._spine(before, -1):
                    for b, b_ends in self._spine(token, 0):
                        both = self.ranks.get(self.bytes_of[a] + self.bytes_of[b])
                        if both is not None and max(a, b) < min(a_ends, b_ends) and both < a_ends and both <= b_ends:
                            known = False
            self._joins[before, token] = known
        return known

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last token of each prefix of ``data`` known so far (``last[0]`` is -1)."""
        get, joined = self.ranks.get, self._joins.get
        for end in range(len(last), len(data) + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = get(data[start:end])
                if token is not None:
                    fits = joined((last[start], token))
                    if fits or fits is None and self.may_follow(last[start], token):
                        last.append(token)
                        break
            else:
                raise ValueError(f"the rank table has no token for byte {data[end - 1]}")
        return last

    def tokens(self, data: bytes, last: list[int]) -> list[int]:
        """The encoding of all of ``data``, read backwards from its prefixes' last tokens."""
        out, end = [], len(data)
        while end:
            out.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return out[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        """Encode one match of the split pattern; a piece that is a token itself stays whole."""
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.tokens(data, self.extend(data, [-1]))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


class EditableEncoding:
    """One byte string whose encoding follows appends and edits.

    It treats the whole string as one piece, as BPE without a split pattern does.
    """

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data, self._last = encoder, data, encoder.extend(data, [-1])

    def append(self, more: bytes) -> None:
        self.data += more
        self.encoder.extend(self.data, self._last)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of bytes ``start`` to ``end``; prefixes before ``start`` keep their tokens.

        Behind the edit, a prefix depends on its last ``longest`` predecessors
        only, so the old entries hold again once that many in a row agree.
        """
        old, shift = self._last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self._last, same = old[: start + 1], 0
        while len(self._last) <= len(self.data):
            at = len(self._last)
            self.encoder.extend(self.data[:at], self._last)
            same = same + 1 if at > start + len(new) and self._last[at] == old[at - shift] else 0
            if same >= self.encoder.longest:
                self._last += old[at - shift + 1 :]

    @property
    def ids(self) -> list[int]:
        return self.encoder.tokens(self.data, self._last)


class TextEncoder:
    """Encodes whole texts piece by piece and remembers the pieces it has seen.

    The split pattern always starts a new piece at a space that a visible
    character follows.  Texts are therefore cut there first, and the ids of
    each such chunk are looked up; only unseen chunks meet the pattern.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, cached: int = CACHED_PIECES):
        self.encoder, self.pattern, self.cached = PrefixEncoder(rank_file), regex.compile(pattern), cached
        self._pieces: dict[str, bytes] = {}
        self._chunks: dict[str, bytes | None] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces in sorted order, so that each keeps the prefix it shares with the one before."""
        encoder, before, last = self.encoder, b"", [-1]
        for data, piece in sorted((p.encode(), p) for p in pieces):
            whole = encoder.ranks.get(data)
            if whole is None:
                shared = len(os.path.commonprefix((before, data)))
                before, last = data, encoder.extend(data, last[: shared + 1])
            ids = [whole] if whole is not None else encoder.tokens(data, last)
            self._pieces[piece] = b"".join(t.to_bytes(4, "little") for t in ids)

    def _ids(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self.pattern.findall(text)))

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers (null: none)."""
        for known in (self._chunks, self._pieces, self.encoder._joins):
            if len(known) > self.cached:
                for key in list(islice(known, len(known) - self.cached // 2)):
                    del known[key]
        split = [(t or "").split(" ") for t in texts]
        firsts = []
        for i, parts in enumerate(split):
            if _LOOSE_SPACE.search(texts[i] or ""):
                parts = [p[1:] if j else p for j, p in enumerate(_WORD_STARTS.split(texts[i]))]
            firsts.append(parts[0])
            split[i] = parts[1:]
        new = set(chain.from_iterable(split)).difference(self._chunks)
        pieces = set(chain.from_iterable(map(self.pattern.findall, chain(firsts, (" " + c for c in new))))).difference(self._pieces)
        self._learn(pieces)
        self._chunks.update((c, self._ids(" " + c)) for c in new)
        out = [self._ids(first) + b"".join(map(self._chunks.__getitem__, parts)) for first, parts in zip(firsts, split, strict=True)]
        for known, added in ((self._chunks, new), (self._pieces, pieces)):
            for key in added:
                if len(key) > REMEMBERED_CHARS:
                    del known[key]
        return out

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Encode texts in order, a few million characters at a time."""
        held, size = [], 0
        for t in texts:
            held.append(t)
            size += len(t or "")
            if size > BATCH_CHARS:
                yield from self.encode_batch(held)
                held, size = [], 0
        yield from self.encode_batch(held)

    def decode(self, ids: bytes) -> bytes:
        return self.encoder.decode(memoryview(ids).cast("I"))


_ENCODERS: dict[tuple[int, str], TextEncoder] = {}


def text_encoder(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> TextEncoder:
    """This process's encoder for a rank table, built once."""
    key = (hash(rank_file), pattern)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(rank_file, pattern)
    return _ENCODERS[key]


def read_ranks(tokenizer_dir: str, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    with open(f"{tokenizer_dir}/{name}", "rb") as f:
        return f.read()


def with_tokens(spark: SparkSession, df: DataFrame, rank_file: bytes, text: str = "text", into: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``into``: the token ids of ``text`` (array of ints; null and empty texts: an empty array)."""
    prepare_workers(spark)
    ranks = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import numpy as np

        from parcelmart.llm.bpe import text_encoder

        own = text_encoder(ranks.value, pattern)
        for texts in batches:
            yield pd.Series([np.frombuffer(ids, "<u4").astype("int32") for ids in own.encode_all(texts)], dtype=object)
        release_memory()

    return df.withColumn(into, encode(F.col(text)))


def with_decoded(spark: SparkSession, df: DataFrame, rank_file: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add ``into``: the bytes (binary) that the token ids stand for; null ids give null."""
    prepare_workers(spark)
    ranks = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from parcelmart.llm.bpe import text_encoder

        own = text_encoder(ranks.value).encoder
        for rows in batches:
            yield pd.Series([None if r is None else own.decode(r.tolist()) for r in rows], dtype=object)

    return df.withColumn(into, decode(F.col(ids)))


def with_checked_tokens(spark: SparkSession, df: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Add ids, the token ids of ``text``, and exact: whether they decode to the text again.

    Both come from one Python worker per task, which keeps nothing for the next
    one: it may have other work to do.  Null texts count as empty.
    Existing columns of these names are replaced.
    """
    prepare_workers(spark)
    ranks = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("ids array<int>, exact boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import numpy as np

        from parcelmart.llm.bpe import FEW_CACHED_PIECES, TextEncoder

        own = TextEncoder(ranks.value, cached=FEW_CACHED_PIECES)
        for texts in batches:
            rows = [(np.frombuffer(ids, "<u4").astype("int32"), own.decode(ids) == (t or "").encode()) for t, ids in zip(texts, own.encode_all(texts), strict=True)]
            yield pd.DataFrame(rows, columns=["ids", "exact"])
        del own
        release_memory()

    out = df.withColumn("_encoded", encode(F.col(text)))
    return out.withColumns({c: F.col(f"_encoded.{c}") for c in ("ids", "exact")}).drop("_encoded")


def token_digests(spark: SparkSession, df: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """Add n_tokens, ids_sha256 and decoded_sha256 of ``text`` without keeping the ids.

    The ids are hashed as little-endian unsigned 32-bit integers, then decoded,
    and the decoded bytes hashed; both as lower-case hex.  Null texts count as
    empty.  A column of ``df`` with one of these names is replaced.
    """
    prepare_workers(spark)
    ranks = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from parcelmart.llm.bpe import text_encoder

        own = text_encoder(ranks.value)
        for texts in batches:
            rows = []
            for ids in own.encode_all(texts):
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        release_memory()

    out = df.withColumn("_digest", digest(F.col(text)))
    return out.withColumns({c: F.col(f"_digest.{c}") for c in ("n_tokens", "ids_sha256", "decoded_sha256")}).drop("_digest")


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's encoding, and of the bytes decoded from it.

    ``tokenizer_dir`` holds the vocabulary files (default: environment variable TOKENIZER_DIR).
    """
    ranks = read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_digests(spark, docs, ranks).drop("text")
