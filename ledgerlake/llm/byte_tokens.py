"""Encode texts as byte-level BPE tokens and decode tokens to the text's bytes.

BPE never joins characters across the matches of the split pattern, so a long
text can be encoded in pieces if it is cut where a match ends. To find such
places, a text is cut into chunks that overlap; each is split by itself, and the
first place in the overlap where both splits agree joins them. Where they agree
nowhere, as within one very long word, the piece goes on into the next chunk.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16     # characters split at a time
OVERLAP = 1 << 10   # characters that a chunk has in common with the next
_SPLIT = regex.compile(SPLIT)
_SPACE = regex.compile(r"\s")
# The tokenizer's own search runs out of stack on such gaps, so they are taken out as whole matches.
_LONG_GAP = regex.compile(r"\s{20000,}(?!\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _is_certain(text: str, place: int) -> bool:
    """Whether a match ends here under any version of Unicode: before a gap, or at punctuation after a letter."""
    before, after = text[place - 1], text[place]
    return not _SPACE.match(before) and (_SPACE.match(after) is not None or unicodedata.category(before)[0] == "L"
                                         and unicodedata.category(after)[0] == "P")


def _chunk_ends(text: str, begin: int, chunk: int, overlap: int) -> tuple[set[int], set[int]]:
    """Ends of matches in the first and the last ``overlap`` characters of the chunk that begins here."""
    end = begin + chunk
    ends = [m.end() for m in _SPLIT.finditer(text, begin, min(end + overlap, len(text)), concurrent=True)]
    return {e for e in ends if e < begin + overlap}, {e for e in ends if end <= e < end + overlap}


def pieces(text: str, chunk: int = CHUNK, overlap: int = OVERLAP, run=map) -> list[str]:
    """Consecutive parts of ``text`` that can be encoded by themselves. ``run`` maps over the chunks, which are independent."""
    starts = range(0, len(text), chunk)
    if len(starts) < 2:
        return [text]
    ends = list(run(partial(_chunk_ends, text, chunk=chunk, overlap=overlap), starts))
    agreed = (sorted(last & first) for (_, last), (first, _) in zip(ends, ends[1:]))
    cuts = [0, *(place for places in agreed for place in [next((p for p in places if p < len(text) and _is_certain(text, p)), None)] if place), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


class Encoder:
    """Token ids of texts as packed little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], run=map):
        self.tokenizer = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.run = run

    def encode(self, text: str) -> bytes:
        out, begin = [], 0
        for gap in _LONG_GAP.finditer(text):
            out += [*self._between(text[begin:gap.start()]), self._packed(self.whole, gap.group())]
            begin = gap.end()
        return b"".join([*out, *self._between(text[begin:])])

    def _between(self, text: str) -> list[bytes]:
        return list(self.run(partial(self._packed, self.tokenizer), pieces(text, run=self.run)))

    @staticmethod
    def _packed(tokenizer: tiktoken.Encoding, text: str) -> bytes:
        return np.array(tokenizer.encode_ordinary(text), "<u4").tobytes()


def _shared_ranks(spark: SparkSession, path: str | None):
    return spark.sparkContext.broadcast(read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)))


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` without ``text``, with ``tokens``; an existing column of that name is replaced.

    ``tokens`` packs the ids as little-endian unsigned 32-bit integers; a null or
    empty text has none. Special tokens are ordinary text. ``ranks`` is the path
    of a rank file; it defaults to the one in the folder that TOKENIZER_DIR
    names. Chunks of a long text run side by side if a task has several cores.
    """
    docs = docs.drop("tokens")
    shared = _shared_ranks(docs.sparkSession, ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cores = TaskContext.get().cpus()
        with ThreadPoolExecutor(cores) as pool:
            encoder = Encoder(shared.value, pool.map if cores > 1 else map)
            for batch in batches:
                tokens = pa.array([encoder.encode(t.as_py() or "") for t in batch.column("text")], pa.large_binary())
                kept = {n: batch.column(n) for n in batch.schema.names if n != "text"}
                yield pa.RecordBatch.from_pydict(kept | {"tokens": tokens.cast(pa.binary())})

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(encode, f"{kept}tokens binary")


def decode_tokens(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the joined bytes of its ``tokens``; null where these are null."""
    shared = _shared_ranks(encoded.sparkSession, ranks)
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            packed = (t.as_py() for t in batch.column("tokens"))
            decoded = [None if t is None else b"".join(map(token_bytes.__getitem__, np.frombuffer(t, "<u4").tolist())) for t in packed]
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names} | {"decoded": pa.array(decoded, pa.binary())})

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{kept}decoded binary")


def document_byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of the ids and of the bytes that they decode to."""
    encoded = decode_tokens(encode_texts(documents(spark, root).select("doc_id", "text")))
    return encoded.select("doc_id", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
