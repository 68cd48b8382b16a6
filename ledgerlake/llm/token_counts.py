"""Count the tokens of texts under a unigram model of a tokenizer's pieces.

A word's tokens are the pieces of its likeliest split. Words that begin alike
share that part of the search: the distinct words of a batch form a trie, the
best score up to each of its nodes is computed once, and every word's count is
kept for all its occurrences.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.storage import documents

WORD_START = "▁"  # stands for the space before a word in the vocabulary
PIECES_FILE = "piece_bpe_32k.model"
REMEMBERED = 300_000   # words whose counts a task keeps between batches
ROWS = 500             # texts split into words at a time


def piece_scores(path: str) -> dict[str, float]:
    """Log probability of every piece of a vocabulary file.

    The file ranks its pieces by frequency but has no probabilities; by Zipf's
    law these are taken as proportional to 1 over the rank.
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    total = math.log(sum(1 / k for k in range(1, len(pieces) + 1)))
    return {p: -math.log(k) - total for k, p in enumerate(pieces, 1)}


class Counter:
    """Tokens per word. A character without a piece costs one token for each of its UTF-8 bytes."""

    def __init__(self, scores: dict[str, float]):
        # Every ending of a piece, with the piece's score if it is one: a search backwards stops where no piece goes on.
        self.endings: dict[str, float | None] = {p[k:]: None for p in scores for k in range(1, len(p))} | scores
        self.byte = min(scores.values(), default=0.0) - 1

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """Number of tokens of each distinct word.

        In sorted order the words visit their trie depth first: ``best`` holds
        score and count at each node on the way to the current word, and only
        the part after the prefix shared with the last word is new.
        """
        out, last, best = {}, "", [(0.0, 0)]
        for word in sorted(set(words)):
            text = WORD_START + word
            shared = len(os.path.commonprefix((last, text)))
            del best[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                best.append(self._step(text, end, best))
            out[word] = best[-1][1]
            last = text
        return out

    def _step(self, text: str, end: int, best: list[tuple[float, int]]) -> tuple[float, int]:
        """Best score up to ``end``, and with it the fewest tokens."""
        size = len(text[end - 1].encode("utf-8", "surrogatepass"))
        top, tokens = best[end - 1][0] + size * self.byte, best[end - 1][1] + size
        for begin in range(end - 1, -1, -1):
            score = self.endings.get(text[begin:end], False)
            if score is False:
                break
            if score is not None:
                total = best[begin][0] + score
                if total > top or total == top and best[begin][1] < tokens:
                    top, tokens = total, best[begin][1] + 1
        return top, tokens


def count_tokens(docs: DataFrame, pieces: str | None = None) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``; an existing column of that name is replaced.

    Words are separated by white space, which is not counted itself. Null and
    empty texts have no tokens. ``pieces`` is the path of a SentencePiece
    vocabulary; it defaults to the one in the folder that TOKENIZER_DIR names.
    """
    scores = piece_scores(pieces or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    docs = docs.drop("n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = Counter(shared.value), {}
        for batch in batches:
            totals, texts = [], iter(batch.column("text").to_pylist())
            while rows := [(t or "").split() for t in islice(texts, ROWS)]:
                new = {w for words in rows for w in words if w not in known}
                if len(known) + len(new) > REMEMBERED:
                    known.clear()
                    new = {w for words in rows for w in words}
                known.update(counter.counts(new))
                totals += [sum(map(known.__getitem__, words)) for words in rows]
            kept = {n: batch.column(n) for n in batch.schema.names if n != "text"}
            yield pa.RecordBatch.from_pydict(kept | {"n_tokens": pa.array(totals, pa.int64())})

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(count, f"{kept}n_tokens long")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(documents(spark, root).select("doc_id", "text"))
