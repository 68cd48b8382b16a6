"""Compress vectors to short codes by product quantization.

Every vector is cut into equal parts, and each part position has a codebook of
typical parts; a vector's code names the nearest entry of each. Lloyd's rounds
improve the codebooks. Between rounds the parts stay where they are: the members
of an entry lie together in stored tables dealt by part position, entry and a
salt that splits entries of many members. A round reads each member in place,
adds up those that stay, and moves only the parts that another entry is now
nearer to. The sums of an entry, a few numbers per task, are all that reaches
the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import documents, passing_tables, stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096        # components become whole numbers of this many steps to the unit
LARGEST = 1 << 27   # size limit of these numbers, so that squared distances fit 64 bits
BLOCK = 512         # members of one entry in a stored row
SALTS = 64          # owners of one entry's members

MEMBERS = "position int, entry int, n long, total array<long>, members array<int>"


def _whole(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``size`` finite components, and those as rows of whole numbers."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False)
    values = pc.list_flatten(vectors.filter(usable)).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    mask = usable.to_numpy(zero_copy_only=False).astype(bool)
    mask[mask] = finite
    return mask, np.clip(np.floor(values[finite] * SCALE), -LARGEST, LARGEST).astype(np.int64)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry of ``book`` nearest to each part, the lower one in a tie, and the squared distance."""
    # The square of the part itself is the same for all entries.
    scores = (book * book).sum(axis=1) - 2 * (parts @ book.T)
    entries = scores.argmin(axis=1)
    return entries, scores[np.arange(len(parts)), entries] + (parts * parts).sum(axis=1)


def _rows(groups: Iterable[tuple[int, int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    position, entry, n, total, members = zip(*groups) if groups else [()] * 5
    return pa.RecordBatch.from_pydict({
        "position": pa.array(position, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": pa.array(n, pa.int64()),
        "total": pa.array(total, pa.list_(pa.int64())), "members": pa.array(members, pa.list_(pa.int32()))})


def _grouped(position: int, entries: np.ndarray, parts: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Parts of one position as rows of one entry's members each."""
    order = np.argsort(entries, kind="stable")
    entries, parts = entries[order], parts[order]
    ends = np.flatnonzero(np.diff(entries, append=-1)) + 1
    for first, last in zip([0, *ends[:-1].tolist()], ends.tolist()):
        for k in range(first, last, BLOCK):
            some = parts[k:min(k + BLOCK, last)]
            yield position, int(entries[first]), len(some), some.sum(axis=0), some.ravel().astype(np.int32)


def _placed(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Every part among the members of its nearest entry."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows = _whole(batch.column(0), books.shape[0] * books.shape[2])
            parts = rows.reshape(len(rows), books.shape[0], books.shape[2])
            yield _rows([g for p, book in enumerate(books) if len(rows) for g in _grouped(p, nearest(parts[:, p], book)[0], parts[:, p])])

    return vectors.mapInArrow(place, MEMBERS)


def _settled(members: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """What a stored table contributes to the next codebooks.

    ``history`` has the codebooks since its members moved in. A member is gone
    if an earlier one of them already led it away. With the newest, it stays
    and is counted in its entry's sums, or it moves and is sent on.
    """
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = defaultdict(int), defaultdict(int)
        for batch in batches:
            moving = defaultdict(list)
            for position, entry, parts in zip(*(batch.column(name).to_pylist() for name in ("position", "entry")), batch.column("members")):
                parts = parts.values.to_numpy().astype(np.int64).reshape(-1, history[0].shape[2])
                for books in history[:-1]:
                    parts = parts[nearest(parts, books[position])[0] == entry]
                now = nearest(parts, history[-1][position])[0]
                stays = now == entry
                count[position, entry] += int(stays.sum())
                total[position, entry] = total[position, entry] + parts[stays].sum(axis=0)
                moving[position].append((now[~stays], parts[~stays]))
            yield _rows([g for p, moved in moving.items() for g in _grouped(p, *map(np.concatenate, zip(*moved)))])
        yield _rows([(*key, n, total[key], []) for key, n in count.items() if n])

    return members.filter(F.size("members") > 0).select("position", "entry", "members").mapInArrow(settle, MEMBERS)


def _owned(members: DataFrame) -> DataFrame:
    """Members dealt to the owners of their entries."""
    return members.withColumn("salt", F.pmod(F.xxhash64("members", "total"), F.lit(SALTS))) \
        .repartition("position", "entry", "salt").drop("salt")


def _improved(books: np.ndarray, members: DataFrame) -> np.ndarray:
    """Codebooks whose entries are the means of their members, rounded down; entries without members stay."""
    sums = members.select("position", "entry", "n", F.posexplode("total").alias("place", "part")) \
        .groupBy("position", "entry", "place").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect()
    books = books.copy()
    for r in sums:
        books[r.position, r.entry, r.place] = r.total // r.n
    return books


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks as whole numbers by part position, entry and place within the part.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Rows count each time they occur. Vectors that are null, hold a null or a
    component that is not finite, or have another length than the first of the
    rest are left out. The codebooks start as the vectors of the smallest ids,
    missing ids last; with fewer vectors than ``entries`` they are shorter. No
    vectors give None. A length that ``parts`` does not divide is an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "embedding").filter((F.size("embedding") > 0) & finite)
    by_id = F.col("vec_id").asc_nulls_last(), "embedding"
    first = usable.orderBy(*by_id).first()
    if first is None:
        return None
    size = len(first.embedding)
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    seeds = usable.filter(F.size("embedding") == size).orderBy(*by_id).limit(entries).collect()
    _, rows = _whole(pa.array([r.embedding for r in seeds], pa.list_(pa.float64())), size)
    books = rows.reshape(len(rows), parts, -1).transpose(1, 0, 2)
    with passing_tables(vectors.sparkSession) as kept:
        tables: list[tuple[DataFrame, list[np.ndarray]]] = []
        for _ in range(rounds):
            for _, history in tables:
                history.append(books)
            settled = [_settled(members, history) for members, history in tables] or [_placed(vectors.select("embedding"), books)]
            union = settled[0]
            for other in settled[1:]:
                union = union.unionByName(other)
            tables.append((kept(_owned(union)), []))
            books = _improved(books, tables[-1][0])
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Every column but ``embedding``, with ``code`` and ``error``; existing columns of these names are replaced.

    ``code`` has the number of the nearest entry for each part, two hex digits
    each, and ``error`` the squared distances to them summed over the parts.
    Rows whose vector cannot be encoded (see ``learn_codebooks``) are left out.
    """
    vectors = vectors.drop("code", "error")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask, rows = _whole(batch.column("embedding"), books.shape[0] * books.shape[2])
            parts = rows.reshape(len(rows), books.shape[0], books.shape[2])
            found = [nearest(parts[:, p], book) for p, book in enumerate(books)]
            digits, width = np.stack([e for e, _ in found], axis=1).astype(np.uint8).tobytes().hex(), 2 * len(books)
            others = {n: batch.column(n).filter(pa.array(mask)) for n in batch.schema.names if n != "embedding"}
            yield pa.RecordBatch.from_pydict(others | {
                "code": pa.array([digits[k:k + width] for k in range(0, len(digits), width)], pa.string()),
                "error": pa.array(sum(d for _, d in found), pa.int64())})

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in vectors.schema if f.name != "embedding")
    return vectors.mapInArrow(encode, f"{kept}code string, error long")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    vectors = documents(spark, root, "embeddings")
    books = learn_codebooks(vectors)
    if books is None:
        return vectors.limit(0).select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                                       F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    codes = stored(encode_vectors(vectors.select("vec_id", "label", "embedding"), books))
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256).alias("codebooks_sha256"))
