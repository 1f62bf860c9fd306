"""Scores documents by how much better a model of chosen text predicts them than a model of all text.

Bigram models count the same n-grams over the target documents and over the
whole corpus. They share one vocabulary, the words that the target text uses;
all others count as one unknown word. A model gains by the size of
its text alone, so the corpus is split into random parts about as large as the
target text, each with a model of its own, and their losses are averaged. A
document's own words are taken out before it is scored, or it would recognise
itself.

The models grow with the corpus and are never in one place. Documents are scored
in blocks of bounded size: each block lists its n-grams once, sorted by hash and
cut into ranges; each range is summed up over all blocks, and every block gets
back the counts of its own n-grams, in the order in which it listed them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.keys import listed
from cumulus.llm.text import SPACED, chunks, mix, words

#: Text scored together, in bytes; a longer document has a block of its own size.
BLOCK_BYTES = 1 << 23
#: Bits of an n-gram's hash.
HASH_BITS = 48
#: Weight of the shorter n-gram, in occurrences.
BACKOFF = 2.0
#: Occurrences in the target text that make a word part of the vocabulary.
LEAST_COUNT = 1
#: Parts of the corpus, at most; beyond that, their counts are scaled to the target text.
PARTS = 8


def word_hashes(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word; hashes of single words are even."""
    rows, hashes, before = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for _, texts in chunks(batches):
        found = words(texts, SPACED)
        rows.append(found.doc() + before)
        hashes.append(found.hash >> np.uint64(64 - HASH_BITS) & ~np.uint64(1))
        before += len(texts)
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def pair_hashes(row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odd hash of each word with the one before it, and whether there is one before it in its row."""
    follows = np.zeros(len(row), bool)
    follows[1:] = row[1:] == row[:-1]
    pair = mix(np.roll(word, 1).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64))
    return (pair >> np.uint64(64 - HASH_BITS) | np.uint64(1)).view(np.int64), follows


def _listed(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of some documents in order; row and place of every word; place of its pair, and whether it has one."""
    row, word = word_hashes(batches)
    pair, follows = pair_hashes(row, word)
    gram, at = np.unique(np.concatenate([word, pair[follows]]), return_inverse=True)
    pair_at = np.zeros(len(word), np.int64)
    pair_at[follows] = at[len(word) :]
    return gram, row, at[: len(word)], pair_at, follows


def _counted(gram: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Distinct n-grams with their occurrences, and those in target text."""
    gram, at = np.unique(gram, return_inverse=True)
    return {"gram": gram, "n": np.bincount(at, minlength=len(gram)), "t": np.bincount(at, target, len(gram)).astype(np.int64)}


def _flags(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(table.column("target").to_pylist(), bool)


def _words_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, word = word_hashes([batch])
        part, target = batch.column("part").to_numpy()[row], _flags(batch)[row]
        for k in np.unique(part):
            found = _counted(word[part == k], target[part == k])
            yield pa.RecordBatch.from_pydict({"part": np.full(len(found["gram"]), k, np.int32), **found})


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones: the higher ones are mostly 0."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, count: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, "zstd", asbytes=True), np.uint8).reshape(size, count)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _sides(parts: int) -> list[Column]:
    """Occurrences in each part of the corpus, and last in the target text."""
    return [F.sum(F.when(F.col("part") == k, F.col("n")).otherwise(0)) for k in range(parts)] + [F.sum("t")]


def _own(row: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """How often each word's n-gram occurs in its own document."""
    _, which, count = np.unique(row * size + at, return_inverse=True, return_counts=True)
    return count[which]


def loss_differences(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Cross-entropies of every document under both models: doc_id, n_words, target_loss, corpus_loss, score.

    `target` lists the doc_ids of the text to look for. Losses are in bits per
    word; `score` is the corpus loss less the target loss, so higher is more
    like the target. Texts without words, NULL too, get 0 throughout, and so
    does every document if no target has words.
    """
    target = listed(target.select("doc_id").distinct().withColumn("target", F.lit(True)))
    rows, size = documents.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    parts = min(max(round(rows / max(target.count(), 1)), 1), PARTS)
    blocks = parts * (1 + (size or 0) // (parts * BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(blocks))
    # All documents of a block are in one part of the corpus.
    marked = documents.select("doc_id", "text", block.alias("block")).join(target, "doc_id", "left").select("doc_id", "text", "block", F.coalesce("target", F.lit(False)).alias("target"))
    part = (F.col("block") % parts).cast("int").alias("part")
    names = [f"n{k}" for k in range(parts + 1)]

    vocabulary = marked.select("text", "target", part).mapInArrow(_words_of_batches, "part int, gram long, n long, t long")
    vocabulary = vocabulary.groupBy("gram").agg(*(c.alias(n) for c, n in zip(_sides(parts), names)))
    known = F.col(names[-1]) >= LEAST_COUNT
    totals = vocabulary.agg(F.count_if(known), *(F.sum(n) for n in names), *(F.sum(F.when(~known, F.col(n))) for n in names)).first()
    n_known, sizes, unknown = totals[0], [x or 0 for x in totals[1 : parts + 2]], [x or 0 for x in totals[parts + 2 :]]

    def grams_of_block(table: pa.Table) -> pa.Table:
        """N-grams of a block with their occurrences, in all its text and in target text."""
        gram, row, word, pair, follows = _listed(table.to_batches())
        at, target = np.concatenate([word, pair[follows]]), _flags(table)[row]
        count = np.stack([np.bincount(at, minlength=len(gram)), np.bincount(at, np.concatenate([target, target[follows]]), len(gram))]).astype(np.int32)
        # As many ranges as blocks, so that a range is about as large as a block.
        which = (gram >> HASH_BITS - 32) * blocks >> 32
        cuts = np.flatnonzero(np.diff(which, prepend=-1, append=blocks))
        pieces = list(zip(cuts[:-1], cuts[1:]))
        return pa.table({
            "range": pa.array(which[cuts[:-1]], pa.int64()),
            "block": pa.array([table.column("block")[0].as_py()] * len(pieces), pa.int64()),
            "size": pa.array(np.diff(cuts), pa.int64()),
            "steps": pa.array([_packed(np.diff(gram[a:b], prepend=0)) for a, b in pieces], pa.binary()),
            "counts": pa.array([_packed(count[:, a:b]) for a, b in pieces], pa.binary()),
        })

    def summed_up(table: pa.Table) -> pa.Table:
        """Occurrences in each part of the corpus, and last in the target text, for every block of a range."""
        block, size = table.column("block").to_pylist(), table.column("size").to_pylist()
        grams = [np.cumsum(_unpacked(steps, n, np.int64)) for steps, n in zip(table.column("steps").to_pylist(), size)]
        gram, at = np.unique(np.concatenate(grams), return_inverse=True)
        places = np.split(at, np.cumsum(size)[:-1])
        total = np.zeros((parts + 1, len(gram)), np.float32)
        for k, own, data in zip(block, places, table.column("counts").to_pylist()):
            n, t = _unpacked(data, 2 * len(own), np.int32).reshape(2, -1)
            total[k % parts, own] += n
            total[parts, own] += t
        # A pair that occurs once is only in the document that it would score, whose words do not count.
        total[:, (gram & 1 == 1) & (total[:parts].sum(axis=0) <= 1)] = 0
        return pa.table({"range": table.column("range"), "block": table.column("block"), "size": table.column("size"), "counts": pa.array([_packed(total[:, own]) for own in places], pa.binary())})

    lists = marked.groupBy("block").applyInArrow(grams_of_block, "range long, block long, size long, steps binary, counts binary")
    counts = lists.groupBy("range").applyInArrow(summed_up, "range long, block long, size long, counts binary")

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        gram, row, word, pair, follows = _listed(table.to_batches())
        answers = sorted(zip(*(counts.column(n).to_pylist() for n in ("range", "size", "counts"))))
        count = np.concatenate([np.zeros((parts + 1, 0), np.float32), *(_unpacked(c, (parts + 1) * n, np.float32).reshape(parts + 1, n) for _, n, c in answers)], axis=1)
        # Pairs are counted between words of the vocabulary; other words are scored as single ones.
        last = len(gram)
        word = np.where(count[parts][word] >= LEAST_COUNT, word, last)
        follows &= (word < last) & (np.roll(word, 1) < last)
        pair = np.where(follows, pair, last)
        length = np.bincount(row, minlength=len(table))
        own_word, own_pair = _own(row, word, last + 1), _own(row, pair, last + 1)
        in_target, in_part = _flags(table)[row], table.column("block")[0].as_py() % parts
        losses = []
        for side in range(parts + 1):
            inside = in_target if side == parts else side == in_part
            scale = min(sizes[parts] / max(sizes[side], 1), 1)
            alone = (np.append(count[side], unknown[side])[word] - own_word * inside) * scale
            both = np.maximum(np.append(count[side], 0)[pair] - own_pair * inside, 0) * scale
            before = np.where(follows, np.roll(alone, 1), 0)
            both = np.where(follows, np.minimum(both, before), 0)
            share = (alone + 0.5) / ((sizes[side] - length[row] * inside) * scale + 0.5 * (n_known + 1))
            bits = -np.log2((both + BACKOFF * share) / (before + BACKOFF))
            losses.append(np.bincount(row, bits, len(table)) / np.maximum(length, 1) if sizes[parts] else np.zeros(len(table)))
        corpus = np.mean(losses[:parts], axis=0)
        return pa.table({"doc_id": table.column("doc_id"), "n_words": length, "target_loss": losses[parts], "corpus_loss": corpus, "score": corpus - losses[parts]})

    return marked.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, target_loss double, corpus_loss double, score double")
