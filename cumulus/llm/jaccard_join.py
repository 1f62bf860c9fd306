"""Links documents whose sets of word shingles are nearly equal, and names the groups they form.

The join is a grouped prefix join. Shingles are ordered from rare to frequent,
so two similar sets share a shingle among their first few (their prefixes).
Documents with the same size and prefix form one group, groups around the same
prefix shingles are bundled, and only bundles that share a prefix shingle are
expanded to their members and verified exactly.

Two steps keep it in proportion to the input. Copies of a set are one document
throughout. And a first pass takes the shingles with the lowest hashes of every
set, so many that similar sets have a known number of them in common. A set
that shares fewer with others is left out, whatever common phrases it holds.
Only what remains is counted, ordered and joined.

A bundle pair is compared in one task as a whole and returns just enough links
to connect its groups. The bundles around a shingle are first compared with one
of them; what is connected then needs no further comparison. So thousands of
near copies never become all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.components import components
from cumulus.llm.keys import listed, with_keys, without_keys
from cumulus.llm.text import SPACED, Texts, chunks, mix, shingles, words

#: One in so many shingles of a set has to be among the marks of similar sets too.
SHARED = 10
#: Documents of a bundle, about.
BUNDLE = 256
#: Shingles of more documents than this are ordered as if they had so many.
MOST_HOLDERS = 2**23 - 1


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every document, sorted, and the document ranges."""
    values, doc = shingles(words(texts, SPACED), size)
    order = np.lexsort((values, doc))
    values, doc = values[order], doc[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    values, doc = values[new], doc[new]
    return values, np.searchsorted(doc, np.arange(len(texts) + 1))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def low_marks(values: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marks of every set, the set each belongs to, and how many of a set's marks any similar set shares.

    Of n shingles, a similar set holds at least t, `percent` of n. So n - t + s
    shingles with the lowest hashes hold the first s that both have in common.
    """
    n = np.diff(offsets)
    least = -(-percent * n // 100)
    length = np.minimum(n, n - least + np.maximum(n // SHARED, 1))
    owner = np.repeat(np.arange(len(n)), length)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
    # The other set may be smaller, and then fewer of its marks are sure to be common.
    return values[offsets[owner] + place], owner, np.maximum(least // SHARED, 1)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _digest(values: np.ndarray, offsets: np.ndarray, salt: int) -> np.ndarray:
    """A hash of every set."""
    return mix(_sums(mix(values ^ np.uint64(salt)), offsets)).view(np.int64)


def _measured(documents: DataFrame, size: int) -> DataFrame:
    """Set size and a 128-bit digest of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            sets = shingle_sets(texts, size)
            columns = [batch.column("doc_id"), pa.array(np.diff(sets[1])), *(pa.array(_digest(*sets, salt)) for salt in (1, 2))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "high", "low"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, high long, low long")


def _marks(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per mark: document, mark, the number of marks to be shared, and a digest of the set.

    48 bits tell marks apart well enough: a chance match only adds a document to
    what is joined later. The digest has 40 bits, to see whether sets differ.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            sets = shingle_sets(texts, size)
            digest = _digest(*sets, 1).view(np.uint64) >> np.uint64(24)
            marks, owner, least = low_marks(*sets, percent)
            columns = [batch.column("doc_id").take(pa.array(owner)), pa.array((marks >> np.uint64(16)).view(np.int64)), pa.array(least[owner].astype(np.int32)), pa.array(digest[owner].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mark", "least", "digest"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, mark long, least int, digest long")


def _sets(documents: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(*shingle_sets(texts, size))], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each document's prefix that others hold too (those held by one document come first).

    Shingles are told apart by 40 bits here. Two that look alike count as one in
    every set, which may add a candidate but hides none. The bits above hold how
    many documents have it, so that one number both names and orders a shingle.
    """
    held = sets.select("doc_id", F.explode("shingles").alias("shingle")).withColumn("shingle", F.shiftrightunsigned("shingle", 24))
    # Counted where a shingle's rows meet, so they are exchanged once and no counts besides.
    common = held.withColumn("df", F.count("*").over(Window.partitionBy("shingle"))).where("df > 1")
    ranked = F.shiftleft(F.least("df", F.lit(MOST_HOLDERS)), 40).bitwiseOR(F.col("shingle"))
    per_document = common.groupBy("doc_id").agg(F.sort_array(F.collect_list(ranked)).alias("common"))
    n = F.col("n")
    length = n - F.ceil(n * percent / 100) + 1
    return (
        # Only sizes go through this join, not the sets.
        sets.select("doc_id", F.size("shingles").alias("n"))
        .join(per_document, "doc_id")
        .select("doc_id", "n", "common", (length - n + F.size("common")).cast("int").alias("room"))
        .where("room > 0")
        .select("doc_id", "n", F.slice("common", F.lit(1), F.col("room")).alias("prefix"))
    )


def _bundles(prefixes: DataFrame) -> DataFrame:
    """Bundle of every document: doc_id, bundle."""
    grouped = prefixes.withColumn("grp", F.xxhash64("n", "prefix"))
    groups = grouped.groupBy("grp").agg(F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    postings = groups.select("grp", "members", F.explode("prefix").alias("shingle"))
    # Groups around the same shingles get the same place, and a place is dealt out in bundles.
    near = postings.groupBy("shingle").agg(F.min("grp").alias("place"))
    place = postings.join(near, "shingle").groupBy("grp").agg(F.min("place").alias("place"), F.first("members").alias("members"))
    share = place.groupBy("place").agg(F.ceil(F.sum("members") / BUNDLE).alias("parts"))
    placed = grouped.select("doc_id", "grp").join(place.select("grp", "place"), "grp").join(share, "place")
    return placed.select("doc_id", F.xxhash64("place", F.pmod(F.xxhash64("doc_id"), F.col("parts"))).alias("bundle"))


def _first_pairs(touched: DataFrame) -> DataFrame:
    """Every bundle with itself, and with the first one around each of its shingles."""
    least = touched.groupBy("shingle").agg(F.min("bundle").alias("left"))
    return touched.join(least, "shingle").select(F.explode(F.array(F.struct("left", F.col("bundle").alias("right")), F.struct(F.col("bundle").alias("left"), F.col("bundle").alias("right")))).alias("p")).select("p.*").distinct()


def _open_pairs(touched: DataFrame) -> DataFrame:
    """Pairs of bundles around a shingle that aren't in one component yet; `low` and `high` are a bundle's least and greatest root there."""
    around = touched.groupBy("shingle").agg(F.min("low").alias("least"), F.max("high").alias("most"), F.sort_array(F.collect_list(F.struct("bundle", "low", "high"))).alias("b"))
    lists = around.where("least < most").select("b").distinct()
    pairs = lists.select("b", F.posexplode("b").alias("i", "x")).where("i > 0").select("x", F.explode(F.expr("slice(b, i + 2, size(b))")).alias("y"))
    return pairs.where("NOT (x.low = x.high AND y.low = y.high AND x.low = y.low)").select(F.col("x.bundle").alias("left"), F.col("y.bundle").alias("right")).distinct()


def _pair_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The documents of both bundles of every pair: left, right, doc_id."""
    left = pairs.join(members, pairs.left == members.bundle)
    right = pairs.where("left <> right").join(members, F.col("right") == members.bundle)
    return left.select("left", "right", "doc_id").unionByName(right.select("left", "right", "doc_id"))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the sets whose similarity is at least `percent` / 100."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int((count > 1).sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        both += part @ part.T
    both = np.rint(both).astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def _verify(percent: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Links that connect every document of a bundle pair with all it is connected to there."""
        ids = np.asarray(table.column("doc_id").combine_chunks())
        lists = table.column("shingles").combine_chunks()
        values, offsets = np.asarray(lists.flatten()), np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths()))])
        near = linked([values[a:b] for a, b in zip(offsets[:-1], offsets[1:])], percent)
        root = np.full(len(ids), -1)
        for i in range(len(ids)):
            if root[i] >= 0:
                continue
            reached = near[i].copy()
            reached[i] = True
            front = reached
            while front.any():
                front = near[front].any(axis=0) & ~reached
                reached |= front
            root[reached] = i
        other = root != np.arange(len(ids))
        return pa.table({"a": pa.array(ids[other], pa.int64()), "b": pa.array(ids[root[other]], pa.int64())})

    return run


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of similar shingle sets.

    Two documents link when their sets of `size`-word shingles have a Jaccard
    similarity of `percent` / 100 or more. Words are runs without white space,
    A-Z read as a-z; a text of fewer words has one shingle, the whole sequence,
    and a text without words links with nothing, not even its like.

    Columns: doc_id, n_shingles, component_id (smallest doc_id of the group).
    Rows that repeat a doc_id are returned as often as they come.
    """
    documents = documents.select("doc_id", "text")
    measured = _measured(documents, size).checkpoint()
    first = measured.where("n > 0").groupBy("high", "low").agg(F.min("doc_id").alias("first"))
    holders = Window.partitionBy("mark")
    marks = _marks(documents, size, percent).withColumn("differ", F.min("digest").over(holders) < F.max("digest").over(holders))
    counted = marks.where("differ").groupBy("doc_id").agg(F.count("*").alias("shared"), F.first("least").alias("least"))
    close = counted.where("shared >= least").select("doc_id").distinct().join(first.select(F.col("first").alias("doc_id")), "doc_id")
    sets = _sets(with_keys(documents, close, "doc_id").dropDuplicates(["doc_id"]), size).checkpoint()
    prefixes = _prefixes(sets, percent).checkpoint()
    members = _bundles(prefixes).checkpoint()

    def compared(pairs: DataFrame) -> DataFrame:
        located = sets.join(listed(_pair_members(pairs, members)), "doc_id").select("left", "right", "doc_id", "shingles")
        return located.groupBy("left", "right").applyInArrow(_verify(percent), "a long, b long").checkpoint()

    held = prefixes.select("doc_id", F.explode("prefix").alias("shingle")).join(members, "doc_id")
    links = compared(_first_pairs(held.select("shingle", "bundle").distinct()).checkpoint())
    roots = components(links)
    root = F.coalesce("root", "doc_id")
    touched = held.join(roots, F.col("doc_id") == F.col("node"), "left").groupBy("shingle", "bundle").agg(F.min(root).alias("low"), F.max(root).alias("high"))
    more = _open_pairs(touched).checkpoint()
    if not more.isEmpty():
        roots = components(links.unionByName(compared(more)))
    return (
        measured.select("doc_id", F.col("n").alias("n_shingles"), "high", "low")
        .join(first, ["high", "low"], "left")
        .join(roots, F.col("first") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "first", "doc_id").alias("component_id"))
    )


def one_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    Documents without words have no duplicates and all stay. All columns are
    kept; of rows that repeat a doc_id, all stay or none.
    """
    groups = near_duplicates(documents, size, percent)
    extra = groups.where("doc_id <> component_id").select("doc_id")
    return without_keys(documents, extra, "doc_id")
