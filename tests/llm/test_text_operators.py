"""Text operators against brute force, on made-up rows full of odd cases."""

import hashlib
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from cumulus.llm import chunk_dedup, decontaminate, fingerprint, jaccard_join, mixture, repeated_bytes
from cumulus.llm.suffixes import suffix_array
from cumulus.llm.text import Texts, words


def lowered(text, pattern):
    raw = bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode())
    return re.findall(pattern, raw)


@pytest.mark.parametrize("size,percent", [(3, 90), (1, 50), (5, 80)])
def test_near_duplicates(spark, texts, size, percent, monkeypatch):
    """Also with made-up texts that lie inside others or share a part of their words."""
    monkeypatch.setattr(jaccard_join, "BUNDLE", 4)
    rng = np.random.default_rng(8)
    long = [f"part{i}" for i in range(220)]
    texts = [*texts, " ".join(long[:11]), " ".join(long[:22]), " ".join(long[:10]), " ".join([*long[5:14], "x"])]
    texts += [" ".join(w for w in long if rng.random() > share) for share in (0.01, 0.03, 0.1, 0.3) for _ in range(6)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        w = lowered(text, rb"[^\x20\x09-\x0D]+")
        sets.append({tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents, size, percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_pairs_grow_with_near_copies(spark, monkeypatch):
    """Twice as many near copies of a made-up text make about twice as many comparisons, not four times."""
    monkeypatch.setattr(jaccard_join, "BUNDLE", 8)
    counts, compared = [], jaccard_join._first_pairs
    monkeypatch.setattr(jaccard_join, "_first_pairs", lambda touched: counts.append((pairs := compared(touched)).count()) or pairs)
    rest = jaccard_join._open_pairs
    monkeypatch.setattr(jaccard_join, "_open_pairs", lambda touched: counts.append((pairs := rest(touched)).count()) or pairs)
    for n in (200, 400):
        texts = [" ".join(f"w{k}" if k != i % 250 else f"x{i}" for k in range(250)) for i in range(n)]
        found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90)
        assert found.where("component_id = 0").count() == n
    assert counts[2] <= 2.5 * counts[0] and counts[1] == counts[3] == 0


def test_prefixes_join_sizes_not_sets(spark, monkeypatch):
    """Shingles held by many are cut to the same order for all, and no set goes through the last join."""
    monkeypatch.setattr(jaccard_join, "MOST_HOLDERS", 2)
    shared, high = [i << 24 for i in range(1, 20)], 2 << 40
    sets = spark.createDataFrame([(1, [*shared, 99 << 24]), (2, shared), (3, shared[:5])], "doc_id long, shingles array<long>")
    prefixes = jaccard_join._prefixes(sets, 90)
    assert {r.doc_id: (r.n, r.prefix) for r in prefixes.collect()} == {1: (20, [high + 1, high + 2]), 2: (19, [high + 1, high + 2]), 3: (5, [high + 1])}
    plan = prefixes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("size(shingles")


@pytest.mark.parametrize("sorted_bytes", [1 << 22, 500])
def test_repeated_bytes(spark, texts, monkeypatch, sorted_bytes):
    """Also with a made-up notice that many texts go on from in their own way, too much of it to sort at once."""
    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", sorted_bytes)
    notice = " ".join(f"notice{i}" for i in range(26))
    texts = texts + [f"{i * 7919} {notice} {i * 104729} " + f"own{i} " * 30 for i in range(40)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    want = {}
    for k, b in enumerate(raw):
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want[k] = (len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in repeated_bytes.remaining(documents).collect()} == want


def test_suffix_array():
    random = np.random.default_rng(3)
    for _ in range(200):
        data = random.integers(97, 97 + random.integers(1, 5), random.integers(0, 50)).astype(np.uint8)
        raw = data.tobytes()
        assert suffix_array(data).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


@pytest.mark.parametrize("block_bytes", [1 << 23, 5])
def test_overlap_with_items(spark, documents, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    items = [(1, " ".join(texts[6].split()[30:60])), (1, "ab CD"), (2, None), (None, "nowhere to be found"), (3, "A"), (12, "gamma alpha")]
    word = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    phrases = {}
    for name, text in items:
        w = lowered(text, word)
        for i in range(len(w) - min(10, len(w)) + 1) if w else ():
            phrases.setdefault(tuple(w[i : i + 10]), set()).add("" if name is None else str(name))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontaminate.overlap(documents, table).collect()}
    clean = {r.doc_id: r.text for r in decontaminate.without_items(documents, table).collect()}
    for k, text in enumerate(texts):
        w, names = lowered(text, word), set()
        hit = [False] * len(w)
        for size in {len(p) for p in phrases}:
            for i in range(len(w) - size + 1):
                if found := phrases.get(tuple(w[i : i + size])):
                    names |= found
                    hit[i : i + size] = [True] * size
        assert got[k] == (len(w), sum(hit), sorted(names))
        assert clean[k] == text if not names else len(clean[k]) < len(text)


def test_repeated_passages_go_once(documents, texts):
    rows = {r.doc_id: r for r in chunk_dedup.without_repeats(documents).collect()}
    assert [rows[k].text for k in range(7)] == texts[:7] and rows[7].text == ""
    assert len(rows[13].text) < 200 and rows[13].text.startswith("intro words here")
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and r["count"] == k for k, r in rows.items())


def made_up_words(random, count, letters="abcdefghij"):
    return " ".join("".join(random.choice(list(letters), random.integers(2, 10))) for _ in range(count))


def test_whole_copies_go_wherever_they_stand(spark):
    """Made-up texts and their copies, each behind another document than the first time."""
    random = np.random.default_rng(8)
    texts = [made_up_words(random, 60) for _ in range(60)]
    others = [made_up_words(random, 20) for _ in range(60)]
    rows = texts + [t for pair in zip(others, texts[::-1]) for t in pair]
    documents = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1)
    got = [r.text for r in sorted(chunk_dedup.without_repeats(documents).collect())]
    assert got[:60] == texts and got[60::2] == others and set(got[61::2]) == {""}


def test_repeated_passages_go_to_their_last_word(spark):
    """Made-up passages of 51 words, or 120 signs without spaces, each in two different texts; and a short text twice."""
    random = np.random.default_rng(9)
    signs = lambda first, count: "".join(chr(first + k) for k in random.integers(0, 900, count))
    rows, want = [], []
    for i in range(300):
        passage = made_up_words(random, 51) if i % 3 else signs(0x4E00, 120)
        around = [made_up_words(random, 25, letters) if i % 3 else signs(first, 60) for letters, first in (("klmno", 0x5500), ("klmno", 0x5500), ("pqrst", 0x6500), ("pqrst", 0x6500))]
        gap = " " if i % 3 else ""
        rows += [(i, gap.join([around[0], passage, around[1]])), (1000 + i, gap.join([around[2], passage, around[3]]))]
        want.append(gap.join(around[2:]))
    rows += [(2000, "Short text."), (2001, "Short text."), (2002, "Another. Short text.")]
    got = {r.doc_id: r.text for r in chunk_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i] == text for i, text in rows if i < 1000 or i in (2000, 2002)) and got[2001] == ""
    assert [got[1000 + i] for i in range(300)] == want


def test_fingerprints(documents, texts):
    rows = {r.doc_id: r for r in fingerprint.fingerprints(documents).collect()}
    plain = [t or "" for t in texts]
    for k, text in enumerate(plain):
        half = len(text) // 2
        edited = text[: len(text) - half] + plain[(k + 1) % len(plain)][:half]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[k].near_next <= 1 and (edited != text or rows[k].near_edited == 1)
    assert rows[6].fingerprint == rows[7].fingerprint != rows[10].fingerprint and rows[6].near_next == 1


def test_mix_meets_targets(spark):
    sizes = {"a": 40, "b": 900, None: 500, "c": 0}
    rows = [(i, "w " * (n // 10), s) for s, n in sizes.items() for i in range(1000 * len(str(s)) + n, 1000 * len(str(s)) + n + 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.taken_words(docs).collect()
    # Weights by place: a 1, b 2, c 3, NULL 1; a and c stop at three times their size.
    want = {40: 120, 900: 2 * (1440 - 120) / 3, 500: (1440 - 120) / 3, 0: 0}
    for size, target in want.items():
        own = [r for r in got if r.source_size == size]
        assert len(own) == 10 and all(abs(r.target - target) < 1e-6 and r.taken <= 3 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 4
    assert sorted(got) == sorted(mixture.taken_words(docs.repartition(3)).collect())


def test_mix_takes_small_sources(spark, monkeypatch):
    monkeypatch.setattr(mixture, "SLOTS", 256)
    rows = [(100 * i + k, "w " * (10 + i), f"s{i:02}") for i in range(30) for k in range(3)] + [(9000 + k, "w " * 1000, "yz"[k % 2]) for k in range(40)]
    got = mixture.taken_words(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for i in range(30):
        own = [r for r in got if r.doc_id // 100 == i]
        assert len(own) == 3 and abs(sum(r.taken for r in own) - own[0].target) <= 1 and all(r.taken > 0 for r in own)


def test_empty_table(documents, spark):
    none = documents.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (jaccard_join.near_duplicates(none), repeated_bytes.remaining(none), decontaminate.overlap(none, items), chunk_dedup.without_repeats(none), fingerprint.fingerprints(none), mixture.taken_words(none)):
        assert result.collect() == []


def test_clashing_columns_and_repeated_rows(spark, documents):
    """Columns named like those that the operators use inside, and every row twice."""
    names = ["copies", "spans", "shared", "root", "node", "high", "asked", "slot", "bundle"]
    rows = documents.select("*", *[documents.doc_id.alias(name) for name in names])
    rows = rows.unionByName(rows)
    plain = {(r.doc_id, r.text) for r in chunk_dedup.without_repeats(documents).collect()}
    cut = chunk_dedup.without_repeats(rows)
    assert cut.columns == rows.columns and {(r.doc_id, r.text) for r in cut.collect()} == plain and cut.count() == rows.count()
    kept = jaccard_join.one_of_each_group(rows)
    assert kept.columns == rows.columns and kept.count() == 2 * jaccard_join.one_of_each_group(documents).count()
    items = spark.createDataFrame([("i", "alpha1 beta7 gamma alpha2 beta14 gamma")], "item_id string, text string")
    clean = decontaminate.without_items(rows, items)
    assert clean.columns == rows.columns and clean.count() == rows.count()


def test_words_of_long_texts_take_little_memory():
    """Words of a long text are hashed piece by piece, to the same hashes."""
    raw = np.random.default_rng(3).choice(np.frombuffer(b"abcdefg ", np.uint8), 4 << 20)
    half = len(raw) // 2
    tracemalloc.start()
    try:
        found = words(Texts(raw, np.array([0, half, len(raw)])))
        kept, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < 12 * len(raw) and most < 20 * len(raw)
    some = slice(len(found.hash) - 1000, len(found.hash))
    start, end = found.start[some], found.end[some]
    alone = words(Texts(raw[start[0] :], np.array([0, len(raw) - start[0]])))
    assert (alone.end - alone.start == end - start).all() and (alone.hash == found.hash[some]).all()


def test_shingles_are_counted_where_they_meet(spark):
    """Made-up sets: the prefixes hold shared shingles only, and no counts are joined to them."""
    sets = spark.createDataFrame([(1, [k << 24 for k in (1, 2, 3)]), (2, [k << 24 for k in (1, 2, 4)]), (3, [5 << 24])], "doc_id long, shingles array<long>")
    found = jaccard_join._prefixes(sets, 50)
    assert {r.doc_id: [p & (1 << 40) - 1 for p in r.prefix] for r in found.collect()} == {1: [1], 2: [1]}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
