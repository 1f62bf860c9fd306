"""Learned scores by held-out accuracy on made-up text, and page extraction by examples."""

import random

import pytest
from pyspark.sql import functions as F

from cumulus.llm import cross_entropy, quality, toxicity
from cumulus.llm.features import first_by_hash
from cumulus.llm.page_text import main_text


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: a fifth holds invented insults, another fifth is full of signs."""
    rng, rows, labels = random.Random(5), [], []
    for i in range(1500):
        words = [rng.choice("tree house river cloud stone light paper green walk sing".split()) + rng.choice(["", "s", "er"]) for _ in range(60)]
        toxic, low = i % 5 == 1, i % 5 == 2
        if toxic:
            words[rng.randrange(60)] = words[rng.randrange(60)] = rng.choice(["grobnik", "snarvel"])
        rows.append((i, " ".join(w + "%%" * low for w in words)))
        labels.append((i, int(not low), int(toxic)))
    rows += [(5000, None), (5001, "")]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("size", [1, 40, 900, 30_000])
def test_samples_hold_the_lowest_hashes(spark, size):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id").unionByName(spark.sql("SELECT CAST(NULL AS LONG) AS doc_id"))
    want = rows.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(size)
    assert first_by_hash(rows, size).collect() == want.collect()


def test_toxicity(corpus):
    rows = [r for r in toxicity.toxicity(*corpus).collect()]
    assert len(rows) == 1502 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    known = [r for r in rows if r.held_out and r.doc_id < 1500]
    assert sum(r.predicted == (r.doc_id % 5 == 1) for r in known) >= 0.97 * len(known) > 200
    none = toxicity.toxicity(corpus[0], corpus[1].where("false")).collect()
    assert len(none) == 1502 and not any(r.predicted for r in none)


def test_grades(corpus):
    rows = quality.grades(corpus[0], quality.ratings(corpus[1]), 2).collect()
    known = [r for r in rows if r.held_out and r.doc_id < 1500]
    assert len(rows) == 1502 and sum(r.selected == (r.doc_id % 5 != 2) for r in known) >= 0.97 * len(known)


def test_language_models(corpus):
    target = corpus[1].where("quality = 1 AND toxic = 0 AND doc_id < 700")
    rows = {r.doc_id: r for r in cross_entropy.loss_differences(corpus[0], target).collect()}
    good, low = ([rows[i].score for i in range(700, 1500) if i % 5 == k] for k in (0, 2))
    assert len(rows) == 1502 and min(good) > max(low) and rows[5000].score == rows[5001].n_words == 0


def test_language_models_do_not_depend_on_blocks(corpus, monkeypatch):
    documents, target = corpus[0].where("doc_id >= 1000 OR doc_id < 500"), corpus[1].where("quality = 1 AND toxic = 0 AND doc_id < 300")
    whole = sorted(map(tuple, cross_entropy.loss_differences(documents, target).collect()))
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 20_000)
    cut = sorted(map(tuple, cross_entropy.loss_differences(documents, target).collect()))
    assert len(whole) == len(cut) and all(a == pytest.approx(b) for a, b in zip(whole, cut))
    nothing = cross_entropy.loss_differences(corpus[0].where("doc_id >= 5000"), target).collect()
    assert sorted(map(tuple, nothing)) == [(5000, 0, 0, 0, 0), (5001, 0, 0, 0, 0)]
    assert cross_entropy.loss_differences(corpus[0].where("false"), target).count() == 0


def test_main_text():
    page = '<head><title>x</title></head><nav><a>Home</a></nav><article><h1>On &amp; off</h1><p>One,\n two.<br>Three<p>Four.</p><div class="comments"><p>No.</p></div><script>"<p>"</script></article><footer>f</footer>'
    assert main_text(page) == "On & off\nOne, two. Three\nFour."
    assert main_text(None) == main_text("") == main_text("<p") == ""


def test_short_parts_of_an_article_stay():
    long = "A long sentence, with signs, that goes on for a while. " * 12
    links = "<div><a href='/1'>One more page</a> <a href='/2'>And another</a></div>"
    text = f"Headline\nIn short\n{long.strip()}\n{long.strip()}\nfirst\nsecond"
    inner = f"<div><p>{long}</p><p>{long}</p></div><section><ul><li>first<li>second</ul></section>"
    for tag in ("article", "main"):
        page = f"<body><div>Menu</div><{tag}><h1><a href='/'>Headline</a></h1><p>In short</p>{inner}<section><div>{links}</div></section></{tag}></body>"
        assert main_text(page) == text
    assert main_text(f"<body><h1>Headline</h1><div><p>{long}</p><section>In short</section></div></body>") == f"Headline\n{long.strip()}\nIn short"


def test_names_of_regions_do_not_hide_the_article():
    assert main_text('<article class="post has-sidebar"><p>Some text, here.</p></article>') == "Some text, here."
    page = '<div class="site comments-open"><article><h1>T</h1><p>Some text.</p><div class="comments"><p>Not this.</p></div></article></div>'
    assert main_text(page) == "T\nSome text."
    assert main_text('<article><p>One <svg class="icon"/>two.</p><p>Three.</p></article>') == "One two.\nThree."
    assert main_text("<form><div><p>All of the page, in a form.</p></div></form><footer>x</footer>") == "All of the page, in a form."
    assert main_text('<div><p>Plain text, without an article.</p></div><div class="comments">A comment, longer. Than all of the text!</div>') == "Plain text, without an article."
