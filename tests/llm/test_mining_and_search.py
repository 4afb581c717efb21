"""Phrase mining, ranked search and page text against brute force and odd rows.

All texts and pages are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from memberlens.llm import content, lexical, phrases
from memberlens.llm.tries import PairTrie

ODD = [None, "", " ", ".,;", "a", "  two\t words\v\f\r\nand; more ", "É é \x00 ▁日本語 🙂", "x" * 3_000_000]


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of few words, so that phrases repeat, with odd ones, nulls, copies and a column of a clashing name."""
    pick = random.Random(5)
    words, marks = "the The of ab abc b c New york city é É 1".split(), [" "] * 12 + [", ", ". ", "\n", "\t", " !"]
    texts = ["".join(pick.choice(words) + pick.choice(marks) for _ in range(pick.randrange(60))) for _ in range(150)]
    texts += ["new york city new york city"] * 40 + ODD
    rows = [(i, text, [None, "en", "de", "und"][i % 4], i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase int")


def _phrases_by_hand(rows, least, longest, limit):
    counts, totals = {}, Counter()
    for row in rows:
        lang = row.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(row.text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        several = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        scored = []
        for p, a in several.items():
            if any(len(q) > len(p) and 100 * n >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, n in several.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:limit], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("block", [phrases.BLOCK, 7])
def test_phrases_match_counting_by_hand(docs, monkeypatch, block):
    monkeypatch.setattr(phrases, "BLOCK", block)
    monkeypatch.setattr(phrases, "STRETCH", 20 * block)
    monkeypatch.setattr(phrases, "PAIRS", 100 * block)
    expected = _phrases_by_hand(docs.collect(), 5, 4, 40)
    assert len({row[0] for row in expected}) == 3 and any(row[2].count(" ") == 3 for row in expected)
    assert sorted(map(tuple, phrases.collocations(docs, least=5, limit=40).collect())) == expected


def test_phrases_of_no_text(docs):
    assert phrases.collocations(docs.limit(0)).collect() == []
    assert phrases.collocations(docs.where("doc_id < 3"), least=1_000).collect() == []


def test_trie_finds_the_pairs_it_holds():
    pick = np.random.default_rng(3)
    keys = np.unique(pick.zipf(1.3, 20_000) % 70_000 * 100_000 + pick.zipf(1.3, 20_000) % 70_000)
    trie = PairTrie(keys // 100_000, keys % 100_000)
    asked = np.append(keys, pick.integers(0, 70_000 * 100_000, 20_000))
    places = {key: i for i, key in enumerate(keys.tolist())}
    assert trie.find(asked // 100_000, asked % 100_000).tolist() == [places.get(key, -1) for key in asked.tolist()]


def _search_by_hand(docs, items, limit):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))

    texts = [(row.doc_id, Counter(terms(row.text))) for row in docs]
    full = [tf for _, tf in texts if tf]
    n_docs, length, df = len(full), sum(map(Counter.total, full)), Counter(term for tf in full for term in tf)
    asked: dict = {}
    for item in items:
        asked.setdefault(item.item_id, set()).update(terms(item.text))
    found = []
    for item, wanted in asked.items():
        scores = []
        for doc_id, tf in texts:
            m = 10 + 90 * tf.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in wanted if t in tf)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block", [lexical.BLOCK_ITEMS, 2])
def test_search_matches_scoring_by_hand(spark, docs, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", block)
    rows = [(1, "New York"), (2, "ab b"), (2, "É c c"), (3, None), (4, "nowhere else"), (None, "city"), (5, "the-of_1 ABC x"), (5, "the-of_1 ABC x"), (6, "日本語 🙂")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    texts = docs.union(spark.createDataFrame([(None, "new york", None, None)], docs.schema))
    expected = _search_by_hand(texts.collect(), items.collect(), 4)
    assert len(expected) > 15
    assert sorted(map(tuple, lexical.search(texts, items, limit=4).collect()), key=str) == expected


def test_search_without_rows(spark, docs):
    items = spark.createDataFrame([(1, "new"), (2, "..")], "item_id long, text string")
    assert lexical.search(docs, items.where("item_id = 2")).collect() == []
    assert lexical.search(docs.limit(0), items).collect() == []
    assert lexical.search(docs.where("doc_id < 0 OR text = ' '"), items).collect() == []


def test_region_has_the_highest_sum():
    pick = random.Random(2)
    for _ in range(300):
        scores = [pick.randint(-5, 5) for _ in range(pick.randrange(12))]
        start, end = content.best_region(scores)
        assert sum(scores[start:end]) == max(sum(scores[i:j]) for i in range(len(scores) + 1) for j in range(i, len(scores) + 1))


ARTICLE = "<h1>Big &amp; small</h1><p>One <b>bo</b>ld  word,\n two&nbsp;words.<br>Next <i>line</i></p><p>3 &lt; 4 &#x41;</p>"
PLAIN = "Big & small One bold word, two words. Next line 3 < 4 A"


def _page(article, mark="article"):
    links = "".join(f"<li><a href='/{i}'>go to page {i}</a></li>" for i in range(8))
    return (
        f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class='has-sidebar'><div><ul>{links}</ul></div>"
        f"<{mark}>{article}</{mark}><div><ul>{links}</ul></div><script>var a = '<p>no</p>';</script>"
    )


@pytest.fixture(scope="module")
def model(spark):
    return content.fit(spark.createDataFrame([(_page(ARTICLE),)] * 20 + [(None,), ("",)], "html string"))


def test_text_of_pages_that_label_nothing(model):
    assert model.extract(_page(ARTICLE)) == PLAIN
    assert model.extract(_page(ARTICLE, mark="section")) == PLAIN
    inside = (
        "<aside>See also</aside><div class='ad-box wide'>Buy</div><!-- <p>old</p> --><form><p>Your mail</p></form>"
        "<div id=comments><p>First!</p><p>A very long comment of many words</p></div><nav><p>Up</p></nav><p>The end</p>"
    )
    assert model.extract(_page(ARTICLE + inside)) == PLAIN + " The end"


def test_text_of_odd_pages(spark, model):
    pages = [None, "", "   ", "<p", "just text", "<p>a<p>b</b></i>", "<!-- open", "<script>open", "<a b='>x", "<b>" * 50_000 + "deep", "<div>" * 50_000 + "word " * 500_000]
    found = content.extract(spark.createDataFrame([(i, page, "x") for i, page in enumerate(pages)], "page_id int, html string, text string"), model)
    texts = [row.text for row in found.orderBy("page_id").collect()]
    assert found.columns == ["page_id", "html", "text"]
    assert texts[:3] == ["", "", ""] and texts[4:7] == ["just text", "a b", ""] and texts[7] == "" and texts[10].split() == ["word"] * 500_000
    assert content.extract(found.limit(0), model).collect() == []


def test_no_labelled_page(spark):
    nothing = content.fit(spark.createDataFrame([("<p>a</p>",)], "html string"))
    assert nothing.extract("<ul><li><a>x</a></li></ul><p>one two three four five six seven eight</p>").endswith("seven eight")


def test_stored_texts_reach_tasks_in_small_parts(spark, scratch_dir):
    from memberlens.llm.batches import small_batches, written
    rows = spark.range(40, numPartitions=1).select(F.repeat(F.lit("x"), 100_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    stored = written(rows, 4)
    groups = [pq.read_metadata(path.removeprefix("file:")) for path in stored.inputFiles()]
    assert max(m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)) <= 4
    with small_batches(spark, 1_000_000):
        found = [r.n for r in stored.mapInArrow(sizes, "n long").collect()]
    assert sum(found) == 40 and max(found) <= 12
