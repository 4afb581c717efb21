"""The text and vector operators against brute force, exact round trips and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from memberlens.llm import codec, exact, language, lengths, mixing, revisits, simhash, substring, topk, toxicity
from memberlens.llm.components import connected_components

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = [None, "", " ", "a", "  two  spaces \t\n and more ", "▁日本語 🙂 É\x00", "x" * 2_000, "same text again", "same text again", "SAME text again"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, nulls in every column, a repeated row, and columns whose names the operators use."""
    rows = [(i, text, None if i % 3 else "en", None if i % 2 else "web", i) for i, text in enumerate(ODD)]
    rows += [rows[-1], (None, "no id", "en", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_encoding_finds_the_best_score_and_decodes(spark, odd_docs):
    encoder = codec.Codec(PIECES)
    scores = {encoder.spelled[o : o + s].tobytes(): float(encoder.score[state]) for state, i in enumerate(encoder.tables.piece) if i >= 0 for o, s in [(encoder.offsets[i], encoder.sizes[i])]}
    for text in ("the quick brown fox", "  unbelievably  odd", "né à Zürich"):
        data, best = b" " + text.encode(), [0.0]
        for end in range(1, len(data) + 1):
            best.append(max([best[end - 1] + encoder.byte_score] + [best[a] + scores[data[a:end]] for a in range(end) if data[a:end] in scores]))
        (ids, _), = encoder.encode(pa.array([text]))
        spelled = [encoder.spelled[encoder.offsets[i] : encoder.offsets[i] + encoder.sizes[i]].tobytes() for i in ids]
        assert sum(scores.get(p, encoder.byte_score) for p in spelled) == best[-1] and b"".join(spelled) == data
    encoded = codec.encode(odd_docs, PIECES)
    assert {r.exact for r in encoded.collect() if r.ids is not None} == {True}
    assert sorted(r.text or "" for r in codec.decode(encoded, PIECES).collect()) == sorted(r.text or "" for r in odd_docs.collect())


def test_language_sums_over_all_segmentations():
    """Words of up to several hundred bytes, against a plain sum over the places where a piece can end."""
    pieces = [b" a", b" ab", b"b", b"c", b"bc", b"abcab", "\u0939\u093f".encode()]
    tables = language.Pieces(pieces)
    chance = np.where(tables.piece >= 0, 0.1 + 0.1 * np.maximum(tables.piece, 0) / len(pieces), 0.0)
    model = language.LanguageModel(tables, ["xx", "yy"], np.ones(2), np.stack([chance, chance / 3], axis=1))
    texts = ["abc", "abcab" * 12, "cb" * 150, "zz" * 90, "\u0939\u093f" * 30, "ab"]
    words = language.letter_words(pa.array(texts))
    scores = model.word_scores(words)
    for text, word in zip(texts, words.index[words.bounds[:-1]], strict=True):
        data = b" " + text.encode()
        for column, factor in enumerate((1, Fraction(1, 3))):
            by_piece = {p: Fraction(float(c)) * factor for s, c in enumerate(chance) if (i := tables.piece[s]) >= 0 for p in [pieces[i]]}
            sums = [Fraction(1)]
            for end in range(1, len(data) + 1):
                ending = (sums[end - len(p)] * q for p, q in by_piece.items() if data[:end].endswith(p))
                sums.append(sums[-1] * Fraction(language.STRAY_BYTE) + sum(ending))
            exact_log = math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
            assert math.isclose(scores[word, column], exact_log, rel_tol=1e-9)


def test_language_words_are_parted_alike():
    words = language.letter_words(pa.array(["L\u2019eau, l'EAU \u0939\u093f\u0928\u094d\u0926\u0940\u0964\u6c34\u3002\u706b 7x7"]))
    inner = language.inner_words(words)
    spelled = [inner.data[s : s + n].tobytes().decode() for s, n in zip(inner.starts, inner.lengths, strict=True)]
    found = [spelled[i] for w in words.index for i in inner.index[inner.bounds[w] : inner.bounds[w + 1]]]
    assert found == [" l", " eau", " l", " eau", " \u0939\u093f\u0928\u094d\u0926\u0940", " \u6c34", " \u706b", " x"]


def test_every_label_is_learned(spark, monkeypatch):
    """250 made-up languages, each with words of its own, in several models."""
    pick = random.Random(4)
    words = {f"x{i:03}": ["".join(pick.choices("abcdefghijklmnoprstuvwz", k=7)) for _ in range(4)] for i in range(250)}
    rows = [(" ".join(pick.choices(own, k=9)), lang, 1) for lang, own in words.items() for _ in range(5)]
    models = language.fit(spark.createDataFrame(rows, "text string, lang string, score int"), PIECES)
    assert [len(m.languages) for m in models] == [64, 64, 64, 58]
    asked = spark.createDataFrame([(" ".join(own), lang, 1) for lang, own in words.items()] + [(None, "x", 1), ("1 2", "x", 1)], "text string, lang string, score int")
    found = language.identify(asked, models)
    assert found.columns == ["text", "lang", "lang_pred", "score"]
    found = found.collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 245 and all(0 <= r.score <= 1 for r in found)
    assert [(r.lang_pred, r.score) for r in found if r.lang == "x"] == [("und", 0.0)] * 2


def test_language_of_held_out_and_odd_texts(spark, odd_docs):
    words = {"en": "the house and water with many good words".split(), "de": "das haus und wasser mit vielen guten worten".split()}
    pick = random.Random(1)
    rows = [(" ".join(pick.choices(words[k], k=12)), k) for k in words for _ in range(60)]
    model = language.fit(spark.createDataFrame(rows[:50] + rows[60:110], "text string, lang string"), PIECES)
    found = language.identify(spark.createDataFrame(rows[50:60] + rows[110:], "text string, lang string"), model)
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found.collect())
    assert {r.doc_id for r in language.identify(odd_docs, model).collect() if r.lang_pred == "und"} == {0, 1, 2}
    nothing = language.fit(odd_docs.limit(0), PIECES)
    assert {r.lang_pred for r in language.identify(odd_docs, nothing).collect()} == {"und"}


def test_texts_under_one_key_are_told_apart(spark):
    """Made-up rows of which many share a key though their texts differ."""
    rows = [(i % 3, i % 5, f"text {i % 7}", i) for i in range(400)]
    texts = spark.createDataFrame(rows, "bucket long, key long, text string, id long").repartition(6)
    groups: dict = {}
    for _, key, text, i in ((b, (b, k), t, i) for b, k, t, i in rows):
        groups.setdefault((key[1], text, key[0]), []).append(i)
    expected = sorted((key, text, len(ids), max(ids)) for (key, text, _), ids in groups.items())
    assert sorted(_rows(exact.chained(texts).select("key", "text", "size", "keep_id"))) == expected


def test_exact_duplicates_match_grouping_by_text(spark, odd_docs):
    found = {r.doc_id: r for r in exact.exact_duplicates(odd_docs, capacity=2).collect()}  # many splits
    groups: dict = {}
    for r in odd_docs.collect():
        groups.setdefault((r.text or "").encode().lower(), []).append(r.doc_id)
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            assert tuple(found[i])[1:] == (keep, len(ids), i == keep, hashlib.sha256(text).hexdigest())
    assert exact.exact_duplicates(odd_docs.limit(0)).count() == 0


def test_only_ascii_letters_are_lowered(spark):
    row = spark.createDataFrame([("AÉZ", "AZ")], "a string, b string").select(exact.lower_ascii(F.col("a")), exact.lower_ascii(F.col("b"))).first()
    assert tuple(row) == ("aÉz", "az")


def test_repeated_passages_match_brute_force(spark, odd_docs):
    pick, length = random.Random(3), 8
    shared = [" ".join(pick.choices("abcdefgh", k=20)) for _ in range(4)]
    rows = [(i // 4 * 3 + i % 3, " ".join(pick.choice(shared) if pick.random() < 0.3 else pick.choice("abcdefghijklmnop") for _ in range(pick.randint(5, 40)))) for i in range(80)]
    rows.sort()  # some ids have two texts
    first: dict = {}
    for i, text in rows:
        words = text.split()
        for at in range(len(words) - length + 1):
            first.setdefault(tuple(words[at : at + length]), i)
    want = []
    for i, text in rows:
        words = text.split()
        gone = {at + k for at in range(len(words) - length + 1) if first[tuple(words[at : at + length])] < i for k in range(length)}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(_rows(substring.remove_repeats(docs, length=length))) == sorted(want)
    assert substring.remove_repeats(odd_docs).where("n_removed > 0").count() == 0
    assert substring.remove_repeats(odd_docs).count() == odd_docs.count()
    assert substring.remove_repeats(odd_docs.limit(0)).count() == 0


def test_near_fingerprints_match_brute_force(spark):
    pick = np.random.default_rng(5)
    centres = pick.integers(0, 2**63, 40, dtype=np.uint64)
    prints = [c ^ np.bitwise_or.reduce(np.uint64(1) << pick.integers(0, 64, n).astype(np.uint64)) for c in centres for n in (1, 2, 3, 4, 5, 6)]
    prints = np.unique(np.concatenate([centres, np.array(prints, np.uint64)]))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    want = np.arange(len(prints))
    while (now := np.where(near, want, len(prints)).min(axis=1)).tolist() != want.tolist():
        want = now
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    roots = dict(_rows(connected_components(simhash.near_links(table, 4))))
    got = [roots.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert len(set(got)) == len(set(want)) == len(set(zip(got, want.tolist(), strict=True)))


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    found = _rows(simhash.near_duplicates(odd_docs, words=4, max_bits=4))
    assert len(found) == odd_docs.count()
    by_id = {r[0]: r[1:] for r in found}
    assert by_id[0] == by_id[1] == by_id[2] == ("0" * 16, 0) and by_id[7] == by_id[9]
    hashed = spark.range(1).select(F.lower(F.hex(F.xxhash64(F.lit("same text again"))))).first()[0]
    assert by_id[7][0] == hashed.zfill(16)
    assert simhash.near_duplicates(odd_docs.limit(0), words=4, max_bits=4).count() == 0


def test_mix_meets_its_targets_and_reruns_agree(spark, odd_docs):
    pick = random.Random(2)
    rows = [(i, "w " * pick.randint(1, 40), "abc"[min(2, i % 7)]) for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).cache()
    assert sorted(_rows(found)) == sorted(_rows(mixing.mix(docs.repartition(7))))
    totals = found.groupBy("target", "source_size").agg(F.sum("taken").alias("taken")).collect()
    assert abs(sum(r.target for r in totals) - sum(r.source_size for r in totals)) < 1e-6
    assert all(abs(r.taken - r.target) <= 80 and r.target <= 3 * r.source_size + 1e-6 for r in totals)
    assert found.where("taken > 3 * size").count() == 0
    assert mixing.mix(odd_docs).count() == odd_docs.count() and mixing.mix(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [1, 2**40])
def test_nearest_matches_brute_force(spark, scale):
    pick = np.random.default_rng(4)
    vectors = pick.integers(-3, 4, (300, 20)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [float("nan")] * 20), (902, [None] * 20), (None, [1.0] * 20), (903, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = topk.nearest(table.where("vec_id % 50 = 0"), table, k=7, scale=scale, query_block=2, vector_block=40)
    whole, want = vectors.astype(object) * scale, []
    for q in range(0, 300, 50):
        best = sorted((-int(s), i) for i, s in enumerate(whole.dot(whole[q])) if i != q)[:7]
        want += [(q, rank, i, max(-(2**63), min(2**63 - 1, -s))) for rank, (s, i) in enumerate(best, 1)]
    got = sorted(_rows(found))
    assert [r[:2] + r[3:] for r in got] == [r[:2] + r[3:] for r in want]
    assert scale > 1 or got == want


def test_lengths_match_the_tokenizer(spark, odd_docs):
    from tiktoken import Encoding

    own = Encoding("own", pat_str=lengths.PATTERN, mergeable_ranks=lengths.read_ranks(RANKS), special_tokens={})
    sizes = [len(own.encode_ordinary(r.text or "")) for r in odd_docs.collect()]
    counted = lengths.with_lengths(odd_docs, RANKS)
    assert sorted(r.length for r in counted.collect()) == sorted(sizes)
    table = lengths.length_table(counted)
    kept = {r.limit: r.tokens_kept for r in lengths.at_limits(table, [2, 10, 5_000]).collect()}
    assert kept == {c: sum(min(s, c) for s in sizes) for c in kept} and len(kept) == 3
    assert lengths.quantiles(table, [1.0]).first().length == max(sizes)
    assert lengths.length_table(counted.limit(0)).count() == 0


def test_toxicity_thresholds_count_all_untaught_documents(spark):
    # Made-up texts and labels; few of them train the network.
    rows = [(i, f"word{i % 7} {'rotten' if i % 5 == 0 else 'fine'}", float(i % 5 == 0)) for i in range(1_000)]
    docs = spark.createDataFrame(rows, "id long, text string, toxic double")
    classes = docs.groupBy("toxic").agg(F.count("*").alias("both"))
    found = toxicity._untaught(toxicity.ToxicityModel(1), docs.select("id", "text"), docs.select("id", "toxic"), classes, 40).toPandas()
    assert found["clean"].sum() + found["toxic"].sum() >= 1_000 - 2 * 40
    assert abs(found["hits"].sum() - 200) < 20 and abs(found["all"].sum() - 1_000) < 30


def test_toxicity_of_held_out_and_odd_texts(spark, odd_docs):
    pick = random.Random(6)
    clean = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(400):
        words = pick.choices(clean, k=20)
        if i % 4 == 0:
            words[pick.randrange(20)] = pick.choice(["nasty", "vile"])
        rows.append((i, " ".join(words), "en", int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 300").select("doc_id", "toxic"), steps=100)
    found = toxicity.score(docs.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in found) >= 95
    assert all(0 <= r.score <= 1 for r in toxicity.score(odd_docs, model).collect())
    untaught = toxicity.fit(odd_docs, docs.limit(0).select("doc_id", "toxic"))
    assert all(r.score < 0.5 for r in toxicity.score(odd_docs, untaught).collect())


def test_revisits_take_the_latest_earlier_response(spark):
    full = {"ETag": '"1"', "Content-Length": "9", "X": "old"}
    rows = [
        (1, "HTTP://Site.example:80", "2024-01-01 00:00:00", 200, full),
        (2, "http://site.example/", "2024-01-03 00:00:00", 200, full | {"ETag": '"2"'}),
        (3, "http://site.example/#part", "2024-01-02 00:00:00", 304, {"etag": 'W/"1"', "x": "new", "content-length": "0"}),
        (4, "http://site.example/", "2024-01-04 00:00:00", 304, {"ETag": '"1"'}),
        (5, "http://site.example/", "2024-01-01 00:00:00", 304, {"ETag": '"1"'}),
        (6, None, None, 304, None),
        (7, "http://site.example/", "2024-01-03 12:00:00", 304, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, at string, status int, headers map<string,string>")
    found = {r.record_id: r for r in revisits.resolve_revisits(table.withColumn("captured_at", F.to_timestamp("at"))).collect()}
    assert {i: r.outcome for i, r in found.items()} == {3: "resolved", 4: "changed", 5: "no response", 6: "no response", 7: "changed"}
    assert found[3].refers_to == 1 and found[3].headers == {"etag": 'W/"1"', "x": "new", "content-length": "9"}


def test_rare_languages_get_thresholds_of_their_own(spark):
    """A made-up language with one in 50 labels, whose toxic word is milder than the other language's."""
    pick, rows = random.Random(9), []
    for i in range(6_000):
        lang = "xx" if i % 50 == 0 else "en"
        words = pick.choices([f"{lang}{c}" for c in "abcdefghij"], k=15)
        bad = pick.random() < 0.3
        rows.append((i, " ".join([*words, f"{lang}vile"] if bad else words), lang, int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"), documents=400, steps=60)
    assert len(model.thresholds) == 3 and len(set(model.thresholds[1:])) == 2
    found = toxicity.score(docs.where("lang = 'xx'"), model).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in found) >= 0.95 * len(found)


def test_filters_and_pooling_match_a_plain_loop():
    model = toxicity.ToxicityModel(3)
    texts = ["one two three four", "two", "", None, "four four one"]
    logits, _ = model.logits(pa.array(texts))
    hashed = toxicity._features(pa.array(texts))
    for i, text in enumerate(texts):
        words = hashed.index[hashed.bounds[i] : hashed.bounds[i + 1]]
        assert len(words) == len((text or "").split())
        vectors = [model.embedding[hashed.buckets[w]].mean(axis=0) for w in words] + [np.zeros(toxicity.SIZE)] * (len(toxicity.NO_WORDS))
        pooled = []
        for filters in model.filters:
            starts = range(len(vectors) - len(filters) + 1)
            pooled += [max(sum(vectors[at + k] @ filters[k][:, f] for k in range(len(filters))) for at in starts) for f in range(toxicity.FILTERS)]
        assert np.isclose(logits[i], np.maximum(pooled, 0) @ model.output + model.bias, atol=1e-5)


def test_fingerprints_match_counting_bit_by_bit():
    pick = random.Random(1)
    for n in (0, 1, 3, 4, 5, 40, 900):
        words = [pick.choice("abcdefg") * pick.randint(1, 3) for _ in range(n)]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, n - 3))] if n else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint("  \t".join(words).encode(), 4) == expected


def test_mix_matches_a_queue_that_serves_one_document_at_a_time(spark):
    """Sources take turns by the virtual time at which their next document would finish."""
    pick = random.Random(12)
    rows = [(i, "w " * pick.randint(0, 9), pick.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = docs.select("doc_id", F.shiftrightunsigned(F.xxhash64(F.lit(42), "doc_id"), 11).alias("place"), F.xxhash64(F.col("source").isNull(), "source").alias("queue"))
    places = {r.doc_id: (r.place, r.queue) for r in order.collect()}
    found = {r.doc_id: r for r in mixing.mix(docs).collect()}
    sizes = {i: text.count("w") for i, text, _ in rows}
    budget, queues = sum(sizes.values()), {}
    for i, _, source in rows:
        if sizes[i]:
            queues.setdefault(source, []).append(i)
    for own in queues.values():
        own.sort(key=lambda i: (places[i][0], i))
    sent, served, spent, taken = dict.fromkeys(queues, 0), dict.fromkeys(queues, 0), 0, Counter()

    def finish(source):
        i = queues[source][served[source] % len(queues[source])]
        return (sent[source] + sizes[i]) / found[i].target, places[i][1]

    while spent < budget:
        source = min((s for s in queues if served[s] < 3 * len(queues[s])), key=finish)
        i = queues[source][served[source] % len(queues[source])]
        served[source] += 1
        sent[source] += sizes[i]
        spent += sizes[i]
        taken[i] += 1
    assert all(found[i].taken == taken[i] * sizes[i] for i in sizes)
