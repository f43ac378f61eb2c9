"""Language labels, document scores, vector search and URL rules."""

import itertools
import math
import re
from collections import Counter

import numpy as np

import corpus_pipeline
from tallyflow.llm import languages, nearest, relevance, urlrules
from tallyflow.sources.tables import read_table
from tests.llm.rows import ODD_TEXTS, documents


def test_best_path_equals_all_paths():
    random = np.random.default_rng(1)
    for _ in range(100):
        lengths = random.integers(0, 7, random.integers(1, 5))
        scores = random.normal(size=(lengths.sum(), random.integers(1, 4))).astype(np.float32)
        labels, first = languages.best_path(scores, lengths, 0.8), 0
        for n in lengths:
            def value(path, at=first):
                return sum(scores[at + i, x] for i, x in enumerate(path)) - 0.8 * sum(a != b for a, b in itertools.pairwise(path))
            best = max(value(path) for path in itertools.product(range(scores.shape[1]), repeat=int(n)))
            assert abs(value(labels[first:first + n]) - best) < 1e-4
            first += n


def test_languages_are_learned_and_mixed_texts_split(spark):
    english, greek = "the cat and the other thing with that", "και το σπίτι με την θάλασσα"
    docs = documents(spark, [english] * 5).union(documents(spark, [greek] * 5, "el")).union(documents(spark, ["x"], None))
    model = languages.train_languages(docs)
    asked = documents(spark, [*ODD_TEXTS, f"{english} {greek}", greek]).withColumnRenamed("source", "language")
    rows = {r.doc_id: r.language for r in languages.label_languages(asked, model).collect()}
    assert [rows[i].lang for i in range(5)] == ["und"] * 5 and rows[0].score == 0
    mixed = rows[len(ODD_TEXTS)]
    assert [(s.lang, s.words) for s in mixed.spans] == [("en", 8), ("el", 6)] and 0 < mixed.score < 1
    assert rows[len(ODD_TEXTS) + 1].lang == "el"
    untrained = languages.label_languages(asked, languages.train_languages(docs.where("doc_id < 0")))
    assert {r.language.lang for r in untrained.collect()} == {"und"}


def test_signs_are_no_letters(spark):
    model = languages.train_languages(documents(spark, ["some plain words here"]))
    asked = documents(spark, ["½ ²", "x² plain words", "３ ½"])
    assert [r.language.lang for r in languages.label_languages(asked, model).orderBy("doc_id").collect()] == ["und", "en", "und"]


def test_pipeline_keeps_texts_and_own_columns(spark, odd_dir):
    texts = ["some plain words that nobody copied", "...", None, "другие слова"]
    docs = documents(spark, texts, None).withColumnRenamed("source", "Language").withColumn("overlap", languages.F.lit("own"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, odd_dir)
    kept = corpus_pipeline.drop_benchmark_passages(spark, kept, odd_dir)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.Language, r.overlap) for r in kept.collect()) == [(0, "made-up", "own"), (3, "made-up", "own")]


def test_held_out_accuracy(spark, sf001):
    labelled = languages.label_documents_job(spark, sf001).where("held_out").join(
        read_table(spark, sf001, "documents", ["doc_id", "lang"]), "doc_id").collect()
    assert len(labelled) > 200 and sum(r.lang == r.lang_pred for r in labelled) > 0.97 * len(labelled)


def test_relevance_tells_labels_apart(spark, sf001):
    rows = relevance.relevance_job(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q and r.score is not None] for q in (1, 0))
    assert np.mean(np.array(good)[:, None] < np.array(bad)) > 0.9


def test_relevance_of_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS).withColumnRenamed("source", "target")
    rows = {r.doc_id: r for r in relevance.score_relevance(docs, docs.where("doc_id < 0")).collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[0].n_tokens == 0 and rows[0].score is None
    assert rows[11].score == rows[12].score
    assert relevance.score_relevance(docs.where("doc_id < 0"), docs).count() == 0


def test_relevance_counts_every_word_and_pair(spark):
    random = np.random.default_rng(3)
    rare = [f"w{i}" for i in range(70_000)]
    picks = np.concatenate([np.arange(70_000).repeat(2), random.zipf(1.3, 60_000) % 3000])
    texts = [" ".join(rare[i] for i in part) for part in np.array_split(picks, 90)] * 2 + ["", "w1", "w69999 w69999"]
    docs = documents(spark, texts).repartition(3)
    words = [text.split() for text in texts]
    losses = {}
    for side in (True, False):
        own = [w for i, w in enumerate(words) if (i % 3 == 0) == side and w]
        single, pairs = Counter(x for w in own for x in w), Counter(x for w in own for x in itertools.pairwise(["", *w]))
        total = sum(single.values()) + 70_000 / 2
        single_or_start = single | {"": len(own)}
        for i, w in enumerate(words):
            losses[i, side] = -sum(math.log((max(pairs[a, b] - 1, 0) + 50 * (single[b] + 0.5) / total) / (single_or_start.get(a, 0) + 50))
                                   for a, b in itertools.pairwise(["", *w])) / max(len(w), 1)
    rows = relevance.score_relevance(docs, docs.where("doc_id % 3 = 0"), bucket_tokens=20_000).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.n_tokens == len(words[r.doc_id])
        if r.n_tokens:
            assert abs(r.target_loss - losses[r.doc_id, True]) < 1e-5 and abs(r.background_loss - losses[r.doc_id, False]) < 1e-5


def test_nearest_vectors(spark):
    random = np.random.default_rng(2)
    values = random.normal(size=(3000, 12)).round(3)
    values[5:900] = values[5]
    rows = [(i, v) for i, v in enumerate(values.tolist())]
    odd = [(9001, None), (9002, [0.0] * 12), (9003, [None] * 12), (9004, [float("nan")] * 12), (9005, [1.0]), (None, [1.0] * 12)]
    table = nearest.usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    assert table.count() == 3000
    found = {}
    for r in nearest.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
        assert abs(r.score - values[r.query_id] @ values[r.vec_id]) < 1e-9
    hits = 0
    for query, got in found.items():
        scores = (values * values[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20].tolist()
        assert sorted(got) == list(range(1, 21))
        hits += len(set(best) & set(got.values()))
    assert len(found) == 60 and hits >= 0.9 * 60 * 20


def test_repeated_ids_take_one_place(spark):
    values = np.random.default_rng(5).normal(size=(400, 8)).round(2)
    near = (values[0] * 3).tolist()
    rows = [(i, v) for i, v in enumerate(values.tolist())] + [(7, near)] * 41 + [(0, values[0].tolist())] * 3
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = nearest.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    scores = values @ values[0]
    scores[7] = values[0] @ near
    best = [i for i in np.lexsort((np.arange(400), -scores)).tolist() if i != 0][:20]
    got = [r.vec_id for r in found]
    assert [r["rank"] for r in found] == list(range(1, 21)) and got[0] == 7
    assert len(set(got)) == 20 and len(set(got) & set(best)) >= 18


def test_few_vectors_return_all_others(spark):
    table = spark.createDataFrame([(i, [1.0 + i, 2.0]) for i in range(5)], "vec_id long, vector array<double>")
    rows = nearest.nearest_neighbours(table, table).collect()
    assert len(rows) == 20 and all(r.query_id != r.vec_id for r in rows)
    assert nearest.nearest_neighbours(table.where("vec_id < 0"), table).count() == 0


URLS = [None, "", "no scheme", "http://", "https://A.Example.ORG/en/12?x#y", "http://example.org/es/1", "http://notexample.org/es/1",
        "http://www.shop.com/fr/", "http://shop.com/de/a/b", "http://com/fr/x", "ftp://example.org", "http://x.net/?u=http://example.org/es/",
        "http://example.org/en/1", "http://example.org/en/1", "http://org-a.com/de/#f"]


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h) + len(p), len(h), v == "block", h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_url_rules_equal_a_plain_search(spark):
    rules = [*urlrules.RULES, ("example.org", "/en/1", "allow"), ("shop.com", "/", "block")]
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(URLS * 30)], "page_id long, url string")
    table = spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")
    rows = {r.page_id: tuple(r)[1:] for r in urlrules.judge_urls(pages.repartition(4), table).collect()}
    assert rows == {i: plain_verdict(url, rules) for i, url in enumerate(URLS * 30)}
    assert urlrules.judge_urls(pages.where("page_id < 0"), table).count() == 0


def test_pipeline_stages_keep_columns(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        result = corpus_pipeline.materialize(stage(spark, docs, odd_dir), "stage")
        assert result.count() > 0
        if name != "packing":
            assert result.columns == docs.columns and result.count() <= docs.count()
        docs = result
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0


def test_pipeline_stages_take_empty_tables(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0
