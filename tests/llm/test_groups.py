"""Fingerprint groups, spelling variants and hard negatives against brute force."""

import random

import numpy as np
import xxhash

from tallyflow.llm import fingerprints, negatives, spellings
from tests.llm.rows import ODD_TEXTS, documents, phrases


def smallest_reachable(nodes, near):
    """The smallest node that links reach from each node, by repeated search."""
    component = {}
    for node in sorted(nodes):
        stack = [] if node in component else [node]
        while stack:
            at = stack.pop()
            if at not in component:
                component[at] = node
                stack += [x for x in nodes if x not in component and near(at, x)]
    return component


def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_equal_brute_force(spark):
    choose, texts = random.Random(5), [*ODD_TEXTS, *phrases(4, ["a", "B", "cc", "É"], 150, 6)]
    for long in phrases(6, [f"w{i}" for i in range(400)], 40, 900):
        words = long.split()
        texts += [" ".join("changed" if choose.random() < 0.004 else w for w in words) for _ in range(4)]
    docs = documents(spark, texts).withColumnRenamed("source", "fingerprint")
    rows = {r.doc_id: r for r in fingerprints.fingerprint_groups(docs.repartition(5)).collect()}
    prints = [plain_fingerprint(text, 3) for text in texts]
    groups = smallest_reachable(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {i: (f"{x:016x}", groups[i]) for i, x in enumerate(prints)}
    assert len(set(groups.values())) < len(set(prints))


def test_fingerprints_at_every_small_distance_meet(spark):
    choose = random.Random(8)
    base = [choose.getrandbits(64) for _ in range(60)]
    prints = {x ^ sum(1 << bit for bit in choose.sample(range(64), choose.randint(0, 4))) for x in base for _ in range(12)} | {0, 1, 1 << 63}
    signed = {x: int(np.uint64(x).astype(np.int64)) for x in prints}
    table = spark.createDataFrame([(x,) for x in signed.values()], "fingerprint long")
    for distance in (0, 1, 2):
        found = {frozenset(r) for r in fingerprints.linked_fingerprints(table, distance).collect()}
        assert found == {frozenset((signed[a], signed[b])) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance}


def test_fingerprints_of_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two"), (7, "one two"), (7, "one two"), (None, "three"), (9, "other")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.component_id or 0) for r in fingerprints.fingerprint_groups(docs).collect())
    assert rows == [(0, 0), (0, 7), (7, 7), (7, 7), (9, 9)]
    assert fingerprints.fingerprint_groups(docs.where("doc_id < 0")).count() == 0


def plain_negatives(rows, anchors):
    """Hard negatives by sorting all scores; rows maps ids to (label, vector)."""
    found = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i, at == label)
                        for i, (at, other) in rows.items() if i != anchor)
        for p, positive, _ in [x for x in scored if x[2]][:5]:
            fitting = [(n, i) for n, i, same in scored if not same and -30 * p <= -100 * n <= -90 * p][:10]
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "PART_ROWS", 300)
    random = np.random.default_rng(4)
    values = (random.normal(size=(900, 6)) + 0.5).round(2)
    values[100:300], values[300:310] = values[100], 0
    labels = np.where(np.arange(900) < 400, 0, random.integers(0, 4, 900))
    rows = [(i, int(label), value) for i, (label, value) in enumerate(zip(labels, values.tolist(), strict=True))]
    odd = [(901, None, [1.0] * 6), (902, 1, None), (903, 1, [float("nan")] * 6), (904, 1, [1.0]), (None, 1, [1.0] * 6), (905, 1, [None] * 6)]
    table = spark.createDataFrame(rows + odd + rows[:50], "vec_id long, label int, embedding array<double>").withColumn("part", negatives.F.lit("own"))
    for scale in (256, 10_000_000):
        vectors = negatives.scaled_vectors(table, scale)
        plain = {r.vec_id: (r.label, r.vector) for r in vectors.collect()}
        assert len(plain) == 900 and plain[5][1] == [int(np.floor(scale * x)) for x in rows[5][2]]
        found = [tuple(r) for r in negatives.hard_negatives(vectors, vectors.where("vec_id % 20 = 0")).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_negatives(plain, range(0, 900, 20))
    assert negatives.hard_negatives(vectors.where("vec_id < 0"), vectors).count() == 0
    assert negatives.hard_negatives(vectors, vectors.where("vec_id < 0")).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_forms_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spellings, "CELL_WORDS", 8)
    monkeypatch.setattr(spellings, "CELL_SAMPLE", 2)
    choose = random.Random(7)
    words = {"".join(choose.choices("abcé", k=choose.randint(3, 9))) for _ in range(700)} | {"x" * 3000, "x" * 2999 + "y", "aaaa", "aaab"}
    counted = {word: int(10 ** choose.uniform(0.3, 4)) for word in sorted(words)} | {"aaaa": 50, "aaab": 50}
    table = spark.createDataFrame([*counted.items(), (None, 5)], "word string, n long").withColumn("kind", spellings.F.lit(1))
    near = {a: [b for b in counted if one_edit(a, b)] for a in counted}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counted[x], x), default=None)
        forms[word] = best if best and counted[best] >= 10 * counted[word] else None
    rows = spellings.spelling_forms(table).collect()
    assert len(rows) == len(counted)
    for r in rows:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert (r.form, r.root, r.n_near, r.form_n) == (forms[r.word], root, len(near[r.word]), counted.get(forms[r.word]))
    assert any(r.root != r.form for r in rows if r.form)
    assert spellings.spelling_forms(table.where("n < 0")).count() == 0


def test_words_are_counted(spark):
    texts = ["Letters LETTERS, letters2letters", "éÉtudesÉ short étudesx", "letter's", *ODD_TEXTS]
    rows = {tuple(r) for r in spellings.count_words(documents(spark, texts), shortest=6).collect()}
    assert rows == {("letters", 4)}
    assert ("x" * 20000, 1) in {tuple(r) for r in spellings.count_words(documents(spark, texts), least=1).collect()}
