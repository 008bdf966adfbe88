"""Near-duplicate groups, the dataset manifest and the filter audit, against plain versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from leadflow.llm import filter_audit, manifest, minhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, fails int, tree string"
ODD_TEXTS = [None, "", " \n\t ", "one", "ONE", "two words", "two  words", "a b\x1cc", "é🙂 Ünï　漢字 漢字", "a b a b a b", "x" * 100_000,
             "word " * 20_000, "Same Words Again", "same words again", "same words again"]


def words(r: random.Random, n: int) -> list[str]:
    return ["".join(r.choices("aeioulnrst", k=r.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, t, "en" if k % 4 else None, f"s{k % 3}" if k % 3 else None, k, "x", 7, "t") for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, (None,) * 8, (None,) * 8, rows[4], rows[4], (2**60 + 1, "far", "", "", None, None, None, None)], SCHEMA)


def plain_sets(texts):
    for text in texts:
        w = (text or "").encode().lower().split()
        yield {b" ".join(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()


def plain_groups(docs: list[tuple[int, str]], percent: int) -> dict[int, int]:
    sets = dict(zip([k for k, _ in docs], plain_sets(t for _, t in docs)))
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if g == old else g for k, g in group.items()}
    return group


def near_copies(seed: int) -> list[tuple[int, str]]:
    """Chains of texts in which neighbours link and distant ones don't, texts that share long passages, and plain copies."""
    r, texts = random.Random(seed), []
    shared = words(r, 60)
    for _ in range(12):
        text = words(r, r.randint(20, 150))
        for _ in range(r.randint(1, 12)):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(r.randint(0, 3)):
                text[r.randrange(len(text))] = words(r, 1)[0]
    texts += [" ".join(shared + words(r, r.randint(5, 60))) for _ in range(60)]
    template = words(r, 90)
    for _ in range(150):  # one group's core, and edited texts around it that link with few or none
        text = list(template)
        for _ in range(r.randint(0, 12)):
            text[r.randrange(len(text))] = words(r, 1)[0]
        texts.append(" ".join(text))
    r.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_comparing_all_pairs(spark):
    docs = near_copies(3)
    got = minhash.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_groups(docs, 85)
    assert {r["doc_id"]: r["n_shingles"] for r in got} == dict(zip(range(len(docs)), map(len, plain_sets(t for _, t in docs))))


def test_groups_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", 4)
    docs = near_copies(4)
    got = minhash.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), 80).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_groups(docs, 80)


def test_estimate_is_close(spark):
    r = random.Random(5)
    text = words(r, 600)
    pairs = [(" ".join(text), " ".join(text[:600 - n] + words(r, n))) for n in (0, 20, 60, 200, 600)]
    sets = [[minhash.shingle_set(t) for t in pair] for pair in pairs]
    table = spark.createDataFrame([[minhash.signature(s)[1].tolist() for s in pair] for pair in sets], "a array<long>, b array<long>")
    got = [r[0] for r in table.select(minhash.estimated_similarity("a", "b")).collect()]
    true = [len(set(a.tolist()) & set(b.tolist())) / len(set(a.tolist()) | set(b.tolist())) for a, b in sets]
    assert got == pytest.approx(true, abs=0.15) and got[0] == 1


def test_groups_of_odd_rows(spark, odd_docs):
    got = [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in minhash.near_duplicate_groups(odd_docs).collect()]
    assert len(got) == odd_docs.count()
    by_id = {k: (n, c) for k, n, c in got}
    assert by_id[0] == (0, 0) and by_id[1] == (0, 1) and by_id[2] == (0, 2) and by_id[None] == (0, None)
    assert by_id[4] == (1, 3) and by_id[6] == (1, 5) and by_id[14] == by_id[13] == (1, 12) and by_id[2**60 + 1] == (1, 2**60 + 1)
    assert minhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's proof."""
    proofs, where = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for k, at in enumerate(where):
            proofs[k] += [leaves[at ^ 1]] if (at ^ 1) < len(leaves) else []
            where[k] = at // 2
        leaves = [H(*leaves[k:k + 2]) for k in range(0, len(leaves), 2)]
    return leaves[0], proofs


@pytest.mark.parametrize("height", [1, 2, 12])
def test_manifest_equals_plain_trees(spark, height):
    r = random.Random(height)
    langs = [None, "", "de", "en", "é", "zz"]
    docs = [(k, r.choice(["a", None, "4:x"]), r.choice(langs[:3] + ["en"] * 4) if k else "zz", k % 5 or None, f"text é{k}") for k in range(77)]
    r.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string").repartition(6)
    altered = F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    got = {x["doc_id"]: x for x in manifest.verify_documents(table, {"n_chars": altered}, height).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {d[0]: H(*map(field, d)) for d in docs}
    groups = {g: sorted(d[0] for d in docs if d[2] == g) for g in langs if any(d[2] == g for d in docs)}
    trees = {g: plain_tree([leaf[k] for k in ids]) for g, ids in groups.items()}
    root, above = plain_tree([t[0] for t in trees.values()])
    assert len(got) == len(docs)
    for (g, ids), higher in zip(groups.items(), above):
        for k, proof in zip(ids, trees[g][1]):
            assert (got[k]["leaf"], got[k]["subroot"], got[k]["root"]) == (leaf[k], trees[g][0], root)
            assert got[k]["proof_sha256"] == H(*proof, *higher)
    for d in docs:
        assert got[d[0]]["verified"] == (d[0] % 3 != 0 or d[3] is None) == (got[d[0]]["folded_root"] == root)


def test_manifest_of_odd_rows(spark, odd_docs):
    got = manifest.verify_documents(odd_docs)
    again = manifest.verify_documents(odd_docs.repartition(7))
    rows = got.collect()
    assert len(rows) == odd_docs.count() and all(r["verified"] for r in rows)
    assert {r["root"] for r in rows} == {r["root"] for r in again.collect()}
    assert {2**60 + 1, None} < {r["doc_id"] for r in rows}
    assert manifest.verify_documents(odd_docs.limit(0)).count() == 0


def plain_failures(docs: list[tuple]) -> dict[str, set[int]]:
    """By filter, the places of the rows that fail it."""
    fails = {f: set() for f in "ABCDE"}
    for k, (doc_id, _, text) in enumerate(docs):
        text = text or ""
        w = text.encode().split()
        checks = (len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
                  any(c in "#$%&*|" for c in text), any(i is not None and doc_id is not None and i < doc_id and (t or "") == text
                                                      for i, _, t in docs))
        for f, failed in zip("ABCDE", checks):
            if failed:
                fails[f].add(k)
    return fails


def test_audit_equals_running_every_order(spark):
    r, docs = random.Random(1), []
    for k in range(90):
        w = words(r, r.choice([20, 220])) if r.random() < 0.7 else ["ab"] * 250
        text = " ".join(w) + r.choice(["", "", " #", " " + "AB" * 30])
        docs.append((k, r.choice(["web", "books", None, ""]), r.choice([text, text, docs[0][2] if docs else text, None])))
    docs += [docs[3], (None, "web", docs[0][2])]
    labels = [(k, r.choice([0, 1, None]), r.choice([0, 1])) for k in range(0, 90, 2)] + [(4, 1, 1), (None, 1, 1), (500, 1, 1)]
    got = filter_audit.audit_filters(spark.createDataFrame(docs, "doc_id long, source string, text string"),
                                     spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    got = {(x["part"], x["filter_order"], x["step"]): tuple(x)[3:] for x in got}
    good, toxic = ({i for i, *v in labels if i is not None and v[k] == 1} for k in (0, 1))
    fails = plain_failures(docs)
    parts = {d[1] or "" for d in docs}
    assert len(got) == 600 * len(parts)
    for part in parts:
        rows = {k for k, d in enumerate(docs) if (d[1] or "") == part}
        expected, shapley = {}, dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(rows)
            for step, f in enumerate(order, 1):
                out = left & fails[f]
                only = rows & fails[f] - set().union(*(fails[g] for g in "ABCDE" if g != f))
                gone = len((rows - left) & fails[f])
                left -= out
                shapley[f] += len(out)
                expected[order, step] = (len(left), len(out), gone, len(only), sum(docs[k][0] in good for k in out),
                                         sum(docs[k][0] in toxic for k in out))
        for (order, step), row in expected.items():
            assert got[part, order, step] == (*row, shapley[order[step - 1]])


def test_audit_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int, text string")
    got = filter_audit.audit_filters(odd_docs, labels).where("filter_order = 'ABCDE' and step = 1").collect()
    assert sum(r["kept"] + r["removed"] for r in got) == odd_docs.count()
    assert filter_audit.audit_filters(odd_docs.limit(0), labels).count() == 0
