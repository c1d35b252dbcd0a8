"""Near-duplicate documents and vectors against all pairs."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from farelane.llm import near_duplicates as nd
from farelane.llm import near_vectors as nv
from farelane.llm import queries
from farelane.llm.common import Scratch, connected_components
from tests.llm.rows import documents, odd_documents


def components(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def similar(texts, percent):
    sets = {}
    for doc, text in texts.items():
        words = (text or "").encode().lower().split()
        n = min(5, len(words))
        sets[doc] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()
    holders, common = defaultdict(list), Counter()
    for doc, shingles in sets.items():
        for x in shingles:
            holders[x].append(doc)
    for docs in holders.values():
        common.update((a, b) for i, a in enumerate(docs) for b in docs[i + 1:])
    return sets, [(a, b) for (a, b), n in common.items()
                  if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (60, 50)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, Scratch(spark, "test")).collect()}
    expected = components({n for link in links for n in link}, links)
    assert got == {n: c for n, c in expected.items()}


def test_documents_match_all_pairs(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    sets, links = similar(texts, 85)
    expected = components(texts, links)
    rows = queries.near_duplicate_documents(spark, sf_dir).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (d, len(sets[d]), c, d == c) for d, c in expected.items()}
    assert any(not r.kept for r in rows)


@pytest.mark.parametrize("block_rows", [nd.BLOCK_ROWS, 20])
def test_large_group_with_distant_members(spark, monkeypatch, block_rows):
    monkeypatch.setattr(nd, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for doc in range(300):
        words = list(base)
        for at in rng.choice(120, rng.integers(0, 6), replace=False):
            words[at] = f"x{rng.integers(0, 4)}"
        texts[doc] = " ".join(words)
    _, links = similar(texts, 85)
    rows = nd.near_duplicates(documents(spark, list(texts.items())), percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(texts, links)


def test_links_of_a_block_join_what_all_links_join():
    rng = np.random.default_rng(5)
    sets = [np.unique(np.concatenate([np.arange(40), rng.integers(40, 60, rng.integers(1, 14))])) for _ in range(60)]
    similar_pairs = [(i, j) for i in range(60) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j]))
                     >= 85 * len(np.union1d(sets[i], sets[j]))]
    groups = [bytes([i // 2]) for i in range(60)]
    same = [(i, i + 1) for i in range(0, 60, 2)]
    for first in (np.ones(60, bool), np.arange(60) < 12, np.arange(60) < 50):
        found = nd.joining_links(sets, groups, first, 85)
        allowed = [(i, j) for i, j in similar_pairs if first.all() or first[i] != first[j]]
        assert {tuple(sorted(link)) for link in found} <= {tuple(sorted(link)) for link in allowed}
        assert components(range(60), found + same) == components(range(60), allowed + same)
        assert 0 < len(found) < 30


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (3, 40, 3000):
        pool = rng.integers(0, 2**63, 3 * size).astype(np.uint64)
        a, b = np.unique(pool[:2 * size]), np.unique(pool[size:])
        sketch = nd.fast_sketches([a, b, np.empty(0, np.uint64)])
        assert abs((sketch[0] == sketch[1]).mean() - 1 / 3) < 0.12
        assert (sketch[:2] != 2**64 - 1).all()


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = nd.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.component_id == r.doc_id for r in rows if not r.n_shingles)
    assert sorted(r.component_id for r in rows if r.n_shingles == 4) == [5, 5]
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.collect())["one"] == 1
    assert nd.near_duplicates(docs.limit(0)).count() == nd.drop_near_duplicates(docs.limit(0)).count() == 0


def all_links(rows, threshold=0.93):
    by_label, n, links = defaultdict(list), Counter(), []
    for r in rows:
        v = r.embedding
        if r.label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            by_label[r.label].append((r.vec_id, np.array(v, float) / np.linalg.norm(np.array(v, float))))
    for group in by_label.values():
        close = np.stack([v for _, v in group]) @ np.stack([v for _, v in group]).T >= threshold
        for i, j in zip(*np.nonzero(np.triu(close, 1))):
            links.append((group[i][0], group[j][0]))
            n.update(links[-1])
    return n, links


@pytest.mark.parametrize("cell_rows", [500, 12])
def test_vectors_match_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(nv, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(nv, "BLOCK", 40)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 32))
    vectors = [centres[i % 60] + rng.standard_normal(32) * rng.choice([0, 0.1, 0.25, 0.4]) for i in range(1200)]
    df = spark.createDataFrame([(i, v.tolist(), i % 3) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<float>, label int")
    n, links = all_links(df.collect())
    groups = components(range(1200), links)
    got = nv.near_vectors(df).collect()
    found = sum(r.n_links for r in got)
    assert links and len(got) == 1200 and 0.999 * 2 * len(links) <= found <= 2 * len(links)
    assert sum(r.component_id != groups[r.vec_id] for r in got) <= 2


def test_stored_vectors(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()
    n, _ = all_links(rows)
    got = queries.near_duplicate_vectors(spark, sf_dir).collect()
    assert {r.vec_id: r.n_links for r in got} == {r.vec_id: n[r.vec_id] for r in rows}


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [0.0, 0.0], 1), (5, None, 1),
            (6, [1.0, None], 1), (7, [1.0, float("nan")], 1), (8, [1.0, 0.0], None), (9, [1.0, 0.0], 1),
            (10, [1.0, 0.0, 0.0], 1), (11, [], 1), (None, [5.0, 0.1], 1), (12, [float("inf"), 1.0], 1)]
    df = spark.createDataFrame([(*r, 0, "x") for r in rows],
                               "vec_id long, embedding array<float>, label int, id int, cell string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in nv.near_vectors(df).collect()}
    assert got == {i: (0, i) for i in range(3, 13)} | {1: (3, 1), 2: (3, 1), 9: (3, 1), None: (3, 1)}
    assert nv.near_vectors(df.limit(0)).count() == 0
