"""The hash tree over a table, against one built by hand."""

from hashlib import sha256

from farelane.llm.manifest import SPAN, dataset_manifest, fold_proof
from tests.llm.rows import documents, odd_documents

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[at:at + 3]) for at in range(0, len(nodes), 3)]
    return nodes[0]


def roots(rows):
    """The root of each source, and the root over them."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id, leaf(r))):
        groups.setdefault(row.source, []).append(leaf(row))
    subroots = {source: top(nodes) for source, nodes in groups.items()}
    order = sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))
    return subroots, top([subroots[s] for s in order])


def check(docs):
    rows = docs.collect()
    found = dataset_manifest(docs).collect()
    subroots, root = roots(rows)
    assert sorted((r.doc_id is not None, r.doc_id, r.leaf) for r in found) == \
        sorted((r.doc_id is not None, r.doc_id, leaf(r)) for r in rows)
    assert {r.root for r in found} == {r.folded_root for r in found} == {root}
    assert {r.subroot for r in found} == set(subroots.values())
    assert all(fold_proof(r.leaf, r.proof) == root for r in found)


def test_tree_equals_one_built_by_hand(spark, sf_dir):
    check(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def test_sources_beyond_one_task_and_lone_rows(spark):
    many = spark.range(2 * SPAN + 5).selectExpr(
        "id AS doc_id", "'t' || id AS text", "CAST(NULL AS string) AS lang",
        "CASE WHEN id = 7 THEN NULL WHEN id = 8 THEN 'é' ELSE 'large' END AS source", "id AS n_chars")
    check(many)


def test_changes_are_found(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(20)]).selectExpr(
        "*", "CASE WHEN doc_id % 4 = 0 THEN text || '!' ELSE text END AS text_read")
    rows = dataset_manifest(docs, found={"text": "text_read"}).collect()
    assert {r.doc_id for r in rows if r.folded_root != r.root} == set(range(0, 20, 4))


def test_odd_rows(spark):
    check(odd_documents(spark))
    assert dataset_manifest(documents(spark, [])).count() == 0
