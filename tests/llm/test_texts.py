"""Fingerprints, packing, BPE and page text on worked cases."""

import base64
import os
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from farelane.llm import queries
from farelane.llm.byte_pairs import Merges, decode_ids, encode_texts, read_ranks, split_words
from farelane.llm.fingerprints import changed_paragraphs, fingerprint, fingerprint_documents, likeness
from farelane.llm.main_text import extract_main_text, main_text
from farelane.llm.packing import length_buckets, pack_batches
from tests.llm.rows import documents, odd_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_fingerprints_locate_edits():
    old = [f"Paragraph {i} speaks of its own matter. Number {i * 7} comes up in it." for i in range(40)]
    new = [*old[:20], "A wholly different thing stands here now.", *old[21:]]
    a, b = fingerprint("\n".join(old)), fingerprint("\n".join(new))
    assert a == fingerprint("\n".join(old)) and a[:32] != b[:32]
    assert changed_paragraphs(a, b) == [20] and changed_paragraphs(a, a) == []
    assert 0.9 < likeness(a, b) < 1 and likeness(a, fingerprint("nothing alike")) < 0.05
    assert fingerprint(None) == fingerprint("") != fingerprint("\n")


def test_fingerprints_of_odd_rows(spark):
    docs = odd_documents(spark)
    rows = fingerprint_documents(docs).collect()
    by_text = {}
    for r in rows:
        by_text.setdefault(r.text or "", set()).add(r.fingerprint)
    assert len(rows) == docs.count() and all(len(x) == 1 for x in by_text.values())


def padding(bounds, lengths, counts):
    return sum((min(b for b in bounds if b >= n) - n) * c for n, c in zip(lengths, counts))


def test_buckets_are_optimal():
    rng = np.random.default_rng(2)
    for buckets in (1, 2, 3, 4):
        lengths, counts = rng.choice(50, 9, replace=False) + 1, rng.integers(1, 20, 9)
        best = min(padding([*some, max(lengths)], lengths, counts)
                   for some in combinations(lengths.tolist(), buckets - 1))
        found = length_buckets(lengths, counts, buckets)
        assert len(found) <= buckets and padding(found, lengths, counts) == best
    assert length_buckets(np.array([]), np.array([]), 4) == []


def test_batches_hold_whole_texts(spark, sf_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = queries.packed_batches(spark, sf_dir).collect()
    joined, sizes = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.part)):
        joined[r.doc_id] = joined.get(r.doc_id, "") + r.text
        sizes.setdefault(r.width, {}).setdefault(r.batch, []).append(r.length)
        assert r.length <= r.width
    assert joined == {doc: text for doc, text in texts.items() if text.strip()}
    for width, batches in sizes.items():
        full = max(1, 65_536 // width)
        assert sorted(map(len, batches.values()))[1:] == [full] * (len(batches) - 1)


def test_packing_odd_rows(spark):
    rows = pack_batches(odd_documents(spark), max_length=4096).collect()
    assert sum(r.doc_id == 4 for r in rows) == 2 and sum(r.length for r in rows if r.doc_id == 6) == 30_000
    assert pack_batches(documents(spark, [])).count() == pack_batches(documents(spark, [(1, None)])).count() == 0


@pytest.fixture(scope="module")
def vocabulary(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return read_ranks(spark, path), tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_match_the_published_encoder(spark, sf_dir, vocabulary):
    pieces, known = vocabulary
    merges = Merges(pieces)
    for text in ("", "a" * 999, "=" * 77 + "ab" * 50, "it's  3 　x\x1c \x85y\n\n z", "\U0001f600é漢字" * 9,
                 "<|endoftext|>"):
        assert [i for ids in merges.encode([w.encode() for w in split_words(text)]) for i in ids] == \
            known.encode_ordinary(text)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").unionByName(odd_documents(spark), True)
    rows = encode_texts(docs, pieces).select("text", "ids").withColumn("back", decode_ids("ids", pieces)).collect()
    for r in rows:
        assert r.ids == known.encode_ordinary(r.text or "") and r.back.decode() == (r.text or "")


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><a href=/>Home</a> The site's own name</header><nav><ul><li><a href=1>One</a><li><a href=2>Two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site, as all sites do, and you can agree to that here.</div>
<div id=page><div class=content><h1>The  title</h1><p>First &amp; long paragraph, <b>with markup</b> in the
middle of it, and <a href=x>a link</a>.<p>Second&nbsp;paragraph<br>goes on.<ul><li>Item one<li>Item two</ul>
<form><input name=q><button>Search</button></form></div><aside>Read more elsewhere</aside>
<section id="comments"><p>A reader says that this is a rather long comment about nothing at all.</section></div>
<footer>&copy; nobody</footer></body></html>"""


def test_page_without_furniture():
    expected = ("The title\nFirst & long paragraph, with markup in the middle of it, and a link.\n"
                "Second paragraph goes on.\nItem one\nItem two")
    assert main_text(PAGE) == expected
    assert main_text(PAGE.replace("<div class=content>", "<article>")) == expected


def test_thin_parts_of_an_article_stay():
    long, short = "A long paragraph. " * 22, "A short paragraph. " * 8
    links = "<div><a href=1>Some other page</a> <a href=2>Yet another page</a></div>"
    page = (f"<body>{links}<p>It opens.</p><div><section>{f'<p>{long}</p>' * 10}</section>"
            f"<section>{f'<p>{short}</p>' * 10}</section></div><div><p>It closes.</p>{links}</div></body>")
    assert main_text(page).split("\n") == ["It opens.", *[long.strip()] * 10, *[short.strip()] * 10, "It closes."]


def test_names_of_layouts_and_titles_are_no_furniture():
    text = "<p>What the article says, in a sentence or two.</p>" * 9
    parts = (f'<h2 id="related-work">Related work</h2>{text}<section id="discussion"><h3 id="share-prices">Share prices'
             f'</h3>{text}</section><div class="share-buttons">Share this</div>')
    aside = '<div class="sidebar">Popular today</div><div id="comments"><p>A remark, and a long one.</p></div>'
    for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
        for name in ("layout has-sidebar", "sidebar", "page", "widget"):
            lines = main_text(f'<body><div class="{name}">{start}{parts}{end}{aside}</div></body>').split("\n")
            assert len(lines) == 20 and lines[0] == "Related work" and lines[10] == "Share prices"
    remarks = "<article><p>A reader's remark, longer than the text.</p></article>" * 30
    page = f'<div><p>A short text.</p></div><div class="cookie-banner">{text}</div><div class="comments">{remarks}</div>'
    assert main_text(page) == "A short text."


def test_odd_pages(spark):
    pages = [None, "", "plain text", "<p>open <b>tags", "</div></p>", "<nav>only</nav>", "<!-- x", "<" * 500, "<div>" * 3000 + "deep"]
    df = spark.createDataFrame([(i, "u", h, "old") for i, h in enumerate(pages)], "page_id int, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 4, 5, 8)] == ["", "", "plain text", "open tags", "", "", "deep"]
    assert extract_main_text(df.limit(0)).count() == 0
