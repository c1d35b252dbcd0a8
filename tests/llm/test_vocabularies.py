"""Encoding by published vocabularies, compared with their own libraries."""

import os
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from farelane.llm import chunk_reuse, queries
from farelane.llm.alignment import align_tokens, count_links
from farelane.llm.vocabularies import (
    ByteLevelVocabulary,
    SentencePieceVocabulary,
    WordVocabulary,
    byte_letters,
    read_bytes,
)
from tests.llm.rows import documents, odd_documents

TEXTS = ["<|endoftext|> and <s> <0x41>", "two  blanks   and one behind ", "  blanks first", "\ttab\nline\r\n", "it's", "\x00",
         "\U0001f600é漢字 ́x", "▁ is a letter here", "x" * 3000, " ", "İstanbul ΣΑΣ"]


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def pair(spark):
    return (ByteLevelVocabulary(read_bytes(spark, vocabulary_path("byte_bpe_50k.json"))),
            SentencePieceVocabulary(read_bytes(spark, vocabulary_path("piece_bpe_32k.model"))))


@pytest.fixture(scope="module")
def words(spark):
    return WordVocabulary(read_bytes(spark, vocabulary_path("word_bpe_49k.json")))


def odd_texts(spark):
    return documents(spark, list(enumerate(TEXTS, 100))).unionByName(odd_documents(spark), True)


def tokens_of(text):
    """Ids and bytes by both libraries, or nothing where a text isn't given back."""
    first = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    letters = byte_letters()

    def tokens(text):
        a = [(i, bytes(letters[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        whole = (" " + text).encode()
        return (a, b) if text and all(b"".join(x for _, x in side) == whole for side in (a, b)) else ([], [])

    return tokens(text)


def spans(tokens):
    at = 0
    for i, data in tokens:
        yield i, at, at + len(data)
        at += len(data)


def expected_alignment(text):
    a, b = (list(spans(side)) for side in tokens_of(text or ""))
    ends = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = ["|".join(",".join(str(i) for i, _, end in side if start < end <= stop) for side in (a, b))
              for start, stop in zip([0, *ends], ends)]
    links = [(i, j) for i, _, x in a for j, _, y in b if x == y]
    overlaps = sum(x < stop and start < y for _, x, y in a for _, start, stop in b)
    return len(a), len(b), len(groups), ";".join(groups), links, overlaps


def test_alignment_equals_all_pairs_of_tokens(spark, small_dir, pair):
    docs = odd_texts(spark).where("length(text) < 5000 OR text IS NULL").unionByName(
        spark.read.parquet(f"{small_dir}/documents.parquet").where("n_chars < 800").limit(40), True)
    wanted = [expected_alignment(r.text) for r in docs.collect()]
    counts = Counter(link for *_, links, _ in wanted for link in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    rows = count_links(align_tokens(docs, *pair).selectExpr("*", "1 AS part", "2 AS row")).collect()
    assert Counter((r.n_a, r.n_b, r.n_groups, r.groups, r.n_overlaps, r.count_sum, r.n_best) for r in rows) == Counter(
        (*x[:4], x[5], sum(counts[link] for link in x[4]), sum(counts[link] == best[link[1]] for link in x[4]))
        for x in wanted)


def test_alignment_of_long_and_no_texts(spark, pair):
    rows = {r.doc_id: r for r in align_tokens(odd_documents(spark), *pair).collect()}
    assert rows[1].n_a == rows[2].n_a == 0 and rows[1].groups == "" and rows[6].n_groups >= 30_000
    assert count_links(align_tokens(documents(spark, []), *pair)).count() == 0


def test_ids_equal_the_library(spark, sf_dir, words):
    library = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    docs = odd_texts(spark).unionByName(spark.read.parquet(f"{sf_dir}/documents.parquet"), True)
    rows = (chunk_reuse.encode_shared(docs, words).select("text", "ids")
            .withColumn("decoded", chunk_reuse.decode_tokens("ids", words)).collect())
    assert len(rows) == docs.count()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)
    assert chunk_reuse.encode_shared(docs.limit(0), words).count() == 0


def threads_started(content, kind=WordVocabulary):
    vocabulary = kind(content)
    before = len(os.listdir("/proc/self/task"))
    vocabulary.ids([" ".join(f"word{i}" for i in range(5000))])
    return len(os.listdir("/proc/self/task")) - before


def test_encoding_words_starts_no_threads():
    # In a process of its own, since threads once started stay.
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as process:
        assert process.submit(threads_started, Path(vocabulary_path("word_bpe_49k.json")).read_bytes()).result() == 0


def test_encoding_byte_level_words_starts_no_threads():
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as process:
        content = Path(vocabulary_path("byte_bpe_50k.json")).read_bytes()
        assert process.submit(threads_started, content, ByteLevelVocabulary).result() == 0


def test_copies_share_chunks_wherever_they_start(spark, sf_dir, words):
    texts = [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").where("n_chars > 8000").limit(2).collect()]
    known, moved = ({key for key, *_ in chunk_reuse.shared_chunks(text)} for text in (texts[0], "More words. " + texts[0]))
    assert len(known & moved) >= len(known) - 1 > 3
    assert not known & {key for key, *_ in chunk_reuse.shared_chunks(texts[1])}


def test_corpus_queries_return_a_row_for_each_document(spark, small_dir):
    n = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    for query in (queries.tokenizer_alignment, queries.documents_encoded_by_chunks):
        rows = query(spark, small_dir).collect()
        assert len({r.doc_id for r in rows}) == len(rows) == n
