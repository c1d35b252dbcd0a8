"""Line and passage deduplication against brute force."""

from hashlib import sha256

from farelane.llm import queries
from farelane.llm.repeated_lines import drop_repeated_lines
from farelane.llm.repeated_passages import drop_repeated_passages, sentences
from tests.llm.rows import documents, odd_documents

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def test_lines_match_brute_force(spark, sf_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    holders = {}
    for doc, text in texts.items():
        for line in text.split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc)
    gone = 0
    for r in queries.without_repeated_lines(spark, sf_dir).collect():
        lines = texts[r.doc_id].split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == r.doc_id]
        gone += len(lines) - len(kept)
        assert (r.n_lines, r.n_dropped) == (len(lines), len(lines) - len(kept))
        assert r.kept_sha256 == sha256("\n".join(kept).encode()).hexdigest()
    assert gone


def test_line_keys_and_repeats_in_one_document(spark):
    docs = documents(spark, [(2, "SAME line of text\nown\nsame LINE of text "), (1, "\tsame line of text\r"),
                             (3, "within here\nwithin here"), (4, "ÉCOLE line one"), (5, "école line one")])
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {1: "\tsame line of text\r", 2: "own", 3: "within here\nwithin here",
                   4: "ÉCOLE line one", 5: "école line one"}


def test_sentences_join_to_the_text():
    for text in ("", "a", "One. Two!  Three?\n\nFour 3.5 five", "word, " * 200 + ". end", "\n\n"):
        assert "".join(sentences(text)) == text


def test_repeated_passage_stays_once(spark):
    passage = "Three grey boats left early. They came back with nothing at all. Nobody asked them why. It rained. "
    docs = documents(spark, [(7, "Own start here. " + passage + "Own end."), (3, "First words. " + passage),
                             (9, passage + passage), (11, "Nothing shared. Not one thing. All of it new and my own.")])
    got = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert got[3] == "First words. " + passage and got[7] == "Own start here. Own end." and got[9] == ""
    assert got[11].startswith("Nothing shared")


def test_repeats_of_fewer_than_three_sentences(spark):
    one = "The old grey boat with the two tall masts left the harbour very early on that cold and windy morning. "
    two = "Nobody at the harbour knew when the grey boats would return. They had taken neither food nor water with them. "
    han = "灰色的船一早就离开了港口。没有人知道它们什么时候回来。他们既没有带食物也没有带水。"
    thai = "เรือสีเทาออกจากท่าเรือแต่เช้า\nไม่มีใครรู้ว่าพวกเขาจะกลับมาเมื่อไร\nพวกเขาไม่ได้นำอาหารหรือน้ำไปด้วย\n"
    names = "".join(f"{name}\n" for name in "ash beech birch cedar elm fir hazel larch lime maple oak pear pine plum poplar rowan spruce "
                    "sycamore walnut whitebeam willow yew".split())
    for passage in (one, two, han, thai, names):
        docs = documents(spark, [(1, "Here it starts. " + passage + "One end."), (2, "Elsewhere. " + passage + "Other end.")])
        got = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
        assert got == {1: "Here it starts. " + passage + "One end.", 2: "Elsewhere. Other end."}


def test_repeat_inside_longer_sentences(spark):
    shared = ("boats that had left the harbour before sunrise came back without fish because the wind had turned and "
              "torn most of their nets while the men were still pulling them in and nobody on the pier could say when "
              "they would be able to go out again or who was going to pay for new ropes and sails this winter")
    docs = documents(spark, [(1, f"We heard that {shared} from a man."), (2, f"As the paper has it {shared} or so.")])
    got = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert got[1] == f"We heard that {shared} from a man." and len(got[2]) < len(shared) / 2
    assert got[2].startswith("As the paper has it") and got[2].endswith("or so.")


def test_clean_documents_stay_whole(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = queries.without_repeated_passages(spark, sf_dir).collect()
    assert sum(r.text == texts[r.doc_id] for r in rows) > 0.6 * len(rows)
    assert any(r.n_removed for r in rows)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    for drop in (drop_repeated_lines, drop_repeated_passages):
        rows = drop(docs).collect()
        assert len(rows) == docs.count()
        assert [r.text for r in rows if r.doc_id is None and r.text] == ["a b c d e f g h"]
        assert drop(docs.limit(0)).count() == 0
