"""Main text, quality rules, personal data, languages, and the pipeline."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tests.conftest import sf_dir

import corpus_pipeline
from postflow.llm import languages, main_text, personal_data, quality


def test_main_text_of_an_unlabelled_page(spark):
    # A made-up page with every kind of part that isn't the article.
    page = """<html><head><title>t</title></head><body><header><a href=x>Home</a></header>
      <div class="cookie-notice">We use cookies</div><div id=content><h2>Title &amp; more</h2><div>First  para with
      <b>bold</b>text and&nbsp;more.</div><aside>See also</aside><script>if(a<b){}</script><form>name <input></form>
      <p>One<p>Two &lt;3</div><div class="comments"><p>Nice post!</p></div><footer>x</footer></body></html>"""
    rows = [(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "a < b <i>c</i> <!-- d"), (5, "w", "<p " * 5000)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(frame, main_text.fit([])).collect()}
    text = "Title & more\nFirst para with boldtext and more.\nOne\nTwo <3"
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("a < b c", 7), 5: ("", 0)}


def test_main_text_stays_inside_the_article():
    page = "<div>before all of this</div><article><h1>T</h1><p>a</p></article><div>after it there is more</div>"
    assert main_text.main_text(page, main_text.fit([page])) == "T\na"


@pytest.mark.parametrize("around", [
    '<div class="site-content no-sidebar">{}</div>', '<div class="sidebar-right">{}</div>',
    '<div class="elementor-widget elementor-widget-text-editor">{}</div>', "<article>{}</article>"])
def test_class_names_of_the_layout_keep_the_text(around):
    inner = '<header class="entry-header header"><h1>The headline</h1></header>' if "article" in around else "<h1>The headline</h1>"
    page = around.format(f"{inner}<p>{'word ' * 40}</p><div class='widget'>Most read</div>"
                         f"<div id='post-comments'>{'reply ' * 200}</div>")
    assert main_text.main_text(page, main_text.fit([])) == f"The headline\n{('word ' * 40).strip()}"


def test_left_out_lists_do_not_part_the_text():
    menu = f"<nav><ul>{'<li><a href=x>Link</a></li>' * 60}</ul></nav>"
    page = f"<h1>A headline</h1>{menu}<p>{'word ' * 50}</p>{menu.replace('nav', 'aside')}<div class=menu>{menu[5:-6]}</div><p>The end.</p>"
    weights = main_text.Weights({}, {"li": 0.4, "ul": 0.4})
    for whole in (page, f"<article>{page}</article>"):
        assert main_text.main_text(whole, weights) == f"A headline\n{('word ' * 50).strip()}\nThe end."


@pytest.mark.parametrize("part,text", [
    ('<svg-icon name="x"></svg-icon>', ""), ("<button-bar><p>More</p></button-bar>", "More"),
    (f"<div>{'<div><figure><img></figure></div>' * 40}</div>", ""),
    (f"<table><tr>{'<td></td>' * 200}<td>One cell</td></tr></table>", "One cell"),
    ("<p>As <math><mi>x</mi><mo>=</mo><mn>2</mn></math> shows</p>", "As x=2 shows")])
def test_article_text_around_other_parts_stays(part, text):
    page = f"<h1>A headline</h1><p>The lead of this page.</p>{part}<p>{'word ' * 40}</p>{part}<p>The last lines.</p>"
    want = "\n".join(filter(None, ["A headline", "The lead of this page.", text, ("word " * 40).strip(), text, "The last lines."]))
    weights = main_text.Weights({}, {"div": 0.4, "figure": 0.4, "td": 0.4})
    assert main_text.main_text(f"<article>{page}</article>", weights) == want
    assert main_text.main_text(f"<form action=x>{page}</form><form>Your name</form>", main_text.fit([])) == want


def test_main_text_of_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(none, main_text.fitted(none)).count() == 0


def statistics(text: str | None) -> tuple:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
    counts, seen, repeated = Counter(runs), set(), 0
    covered = {j for i, run in enumerate(runs) if counts[run] > 1 for j in range(i, i + 8)}
    for line in (text or "").split("\n"):
        if line.strip(" \t\n\r\v\f"):
            repeated += line in seen
            seen.add(line)
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered),
            len(found) < 20 or 100 * len(covered) > 30 * len(found))


def test_quality_rules(spark):
    menu = "home news sport weather travel money video more about us"
    name = lambda i: chr(97 + i // 26) + chr(97 + i % 26)  # numbers count as alike in lines
    rows = [(i, " ".join(f"{name(i)}{name(j)}" for j in range(30)) + f"\n{menu}", "h") for i in range(90)]
    rows += [(150 + i, f"{menu} \n {menu.upper()}\n{chr(97 + i)} b{i}", "h") for i in range(2)]
    rows += [(200, None, None), (201, "", "h"), (202, " a\n\n a\n a", None), (203, "one two " * 5000, "h"),
             (204, "a b c d e f g h " + " ".join(map(str, range(40))) + " a b c d e f g h", "g")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality.quality_rules(frame).collect()}
    assert {d: tuple(r)[1:7] for d, r in got.items()} == {d: statistics(t) for d, t, _ in rows}
    assert all(got[i].kept and got[i].n_removed_words == 10 for i in range(90))
    assert not got[150].kept and not got[150].base_failed and got[150].n_removed_words == 20
    # Copies of one document are no boilerplate.
    copies = spark.createDataFrame([(i, rows[0][1], "h") for i in range(200)], frame.schema)
    assert quality.quality_rules(copies).filter("kept").count() == 200


def words_of(*key: int) -> str:
    """Twelve made-up words that no other key has."""
    name = "".join(chr(97 + k // 26) + chr(97 + k % 26) for k in key)
    return " ".join(f"{name}{chr(97 + j)}" for j in range(12))


def test_pages_of_shared_lines_are_depleted_and_near_copies_are_not(spark):
    shared = [words_of(1, i) for i in range(12)]
    stubs = [(i, "\n".join([*shared, words_of(2, i)]), "stubs") for i in range(120)]
    # Each near copy has one changed word, in any of the lines.
    edited = lambda i: "\n".join(line.replace(line.split()[i % 11], f"new{words_of(3, i)[:4]}") if i % 12 == j else line
                                 for j, line in enumerate(shared))
    rows = stubs + [(1000 + i, edited(i), "copies") for i in range(400)]
    got = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in got if r.kept} == {d for d, _, host in rows if host == "copies"}
    assert {r.n_removed_words for r in got if not r.kept} == {144}


def test_repeated_lines_leave_the_texts(spark):
    own = lambda i: f"{words_of(4, i)}\n\n{words_of(5, i)}"
    rows = [(i, f"Home News {i}\n{own(i)}\n home news 7 ", "en", "h", 0) for i in range(60)]
    rows += [(100, f"Home News 1\n{own(100)}", "en", "other", 0), (101, None, "en", "h", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Columns named like those of the rules must not disturb them.
    docs = docs.withColumns({name: F.lit(1) for name in ("kept", "lines", "removed_lines", "hash")})
    want = {i: own(i) for i in range(60)} | {100: rows[60][1]}
    out = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert out.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in out.collect()} == {i: (t, len(t)) for i, t in want.items()}
    joined = quality.passing(docs, max_shipped=0)  # as if the common lines were too many to send
    assert joined.columns == docs.columns and {r.doc_id: r.text for r in joined.collect()} == want


def test_personal_data(spark):
    # Made-up names and numbers.
    texts = ["+1 (614) 555-8001, then 614-555-8001; order 123456789", "4111 1111 1111 1111 or 4111.1111.1111.1111",
             "joe@mail.example.com is joe (at) mail.example.com", "1.2.3.4.5.6.7.8 256.1.1.1", None, "", "1" * 20000,
             "0" * 5000 + "1.1.1.1 " + "9" * 5000 + ".1.1.1"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    field = personal_data.fitted(spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet"))
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans)
           for r in personal_data.find_personal_data(frame, field).collect()}
    assert got[1] == (0, 0, 1, 0, "card:0:19,card:23:42") and got[2][4] == "email:0:20,email:24:49"
    assert got[3] == (0, 2, 0, 0, "ip:0:7,ip:8:15")
    assert got[0][:4] == (0, 0, 0, 1) and "123456789" not in [texts[0][int(a):int(b)] for _, a, b in
                                                             (s.split(":") for s in got[0][4].split(","))]
    assert got[4] == got[5] == got[6] == (0, 0, 0, 0, "")
    assert got[7][:4] == (0, 1, 0, 0)
    assert personal_data.find_personal_data(frame.limit(0), field).count() == 0
    plain = [r.text for r in personal_data.mask_personal_data(frame, field).orderBy("doc_id").collect()]
    assert plain[1:6] == ["<CARD> or <CARD>", "<EMAIL> is <EMAIL>", "<IP>.<IP> 256.1.1.1", None, ""]


def test_personal_data_where_open_mentions_are_common():
    # Made-up numbers and addresses.
    repeat = lambda i: f"+1 (614) 555-{i:04}, then 614-555-{i:04}"
    lone = [f"order {7_000_000_000 + 7919 * i} came" for i in range(600)]
    hidden = [f"ask p{i} (at) example (dot) com or 10.0.{i % 250}.1" for i in range(300)]
    for sample in ([repeat(i) for i in range(100)] + lone + hidden, lone + hidden, []):
        field = personal_data.fit(sample)
        found = lambda text: personal_data.written(personal_data.personal_spans(text, field)[1])
        assert found(repeat(8001)) == "phone:24:36"
        assert found("jane (at) example (dot) com") == "email:0:27"
        assert found("order 7123456789 came") == ""


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    model = languages.fit(docs)
    rows = docs.filter(languages.held_out(docs["doc_id"])).select("doc_id", "lang").join(
        languages.identify_languages(docs, model), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in rows)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in languages.identify_languages(odd, model).collect()} == {languages.UNKNOWN}


def test_languages_with_long_documents_only(spark):
    # Made-up words of two languages.
    rows = [(i, ("the cat and the dog " if i % 2 else "le chat et le chien ") * 2000, "en" if i % 2 else "fr") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(docs)
    assert model.languages == ["en", "fr"]
    assert {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, model).collect()} == {i: l for i, _, l in rows}
    assert languages.identify_languages(docs.limit(0), languages.fit(docs.limit(0))).count() == 0


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages(spark, tmp_path, empty):
    docs = spark.read.parquet(f"{sf_dir('odd')}/documents.parquet")
    docs = docs.limit(0) if empty else docs
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, path = docs.count(), str(tmp_path / str(i))
        columns = docs.columns
        stage(spark, docs, sf_dir("odd")).write.parquet(path)
        docs = spark.read.parquet(path)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns and before * 0.8 <= docs.count() <= before
    assert (docs.count() == 0) == empty
