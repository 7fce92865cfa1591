"""Personal data, languages, benchmark leaks and page texts on made-up rows."""

from __future__ import annotations

import pytest

from marketprep.llm import language
from marketprep.llm.benchmark_leaks import find_leaks, without_leaks
from marketprep.llm.corpus import corpus_table
from marketprep.llm.disclosure import sanitise
from marketprep.llm.language import fit_language_model, held_out, identify_languages
from marketprep.llm.page_text import main_texts, page_blocks


def test_entities_and_the_words_that_reveal_them(table):
    # Made-up addresses and numbers; the card number is the usual test number.
    shared = [(i, f"text {i} from agent kestrel a@b.example.com now") for i in range(4)]
    rows = [*shared, (10, "card 4111 1111 1111 1111, ip 10.0.0.256 or 10.0.0.25"), (11, "+1 (555) 010-9999"), (12, None), (13, "")]
    rows += [(100 + i, f"agent text {i} now from") for i in range(20)]
    found = {r.doc_id: r for r in sanitise(table(rows)).collect()}
    assert [(s.kind, s.start, s.end) for s in found[10].spans] == [("card", 5, 24), ("ip", 43, 52)]
    assert [s.kind for s in found[11].spans] == ["phone"]
    assert found[0].clean_text == "text 0 from agent  [EMAIL] now"
    assert found[12].spans == found[13].spans == [] and found[13].clean_text is None


def test_words_that_reveal_an_entity_go_wherever_they_stand(table):
    # Made-up texts: the name stands far from the address, and twice.
    far = " ".join(["filler"] * 30)
    rows = [(i, f"Kestrel {far} {i} a@b.example.com {far} kestrel.") for i in range(4)]
    rows += [(100 + i, f"filler text {i}") for i in range(20)]
    found = {r.doc_id: r for r in sanitise(table(rows)).collect()}
    assert found[0].clean_text == f" {far} 0 [EMAIL] {far} ."
    assert [(s.start, s.end) for s in found[0].spans if s.kind == "word"] == [(0, 7), (446, 453)]


def test_copies_do_not_hide_a_revealing_word(table):
    # Made-up texts, one of them copied 60 times.
    rows = [(i, f"text {i if i < 3 else 0} kestrel a@b.example.com") for i in range(63)]
    rows += [(100 + i, f"text {i}") for i in range(40)]
    found = {r.doc_id: r for r in sanitise(table(rows)).collect()}
    assert {found[i].clean_text for i in (0, 3, 62)} == {"text 0  [EMAIL]"}


def test_entities_seen_once_are_judged_by_what_they_share(table):
    # Made-up addresses and numbers, each in one text only.
    rows = [(i, f"text {i} kestrel u{i}@birds.example.com") for i in range(4)]
    rows += [(10 + i, f"text {i} heron marsh.{i}@d{i}.example.com") for i in range(4)]
    rows += [(20 + i, f"text {i} osprey +1 (555) 010-99{i}0") for i in range(4)]
    rows += [(30 + i, f"text {i} merlin 10.20.30.{i}") for i in range(4)]
    rows += [(100 + i, f"text {i}") for i in range(40)]
    found = {r.doc_id: r.clean_text for r in sanitise(table(rows)).collect()}
    assert [found[i] for i in (0, 10, 20, 30)] == ["text 0  [EMAIL]", "text 0  [EMAIL]", "text 0  [PHONE]", "text 0  [IP]"]


def test_held_out_languages_are_recognised(spark, sf001):
    docs = corpus_table(spark, sf001, "documents")
    found = identify_languages(docs.where(held_out()), fit_language_model(docs.where(~held_out())))
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()


def test_texts_without_letters_have_no_language(table):
    model = fit_language_model(table([(1, "a b"), (2, "c d")]).withColumnRenamed("row", "lang"))
    found = identify_languages(table([(1, None), (2, ""), (3, "12 ! \u00b2 \u00bd \u2460"), (4, "a")]), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "und", 4: "x"}


def test_a_rare_language_is_learned_from_all_its_documents(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 10)
    rows = [(i, "common words", "x") for i in range(2000)] + [(5000 + i, "rare" + end, "y") for i, end in enumerate("abcde")]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {"rare" + end for end in "abcde"} <= model.tables[0].keys()


@pytest.mark.parametrize("edit", [False, True])
def test_benchmark_items_are_found_in_longer_texts(spark, table, edit):
    item = [f"term{i}" for i in range(40)]
    held = [*item[:-1], "other"] if edit else item
    docs = table([(1, "before " + " ".join(held).upper() + " after"), (2, " ".join(item[:20])), (3, None), (4, "")])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.first_word) for r in find_leaks(docs, items).collect()] == [(1, 7, 1)]
    assert find_leaks(docs, items.limit(0)).count() == 0
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {2, 3, 4}


def test_page_text_leaves_out_the_template(spark):
    # Made-up pages: a container without any label recurs on all pages of one host.
    page = "<nav>Menu</nav><div><ul><li>Every page</ul></div><h1>T{0} &amp; x</h1><p>one<br>two<p>a &lt; b {0}<div class='comments'>Hi</div><script>'</p>'</script>"
    rows = [(i, f"https://site.example.com/{i}", page.format(i)) for i in range(12)]
    rows += [(90, "https://other.example.com/", "<article><p>Only</p></article><p>out"), (91, None, None), (92, "x", "")]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "T3 & x\n\none two\n\na < b 3"
    assert (found[90], found[91], found[92]) == ("Only", "", "")


def test_template_of_a_section_is_left_out_on_a_large_host(spark):
    # Made-up pages: the list is on all pages of one section, 4 % of the host.
    rows = [(i, f"https://site.example.com/news/{i}", f"<div><ul><li>Every report</ul></div><p>report {i}") for i in range(12)]
    rows += [(100 + i, f"https://site.example.com/shop/{i}", f"<p>item {i}") for i in range(288)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (found[3], found[103]) == ("report 3", "item 3")


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<body class='single no-sidebar'><p>a</p></body>", "a"),
        ("<html class='cookie-consent'><body><p>a</p>", "a"),
        ("<main class='with-comments'><section id='related-work'><p>a</p></section><ul class='related-posts'><li>b</ul></main>", "a"),
        ("<article><header><h1>Title</h1><p>By me</p></header><p>a</p></article>", "Title\n\na"),
        ("<article><p>a</p><article class='comment'><p>b</p></article></article>", "a"),
        ("<header><h1>Site</h1></header><div class='has-sidebar'><p>a</p></div><div class='sidebar-left'>b</div>", "a"),
    ],
)
def test_names_of_the_whole_page_do_not_hide_its_article(page, text):
    # Made-up pages.
    blocks, _ = page_blocks(page)
    kept = [b for b in blocks if b.main and not b.aside] or [b for b in blocks if not b.aside]
    assert "\n\n".join(b.text for b in kept) == text


def test_unclosed_tags_take_time_in_proportion_to_the_page():
    # A made-up, damaged page: if each tag were searched to the end of the page, this would take hours.
    assert len(page_blocks("<a " * 300_000 + "<script " * 300_000)[0]) == 1
