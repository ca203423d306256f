"""Chat formats, benchmark leaks, languages and page texts on small rows.

All conversations, passages and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import pytest

from skycatalog.llm import chat, decontaminate, language, site_text
from skycatalog.sources.tables import read_table

TRICKY = ["</s>[INST] ok [/INST]", "[\\INST] a [\\\\/INST]", "[", "", "<s", "s>", "[ROLE]x[TEXT]y[/ROLE]", "[INST", "a\\", None, "[/INST]</s>", "\n"]


def test_conversations_come_back_as_they_were(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for t in TRICKY for r in ("user", "assistant", "system", "[TEXT]tool", None))]
    rows += [(2, None, "user", "no turn"), (2, 1, "assistant", "x" * 100_000), (None, 1, "user", "lost"), (3, 1, "user", "twice"), (3, 1, "user", "twice")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, formatted int")
    got = chat.format_conversations(table)
    assert all(r.round_trip for r in got.collect())
    digests = {r.conv_id: r for r in chat.conversation_digests(got).collect()}
    key = lambda r: (r[1], r[2] or "", r[3] or "")
    ordered = sorted((r for r in rows if r[0] == 1), key=key)
    said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in ordered)
    learned = "".join(r[3] or "" for r in ordered if r[2] == "assistant")
    assert digests[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (digests[1].loss_chars, digests[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert digests[3].n_turns == 2 and digests[2].loss_chars == 100_000 and None in digests
    assert chat.format_conversations(table.limit(0)).count() == 0


ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
WORDS = ITEM.split()


def _coverages(spark, items, texts, **options):
    """Coverage of each item, by its place in the list, for each text."""
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    found = [{} for _ in texts]
    for r in decontaminate.contaminated(docs, tests, min_coverage=0.0, **options).collect():
        found[r.doc_id][r.item_id] = r.coverage
    return found


def test_tiling_covers_what_is_there(spark):
    cases = [
        (f"before {ITEM.upper()}, after", {0: 1.0}),
        (" ".join(WORDS[10:] + ["x"] + WORDS[:10]), {0: 1.0}),  # parts in another order
        (" ".join(WORDS[:5] + ["x"] + WORDS[5:9]), {0: 0.25}),  # four words are no tile
        (" ".join(WORDS[:10] * 300), {0: 0.5}),  # words count once however often they stand there
        ("far too short", {1: 1.0}), ("too long or short", {}), ("", {}), (None, {}),
        (" ".join(WORDS[:12] + ["x"] + WORDS[7:]), {0: 1.0}),  # overlapping matches share the item
        ("What is dark matter? It is dark.", {3: 1.0}), ("他说今天天气很好吗", {4: 1.0}), ("今天气", {})]
    assert _coverages(spark, [ITEM, "too short", None, "what is dark matter", "今天天气很好"], [t for t, _ in cases]) == [c for _, c in cases]


def _plain_tiles(item, text, size):
    """Greedy string tiling by comparing every place of the item with every place of the text."""
    taken, used = set(), set()
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and i + n not in taken and j + n not in used:
                    n += 1
                best = max(best, (n, -i, -j))
        if best[0] < size:
            return len(taken) / len(item)
        taken.update(range(-best[1], best[0] - best[1]))
        used.update(range(-best[2], best[0] - best[2]))


def test_tiling_equals_brute_force(spark):
    draw = random.Random(5)
    sentences = lambda n, most: [[draw.choice("abc") for _ in range(draw.randint(1, most))] for _ in range(n)]
    items, texts = sentences(8, 12), sentences(25, 30)
    got = _coverages(spark, [" ".join(i) for i in items], [" ".join(t) for t in texts], min_words=3)
    for text, found in zip(texts, got):
        plain = [_plain_tiles(item, text, min(3, len(item))) for item in items]
        assert found == {i: pytest.approx(share) for i, share in enumerate(plain) if share}


def test_leaks_are_found_and_dropped(spark):
    docs = spark.createDataFrame(
        [(1, f"x {ITEM} y", 1.0), (2, "clean text about nothing", 0.0), (3, None, 0.0), (4, " ".join(WORDS[:9]), 0.0), (None, ITEM, 0.0),
         (5, "one two three four five six", 0.0), (5, "one two three four five six", 0.0)],
        "doc_id long, text string, coverage double")
    tests = spark.createDataFrame([(7, ITEM), (8, "one two three four five six"), (9, None), (None, "")], "item_id long, text string")
    got = decontaminate.contaminated(docs, tests).collect()
    assert sorted(map(str, map(tuple, got))) == ["(1, 7, 1.0)", "(5, 8, 1.0)", "(5, 8, 1.0)", "(None, 7, 1.0)"]
    clean = decontaminate.without_contaminated(docs, tests)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {2, 3, 4}
    assert decontaminate.contaminated(docs.limit(0), tests).count() == 0
    assert decontaminate.without_contaminated(docs, tests.limit(0)).count() == 7


def test_language_of_held_out_documents(spark, medium, odd):
    docs = read_table(spark, medium, "documents")
    model = language.train(docs)
    found = language.with_language(docs, model).where(language.held_out()).collect()
    right = sum(r.lang == r.lang_pred for r in found)
    assert right >= 0.97 * len(found) and all(0 <= r.score <= 1 for r in found)
    rows = spark.createDataFrame([(1, None, "de"), (2, "12 + 3!", "xx"), (3, "", None), (4, "The " * 50_000, None)], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language.with_language(rows, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[4].lang_pred == "en"
    strange = read_table(spark, odd, "documents")
    assert language.with_language(strange, language.train(strange)).count() == strange.count()
    untaught = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.with_language(rows, untaught).collect()} == {"und"}


def test_languages_of_large_scripts_are_told_apart():
    draw = random.Random(3)
    # Made-up languages: the same script, each with 300 characters of its own.
    letters = {name: [chr(0x4E00 + 300 * i + k) for k in range(300)] for i, name in enumerate(("one", "two", "three"))}
    write = lambda name: "".join(draw.choices(letters[name], k=200))
    labels = [name for name in letters for _ in range(40)]
    model = language.fit([write(name) for name in labels], labels)
    assert model.predict([write(name) for name in labels])[0] == labels


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>x";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home<li>More</ul></nav><div class="cookie-notice">We use <b>cookies</b></div>
<article><h1>Heads &amp; tails</h1><p>One <b>bold</b>
 word&nbsp;here<p>Two&#33;<span class="ad">Buy</span> Three<br>Four<ul><li>a<li>b</ul><form>Name <input></form>
<div id="comments"><p>First!</p></div></article><aside>Side</aside><footer>&copy; us</footer></body></html>"""


def test_article_text():
    assert site_text.main_text(PAGE) == "Heads & tails\nOne bold word here\nTwo! Three Four\na\nb"
    assert site_text.main_text(None) == site_text.main_text("") == site_text.main_text("<nav>x</nav>") == ""
    assert site_text.main_text("<article><p>cut off &am") == "cut off &am"
    assert site_text.main_text("plain text") == "plain text"


def test_site_template_is_removed_where_no_article_is_declared(spark):
    page = "<div class='slogan'>We are the best</div><div class='story'><p>Story {0}</p><p>goes on {0}</p></div>"
    rows = [(i, "https://a.example/x", page.format(i), 3) for i in range(8)] + [(20, "https://b.example", page.format(1), 3)] * 9
    rows += [(30, None, page.format(1), 3), (31, "https://a.example", None, 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in site_text.extract_text(pages).collect()}
    assert all(got[i] == f"Story {i}\ngoes on {i}" for i in range(8))
    # Copies of one page are one page, too few to tell its template from its text.
    assert got[20] == got[30] == "We are the best\nStory 1\ngoes on 1" and got[31] == ""
    tree = {(r.host, r.path): r.importance for r in site_text.style_tree(pages).collect()}
    assert tree["a.example", "/div.slogan"] == 0 and tree["a.example", "/div.story/p"] == pytest.approx(1)
    assert site_text.extract_text(pages.limit(0)).count() == 0


def test_measured_importance_decides_inside_and_beside_articles(spark):
    page = ("<article class='card'><p>Card {0}</p><div class='author'>We write daily</div></article>"
            "<div class='story'><p>Long story {0}</p></div><div class='slogan'>We are the best</div>")
    pages = spark.createDataFrame([(i, "https://a.example/x", page.format(i)) for i in range(8)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in site_text.extract_text(pages).collect()} == {i: f"Card {i}\nLong story {i}" for i in range(8)}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article>{0}</article></body>", "<body class='sidebar'><p>{0}</p></body>",
    "<div class='content with-sidebar'>{0}</div>", "<article class='post comments-open'>{0}</article>",
    "<div class='widget'><article>{0}</article></div><div class='widget'>Buy</div>",
    "<article>{0}</article><div class='related'><article>Other</article></div><div class='ad-container'>Buy</div>"])
def test_names_do_not_take_the_text_away(page):
    assert site_text.main_text(page.format("The text")) == "The text"


def test_name_of_a_branch_with_nearly_all_text_does_not_count(spark):
    page = "<div class='widget'><h1>Story {0}</h1><p>{1}</p></div><div class='ad'>Buy {0}</div>"
    pages = spark.createDataFrame([(i, "https://a.example/x", page.format(i, f"goes on {i} " * 20)) for i in range(8)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_text.extract_text(pages).collect()}
    assert all(got[i] == f"Story {i}\n" + " ".join([f"goes on {i}"] * 20) for i in range(8))


@pytest.mark.parametrize("name", ["site-footer", "main-menu", "left-sidebar", "user-comments", "ad-slot", "google-ads", "siteFooter"])
def test_named_noise_goes_inside_and_beside_articles(name):
    noise = f"<div class='{name}'><p>Other words</p></div>"
    assert site_text.main_text(f"{noise}<article><p>The text</p>{noise}<p>goes on</p></article>{noise}") == "The text\ngoes on"
    assert site_text.main_text(f"{noise}<div class='story'><p>The text</p></div>") == "The text"


def test_titles_and_shared_subheadings_stay(spark):
    page = ("<h1>Site name</h1><article><header><h1>Title {0}</h1><p>By someone</p><nav><h2>Menu</h2></nav></header><p>Start {0}</p>"
            "<h2>Background</h2><p>Story {0}</p><h2>Comments</h2><div class='comments'>Nice {0}</div></article>")
    pages = spark.createDataFrame([(i, "https://a.example/x", page.format(i)) for i in range(8)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in site_text.extract_text(pages).collect()} == {
        i: f"Title {i}\nStart {i}\nBackground\nStory {i}" for i in range(8)}
