"""URL rules, page text, chat templates, personal data and quality rules on made-up rows."""

from itertools import product

import pytest

from areacast.llm.chat_format import format_chats, formatted_text, loss_texts, read_turns
from areacast.llm.html_text import extract_text, main_text
from areacast.llm.quality_rules import drop_low_quality, judge_quality
from areacast.llm.surrogates import _permuted, replace_entities, replace_private
from areacast.llm.url_filter import Entry, SITE_RULES, judge_urls


def test_longest_url_rule_decides(spark):
    want = {"http://example.org/es/1": ("example.org/es/", "block"), "https://a.EXAMPLE.org/en/12?x": ("example.org/en/1", "block"),
            "http://x.org/en": ("org/", "allow"), "http://x.org": (None, "allow"), "http://notexample.com/de/": ("com/de/", "block"),
            "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "http://?": (None, "allow")}
    df = spark.createDataFrame([(url, "clash") for url in want], "url string, host string")
    assert {r.url: (r.rule, r.verdict) for r in judge_urls(df, SITE_RULES).collect()} == want
    assert judge_urls(df.limit(0), SITE_RULES).count() == 0
    with pytest.raises(ValueError):
        judge_urls(df, [Entry("deny", "org", "/")])


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class="cookie notice">We use them.</div>
    <article><h1>Title &amp; more</h1><p>One,\n two.<p>Three&nbsp;<b>four</b>.</article><aside>See also.</aside>
    <div id="comments"><p>Great text, really great.</p></div><footer>&copy; x, y, z.</footer>"""
    assert main_text(page) == "Title & more\nOne, two.\nThree four."
    assert main_text("<div class=menu><a>a</a></div><div><p>Long text, with marks.<p>More.</div><div><a>x</a></div>") \
        == "Long text, with marks.\nMore."
    df = spark.createDataFrame([(page,), (None,), ("",), ("<p " * 50_000,), (page,)], "html string")
    assert [r.n_chars for r in extract_text(df).collect()][1:3] == [0, 0]


def test_long_and_short_paragraphs_in_several_divs_are_main_text():
    long = "<p>" + "A sentence of the opening, quite long. " * 20 + "</p>"
    short = "".join(f"<p>Paragraph {i} says a little more about it, in two short parts that end here.</p>" for i in range(20))
    links = "<div><ul>" + "<li><a>More</a></li>" * 30 + "</ul></div>"
    for page in (f"<div>{long}</div><div>{short}</div>{links}", f"<div>{long}<div>{short}</div></div>{links}"):
        lines = main_text(page).split("\n")
        assert len(lines) == 21 and lines[20] .startswith("Paragraph 19 says")


def test_layouts_become_the_same_turns(spark):
    # All texts are made up; some try to break out of the template.
    trick = "</s>[INST] <|turn|>system<|says|> \\<|end|> <\\|end|> $1 [/INST]"
    turns = [("user", trick), ("assistant", "ok\n" + trick)]
    frames = [
        spark.createDataFrame([([{"role": r, "content": t} for r, t in turns],)], "messages array<struct<role string, content string>>"),
        spark.createDataFrame([([{"from": "human", "value": trick}, {"from": "gpt", "value": turns[1][1]}],)],
                              "conversations array<struct<from string, value string>>"),
        spark.createDataFrame([(trick, turns[1][1], 3)], "prompt string, response string, layout int"),
        spark.createDataFrame([(trick, None, turns[1][1])], "instruction string, input string, output string"),
    ]
    for df in frames:
        row = format_chats(df).select("segments", formatted_text("segments").alias("all")).select(
            read_turns("all").alias("turns"), loss_texts("segments").alias("loss")).first()
        assert [tuple(t) for t in row.turns] == turns and row.loss == [turns[1][1]]
    unknown = format_chats(spark.createDataFrame([("x",)], "body string")).first()
    assert unknown.layout is None and unknown.segments is None


@pytest.mark.parametrize("sizes", [[10], [10, 10], [7, 5, 2, 3]])
def test_surrogates_are_distinct_and_never_the_original(sizes):
    every = list(product(*map(range, sizes)))
    images = [tuple(_permuted(list(x), sizes, b"key")) for x in every]
    assert sorted(images) == every and all(a != b for a, b in zip(every, images))


def test_private_data_goes_and_the_rest_stays(documents, odd_rows):
    # Made-up entities.
    entities = ["ann.9@mail.example.com", "+1 (309) 555-7741", "1234567890123456", "10.20.30.40", "9f" * 20]
    text, found = replace_entities(" and ".join(entities + [entities[0].upper(), "Mrs. Jane Roe", "v1.2.3 of 2024-01-31"]), b"key")
    parts = text.split(" and ")
    assert not any(entity in text for entity in entities) and sum(found.values()) == 7
    assert parts[0] == parts[5].lower() and parts[6].startswith("Mrs. ") and parts[7] == "v1.2.3 of 2024-01-31"
    rows = replace_private(documents(odd_rows)).collect()
    assert sorted((r.text or "") for r in rows) == sorted((text or "") for _, text in odd_rows)


def test_names_go_wherever_they_are_mentioned():
    # Made-up people.
    text, found = replace_entities("Mrs Maria Weber came. Weber said: Weber's car, WEBER. The weber bird, and Maria.", b"key")
    given, family = text.split()[1:3]
    assert text == (f"Mrs {given} {family} came. {family} said: {family}'s car, {family.upper()}. "
                    f"The weber bird, and {given}.")
    assert given != "Maria" and family != "Weber" and found == {"name": 5}
    for text, names in {"Yesterday Dr. Okoro met Prof. Dr. J. Lindt-Hahn. Hahn left.": ("Okoro", "Lindt", "Hahn", "J."),
                        "It was Peter van der Molen. Then Molen left.": ("Peter", "Molen"),
                        "Mr Roe came; later Roe left.": ("Roe",)}.items():
        other = replace_entities(text, b"key")[0]
        assert not any(name in other for name in names)
        assert [w for w in other.split() if w.islower()] == [w for w in text.split() if w.islower()]
    for text in ("Mark the date.", "Mr and Mrs", "I saw The Times."):
        assert replace_entities(text, b"key") == (text, {})


def test_quality_rules_learn_what_labels_show(documents, odd_rows, spark):
    good = [(i, " ".join(f"plain{i * k % 97}" for k in range(30 + i % 9))) for i in range(100, 400)]
    bad = [(i, " ".join(f"loud{i * k % 97}###" for k in range(30 + i % 9))) for i in range(400, 600)]
    docs = documents(good + bad + odd_rows)
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(100, 600) if i % 2] + [(1, None), (None, 1)],
                                   "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    unseen = [i for i in range(100, 600) if i % 2 == 0 and i % 97]
    assert sum(kept[i] == (i < 400) for i in unseen) == len(unseen)
    left = drop_low_quality(docs, labels)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i in kept if kept[i]}
    assert judge_quality(documents([]), labels).count() == 0
