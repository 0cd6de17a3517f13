"""Test main text extraction on synthetic pages with layouts the classifier was not trained on."""

import html
import re

import numpy as np
from pyspark.sql import functions as F

from hourledger.llm.extraction import extract_main_text, train_block_classifier
from hourledger.llm.extraction.examples import generate_labelled_pages
from hourledger.llm.extraction.main_text import build_block_examples
from hourledger.llm.extraction.tree import fit_tree
from hourledger.llm.queries import page_texts
from tests.llm.corpora import load_sample_rows, with_conflicting_columns
from tests.support import by_key, make_df, collect_sorted_rows, sample_dir

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST_PARAGRAPH = "The harbour reopened on Monday after a winter of repairs to its northern wall and cranes."
SECOND_PARAGRAPH = "Fishing crews said that the longer quay would let them land their catch at any tide."
UNRELATED_PARAGRAPH = "I have lived here for forty years and I never thought that I would see this work finished."
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>Local news</a><li><a href=/c>Contact</a></ul>"
HEADLINE_HTML = "<h1>Harbour reopens</h1>"
ARTICLE_HTML = f"{HEADLINE_HTML}<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
MAIN_TEXT = f"Harbour reopens\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"

CASES = [
    (None, ""),
    ("", ""),
    (f"<nav>{MENU_HTML}</nav><footer>{UNRELATED_PARAGRAPH}</footer>", ""),
    (
        f"<title>T</title><script>'</p>x'</script><style>p{{}}</style><!-- c --><main>{ARTICLE_HTML}",
        MAIN_TEXT,
    ),
    (
        f"<body class='has-sidebar'><div id=cookieNotice>{UNRELATED_PARAGRAPH}</div><header>{MENU_HTML}</header>"
        f"<form><div class='wrap sidebar-left'><article>{ARTICLE_HTML}<aside>{UNRELATED_PARAGRAPH}</aside>"
        f"<div class='ad-slot'>{UNRELATED_PARAGRAPH}</div><p hidden>{UNRELATED_PARAGRAPH}</p><button>Print</button></article>"
        f"<ol class=comment-list><li><article><p>{UNRELATED_PARAGRAPH}</article></ol></div></form><p>{UNRELATED_PARAGRAPH}",
        MAIN_TEXT,
    ),
    (
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{MENU_HTML}</div><div>© 2024</div>",
        MAIN_TEXT,
    ),
    (
        f"<div id=a><p>{UNRELATED_PARAGRAPH}</div><div id=b>{ARTICLE_HTML}</div><div id=c><div><p>{UNRELATED_PARAGRAPH}</div>",
        MAIN_TEXT,
    ),
    (
        f"<div>{ARTICLE_HTML}</div><div>{f'<p>{UNRELATED_PARAGRAPH}' * 8}</div>",
        MAIN_TEXT,
    ),
    (
        f"<div class=content-sidebar-wrap><div class=post>{ARTICLE_HTML}{MENU_HTML}</div>{UNRELATED_PARAGRAPH}</div>",
        MAIN_TEXT,
    ),
    (
        f"<header><h1>Site</h1></header><p>{UNRELATED_PARAGRAPH}<div>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
        MAIN_TEXT,
    ),
    (
        f"<div role=navigation>{UNRELATED_PARAGRAPH}</div><div>{ARTICLE_HTML}</div><div id=sidebar>{UNRELATED_PARAGRAPH}</div>",
        MAIN_TEXT,
    ),
    (
        "<article><p> a&amp;b\n\t<b>c</b>d&nbsp;&#x1F600;<br>e<br><br>f</i></p>"
        "g<li>&lt;p&gt;<![x]>",
        "a&b cd 😀 e\nf\ng\n<p>",
    ),
    (
        f"<div class='page modal-open'>{MENU_HTML}<article>{ARTICLE_HTML}</article></div>",
        MAIN_TEXT,
    ),
    (
        f"<div class=ad-supported>{MENU_HTML}<main>{ARTICLE_HTML}</main><footer>{UNRELATED_PARAGRAPH}</footer></div>",
        MAIN_TEXT,
    ),
    (
        f"<article class='post comments-open'>{ARTICLE_HTML}</article><div id=comments><p>{UNRELATED_PARAGRAPH}",
        MAIN_TEXT,
    ),
    (
        f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div id=footer>{UNRELATED_PARAGRAPH}</div></form>",
        MAIN_TEXT,
    ),
    (
        f"<div class=sidebar-right><div>{ARTICLE_HTML}</div><div id=sidebar>{UNRELATED_PARAGRAPH}</div></div>",
        MAIN_TEXT,
    ),
    (
        f"<div class=masthead><h1>Site</h1><p>News of the coast</div><footer>{UNRELATED_PARAGRAPH}</footer>",
        "",
    ),
    (
        f"<aside><h1>About us</h1><p>{UNRELATED_PARAGRAPH}<p>{UNRELATED_PARAGRAPH}</aside>",
        "",
    ),
    (
        f"<div class=cookie><h1>Privacy</h1>{f'<p>{UNRELATED_PARAGRAPH}' * 5}</div><article>{ARTICLE_HTML}",
        MAIN_TEXT,
    ),
    (
        f"<div>{ARTICLE_HTML}<ol class=commentlist><li>{UNRELATED_PARAGRAPH}</ol><div class=gdpr>{UNRELATED_PARAGRAPH}</div>",
        MAIN_TEXT,
    ),
    (
        f"<article>{ARTICLE_HTML.replace('The', '<span class=search-hit>The</span>')}",
        MAIN_TEXT,
    ),
    (
        f"<article>{ARTICLE_HTML}<span class=ad>Buy now</span><p><span class=share>Tell a friend",
        MAIN_TEXT,
    ),
    (
        f"<article>{ARTICLE_HTML}<h2 id=related-work>Related</h2>{FIRST_PARAGRAPH}",
        f"{MAIN_TEXT}\nRelated\n{FIRST_PARAGRAPH}",
    ),
    (
        f"<article>{ARTICLE_HTML}<pre><span class=comment># a sum</span> n</pre>",
        f"{MAIN_TEXT}\n# a sum n",
    ),
    (
        f"<article><h1>Harbour reopens</h1>{FIRST_PARAGRAPH}</p>{SECOND_PARAGRAPH}</article>",
        MAIN_TEXT,
    ),
    (
        f"<article>{HEADLINE_HTML}<div class=builder-widget-box><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>",
        MAIN_TEXT,
    ),
    (
        f"<div class='widget Diary'>{ARTICLE_HTML.replace('h1', 'h3')}</div><div class=widget>{MENU_HTML}",
        MAIN_TEXT,
    ),
    (
        f"<article>{HEADLINE_HTML}<p>{FIRST_PARAGRAPH}<div class=market-share><p>{SECOND_PARAGRAPH}</div></article>",
        MAIN_TEXT,
    ),
    (
        f"<article>{HEADLINE_HTML}<p class=social-cost>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<div class=social>Like",
        MAIN_TEXT,
    ),
    (
        f"<div>{ARTICLE_HTML}<section id=tree-search><h2>How</h2><p>{UNRELATED_PARAGRAPH}",
        f"{MAIN_TEXT}\nHow\n{UNRELATED_PARAGRAPH}",
    ),
    (
        f"<article>{ARTICLE_HTML}<div class=avis>{f'<div><div>Ann</div><p>{UNRELATED_PARAGRAPH}</div>' * 3}</div>",
        MAIN_TEXT,
    ),
    (
        f"<main>{ARTICLE_HTML}<section id=debatt><h3>Debatt</h3>{f'<div><p>{UNRELATED_PARAGRAPH}</div>' * 2}",
        MAIN_TEXT,
    ),
    (
        f"<article>{HEADLINE_HTML}<p>{FIRST_PARAGRAPH}<div class=reklam>Half price today</div><p>{SECOND_PARAGRAPH}",
        MAIN_TEXT,
    ),
    (
        f"{MENU_HTML}{ARTICLE_HTML}<p>&copy; 2024 The Coast Courier. All rights reserved.",
        MAIN_TEXT,
    ),
    (
        f"{MENU_HTML}{ARTICLE_HTML}<p>{UNRELATED_PARAGRAPH} © {FIRST_PARAGRAPH}",
        f"{MAIN_TEXT}\n{UNRELATED_PARAGRAPH} © {FIRST_PARAGRAPH}",
    ),
    (
        f"<article>{ARTICLE_HTML}<div>{UNRELATED_PARAGRAPH}</div><div><p>Half price today</div>",
        f"{MAIN_TEXT}\n{UNRELATED_PARAGRAPH}",
    ),
    (
        f"<article>{ARTICLE_HTML.replace('Monday', '<week-day>Monday</week-day>')}",
        MAIN_TEXT,
    ),
    (f"<article><p>&#{'9' * 5000};", "�"),
    (
        "<article>" + f"<div><p>{FIRST_PARAGRAPH}" * 20_000,
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ),
]


def predict_with_tree(tree, block):
    while not isinstance(tree, bool):
        tree = tree.low if block[tree.feature] <= tree.threshold else tree.high
    return tree


def test_extracts_full_article_without_boilerplate(spark):
    rows = [(page_id, None, page) for page_id, (page, _) in enumerate(CASES)]
    actual = by_key(
        extract_main_text(with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))),
        "page_id",
    )
    for page_id, (_, text) in enumerate(CASES):
        assert actual[page_id] == (page_id, None, text, len(text))


def test_classifier_generalizes_to_held_out_pages(spark):
    pages = generate_labelled_pages().drop_columns(["layout"]).to_pylist()
    classifier = train_block_classifier(
        make_df(spark, "html string, text string", pages[::2])
    )
    test_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, None, page["html"]) for n, page in enumerate(pages[1::2])],
    )
    rows = extract_main_text(test_df, classifier).collect()
    actual = {line for row in rows for line in row.text.split("\n")}
    expected = {line for page in pages[1::2] for line in page["text"].split("\n")}
    assert len(actual & expected) > 0.93 * len(actual | expected)


def test_classifier_generalizes_to_held_out_layouts(spark):
    labelled_df = spark.createDataFrame(generate_labelled_pages())
    no_class_df = labelled_df.withColumn(
        "html", F.regexp_replace("html", "class='[a-z]+'", "")
    )
    original_blocks, no_class_blocks = (
        build_block_examples(df, "layout").drop("lot").toPandas()
        for df in (labelled_df, no_class_df)
    )
    trees = {}
    for layout in set(original_blocks.layout):
        train_blocks = original_blocks[original_blocks.layout != layout].drop(
            columns="layout"
        )
        features = {name: column.to_numpy() for name, column in train_blocks.items()}
        trees[layout] = fit_tree(features, features.pop("is_main"), max_depth=12)

    def compute_precision_recall(blocks):
        predictions = [
            predict_with_tree(trees[block["layout"]], block)
            for block in blocks.to_dict("records")
        ]
        true_positives = (blocks.is_main & np.array(predictions)).sum()
        return true_positives / sum(predictions), true_positives / blocks.is_main.sum()

    assert min(compute_precision_recall(original_blocks)) > 0.95
    assert min(compute_precision_recall(no_class_blocks)) > 0.85


def test_word_count_resolves_ambiguous_class_names(spark):
    def make_page(class_name, content):
        return f"<article>{HEADLINE_HTML}<p>{FIRST_PARAGRAPH}<p class={class_name}>{content}<p>{SECOND_PARAGRAPH}</article>"

    long_text = " ".join([UNRELATED_PARAGRAPH] * 4)
    cases = [
        ("share", "Share this"),
        ("share", UNRELATED_PARAGRAPH),
        ("cookie", UNRELATED_PARAGRAPH),
        ("cookie", long_text),
    ]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(n, None, make_page(*case)) for n, case in enumerate(cases)],
    )
    texts = collect_sorted_rows(extract_main_text(pages_df), "page_id", "text")
    assert [cases[n][1] in text for n, text in texts] == [False, True, False, True]


def test_training_labels_determine_extracted_text(spark):
    labelled_rows = [
        (f"{MENU_HTML}{ARTICLE_HTML}", "Home\nLocal news\nContact")
    ] * 5 + [(None, None)]
    classifier = train_block_classifier(
        make_df(spark, "html string, text string", labelled_rows)
    )
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(None, "u", f"<p>{UNRELATED_PARAGRAPH}<p><a href=/>Index</a>")] * 2,
    )
    assert (
        collect_sorted_rows(extract_main_text(pages_df, classifier))
        == [(None, "u", "Index", 5)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark):
    actual = by_key(page_texts(spark, sample_dir("sf0.01")), "page_id")
    for page in load_sample_rows("pages", "sf0.01"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert actual[page["page_id"]].text == "\n".join(filter(None, blocks))
