"""Tests for article extraction, tagging, archiving and classification."""

from collections import Counter
from datetime import date, datetime
from itertools import groupby, product
from random import Random

from pyspark.sql.functions import col, upper, when

from paytide.jobs import models
from paytide.jobs import news as jobs
from paytide.operators.classifier import classify, train_classifier
from paytide.operators.news import CRAWL_PAGE_COLUMNS, crawl_stop_audit
from paytide.operators.taxonomy import retag_with_taxonomy
from paytide.plans.news import queries
from paytide.sources.feeds import read_feed
from paytide.sources.pages import Layout, extract_articles, parse_pages
from tests.support import brute_force
from tests.support.awkward import make_edge_case_feeds
from tests.support.builders import feed, make_dataframe, write_feed
from tests.support.compare import assert_same_rows

NOON = datetime(2025, 3, 4, 12)

# Synthetic HTML pages, some intentionally malformed, mapped to their expected articles.
PAGES = {
    "<article><h2>lost</h2></article><DIV Class='x post-content'><H3>won</H3></DIV>": [
        (1, "won", "", "unknown")
    ],
    '<div class="post-content-v2"><h2>a</h2></div><div class=daily-card><h2>b</h2></div>': [
        (1, "b", "", "unknown")
    ],
    "<article>untitled</article><article><h3>a</h3><h2></h2></article>": [
        (2, "", "", "unknown")
    ],
    "<article><article><h2>in</h2></article><time>t</time></article>": [
        (1, "in", "", "t"),
        (2, "in", "", "unknown"),
    ],
    "<article><h2>SIM <b>swap</b>&nbsp;&amp; a < b <!-- no --> c</h2>": [
        (1, "SIMswap& a < bc", "", "unknown")
    ],
    '<article><a name=x></a><a title="a>b" class=post-title href="?a=1&amp;b">t</a>': [
        (1, "t", "?a=1&b", "unknown")
    ],
    "<article><h2>a<br>b</h2><a href=''></a><a href=x></a><span class='m date'> d </span>": [
        (1, "ab", "", "d")
    ],
    "<main><article><p><h2>open</p>after</span></main><time>outside</time>": [
        (1, "open", "", "unknown")
    ],
    "<article><h2/>beside<a href=/x/>link</a>": [(1, "", "/x/", "unknown")],
    "<article><h2>a<script>'</h2>'</script>b</h2><time>cut <a href=\"o": [
        (1, "ab", "", "cut")
    ],
    '<script src="a.js"/><style/><article><h2>after</h2></article>': [
        (1, "after", "", "unknown")
    ],
    "<!-- <article><h2>a</h2></article> --><script>'<article><h2>b</h2></article>'": [],
}


def make_page_row(page_id: int, html: str | None, status: int | None = 200) -> tuple:
    return page_id, 1, page_id, "daily", "/", status, NOON, html


def test_card_title_link_and_date_selectors_fall_back_in_order(spark):
    pages_df = feed(
        spark,
        "news_pages",
        [make_page_row(page_id, html) for page_id, html in enumerate(PAGES)],
    )
    expected = [
        (page_id, *article)
        for page_id, articles in enumerate(PAGES.values())
        for article in articles
    ]
    assert_same_rows(extract_articles(pages_df), expected)


def test_extraction_matches_reference_parser_on_fuzzed_html(spark):
    tags = [
        "article",
        "div class='post-content x'",
        "DIV class=daily-card",
        "h2",
        "H3",
        "time",
        "span class=date",
        "b",
    ]
    tags += [
        'a href="/a?b=1&amp;c"',
        "a class=post-title",
        "a href",
        "img src=x",
        "br/",
        'h2 id="a"/',
    ]
    fragments = [f"<{tag}>" for tag in tags] + [
        f"</{tag.split()[0].strip('/')}>" for tag in tags
    ]
    fragments += [
        " one ",
        "two&nbsp;",
        "&#8377;",
        "\n",
        "<!-- <h2> -->",
        "<script>'<article>'</script>",
        "<!DOCTYPE>",
    ]
    rng = Random(9)
    documents = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ]

    pages_df = feed(
        spark,
        "news_pages",
        [make_page_row(page_id, html) for page_id, html in enumerate(documents)],
    )
    expected = [
        (i, *article)
        for i, html in enumerate(documents)
        for article in brute_force.extract_page_articles(html, "daily")
    ]
    assert len(expected) > 500
    assert_same_rows(extract_articles(pages_df), expected)


def test_pathological_page_is_fully_parsed(spark):
    # Synthetic page with thousands of unclosed cards, unmatched closing tags and an oversized numeric entity.
    html = "<article><p><h2>a</h2></b>" * 30_000 + f"<article><h2>&#{'9' * 5000};</h2>"
    assert (
        extract_articles(feed(spark, "news_pages", [make_page_row(1, html)])).count()
        == 30_001
    )


def test_extraction_supports_custom_layout(spark):
    pages_df = feed(
        spark,
        "news_pages",
        [make_page_row(1, "<li class=story><h1>a</h1><em>today</em></li>")],
    )
    layout = Layout(cards=["li.story"], titles=["h1"], dates=["em"])
    assert_same_rows(extract_articles(pages_df, layout), [(1, 1, "a", "", "today")])


def test_sample_articles_match_reference_implementation(
    spark, sample_dir, sample_articles
):
    assert_same_rows(queries.fraud_news(spark, sample_dir), sample_articles)
    extracted_df = queries.extract_articles(spark, sample_dir).select(
        "page_id", "card_no", "headline", "date_text", "url"
    )
    assert_same_rows(extracted_df, [article[:5] for article in sample_articles])


def test_crawl_audit_matches_reference_implementation(
    spark, sample_dir, sample_articles
):
    article_counts = Counter(article[0] for article in sample_articles)

    def get_stop_reason(row) -> str | None:
        if row.http_status is None or row.http_status >= 400:
            return "fetch_failed"
        return None if brute_force.find_page_cards(row.html, row.source) else "no_cards"

    expected = []
    pages = (
        read_feed(spark, sample_dir, "news_pages")
        .orderBy("crawl_id", "page_no", "page_id")
        .collect()
    )
    for crawl_id, crawl_pages in groupby(pages, key=lambda row: row.crawl_id):
        crawl_pages = list(crawl_pages)
        stop_idx = next(
            (i for i, row in enumerate(crawl_pages) if get_stop_reason(row)),
            len(crawl_pages),
        )
        stop_info = (
            (crawl_pages[stop_idx].page_no, get_stop_reason(crawl_pages[stop_idx]))
            if stop_idx < len(crawl_pages)
            else (None, None)
        )
        counts = [article_counts[row.page_id] for row in crawl_pages]
        expected.append(
            (
                crawl_id,
                len(crawl_pages),
                *stop_info,
                sum(counts[:stop_idx]),
                sum(counts[stop_idx:]),
            )
        )
    assert_same_rows(queries.crawl_stop_audit(spark, sample_dir), expected)


def test_crawl_stops_at_first_failure_ordered_by_page_number_then_id(spark):
    titled_card = "<article><h2>a</h2></article>"
    untitled_card = "<article></article>"
    crawl_pages = [
        (1, 1, 2, 200, titled_card),
        (2, 1, 1, 399, untitled_card),
        (3, 1, 2, 200, None),
        (4, 1, 2, 200, titled_card * 2),
        (5, 1, 3, 400, titled_card),
        (6, 2, 1, 200, titled_card),
        (7, 3, 1, None, titled_card),
    ]
    rows = [
        (*page_key, "daily", "/", status, NOON, html)
        for *page_key, status, html in crawl_pages
    ]
    audit_df = crawl_stop_audit(
        parse_pages(feed(spark, "news_pages", rows), CRAWL_PAGE_COLUMNS)
    )
    assert_same_rows(
        audit_df,
        [
            (1, 5, 2, "no_cards", 1, 2),
            (2, 1, None, None, 1, 0),
            (3, 1, 1, "fetch_failed", 0, 0),
        ],
    )


def test_news_job_reports_failed_pages_and_preserves_articles_on_empty_run(
    spark, tmp_path
):
    card = '<article><h2>\ufdd1"Phishing", a\\b\r\n₹</h2></article>'
    failed_pages = [
        make_page_row(2, card, 404),
        make_page_row(3, card, None),
        make_page_row(4, None),
    ]
    output_dir = str(tmp_path / "news")

    first_run = jobs.extract_fraud_news(
        spark,
        write_feed(
            tmp_path / "a", "news_pages", [make_page_row(1, card), *failed_pages]
        ),
        output_dir,
    )
    second_run = jobs.extract_fraud_news(
        spark, write_feed(tmp_path / "b", "news_pages", failed_pages), output_dir
    )

    assert first_run.notes[jobs.PROBLEM_PAGES] == {
        "rows": 3,
        "fetch_failed": 2,
        "no_cards": 1,
    }
    assert first_run.notes[jobs.ARTICLES]["phishing"] == 1
    for table in (jobs.ARTICLES, jobs.ARTICLES_CSV, jobs.ARTICLES_JSON):
        article = (
            1,
            1,
            '\ufdd1"Phishing", a\\b\r\n₹',
            "unknown",
            "",
            "phishing",
            "daily",
            NOON,
        )
        assert_same_rows(second_run.read(table), [article])


def test_archive_merge_is_idempotent_and_order_independent(spark, tmp_path):
    articles = make_edge_case_feeds()["news_articles"]
    full_load_store = jobs.merge_article_archive(
        feed(spark, "news_articles", articles), str(tmp_path / "a")
    )
    for batch in (articles[120:], articles[:120], articles[120:]):
        incremental_store = jobs.merge_article_archive(
            feed(spark, "news_articles", batch), str(tmp_path / "b")
        )

    for table in (jobs.STORIES, jobs.REJECTED_ARTICLES):
        assert_same_rows(incremental_store.read(table), full_load_store.read(table))
    invalid_articles = [
        article for article in articles if article[1] is None or not article[3]
    ]
    assert incremental_store.read(jobs.REJECTED_ARTICLES).count() == len(
        invalid_articles
    )


def test_taxonomy_join_matches_inlined_rules(spark):
    feeds = make_edge_case_feeds()
    articles_df = feed(spark, "news_articles", feeds["news_articles"])
    rules_df = feed(
        spark,
        "fraud_taxonomy",
        [*feeds["fraud_taxonomy"], (9, "short", ["🙂", "QR", "sim"])],
    )
    assert_same_rows(
        retag_with_taxonomy(articles_df, rules_df, max_inline=0),
        retag_with_taxonomy(articles_df, rules_df),
    )


def test_classifier_outperforms_keyword_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    articles_df = read_feed(spark, sample_dir, "news_articles")
    predictions_df = queries.learn_fraud_type(spark, sample_dir)
    test_rows = predictions_df.filter("data_split = 'test'").collect()
    model_correct = sum(row.predicted_type == row.reviewed_type for row in test_rows)
    keyword_correct = sum(row.keyword_type == row.reviewed_type for row in test_rows)
    assert predictions_df.count() == articles_df.dropna(subset="headline").count()
    assert model_correct > keyword_correct + 0.1 * len(test_rows)

    is_train = col("scraped_at").cast("date") < queries.CURRENT_FROM
    relabelled_df = articles_df.withColumn(
        "reviewed_type", when(is_train, col("reviewed_type")).otherwise("other")
    )
    store = models.train_fraud_classifier(
        relabelled_df.repartition(5), str(tmp_path), queries.CURRENT_FROM
    )
    inference_df = models.predict_fraud_types(
        articles_df.withColumn("headline", upper("headline")), str(tmp_path)
    )
    assert store.notes[models.FRAUD_PREDICTIONS]["model_accuracy"] == 0
    assert_same_rows(
        inference_df, predictions_df.select("article_id", "predicted_type")
    )


def test_classifier_predicts_not_fraud_without_training_labels(spark, tmp_path):
    rows = [
        (1, "phishing", None, None, None, None, "phishing"),
        (2, "", None, None, None, NOON, None),
    ]
    store = models.train_fraud_classifier(
        feed(spark, "news_articles", rows), str(tmp_path), date(2025, 4, 1)
    )
    expected = [
        (1, "test", "phishing", "phishing", "not_fraud"),
        (2, "unlabelled", None, "not_fraud", "not_fraud"),
    ]
    assert_same_rows(store.read(models.FRAUD_PREDICTIONS), expected)


def test_classifier_supports_high_cardinality_labels(spark):
    words = ["".join(letters) for letters in product("abcdefghijk", repeat=3)]
    labelled_df = make_dataframe(
        spark, [(word, word) for word in words], "headline string, reviewed_type string"
    )
    assert_same_rows(classify(labelled_df, train_classifier(labelled_df)), labelled_df)
