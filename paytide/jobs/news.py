"""Jobs that extract tagged articles from stored listing pages and merge them into a story archive."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from paytide.functions.fraud import FRAUD_KEYWORDS
from paytide.operators import news
from paytide.session import run_concurrently, stage
from paytide.sources.feeds import scan_repartitioned
from paytide.sources.pages import FETCH_FAILED, NO_CARDS, Layout, parse_pages
from paytide.sources.store import Store

logger = logging.getLogger(__name__)

ARTICLES = "articles"
ARTICLES_CSV = "articles_csv"
ARTICLES_JSON = "articles_json"
PROBLEM_PAGES = "problem_pages"
STORIES = "stories"
REJECTED_ARTICLES = "rejected_articles"


def extract_fraud_news(
    spark: SparkSession, pages: str, output: str, layout: Layout = Layout()
) -> Store:
    """Extract tagged articles from the ``pages`` path and publish them as Parquet, CSV and a JSON backup.

    Existing articles are preserved if none are extracted. Pages that failed to fetch or have no article
    cards go to ``problem_pages``. Counts per problem and fraud type are logged and saved as store metadata.
    """
    fraud_type_counts = [
        count_if(col("fraud_type") == name).alias(name) for name in FRAUD_KEYWORDS
    ]
    problem_counts = [
        count_if(col("problem") == name).alias(name)
        for name in (FETCH_FAILED, NO_CARDS)
    ]
    parsed_df = stage(
        parse_pages(
            scan_repartitioned(spark, pages, "news_pages"),
            news.ARTICLE_PAGE_COLUMNS,
            layout,
        )
    )
    articles_df = news.explode_page_articles(parsed_df)
    problems_df = parsed_df.dropna(subset="problem").drop("articles")
    store = Store(spark, output)
    with store.revise() as txn:
        txn.notes[ARTICLES], txn.notes[PROBLEM_PAGES], *_ = run_concurrently(
            spark,
            [
                partial(
                    txn.replace,
                    ARTICLES,
                    articles_df,
                    unless_empty=True,
                    measures=fraud_type_counts,
                ),
                partial(
                    txn.replace, PROBLEM_PAGES, problems_df, measures=problem_counts
                ),
                partial(
                    txn.replace, ARTICLES_CSV, articles_df, "csv", unless_empty=True
                ),
                partial(
                    txn.replace, ARTICLES_JSON, articles_df, "json", unless_empty=True
                ),
            ],
        )
    for name in (ARTICLES, PROBLEM_PAGES):
        logger.info("%s: %s", name, store.notes[name])
    return store


def merge_article_archive(articles: DataFrame, archive_path: str) -> Store:
    """Upsert stories into the archive by URL. The merge is idempotent."""
    store = Store(articles.sparkSession, archive_path)
    with store.revise() as txn:
        run_concurrently(
            store.spark,
            [
                partial(
                    txn.merge,
                    STORIES,
                    news.to_stories(articles),
                    ["url"],
                    news.merge_stories,
                ),
                partial(
                    txn.upsert,
                    REJECTED_ARTICLES,
                    news.rejected_articles(articles),
                    ["article_id"],
                ),
            ],
        )
    return store
