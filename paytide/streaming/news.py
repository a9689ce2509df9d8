"""Streaming job that extracts tagged articles and their daily counts from listing pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from paytide.operators.news import ARTICLE_PAGE_COLUMNS, explode_page_articles
from paytide.session import cached, run_concurrently
from paytide.sources.pages import Layout, parse_pages
from paytide.sources.store import Transaction
from paytide.streaming.runner import start_stream

LIVE_ARTICLES = "live_articles"
DAILY_COUNTS = "daily_article_counts"

_DAY_KEY = ("scraped_on", "source", "fraud_type")


def follow_fraud_news(
    pages: DataFrame,
    location: str,
    interval: str | None = None,
    layout: Layout = Layout(),
) -> StreamingQuery:
    """Append articles to ``live_articles`` and update ``daily_article_counts`` in one transaction.

    Each page arrives only once, so distinct page counts are additive across micro-batches.
    """

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        with cached(batch_df) as articles:
            batch_counts = (
                articles.withColumn("scraped_on", col("scraped_at").cast("date"))
                .groupBy(*_DAY_KEY)
                .agg(
                    count("*").alias("article_count"),
                    count_distinct("page_id").alias("page_count"),
                )
            )
            run_concurrently(
                transaction.spark,
                [
                    partial(transaction.append, LIVE_ARTICLES, articles),
                    partial(
                        transaction.merge,
                        DAILY_COUNTS,
                        batch_counts,
                        _DAY_KEY,
                        _sum_daily_counts,
                    ),
                ],
            )

    articles = explode_page_articles(parse_pages(pages, ARTICLE_PAGE_COLUMNS, layout))
    return start_stream(articles, location, process_batch, interval)


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("article_count", "page_count"))
    )
