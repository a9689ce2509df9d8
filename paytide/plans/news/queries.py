"""Queries over news listing pages and scraped headlines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from paytide.jobs import models
from paytide.jobs import news as news_jobs
from paytide.operators import news, taxonomy
from paytide.operators.analyses import zscore_anomalies
from paytide.operators.series import series_metrics
from paytide.session import create_scratch_folder
from paytide.sources import pages
from paytide.sources.feeds import feed_path, read_feed, read_feed_repartitioned

# Articles scraped before this date are historical; the rest belong to the current financial year.
CURRENT_FROM = date(2025, 4, 1)


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headline, link and date of every article card on the stored listing pages."""
    return pages.extract_articles(_read_pages(spark, data_dir))


def fraud_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and tag articles from the stored pages, save them as CSV and JSON, and read back the CSV."""
    store = news_jobs.extract_fraud_news(
        spark, feed_path(data_dir, "news_pages"), create_scratch_folder(spark, "news")
    )
    return store.read(news_jobs.ARTICLES_CSV)


def crawl_stop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's first page that failed or had no article cards, and what stopping there would miss."""
    return news.crawl_stop_audit(
        pages.parse_pages(_read_pages(spark, data_dir), news.CRAWL_PAGE_COLUMNS)
    )


def tag_fraud_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each headline with the first fraud type whose keywords it contains."""
    return _read_tagged_articles(spark, data_dir).select(
        "article_id", "headline", "fraud_type"
    )


def fraud_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud articles by type, in descending order of count."""
    return news.fraud_type_counts(_read_tagged_articles(spark, data_dir))


def fraud_news_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article count, distinct story count and share of monthly news, by month and fraud type."""
    return news.fraud_news_monthly(_read_tagged_articles(spark, data_dir))


def news_anomaly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether fraud news rises before, during or after months in which many markets are anomalous."""
    zscores_df = zscore_anomalies(
        series_metrics(read_feed(spark, data_dir, "monthly_figures"))
    )
    return news.news_anomaly_correlation(
        _read_tagged_articles(spark, data_dir), zscores_df
    )


def retag_with_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retag the archive using the analysts' taxonomy rules and show which tags would change."""
    return taxonomy.retag_with_taxonomy(
        _read_articles(spark, data_dir), read_feed(spark, data_dir, "fraud_taxonomy")
    )


def merge_article_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge historical and then current articles into the archive, and return it with one row per story."""
    articles_df = read_feed(spark, data_dir, "news_articles")
    archive_dir = create_scratch_folder(spark, "archive")
    is_current = coalesce(col("scraped_at").cast("date") >= CURRENT_FROM, lit(False))
    news_jobs.merge_article_archive(articles_df.filter(~is_current), archive_dir)
    return news_jobs.merge_article_archive(
        articles_df.filter(is_current), archive_dir
    ).read(news_jobs.STORIES)


def learn_fraud_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on historical analyst labels and return each headline's predicted and keyword-based fraud types."""
    store = models.train_fraud_classifier(
        _read_articles(spark, data_dir),
        create_scratch_folder(spark, "classifier"),
        CURRENT_FROM,
    )
    return store.read(models.FRAUD_PREDICTIONS)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_repartitioned(spark, data_dir, "news_pages")


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_repartitioned(spark, data_dir, "news_articles")


def _read_tagged_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.with_fraud_type(_read_articles(spark, data_dir))
