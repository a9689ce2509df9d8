"""Fraud news transformations: article tagging, aggregate counts, the story archive and crawl audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    nullif,
    pmod,
    size,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from paytide.functions.fraud import FRAUD_KEYWORDS, NOT_FRAUD, tag_fraud_type
from paytide.functions.labels import is_anomaly
from paytide.functions.numeric import percent_of
from paytide.functions.parsing import truncate_to_month
from paytide.operators.series import descending_rank
from paytide.session import literal_table, stage, with_columns_evaluated_once

ALL_FRAUD = "all_fraud"
NEWS_LAGS = (-1, 0, 1)
_CRAWL_SALT_BUCKETS = 1024

# Columns that ``parse_pages`` must pass through for ``explode_page_articles`` and ``crawl_stop_audit``.
ARTICLE_PAGE_COLUMNS = ("page_id", "source", "fetched_at")
CRAWL_PAGE_COLUMNS = ("crawl_id", "page_no", "page_id")


def with_fraud_type(articles: DataFrame) -> DataFrame:
    """Add ``fraud_type`` by matching each headline against the built-in keywords."""
    return with_columns_evaluated_once(
        articles, {"fraud_type": tag_fraud_type(col("headline"))}
    )


def with_article_month(articles: DataFrame) -> DataFrame:
    """Add ``article_month`` from ``date_text``, or null if the date cannot be parsed."""
    return with_columns_evaluated_once(
        articles, {"article_month": truncate_to_month(col("date_text"))}
    )


def explode_page_articles(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one tagged row per article. Repeated stories are not deduplicated."""
    return with_fraud_type(
        parsed_pages.select(*ARTICLE_PAGE_COLUMNS, inline("articles"))
    ).select(
        "page_id",
        "card_no",
        "headline",
        "date_text",
        "url",
        "fraud_type",
        "source",
        col("fetched_at").alias("scraped_at"),
    )


def fraud_type_counts(tagged_df: DataFrame) -> DataFrame:
    """Count articles by fraud type, sorted by descending count."""
    fraud_df = tagged_df.filter(col("fraud_type") != NOT_FRAUD)
    counts = fraud_df.groupBy("fraud_type").agg(count("*").alias("article_count"))
    return counts.withColumn(
        "count_rank", descending_rank("article_count", ())
    ).orderBy("count_rank", "fraud_type")


def fraud_news_monthly(tagged_df: DataFrame) -> DataFrame:
    """Return the article count, distinct story count and share of monthly articles, by month and fraud type.

    Articles without a parseable date are grouped under a null month.
    """
    counts = (
        with_article_month(tagged_df)
        .groupBy("article_month", "fraud_type")
        .agg(
            count("*").alias("article_count"),
            count_distinct(nullif("url", lit(""))).alias("story_count"),
        )
    )
    month_total = F.sum("article_count").over(Window.partitionBy("article_month"))
    return counts.withColumn("share_pct", percent_of(col("article_count"), month_total))


def news_anomaly_correlation(tagged_df: DataFrame, zscores: DataFrame) -> DataFrame:
    """Correlate the monthly fraction of anomalous markets with fraud article counts at each of ``NEWS_LAGS``.

    Both inputs are aggregated by month before joining, so the join size depends only on the number of months.
    """
    anomaly_rates = zscores.groupBy("report_month").agg(
        avg(is_anomaly().cast("int")).alias("rate")
    )
    monthly_news = (
        with_article_month(tagged_df)
        .groupBy("article_month", "fraud_type")
        .count()
        .groupBy("article_month")
        .agg(
            map_from_entries(collect_list(struct("fraud_type", "count"))).alias(
                "by_type"
            )
        )
    )
    counts = {
        name: coalesce(try_element_at("by_type", lit(name)), lit(0))
        for name in FRAUD_KEYWORDS
    }
    counts[ALL_FRAUD] = sum(counts.values())
    lagged_pairs = (
        anomaly_rates.withColumn("lag_months", explode(lit(list(NEWS_LAGS))))
        .join(
            broadcast(monthly_news),
            add_months("report_month", "lag_months") == col("article_month"),
            "left",
        )
        .withColumns(counts)
        .unpivot(["lag_months", "rate"], list(counts), "fraud_type", "articles")
    )
    has_variance = (F.min("rate") < F.max("rate")) & (
        F.min("articles") < F.max("articles")
    )
    pearson = try_divide(
        covar_pop("rate", "articles"), stddev_pop("rate") * stddev_pop("articles")
    )
    correlations = lagged_pairs.groupBy("fraud_type", "lag_months").agg(
        count("*").alias("months_count"),
        F.sum("articles").alias("article_count"),
        when(has_variance, pearson).alias("correlation"),
    )
    all_keys = literal_table(
        tagged_df.sparkSession,
        [(name, lag) for name in counts for lag in NEWS_LAGS],
        "fraud_type string, lag_months int",
    )
    return all_keys.join(correlations, all_keys.columns, "left").fillna(
        0, ["months_count", "article_count"]
    )


def crawl_stop_audit(parsed_pages: DataFrame) -> DataFrame:
    """Find each crawl's first page that failed or has no article cards, and count the articles before and after it.

    Crawls are salted by a hash of ``page_id`` so that a long crawl is not processed by a single task.
    """
    salt = pmod(xxhash64("page_id"), lit(_CRAWL_SALT_BUCKETS))
    salted_pages = stage(
        parsed_pages.withColumns({"articles": size("articles"), "part": salt})
    )
    first_problem = F.min(
        when(isnotnull("problem"), struct("page_no", "page_id", "problem"))
    )
    bucket_stops = salted_pages.groupBy("crawl_id", "part").agg(
        first_problem.alias("stop")
    )
    crawl_stops = bucket_stops.withColumn(
        "stop", F.min("stop").over(Window.partitionBy("crawl_id"))
    )
    stop = col("stop")
    article_count = col("articles")
    is_after_stop = struct("page_no", "page_id", "problem") > stop
    return (
        salted_pages.join(crawl_stops, ["crawl_id", "part"], "left")
        .groupBy(
            "crawl_id",
            stop.page_no.alias("stop_page_no"),
            stop.problem.alias("stop_reason"),
        )
        .agg(
            count("*").alias("page_count"),
            F.sum(when(is_after_stop, 0).otherwise(article_count)).alias(
                "articles_before_stop"
            ),
            F.sum(when(is_after_stop, article_count).otherwise(0)).alias(
                "articles_after_stop"
            ),
        )
        .select(
            "crawl_id",
            "page_count",
            "stop_page_no",
            "stop_reason",
            "articles_before_stop",
            "articles_after_stop",
        )
    )


def rejected_articles(articles: DataFrame) -> DataFrame:
    """Return the articles that are missing a URL or headline, with a ``reject_reason``."""
    return _with_reject_reason(articles).dropna(subset="reject_reason")


def to_stories(articles: DataFrame) -> DataFrame:
    """Convert valid articles to story records, with ``first_seen`` and ``last_seen`` set to ``scraped_at``."""
    return (
        _with_reject_reason(articles)
        .filter(isnull("reject_reason"))
        .withColumns({"first_seen": col("scraped_at"), "last_seen": col("scraped_at")})
        .select(
            "url",
            "article_id",
            "headline",
            "date_text",
            "source",
            "first_seen",
            "last_seen",
        )
    )


def merge_stories(stories: DataFrame) -> DataFrame:
    """Merge stories into one tagged row per URL, keeping the latest version and the earliest ``first_seen``.

    The merge uses only min and max aggregates, so it is idempotent and order-independent.
    """
    merged_df = stories.groupBy("url").agg(
        F.max(
            struct("last_seen", "article_id", "headline", "date_text", "source")
        ).alias("latest"),
        F.min("first_seen").alias("first_seen"),
    )
    return with_fraud_type(merged_df.select("url", "latest.*", "first_seen")).select(
        "url",
        "article_id",
        "headline",
        "date_text",
        "source",
        "fraud_type",
        "first_seen",
        "last_seen",
    )


def _with_reject_reason(articles: DataFrame) -> DataFrame:
    is_url_missing = isnull("url") | (col("url") == "")
    return articles.withColumn(
        "reject_reason",
        when(is_url_missing, "no_url").when(isnull("headline"), "no_headline"),
    )
