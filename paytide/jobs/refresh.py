"""Resumable end-to-end pipeline: cleaning, news extraction, warehouse load and anomaly detection.

Each stage publishes to its own subdirectory and reads only the committed output of upstream
stages, so it never sees a partial write.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from paytide.jobs.cleaning import MONTHLY_MASTER, SYSTEMS_MASTER, clean_workbooks
from paytide.jobs.detection import ANOMALY_RESULTS, detect_in_warehouse
from paytide.jobs.news import ARTICLES, extract_fraud_news
from paytide.jobs.warehouse import load_warehouse
from paytide.schemas import WAREHOUSE_SCHEMAS
from paytide.sources.store import Store

logger = logging.getLogger(__name__)

CLEAN, NEWS, LOAD, DETECT = STAGES = ("clean", "news", "warehouse", "anomalies")


def full_refresh(
    spark: SparkSession, landing_path: str, pages_path: str, root: str
) -> None:
    """Run the stages in order under ``root``, checkpointing progress after each one.

    Resumes the previous run if it had the same inputs and did not complete; otherwise starts
    from the first stage.
    """
    stage_paths = {name: f"{root}/{name}" for name in STAGES}
    stages = {
        CLEAN: partial(clean_workbooks, spark, landing_path),
        NEWS: partial(extract_fraud_news, spark, pages_path),
        LOAD: partial(load_cleaned, spark, stage_paths[CLEAN], stage_paths[NEWS]),
        DETECT: partial(detect_in_warehouse, spark, stage_paths[LOAD]),
    }
    checkpoint = Store(spark, root)
    completed_stages = checkpoint.notes.get("finished", [])
    if len(completed_stages) == len(STAGES) or checkpoint.notes.get("inputs") != [
        landing_path,
        pages_path,
    ]:
        completed_stages = []
    for name, run_stage in stages.items():
        if name in completed_stages:
            logger.info("Stage %s finished earlier and is not repeated.", name)
            continue
        completed_stages = [*completed_stages, name]
        with checkpoint.revise(
            inputs=[landing_path, pages_path], finished=completed_stages
        ):
            run_stage(stage_paths[name])


def load_cleaned(
    spark: SparkSession, cleaned: str, news: str | None, location: str
) -> Store:
    """Load the warehouse from the cleaning job's output and, if available, the news job's output."""
    cleaned_store = Store(spark, cleaned)
    news_store = Store(spark, news) if news else None
    articles_df = (
        news_store.read(ARTICLES) if news_store and ARTICLES in news_store else None
    )
    return load_warehouse(
        cleaned_store.read(MONTHLY_MASTER),
        cleaned_store.read(SYSTEMS_MASTER),
        articles_df,
        location,
    )


def refresh_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count, market count and total volume of each warehouse table and the anomaly results."""
    warehouse = Store(spark, f"{root}/{LOAD}")
    tables = {name: warehouse.read(name) for name in WAREHOUSE_SCHEMAS}
    tables[ANOMALY_RESULTS] = Store(spark, f"{root}/{DETECT}").read(ANOMALY_RESULTS)

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        market_count = lit(None)
        total_volume = lit(None)
        if "market_id" in df.columns:
            market_count = count_distinct("market_id")
            total_volume = F.sum("volume_mn")
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            market_count.cast("bigint").alias("market_count"),
            total_volume.cast("decimal(22,2)").alias("total_volume_mn"),
        )

    return reduce(
        DataFrame.union, (summarize_table(name, df) for name, df in tables.items())
    )
