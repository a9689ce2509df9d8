"""Explicit schemas for all input feeds and warehouse tables. Schema inference is never used."""

_FIGURES_DDL = "banks_live int, volume_mn decimal(12,2), value_cr decimal(15,2)"

FEED_SCHEMAS = {
    "sheet_rows": """
        file_path string, market_id bigint, sheet_index int, sheet_name string,
        is_active boolean, row_no int, cells array<string>""",
    "workbook_files": """
        file_path string, market_id bigint, arrived_at timestamp_ntz, content binary""",
    "csv_files": "file_path string, dataset string, content string",
    "pdf_files": "source_file string, content binary",
    "report_tables": """
        source_file string, extractor string, page_number int, table_index int,
        table_rows array<array<string>>""",
    "monthly_figures": f"market_id bigint, report_month date, {_FIGURES_DDL}",
    "monthly_revisions": f"""
        revision_id bigint, market_id bigint, report_month date, received_at timestamp_ntz,
        is_withdrawn boolean, {_FIGURES_DDL}""",
    "system_figures": """
        market_id bigint, report_month date, payment_system string, volume_mn decimal(12,2),
        value_cr decimal(15,2)""",
    "payments": """
        payment_id bigint, market_id bigint, paid_at timestamp_ntz, received_at timestamp_ntz,
        payment_system string, bank_code string, payer_id bigint, amount_rs decimal(14,2)""",
    "news_pages": """
        page_id bigint, crawl_id bigint, page_no int, source string, url string,
        http_status int, fetched_at timestamp_ntz, html string""",
    "news_articles": """
        article_id bigint, headline string, date_text string, url string, source string,
        scraped_at timestamp_ntz, reviewed_type string""",
    "known_events": "report_month date, context string",
    "fraud_taxonomy": "priority bigint, fraud_type string, keywords array<string>",
}

MONTHLY_MASTER_COLUMNS = """
    market_id bigint, report_month date, banks_live bigint, volume_mn double, value_cr double,
    volume_mom_pct double, value_mom_pct double, avg_txn_value_rs double, volume_yoy_pct double,
    financial_year string"""
SYSTEMS_MASTER_COLUMNS = """
    market_id bigint, report_month date, month_label string, payment_system string,
    volume_mn double, value_cr double, share_of_volume_pct double, share_of_value_pct double"""

# Stored fact tables also have a unique ``id`` and a ``created_at`` timestamp.
WAREHOUSE_SCHEMAS = {
    "dim_date": """
        date_id int, report_month date, month_num smallint, month_name string, quarter smallint,
        calendar_year smallint, financial_year string, fy_month_num smallint""",
    "dim_payment_system": """
        system_id int, system_name string, system_category string, full_name string,
        description string""",
    "fact_upi_monthly": f"""
        market_id bigint, date_id int, {_FIGURES_DDL}, volume_mom_pct decimal(8,2),
        value_mom_pct decimal(8,2), avg_txn_value_rs decimal(10,2), volume_yoy_pct decimal(8,2)""",
    "fact_payment_systems": """
        market_id bigint, date_id int, system_id int, volume_mn decimal(12,2),
        value_cr decimal(15,2), share_of_volume_pct decimal(6,2),
        share_of_value_pct decimal(6,2)""",
    "fact_news_sentiment": """
        article_id bigint, date_id int, article_month date, headline string, fraud_type string,
        source string, article_url string, scraped_at timestamp_ntz""",
}
