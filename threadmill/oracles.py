"""Reference SQL for the jobs whose result SQL states exactly, run by the tests on DuckDB.

Each statement reads the input tables as views under their table names.  The
statements live beside the jobs they describe; this module only gathers them
under the jobs' names.
"""

from threadmill.plans import layers, reports, trends

ORACLE_SQL: dict[str, str] = {
    "junk_filter": layers.JUNK_FILTER_SQL,
    "junk_filter_report": layers.JUNK_FILTER_REPORT_SQL,
    "duplicate_ingest_report": layers.DUPLICATE_INGEST_REPORT_SQL,
    "text_features": layers.TEXT_FEATURES_SQL,
    "post_dates": layers.POST_DATES_SQL,
    "clean_text": layers.CLEAN_TEXT_SQL,
    "silver_posts": layers.SILVER_POSTS_SQL,
    "silver_scan": layers.SILVER_SCAN_SQL,
    "bronze_scan": layers.BRONZE_SCAN_SQL,
    "bronze_compaction": layers.BRONZE_SCAN_SQL,
    "engagement_level": layers.ENGAGEMENT_LEVEL_SQL,
    "text_for_embedding": layers.TEXT_FOR_EMBEDDING_SQL,
    "keyword_match": layers.KEYWORD_MATCH_SQL,
    "gold_posts": layers.GOLD_POSTS_SQL,
    "gold_date_range_scan": layers.GOLD_DATE_RANGE_SCAN_SQL,
    "gold_stream": layers.GOLD_POSTS_SQL,
    "medallion_refresh": layers.GOLD_POSTS_SQL,
    "silver_stream": layers.SILVER_POSTS_SQL,
    "silver_posts_legacy_urls": layers.SILVER_POSTS_LEGACY_URLS_SQL,
    "topic_flags": layers.TOPIC_FLAGS_SQL,
    "sentiment_lexicon": layers.SENTIMENT_LEXICON_SQL,
    "work_overwhelm_slice": reports.WORK_OVERWHELM_SLICE_SQL,
    "topic_daily_counts": reports.TOPIC_DAILY_COUNTS_SQL,
    "engagement_by_topic": reports.ENGAGEMENT_BY_TOPIC_SQL,
    "sentiment_by_subreddit_month": reports.SENTIMENT_BY_SUBREDDIT_MONTH_SQL,
    "topic_cooccurrence": reports.TOPIC_COOCCURRENCE_SQL,
    "top_posts_by_topic": reports.TOP_POSTS_BY_TOPIC_SQL,
    "community_daily_activity": reports.COMMUNITY_DAILY_ACTIVITY_SQL,
    "current_posts": trends.CURRENT_POSTS_SQL,
    "rising_posts": trends.RISING_POSTS_SQL,
    "topic_spikes": trends.TOPIC_SPIKES_SQL,
    "emerging_terms": trends.EMERGING_TERMS_SQL,
    "keyword_audit": trends.KEYWORD_AUDIT_SQL,
    "stream_lag_report": trends.STREAM_LAG_REPORT_SQL,
}
