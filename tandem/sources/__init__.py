"""Readers and writers: tables and text files in, rule and itemset files out."""

from tandem.sources.readers import (
    CONDITIONS_SCHEMA,
    NEWS_POSTS_SCHEMA,
    read_conditions,
    read_news_posts,
    read_transactions,
    read_documents,
)
from tandem.sources.writers import rule_lines, write_rules, write_top_itemsets, write_table

__all__ = [
    "CONDITIONS_SCHEMA",
    "NEWS_POSTS_SCHEMA",
    "read_conditions",
    "read_news_posts",
    "read_transactions",
    "read_documents",
    "write_rules",
    "rule_lines",
    "write_top_itemsets",
    "write_table",
]
