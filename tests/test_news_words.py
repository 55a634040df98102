"""Shared rare words, rising phrases and quoted posts against DuckDB SQL."""

import os

import pytest

from duck_helpers import assert_close, duck
from tandem.plans import news, news_sql


def test_quoted_posts(spark, sf0001):
    assert_close(news.quoted_posts(spark, sf0001), duck(sf0001), news_sql.QUOTED_POSTS_SQL.replace("{threshold}", "0.85"))
