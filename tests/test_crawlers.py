"""Tests for crawler detection based on page view rate."""

from datetime import timedelta

from featureloom.jobs.cleaning import CRAWLER_VIEWS, split_crawler_views
from featureloom.listings.crawlers import CrawlerRule
from featureloom.plans.listings import PV_LOG
from featureloom.sources.parquet import read_table
from tests.support import NOW, assert_same_rows, make_df


def make_views(user_id, *offset_seconds, listing="a"):
    return [
        (listing, user_id, NOW + timedelta(seconds=offset)) for offset in offset_seconds
    ]


def test_any_burst_quarantines_all_views_from_that_user(spark, tmp_path, large_tables):
    crawler_views = make_views("across minutes", 30, 70, 89.999999, 9999) + make_views(
        "busy", *range(500)
    )
    crawler_views += [
        view for listing in "abc" for view in make_views("at once", 0, listing=listing)
    ]
    valid_views = make_views("a minute apart", 30, 70, 90) + make_views(
        "repeated", 1, 1, 1, 2
    )
    valid_views += make_views("", 1, 2, 3) + make_views(None, 1, 2, 3)
    for views in (crawler_views[:4], crawler_views + valid_views):
        split_crawler_views(
            make_df(spark, PV_LOG, views), str(tmp_path), CrawlerRule(views=3)
        )
    assert_same_rows(read_table(spark, str(tmp_path), PV_LOG), valid_views)
    assert_same_rows(read_table(spark, str(tmp_path), CRAWLER_VIEWS), crawler_views)
