"""Filter crawler traffic out of page views before building features."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from featureloom.jobs.store import JobResult
from featureloom.listings.crawlers import CrawlerRule, find_crawler_ids
from featureloom.operators.skew import lookup_join
from featureloom.plans.listings import PV_LOG
from featureloom.plans.schema import Table
from featureloom.session import run_concurrently
from featureloom.sources.files import replacing
from featureloom.sources.parquet import table_path, write_and_read_back
from featureloom.sources.scratch import materialize

CRAWLER_VIEWS = replace(PV_LOG, name="crawler_views")


def split_crawler_views(
    views: DataFrame, destination: str, rule: CrawlerRule = CrawlerRule()
) -> JobResult:
    """Split `views` into the source tables `pv_log` and `crawler_views` in `destination`.

    All views from a user flagged as a crawler go to `crawler_views`, regardless of timestamp. Each
    input row is written to exactly one table, and a rerun overwrites both.
    """
    spark = views.sparkSession
    crawler_ids = materialize(find_crawler_ids(views, rule))

    def write_split(table: Table, join_type: str) -> int:
        split_df = table.conform(
            lookup_join(views, crawler_ids, ["user_id"], join_type)
        )
        with replacing(spark, table_path(destination, table)) as output_dir:
            return write_and_read_back(split_df, output_dir, "errorifexists").count()

    write_tasks = partial(write_split, PV_LOG, "left_anti"), partial(
        write_split, CRAWLER_VIEWS, "left_semi"
    )
    row_counts = dict(
        zip([PV_LOG.name, CRAWLER_VIEWS.name], run_concurrently(spark, *write_tasks))
    )
    return JobResult(
        "set-crawlers-aside", row_counts, details={"crawlers": crawler_ids.count()}
    )
