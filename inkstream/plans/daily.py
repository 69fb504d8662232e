"""The scheduled day on a kept lake: land new fetches, load what they bring, renew the insights they touch.

A lake is one folder with everything the daily run keeps:

* ``bronze`` and ``page_marks``: landed pages, and the fetch each came from;
* ``fetch_failures``: fetches that didn't land, and why;
* the nine typed tables, the article history and the marks of what is loaded
  (see ``inkstream.plans.lake``);
* ``sentiment_scores``, ``emotion_scores`` and ``insights``: scores of every
  article, partitioned by month of publication;
* ``fetches``: the fetches that are through.

A run costs what its fetches bring, however large the lake is: they are landed
and parsed once, only partitions that may hold their articles are read, and
only these articles are scored. It never goes back in time: an older fetch that
comes late replaces no newer page, and no row of a newer landing. A run that
breaks off is repeated by the next one, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.functions.keys import surrogate_key
from inkstream.functions.times import utc_date
from inkstream.operators import scoring
from inkstream.operators.silver import contract
from inkstream.operators.versions import explode_versions
from inkstream.plans.common import DEFAULT_RUN_DATE, bronze, materialize, read, work_dir
from inkstream.plans.gold import INSIGHT_COLUMNS, insight_rows
from inkstream.plans.lake import catch_up
from inkstream.plans.landing import as_envelopes, failed_fetches, land_newer, landed_pages
from inkstream.plans.upserts import open_store, read_stored
from inkstream.session import at_once
from inkstream.sources.bronze import read_bronze_store
from inkstream.sources.storage import path_exists, rows_with_keys, table_exists, upsert, write_table

KEY = ["article_id"]
SCORE_TABLES = ("sentiment_scores", "emotion_scores", "insights")


def article_keys(versions: DataFrame) -> DataFrame:
    """The different articles (article_id) among versions."""
    return (versions.where(F.col("source_article_id").isNotNull())
            .select(surrogate_key("source_system", "source_article_id").alias("article_id")).distinct())


def renew_scores(spark: SparkSession, lake: str, lexicon: DataFrame, keys: DataFrame | None = None) -> None:
    """Score the lake's articles among ``keys`` (article_id), or all of them, and put their rows in its score tables."""
    def held(name: str) -> DataFrame:
        return (read_stored(spark, lake, name) if keys is None else
                contract(name).align(rows_with_keys(keys, f"{lake}/{name}", KEY, "ingestion_date")))

    articles, content = at_once(held, ("articles", "article_content"))
    scored = materialize(scoring.scored_articles(articles, content)
                         .withColumn("month", F.date_format("publication_date", "yyyy-MM")), "articles-to-score")
    sentiment, emotions = at_once(lambda score: materialize(score(scored, lexicon), score.__name__),
                                  (scoring.sentiment, scoring.emotions))
    months = scored.select("article_id", "month")
    tables = dict(zip(SCORE_TABLES, (sentiment, emotions, insight_rows(scored, sentiment, emotions).select(*INSIGHT_COLUMNS))))
    at_once(lambda name: upsert(tables[name].join(months, "article_id"), f"{lake}/{name}", KEY, ["month"]), tables)


def open_lake(spark: SparkSession, root: str, lake: str | None = None, run_date=DEFAULT_RUN_DATE) -> str:
    """The lake to keep current. A new one begins with the folder's typed tables and landed pages, all of it scored."""
    lake = open_store(spark, root, lake)
    if not table_exists(spark, f"{lake}/insights"):
        catch_up(spark, bronze(spark, root), lake, run_date)
        renew_scores(spark, lake, read(spark, root, "emotion_lexicon"))
    return lake


def run_day(spark: SparkSession, root: str, fetches: DataFrame, lake: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Land one day's ``fetches`` in the lake, load the pages and renew the scores of their articles; reports the days loaded."""
    at_once(lambda step: step(), [
        lambda: upsert(failed_fetches(fetches).dropDuplicates(["fetch_id"]), f"{lake}/fetch_failures", ["fetch_id"]),
        lambda: land_newer(fetches, f"{lake}/bronze", f"{lake}/page_marks")])
    # The calendar days that these fetches belong to. Pages landed on them before are known and aren't loaded again.
    days = F.col("ingestion_date").isin([r[0] for r in fetches.select(utc_date("requested_at")).distinct().collect()])
    pages = bronze(spark, root).where(days)
    if path_exists(spark, f"{lake}/bronze"):
        pages = pages.unionByName(read_bronze_store(spark, f"{lake}/bronze").where(days))
    lexicon = read(spark, root, "emotion_lexicon")
    loaded = catch_up(spark, pages, lake, run_date,
                      then=lambda versions: renew_scores(spark, lake, lexicon, materialize(article_keys(versions), "touched")))
    write_table(fetches.select("fetch_id"), f"{lake}/fetches", mode="append")
    return loaded


def new_fetches(fetches: DataFrame, lake: str) -> DataFrame:
    """The fetches that no run has taken in yet."""
    through = f"{lake}/fetches"
    if not table_exists(fetches.sparkSession, through):
        return fetches
    return fetches.join(fetches.sparkSession.read.parquet(through), "fetch_id", "left_anti")


def run_days(spark: SparkSession, root: str, lake: str, run_date=DEFAULT_RUN_DATE) -> list[DataFrame]:
    """One run for each UTC day that has new fetches."""
    fetches = materialize(new_fetches(read(spark, root, "fetch_responses"), lake), "new-fetches")
    days = sorted(r[0] for r in fetches.select(utc_date("requested_at")).distinct().collect())
    return [run_day(spark, root, fetches.where(utc_date("requested_at") == F.lit(day)), lake, run_date) for day in days]


def daily_refresh(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, store: str | None = None) -> DataFrame:
    """Bring the lake up to date with all new fetches; report what was loaded and what each output holds.

    One row per day and publisher loaded (step ``load``), and one per output
    of the lake (``land``, ``tables``, ``gold``) with its number of rows.
    """
    lake = open_lake(spark, root, store, run_date)
    report = [("load", f"{r.source}/{r.ingestion_date}", r.articles) for days in run_days(spark, root, lake, run_date) for r in days.collect()]
    for step, names in (("land", ["page_marks", "fetch_failures"]), ("tables", ["articles", "article_content"]), ("gold", SCORE_TABLES)):
        for name in names:
            held = table_exists(spark, f"{lake}/{name}")
            report.append((step, name, spark.read.parquet(f"{lake}/{name}").count() if held else 0))
    return spark.createDataFrame(report, "step string, output string, rows bigint")


def daily_increment(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, store: str | None = None) -> DataFrame:
    """Run every day with new fetches; return the landed articles' insights and whether they are new, changed or the same."""
    lake = open_lake(spark, root, store, run_date)
    landed = as_envelopes(landed_pages(read(spark, root, "fetch_responses")))
    keys = materialize(article_keys(explode_versions(landed)), "landed-articles")

    def insights() -> DataFrame:
        return materialize(rows_with_keys(keys, f"{lake}/insights", KEY, "month").select(*INSIGHT_COLUMNS), "insights")

    before = insights()
    run_days(spark, root, lake, run_date)
    earlier = before.select("article_id", F.struct(*INSIGHT_COLUMNS).alias("earlier"))
    change = (F.when(F.col("earlier").isNull(), "new")
              .when(F.struct(*INSIGHT_COLUMNS).eqNullSafe(F.col("earlier")), "same").otherwise("changed"))
    return insights().join(earlier, "article_id", "left").select(*INSIGHT_COLUMNS, change.alias("change"))
