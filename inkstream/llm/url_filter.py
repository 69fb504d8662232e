"""URL filter: rules by host and path first, a model of character n-grams for the rest.

A rule names a host and the beginning of a path. It fits that host and all its
subdomains; of several that fit, the longest decides. Where none fits, a
logistic regression on hashed character n-grams of host and path does, trained
from a small table of labelled URLs.

Defined results: a URL that is null or has no ``://`` has an empty host and
path and is judged by the model, as is any URL that no rule fits; repeated rows
get equal verdicts; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.llm.texts import lower_ascii
from inkstream.plans.common import read

BUCKETS = 2**14
GRAM = 4
# Probability from which the model blocks; the examples are half bad, most URLs are not.
SURE = 0.7

#: (host, path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: URLs made up to show what the filter should let through and what it should stop.
ALLOWED_URLS = """
news.example.com/politics/2024/budget          www.example.edu/library/catalogue/12
docs.example.net/guide/install.html            blog.example.com/en/garden-in-spring
museum.example.org/collection/paintings        www.example.gov/health/advice
recipes.example.com/bread/sourdough            science.example.net/articles/481
city.example.org/transport/timetable           forum.example.com/t/bicycle-repair/77
www.weather-station.example.net/de/412         history.example.com/en/railways
school.example.edu/course/algebra              www.thestory.example.com/en/930
m.thehour.example.net/fr/210                   river-walks.example.com/es/31
books.example.net/review/novel                 www.national-park.example.org/map
blog.tidings.example.net/en/340                theatre.example.com/programme
maths.example.edu/notes/topology               www.other-lands.example.com/en/16
radio.example.net/schedule/today               m.thinking.example.com/de/88
startup.example.com/about                      open-data.example.org/tables/5
"""
BLOCKED_URLS = """
www.cheap-pills-online.example.com/buy-now     casino-bonus.example.net/win-big
free-bets-today.example.com/de/12              adult-video.example.net/xxx/81
spam-links.example.com/farm/3                  ads-tracker.example.net/click/99
viagra-cheap.example.com/order                 www.win-casino.example.com/slots
hot-adult-chat.example.net/en/5                bets-and-odds.example.com/free-spins
link-farm.example.net/en/196                   track-ads.example.com/pixel
replica-watches.example.net/cheap              payday-loan-fast.example.com/apply
m.poker-jackpot.example.com/en/7               xxx-adult.example.com/fr/20
free-pills.example.net/es/44                   blog.spam-site.example.com/en/10
cheap-casino.example.net/de/61                 porn-tube.example.com/watch
lottery-winner.example.com/claim-prize         www.sexy-cams.example.net/live
free-download-crack.example.com/keygen         ads-network.example.net/banner/2
"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _characters(host: Column, path: Column) -> Column:
    """Host and path as single characters, with marks at both ends."""
    return F.split(F.concat(F.lit("^"), host, path, F.lit("$")), "")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in examples, as (host, path, label), where label 1 is to be blocked."""
    rows = [(*url.partition("/")[::2], float(label)) for label, urls in enumerate((ALLOWED_URLS, BLOCKED_URLS))
            for url in urls.split()]
    return spark.createDataFrame([(host, f"/{path}", label) for host, path, label in rows],
                                 "host string, path string, label double")


def fit_urls(examples: DataFrame) -> PipelineModel:
    """Learns from rows (host, path, label); meant for a small table."""
    stages = [NGram(n=GRAM, inputCol="characters", outputCol="grams"),
              HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features"),
              LogisticRegression(regParam=0.02, maxIter=50, threshold=SURE, predictionCol="blocked")]
    rows = examples.select("label", _characters(F.col("host"), F.col("path")).alias("characters"))
    return Pipeline(stages=stages).fit(rows.coalesce(1))


def judge_urls(urls: DataFrame, model: PipelineModel, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Judges rows (page_id, url): host, path, the rule that decided, if any, and the verdict."""
    parts = urls.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = model.transform(parts.withColumn("characters", _characters(F.col("host"), F.col("path"))))
    return (judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "found.rule",
                    F.coalesce("found.verdict", F.when(F.col("blocked") == 1, "block").otherwise("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each of all ``pages`` may be used, by its URL."""
    return judge_urls(read(spark, root, "pages"), fit_urls(labelled_urls(spark)))
