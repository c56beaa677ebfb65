"""Blocking URLs by rules, and by a classifier on character n-grams where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAMS = (3, 4, 5)
SLOTS = 1 << 14

# Made-up URLs of the kinds to block: adult, gambling, advertising and tracking, malware, spam.
BLOCKED_URLS = """
adult-videos.example/free adult-films.example/en/12 xxx-movies.example/clips m.adult-dating.example/join
www.adult-chat.example/rooms/7 hot-xxx.example/gallery sex-cams.example/live blog.porn-tube.example/en/4
porn-x.example/watch/88 adult.example/de/301.html live-bets.example/sports live-bets.example/fr/19
www.bets-online.example/odds casino-bonus.example/spin m.casino-royal.example/en/77 poker-bets.example/table
blog.free-casino.example/slots slots-win.example/jackpot best-bets.example/en/5120 free-spins.example/casino
ads-view.example/pixel ads-view.example/en/14 m.ads-server.example/banner track-ads.example/click
www.ad-track.example/de/9 popup-ads.example/show blog.ads-network.example/fr/60 click-track.example/redirect
banner-ads.example/img/3 track-pixel.example/t.gif free-pills.example/order bulk-pills.example/buy
www.viagra-shop.example/en free-crack.example/download warez-keygen.example/get malware-kit.example/setup.exe
casino-games.example/play m.win-money.example/en/31 casino.example/en/8 pills-online.example/en/204
blog.diet-pills.example/fr/17 cheap-meds.example/order spam-links.example/en/6 m.link-farm.example/de/55
seo-farm.example/links spam.example/en/90210 www.spam-mail.example/list content-farm.example/en/71
phish-login.example/account free-iphone.example/win lottery-win.example/claim replica-x.example/watches
""".split()

# Made-up URLs of ordinary sites.
ALLOWED_URLS = """
www.news.example/en/politics/12 blog.garden.example/en/roses library.example/books/301.html
m.weather.example/de/berlin university.example/research/physics blog.cooking.example/fr/42.html
www.museum.example/en/tickets city.example/council/minutes science.example/en/5120 history.example/de/9
www.school.example/es/77 travel.example/fr/paris music.example/en/reviews/3 blog.knitting.example/en/60
encyclopedia.example/en/whale forum.example/threads/14 docs.software.example/manual recipes.example/soup
m.train.example/timetable www.hospital.example/en/visit blog.there.example/en/800/ the.example/de/129652
www.other.example/fr/963/ nation.example/en/33215/ thing.example/en/15977 m.then.example/org/4431
blog.station.example/en/40133.html www.heron.example/es/25957 thread.example/fr/6950 nothing.example/en/3561/
m.northern.example/en/23300 earth.example/de/5171.html www.mother.example/fr/32386 father.example/en/8940
blog.weather.example/es/30617 action.example/en/44019 m.leather.example/de/47666/ motion.example/en/28
gathering.example/en/50416/ www.tin.example/fr/8011/ blog.author.example/en/31855 than.example/en/9907
www.month.example/en/31 that.example/fr/1204 path.example/en/77 m.hunt.example/de/4010 what.example/en/7
bath.example/en/190 blog.plant.example/fr/88 www.front.example/es/5103 math.example/de/61 tenth.example/en/3
""".split()

# Every host also stands with these, so that such paths speak for neither side.
ORDINARY_PATHS = ("", "en/000/", "de/00000", "fr/000.html", "es/0000")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty for NULL or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct ``(length, rule, verdict)``, or NULL.

    A rule is written as host and path, like ``example.org/ads/``, with its verdict.
    It fits its host and all subdomains if the path begins with the rule's path.
    """
    found = []
    for rule, verdict in rules:
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                           F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found)) if found else F.lit(None).cast(
        "struct<length: int, rule: string, verdict: string>")


def _ngrams(text: Column, mark: str) -> Column:
    """All character n-grams of a text, digits alike, marked by the part of the URL they come from."""
    text = F.regexp_replace(text, "[0-9]", "0")

    def of(n: int) -> Column:
        last = F.length(text) - n + 1
        return F.when(last >= 1, F.transform(
            F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
            lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))).otherwise(
                F.array().cast("array<string>"))

    return reduce(F.concat, [of(n) for n in NGRAMS])


def url_ngrams(host: Column, path: Column) -> Column:
    return F.concat(_ngrams(F.concat(F.lit("."), host, F.lit(".")), "host "), _ngrams(path, "path "))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url, label`` of the built-in examples; 1 is to block."""
    labelled = [(f"http://{example}", label) for urls, label in ((BLOCKED_URLS, 1.0), (ALLOWED_URLS, 0.0))
                for url in urls for example in (url, *(f"{url.split('/')[0]}/{path}" for path in ORDINARY_PATHS))]
    examples = [F.struct(F.lit(url).alias("url"), F.lit(label).alias("label")) for url, label in labelled]
    return spark.range(0, 1, 1, 1).select(F.explode(F.array(*examples)).alias("example")).select("example.*")


def train_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed character n-grams of host and path, from ``url, label``."""
    host, path = host_and_path(F.col("url"))
    model = Pipeline(stages=[
        HashingTF(inputCol="url_ngrams", outputCol="url_features", numFeatures=SLOTS, binary=True),
        LogisticRegression(featuresCol="url_features", labelCol="label", regParam=0.002, maxIter=60,
                           standardization=False, rawPredictionCol="", probabilityCol="",
                           predictionCol="url_blocked")])
    return model.fit(labelled.select(url_ngrams(host, path).alias("url_ngrams"), "label"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model: PipelineModel,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of each row: the longest rule's verdict, else the model's.

    A NULL URL, or one without ``://``, has an empty host and path and is allowed. URLs of any
    length are judged whole. Equal rows get equal verdicts; an empty table gives no rows.
    """
    host, path = host_and_path(F.col(url_column))
    parts = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = model.transform(parts.withColumn("url_ngrams", url_ngrams(F.col("host"), F.col("path"))))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when((F.col("url_blocked") == 1) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule["rule"].alias("rule"),
                         F.coalesce(rule["verdict"], learned).alias("verdict"))
