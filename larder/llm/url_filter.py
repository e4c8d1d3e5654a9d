"""URL verdicts: rules for hosts and paths first, then a classifier for all other addresses.

The classifier is logistic regression on hashed character n-grams of host and path,
trained by Spark ML from a small table of labelled addresses. Its weights are then a
constant of the query, and addresses are scored by built-in functions alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SIZES = (3, 4, 5)

#: Labelled addresses (invented examples of typical names): unwanted sites by kind, then wanted ones.
UNWANTED = """
jackpot-palace.example/poker slots-heaven.example/roulette casinoworld.example/blackjack pokerstake.example/bonus-code
betting-odds.example/football livebets.example/sportsbook lottery-numbers.example/results luckyspin.example/casino
discount-pharmacy.example/tablets pills-direct.example/no-prescription viagra-store.example/order slim-pills.example/diet
webcam-girls.example/live hot-singles.example/chat adultvideo.example/xxx sex-dating.example/tonight porn-tube.example/clips
pixel-tracker.example/collect adserver-cdn.example/banners clickcounter.example/redirect popup-ads.example/show
crack-keygen.example/download torrent-movies.example/full free-serials.example/warez stream-free-hd.example/watch
payday-loan.example/instant quick-cash.example/apply bitcoin-doubler.example/invest get-rich.example/secret
replica-watches.example/sale fake-designer.example/bags seo-backlinks.example/buy spam-directory.example/links
prize-winner.example/claim free-gift-cards.example/survey account-verify.example/login-update virus-alert.example/scan
""".split()
WANTED = """
gazette.example/world/europe city-library.example/catalogue history-journal.example/volumes/12 observatory.example/papers
college.example/faculty/physics gallery.example/exhibitions/spring meteo.example/forecast/coast baking.example/recipes/rye-bread
docs.compiler.example/reference/types townhall.example/minutes/2019 beekeeping.example/guide allotment.example/planting-calendar
clinic.example/advice/sleep guia.example/es/sevilla orchester.example/de/konzerte boulangerie.example/fr/recettes
encyclopaedia.example/wiki/glacier primary-school.example/timetable hiking-forum.example/topic/4021 local-radio.example/schedule
woodwork-blog.example/2017/dovetails playhouse.example/tickets atlas.example/regions/highlands anthology.example/poems/winter
philosophy.example/essays/ethics railway.example/stations/central museum-shop.example/postcards parliament.example/debates
www.smith-and-sons.example/about-us www.johnson.example/index.html shop.harper.example/en/item/1093 www.north-valley.example/2018/06/report.html
blog.miller.example/en/archive/7 m.observer.example/en/story/55821 www.baxter.example/contact.php en.wikibase.example/wiki/Main_Page
www.greenfield.example/fr/page/3 www.lakeside.example/de/seite/12 static.corner.example/doc/readme.txt www.old-mill.example/es/articulo/9
forum.devices.example/thread/3321 cdn.paper.example/a/b/c.pdf www.ministry.example/publications/annual-report hotel-bergblick.example/zimmer
chess-club.example/fixtures birdwatch.example/sightings/heron knitting.example/patterns/scarf geology.example/maps/granite
""".split()


@dataclass
class UrlModel:
    """``weights`` by n-gram bucket (zero where nothing was learned) and an ``intercept``."""

    weights: list[float]
    intercept: float


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_for(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, else NULL. A rule is a host, which stands for its subdomains too, and the start of a path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        site, slash, rest = rule.partition("/")
        fits = (F.concat(F.lit("."), host).endswith("." + site)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _buckets(host: Column, path: Column, count: int) -> Column:
    """Hashed character n-grams of both parts, marked by where they stand; takes time in proportion to the length."""

    def cut(letters: Column, size: int, sign: Column) -> Column:
        hashed = lambda _, i: F.pmod(F.xxhash64(sign, *(F.get(letters, i + k) for k in range(size))), F.lit(count)).cast("int")
        return F.transform(F.slice(letters, 1, F.greatest(F.size(letters) - size + 1, F.lit(0))), hashed)

    # As an array's only item, a text is split into its characters once and not for every n-gram.
    both = F.array(*(F.struct(F.lit(sign).alias("sign"), F.split(text, "").alias("letters")) for sign, text in (("h", F.concat(F.lit("."), host, F.lit("."))), ("p", path))))
    return F.array_distinct(F.flatten(F.transform(both, lambda x: F.concat(*(cut(x["letters"], size, x["sign"]) for size in SIZES)))))


def fit_url_model(spark: SparkSession, unwanted: Sequence[str] = UNWANTED, wanted: Sequence[str] = WANTED, buckets: int = 1 << 16) -> UrlModel:
    """Learns from labelled addresses, written as host and path."""
    rows = [(f"://{url}", float(label)) for label, urls in ((1, unwanted), (0, wanted)) for url in urls]
    host, path = url_parts(F.col("url"))
    table = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    table = table.select("label", _buckets(host, path, buckets).cast("array<string>").alias("_found"))
    vocabulary = CountVectorizer(inputCol="_found", outputCol="_features", binary=True, vocabSize=buckets).fit(table)
    fitted = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=50, standardization=False).fit(vocabulary.transform(table))
    weights = [0.0] * buckets
    for bucket, weight in zip(vocabulary.vocabulary, fitted.coefficients.toArray().tolist(), strict=True):
        weights[int(bucket)] = weight
    return UrlModel(weights, fitted.intercept)


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], model: UrlModel, threshold: float = 0.6) -> DataFrame:
    """(page_id, host, path, rule, score, verdict) for each row of (page_id, url).

    The longest rule that fits decides; without one, a ``score`` from ``threshold`` on
    blocks. The limit comes from cross-validation on the table: few wanted addresses reach it. A NULL url, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows are judged each, and other columns are not carried along.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    # Spark turns this text into an array once, before the query runs.
    weights = F.split(F.lit(",".join(f"{w:.6g}" for w in model.weights)), ",").cast("array<double>")
    total = F.aggregate(_buckets(F.col("host"), F.col("path"), len(model.weights)), F.lit(model.intercept), lambda sum_, b: sum_ + F.get(weights, b))
    score = F.when((F.col("host") == "") & (F.col("path") == ""), 0.0).otherwise(1 / (1 + F.exp(-total)))
    rule = rule_for(F.col("host"), F.col("path"), [*allow, *block])
    verdict = F.when(F.col("rule").isin(list(allow)), "allow").when(F.col("rule").isNotNull() | (F.col("score") >= threshold), "block").otherwise("allow")
    return rows.select("page_id", "host", "path", rule.alias("rule"), score.alias("score")).withColumn("verdict", verdict)
