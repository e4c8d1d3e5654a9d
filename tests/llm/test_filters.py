"""Quality, toxicity and URL filters: exact counts, rules, and accuracy on held-out rows."""

import os
import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from larder.llm import quality_model, quality_rules, toxicity, url_filter
from larder.llm.text_stats import document_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet"))


def counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_python(spark, odd_docs):
    extra = spark.createDataFrame([(50, "a b c d e f g h " * 5 + "\nx\nx\n \n#|<"), (51, "\n\n")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(extra)
    found = Counter(tuple(r)[:6] for r in document_statistics(docs).collect())
    assert found == Counter((r.doc_id, *counts(r.text)) for r in docs.collect())


def test_quality_rules_reject_junk_and_keep_the_rest(spark, data_dir, odd_docs, no_docs):
    judged = quality_rules.judge_quality(table(spark, data_dir, "documents")).join(table(spark, data_dir, "labels"), "doc_id")
    found = {(r.quality, r.kept): r["count"] for r in judged.filter("not base_failed").groupBy("quality", "kept").count().collect()}
    assert found[1, True] > 3000 and found.get((1, False), 0) <= 3
    assert found[0, False] > 20 * found.get((0, True), 0)
    assert quality_rules.judge_quality(odd_docs).count() == odd_docs.count()
    assert quality_rules.keep_good(odd_docs).columns == odd_docs.columns
    assert quality_rules.judge_quality(no_docs).count() == 0


def test_distance_does_not_jump_with_the_size_of_a_source(spark):
    # Made-up texts; one source has longer words than the five others.
    rows = [(n, " ".join("w" * (4 + (n + i) % 3) for i in range(30 + n % 7)), "en", f"plain{n % 5}") for n in range(400)]
    rows += [(1000 + n, " ".join("v" * (9 + (n + i) % 3) for i in range(30 + n % 7)), "en", "long") for n in range(101)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    fewer, more = (quality_rules.judge_quality(docs.filter(F.col("doc_id") < 1000 + n)).filter("doc_id = 1000").first().distance for n in (99, 101))
    assert abs(fewer - more) < 0.1 * more


def accuracy(verdicts, labels, name):
    rows = verdicts.filter("held_out").join(labels, "doc_id").select("predicted", F.col(name).alias("label")).collect()
    return {k: np.mean([r.predicted == k for r in rows if r.label == k]) for k in (0, 1)}


def test_classifiers_on_held_out_documents(spark, data_dir, odd_docs, no_docs):
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    good = accuracy(quality_model.quality_verdicts(docs, labels), labels, "quality")
    assert good[1] > 0.98 and good[0] > 0.95
    toxic = accuracy(toxicity.toxicity_verdicts(docs, labels), labels, "toxic")
    assert toxic[0] > 0.99 and toxic[1] > 0.85
    none = labels.limit(0)
    for judge in (quality_model.quality_verdicts, toxicity.toxicity_verdicts):
        assert judge(odd_docs, labels).filter("score between 0 and 1").count() == odd_docs.count()
        assert judge(no_docs, none).count() == 0 and judge(odd_docs, none).count() == odd_docs.count()


def test_url_parts_and_rules(spark):
    # Made-up addresses.
    urls = ["http://WWW.Example.com/en/A?x#y", "https://a.example.com/en/1", "https://b.net/es/", "x://com", "ftp://xcom/", None, "no scheme/", "a://b://c/d", "http://casino-bets.example.org/free", "http://library.example.org/books\n2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = ["com/", "www.example.com/en/"], ["example.com/en/", "net/es/", "net/fr/"]
    found = {r.page_id: tuple(r)[1:4] + (r.verdict,) for r in url_filter.judge_urls(pages, *rules, url_filter.fit_url_model(spark)).collect()}
    assert found[0] == ("www.example.com", "/en/A", "www.example.com/en/", "allow")
    assert found[1] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[2] == ("b.net", "/es/", "net/es/", "block")
    assert found[3][:3] == ("com", "", None) and found[4][:3] == ("xcom", "/", None)
    assert found[5] == found[6] == ("", "", None, "allow")
    assert found[7][:2] == ("b:", "//c/d")
    assert found[8][2:] == (None, "block") and found[9][1:] == ("/books\n2", None, "allow")


def test_url_scores_equal_a_plain_sum(spark):
    from pyspark.sql import Observation

    # A session that has observed a query must not keep the classifier from running.
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    model = url_filter.fit_url_model(spark)
    # Made-up addresses, one of them very long and one repeated.
    urls = ["http://poker-night.example.org/bonus", "http://poker-night.example.org/bonus", "https://Library.example/books/ü", "x://y", "http://long.example/" + "path" * 20_000]
    pages = spark.createDataFrame([(i, u, 0.5) for i, u in enumerate(urls)], "page_id long, url string, score double")
    start = time.monotonic()
    rows = url_filter.judge_urls(pages, [], [], model).orderBy("page_id").collect()
    assert time.monotonic() - start < 10
    grams = [(sign, text[i : i + n]) for r in rows[:4] for sign, text in (("h", f".{r.host}."), ("p", r.path)) for n in url_filter.SIZES for i in range(len(text) - n + 1)]
    table = spark.createDataFrame([(g[0], *[g[1][k : k + 1] or None for k in range(5)]) for g in set(grams)], "s string, a string, b string, c string, d string, e string")
    bucket = {}
    for n in url_filter.SIZES:
        hashed = F.pmod(F.xxhash64("s", *"abcde"[:n]), F.lit(len(model.weights))).alias("at")
        exact = table.filter(f"{'abcde'[n - 1]} is not null" + (f" and {'abcde'[n]} is null" if n < 5 else ""))
        bucket.update({(r.s, "".join(r[c] for c in "abcde"[:n])): r["at"] for r in exact.select("*", hashed).collect()})
    for r in rows[:4]:
        own = {bucket[sign, text[i : i + n]] for sign, text in (("h", f".{r.host}."), ("p", r.path)) for n in url_filter.SIZES for i in range(len(text) - n + 1)}
        assert abs(r.score - 1 / (1 + np.exp(-model.intercept - sum(model.weights[b] for b in own)))) < 1e-4
    assert rows[0].score == rows[1].score > 0.6 > rows[2].score
    assert url_filter.judge_urls(pages.limit(0), [], [], model).count() == 0
