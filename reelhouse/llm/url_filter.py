"""Judge URLs by rules and, where no rule applies, by how alike they are to judged ones.

Two character models, one of URLs that a rule accepts and one of those it rejects, predict each
character from up to three before it.  The longest context that was seen counts most and blends
into shorter ones.  The difference of the two log-likelihoods per character decides.  Its
threshold is set on URLs that the models have not seen, and others are kept aside to test both.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import written

ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_~?=&%#:@+"
SYMBOLS = len(ALPHABET) + 2  # the start or end of a URL, and any other character
ORDER = 3
ALLOW, BLOCK = "allow", "block"
#: Of the URLs that rules decide, a quarter sets the threshold, another is kept for tests.
FOLDS, CALIBRATION, TEST = 4, 2, 3


def url_host(url: Column) -> Column:
    """The host in lower case: from the first :// to the next /, ?, # or the end (else empty)."""
    after = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(after, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ?, # or the end (without :// or null: empty)."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct, or null.

    A rule fits its host and all of its subdomains, if the path starts with the rule's.
    """
    fitting = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith(rule_path))
        fitting = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                        F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def symbol_string(host: Column, path: Column) -> Column:
    """The URL as the models read it: lower case, every digit 0, framed by spaces."""
    plain = F.translate(F.lower(F.concat(host, path)), "123456789 ", "000000000*")
    return F.concat(F.lit(" " * ORDER), plain, F.lit(" "))


def symbol_numbers(text: str) -> np.ndarray:
    places = {c: i + 1 for i, c in enumerate(ALPHABET)} | {" ": 0}
    return np.fromiter((places.get(c, SYMBOLS - 1) for c in text), np.int64, len(text))


class MarkovModel:
    """Probability of a character after its context, interpolated over context lengths 0 to 3."""

    def __init__(self, counts: dict[str, int]):
        grams = np.zeros(SYMBOLS ** (ORDER + 1))
        for gram, count in counts.items():
            grams[_index(symbol_numbers(gram))] += count
        chance = np.full(SYMBOLS, 1 / SYMBOLS)
        for order in range(ORDER + 1):
            seen = grams.reshape(-1, SYMBOLS ** order, SYMBOLS).sum(axis=0)
            kinds = (seen > 0).sum(axis=1, keepdims=True)
            shorter = np.tile(chance.reshape(-1, SYMBOLS), (SYMBOLS if order else 1, 1))
            # As much weight goes to the shorter context as this one had different followers.
            chance = (seen + np.maximum(kinds, 1) * shorter) / (
                seen.sum(axis=1, keepdims=True) + np.maximum(kinds, 1))
        self.log_chance = np.log(chance).ravel()


def _index(symbols: np.ndarray) -> int:
    total = 0
    for symbol in symbols:
        total = total * SYMBOLS + int(symbol)
    return total


def gram_counts(judged: DataFrame) -> DataFrame:
    """How often each run of four characters occurs in accepted and in rejected URLs.

    There are at most 42 ** 4 different runs, whatever the number of URLs.
    """
    known = F.translate("symbols", ALPHABET + " ", "")
    plain = F.when(known == "", F.col("symbols")).otherwise(
        F.regexp_replace("symbols", r"[^a-z0/.\-_~?=&%#:@+ ]", "*"))
    places = F.sequence(F.lit(1), F.length("symbols") - ORDER)
    return (judged.select("verdict", plain.alias("symbols"), F.explode(places).alias("at"))
            .groupBy("verdict", F.substring("symbols", F.col("at"), F.lit(ORDER + 1)).alias("gram"))
            .count())


def log_ratio(models: dict[str, MarkovModel], symbols: str) -> float:
    """Log-likelihood per character under the accepting model less that under the rejecting."""
    numbers = symbol_numbers(symbols)
    at = sum(numbers[i:len(numbers) - ORDER + i] * SYMBOLS ** (ORDER - i) for i in range(ORDER + 1))
    return float((models[ALLOW].log_chance[at] - models[BLOCK].log_chance[at]).mean())


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Every URL of ``pages`` (page_id, url): page_id, host, path, rule, verdict and log_ratio.

    The models learn from half of the URLs that a rule decides.  The threshold lies between the
    mean ratios of accepted and rejected URLs in another quarter; without examples of both kinds
    URLs are accepted.  Two more columns serve to test the models: learned is their own verdict
    on every URL, and fold is ``TEST`` where neither they nor the threshold used the URL.  Equal
    URLs, digits aside, share a fold.
    Null URLs and those without :// have an empty host and path and are judged by these.
    """
    url = pages.select("page_id", url_host(F.col("url")).alias("host"),
                       url_path(F.col("url")).alias("path"))
    urls = written(url.withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
                   .select("page_id", "host", "path", "best.rule", "best.verdict",
                           symbol_string(F.col("host"), F.col("path")).alias("symbols"))
                   .withColumn("fold", F.pmod(F.xxhash64("symbols"), F.lit(FOLDS)).cast("int")), "urls")
    judged = urls.where(F.col("verdict").isNotNull() & ~F.col("fold").isin(CALIBRATION, TEST))
    counts: dict[str, dict[str, int]] = {ALLOW: {}, BLOCK: {}}
    for row in gram_counts(judged).collect():
        counts[row["verdict"]][row["gram"]] = row["count"]
    shared = urls.sparkSession.sparkContext.broadcast(
        {verdict: MarkovModel(found) for verdict, found in counts.items()})

    @F.pandas_udf("double")
    def ratio(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for symbols in batches:
            yield pd.Series([log_ratio(shared.value, s) for s in symbols], dtype=float)
    scored = written(urls.withColumn("log_ratio", ratio("symbols")).drop("symbols"), "url-ratios")
    means = {r[0]: r[1] for r in scored.where(F.col("verdict").isNotNull()
                                              & (F.col("fold") == CALIBRATION)).groupBy("verdict")
             .agg(F.avg("log_ratio")).collect()}
    threshold = (means[ALLOW] + means[BLOCK]) / 2 if len(means) == 2 else float("-inf")
    learned = F.when(F.col("log_ratio") >= threshold, ALLOW).otherwise(BLOCK)
    return scored.withColumns({"learned": learned, "verdict": F.coalesce("verdict", learned)})
