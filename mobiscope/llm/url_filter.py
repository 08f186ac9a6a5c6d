"""Accepting and rejecting URLs by rules, and by their characters where no rule fits.

The URLs that rules accept or reject are examples for two Markov models of
characters. A model's context is up to two characters; how much a longer context
counts against a shorter one depends on how often it was seen (Witten-Bell
smoothing). A URL's score is the mean log-ratio of its characters under both
models, and the limit between accepting and rejecting is set where the examples
are told apart best.

The models are compiled into one table of fixed size, so scoring is an
expression on each row: no join, no shuffle, whatever the number of pages.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiscope.llm.tables import read

ALLOW, BLOCK = "allow", "block"
RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
# Letters, any digit as 0, signs; ? is any other character, ^ and $ are the ends.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-_?^$"
N = len(SYMBOLS)
SCALE = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, url_col: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` and ``score`` to pages.

    A rule is a verdict and a host with the start of a path. It fits its host
    and all subdomains; the longest fitting rule wins, and of equally long ones a
    blocking one. Without a rule, the models decide, and without examples of both
    kinds a URL is allowed. ``score`` is above 0 for URLs more like accepted
    ones. Columns of these names are replaced. Each rule is part of the row's expression, so
    lists should stay in the hundreds.
    """
    scheme = F.instr(url_col, "://")
    after = F.coalesce(F.when(scheme > 0, F.substr(F.col(url_col), scheme + 3)), F.lit(""))
    judged = (
        pages.withColumn("host", F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), UPPER, LOWER))
        .withColumn("path", F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1))
        .withColumn("rule", F.coalesce(*[F.when(_fits(r), F.lit(r)) for _, r in _by_length(rules)], F.lit(None)))
    )
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for v, r in rules], F.lit(None))
    judged = judged.withColumn("verdict", verdict)
    ratios = _fit(judged)
    if ratios is None:
        return judged.withColumns({"score": F.lit(0.0), "verdict": F.coalesce("verdict", F.lit(ALLOW))})
    score = _mean_ratio(ratios)
    limit = _calibrate(judged.where(F.col("rule").isNotNull()).select("verdict", score.alias("score")))
    return judged.withColumn("score", score - limit).withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("score") >= 0, ALLOW).otherwise(BLOCK))
    )


def _by_length(rules) -> list[tuple[str, str]]:
    return sorted(rules, key=lambda r: (-len(r[1]), r[0] != BLOCK))


def _fits(rule: str) -> F.Column:
    host, slash, path = rule.partition("/")
    same_host = (F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))
    return same_host & F.startswith(F.col("path"), F.lit(slash + path))


def _characters() -> F.Column:
    """The symbols of host and path, each as a string, up to the closing ``$``."""
    text = F.translate(F.lower(F.concat("host", "path")), "123456789", "0" * 9)
    return F.split(F.concat(F.regexp_replace(text, r"[^a-z0./_-]", "?"), F.lit("$")), "")


def _fit(judged: DataFrame) -> np.ndarray | None:
    """Log-ratios of accepted to rejected for each run of three symbols, or None without examples of both.

    At most ``N ** 3`` counts per model reach the driver.
    """
    symbols = F.concat(F.array(F.lit("^"), F.lit("^")), _characters())
    shifted = F.arrays_zip(symbols, F.slice(symbols, F.lit(2), F.size(symbols)), F.slice(symbols, F.lit(3), F.size(symbols)))
    runs = judged.where(F.col("rule").isNotNull()).select("verdict", F.inline(shifted).alias("a", "b", "c"))
    seen = runs.where(F.col("c").isNotNull()).groupBy("verdict", "a", "b", "c").count().collect()
    counts = {ALLOW: np.zeros((N, N, N)), BLOCK: np.zeros((N, N, N))}
    for r in seen:
        counts[r["verdict"]][tuple(SYMBOLS.index(r[x]) for x in "abc")] = r["count"]
    if not all(c.any() for c in counts.values()):
        return None
    return np.log(_smoothed(counts[ALLOW]) / _smoothed(counts[BLOCK])).ravel()


def _smoothed(counts: np.ndarray) -> np.ndarray:
    """Probability of each third symbol after the first two, mixed with those after one and after none."""
    likely = np.full(N, 1 / N)
    for order in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        kinds = np.maximum((order > 0).sum(axis=-1, keepdims=True), 1)
        likely = (order + kinds * likely) / (order.sum(axis=-1, keepdims=True) + kinds)
    return likely


def _mean_ratio(ratios: np.ndarray) -> F.Column:
    """The mean of the table's entries along a URL, read in one pass over its characters."""
    table = F.split(F.lit(",".join(str(round(x * SCALE)) for x in ratios)), ",").cast("array<int>")
    start = F.struct(
        F.lit(SYMBOLS.index("^") * (N + 1)).alias("before"), F.lit(0).cast("long").alias("sum"), F.lit(0).alias("n")
    )

    def step(s: F.Column, symbol: F.Column) -> F.Column:
        at = s["before"] * N + F.instr(F.lit(SYMBOLS), symbol) - 1
        return F.struct(
            F.pmod(at, F.lit(N * N)).alias("before"),
            (s["sum"] + F.get(table, at)).alias("sum"),
            (s["n"] + 1).alias("n"),
        )

    return F.aggregate(_characters(), start, step, lambda s: s["sum"] / s["n"] / SCALE)


def _calibrate(scored: DataFrame) -> float:
    """The limit with the smallest sum of both error rates, to a hundredth."""
    rows = scored.groupBy("verdict", F.floor(F.col("score") * 100).alias("step")).count().collect()
    steps = sorted({r["step"] for r in rows})
    tally = {v: np.array([sum(r["count"] for r in rows if r["step"] == s and r["verdict"] == v) for s in steps]) for v in (ALLOW, BLOCK)}
    share = {v: np.cumsum(n) / n.sum() for v, n in tally.items()}
    wrong = np.append(share[BLOCK][-1], share[ALLOW] + 1 - share[BLOCK])
    best = int(wrong.argmin())
    return (steps[best - 1] + 1 if best else steps[0]) / 100


def judged_pages(spark, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict for every page's URL."""
    return filter_urls(read(spark, tables_dir, "pages", "page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )
