"""URL filter: host and path rules, and a character n-gram classifier for the rest.

Everything here is DataFrame and SQL functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlogit.session import read_table

ALLOW, BLOCK = "allow", "block"
#: Verdict by host and path. A rule covers its host, all subdomains and every path that starts with its own.
RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
GRAM_SIZES = (3, 4)
BUCKETS = 4096
#: The classifier learns from at most this many different labelled URLs, the first by hash.
MAX_LABELLED = 4000
STEPS, STEP_SIZE, MOMENTUM, L2 = 30, 4.0, 0.8, 1e-4


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null; of equally long ones the first in code point order."""
    found = F.lit(None).cast("string")
    for rule in sorted(sorted(rules, reverse=True), key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, rule).otherwise(found)
    return found


def gram_buckets(host: Column, path: Column) -> Column:
    """Distinct buckets of the character n-grams of host and path, each with its ends marked."""

    def grams(part: int, text: Column, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        bucket = lambda i: F.pmod(F.xxhash64(F.lit(part), F.substring(text, i, F.lit(size))), F.lit(BUCKETS))
        return F.transform(starts, lambda i: bucket(i).cast("int"))

    marked = [F.concat(F.lit("^"), part, F.lit("$")) for part in (host, path)]
    return F.array_distinct(F.concat(*[grams(k, text, size) for k, text in enumerate(marked) for size in GRAM_SIZES]))


def block_probability(buckets: Column, weights: list[float], bias: float) -> Column:
    """Logistic score of a row from the weights of its buckets, each row's features scaled to unit length."""
    table = F.from_json(F.lit(str(weights)), "array<double>")
    total = F.aggregate(buckets, F.lit(0.0), lambda z, i: z + F.get(table, i))
    return 1 / (1 + F.exp(-(bias + total / F.sqrt(F.size(buckets)))))


def fit_url_classifier(labelled: DataFrame) -> tuple[list[float], float]:
    """Weights and bias learnt from ``labelled(host, path, verdict)``, a small table.

    At most ``MAX_LABELLED`` different rows are used, the first by a hash of host and path,
    so runs agree and a URL that repeats leaves room for others. Full-batch gradient steps with momentum; each is one aggregate that
    returns a sum for each bucket. Rows with a null column are ignored; an empty table
    gives zero weights, which allow every URL.
    """
    rows = (
        labelled.select("host", "path", "verdict").dropna().distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(MAX_LABELLED)
        .select(gram_buckets(F.col("host"), F.col("path")).alias("buckets"), (F.col("verdict") == BLOCK).cast("int").alias("y"))
        .persist()
    )
    weights, bias = [0.0] * BUCKETS, 0.0
    speed, bias_speed = [0.0] * BUCKETS, 0.0
    n = rows.count()
    for _ in range(STEPS if n else 0):
        missed = rows.withColumn("miss", block_probability(F.col("buckets"), weights, bias) - F.col("y"))
        slope = F.when(F.col("bucket") < 0, F.col("miss")).otherwise(F.col("miss") / F.sqrt("size"))
        missed = missed.select("miss", F.size("buckets").alias("size"), F.explode(F.concat(F.array(F.lit(-1)), "buckets")).alias("bucket"))
        sums = dict(missed.groupBy("bucket").agg(F.sum(slope)).collect())
        bias_speed = MOMENTUM * bias_speed - STEP_SIZE * sums.pop(-1) / n
        speed = [MOMENTUM * v - STEP_SIZE * (sums.get(i, 0.0) / n + L2 * w) for i, (v, w) in enumerate(zip(speed, weights))]
        weights, bias = [w + v for w, v in zip(weights, speed)], bias + bias_speed
    rows.unpersist()
    return weights, bias


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add ``host, path, rule, block_score, verdict`` to ``pages``, replacing columns of those names.

    The longest rule that fits a URL decides; where none does, the classifier trained
    on ``labelled(host, path, verdict)`` blocks URLs it scores above 0.5. ``pages`` needs
    a ``url``; null URLs and those without ``://`` have an empty host and path and are
    judged by the classifier too.
    """
    weights, bias = fit_url_classifier(labelled)
    return (
        with_rules(pages, rules)
        .withColumn("block_score", block_probability(gram_buckets(F.col("host"), F.col("path")), weights, bias))
        .withColumn("verdict", F.coalesce(verdict_of(F.col("rule"), rules), F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)))
    )


def with_rules(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add ``host, path, rule`` to ``pages``; the rule is null where none fits."""
    host, path = url_parts(F.col("url"))
    parts = pages.withColumns({"host": host, "path": path})
    return parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))


def verdict_of(rule: Column, rules: dict[str, str] = RULES) -> Column:
    """Verdict of a rule, null without one."""
    return F.when(rule.isin([r for r, v in rules.items() if v == BLOCK]), BLOCK).when(rule.isNotNull(), ALLOW)


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page. URLs that a rule settles are the labelled examples for the others."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    settled = with_rules(pages).where("rule is not null").withColumn("verdict", verdict_of(F.col("rule")))
    return filter_urls(pages, settled).select("page_id", "host", "path", "rule", "block_score", "verdict")
