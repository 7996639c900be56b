"""URL filters: hand-kept rules, and boosted trees on lexical features.

Rules decide the URLs they fit.  The rest is judged by gradient-boosted trees
that learn from the URLs the rules have decided: length, depth, digits,
entropy, parameters and how often the host's suffix is blocked.  All of it is
DataFrame expressions and Spark's own trees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.tables import read_corpus
from larkspur.session import keep, run_dir

#: Verdict for a host with its subdomains, and the start of the path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CHARACTERS = "abcdefghijklmnopqrstuvwxyz0123456789-._~/%=&?"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for null or without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, r"(?s)\A.*?://(.*)", 1))
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(rules: list[str]) -> Column:
    """The longest of ``rules`` that fits the columns ``host`` and ``path``, else null."""
    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in longest_first], F.lit(None).cast("string"))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls(url, host, path)`` with the numeric feature columns and the host's ``suffix``."""
    url = F.lower(F.coalesce("url", F.lit("")))
    length = F.greatest(F.length(url), F.lit(1))
    count = lambda text, found: F.length(text) - F.length(F.replace(text, F.lit(found), F.lit("")))
    shares = [count(url, c) / length for c in CHARACTERS]
    entropy = reduce(Column.__add__, [F.when(p > 0, -p * F.log2(p)).otherwise(0.0) for p in shares])
    return urls.select(
        "*", F.regexp_extract("host", r"([^.]*)\z", 1).alias("suffix"),
        F.length(url).cast("double").alias("f_length"), F.length("host").cast("double").alias("f_host_length"),
        count(F.col("host"), ".").cast("double").alias("f_labels"), count(F.col("path"), "/").cast("double").alias("f_depth"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / length).alias("f_digits"), entropy.alias("f_entropy"),
        (count(url, "&") + count(url, "?")).cast("double").alias("f_parameters"),
        count(F.col("host"), "-").cast("double").alias("f_hyphens"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, sample: int = 20_000, trees: int = 10,
               seed: int = 7) -> DataFrame:
    """``page_id, url, host, path, rule, verdict, block_score`` for every row of ``pages(page_id, url)``.

    A rule is a host and a path, as in ``example.net/en/``; it fits that host
    and its subdomains if the path starts with the rule's, and the longest
    wins.  ``rule`` is null where none fits: the verdict is then the trees',
    and ``block_score`` their probability of ``block``.  They learn from
    about ``sample`` distinct URLs that rules have decided.  If those are all
    of one verdict, so is the rest; if there are none, the rest is allowed.
    """
    judged = (pages.select("page_id", "url").withColumns(dict(zip(("host", "path"), url_parts(F.col("url")))))
              .withColumn("rule", fitting_rule(list(rules))))
    blocked = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    known = judged.where("rule is not null").select("url", "host", "path", blocked.cast("double").alias("label"))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        score = F.lit(max(sizes, default=0.0))
        return judged.select("page_id", "url", "host", "path", "rule", F.when(F.coalesce(blocked, score > 0.5), "block")
                             .otherwise("allow").alias("verdict"), F.coalesce(blocked.cast("double"), score).alias("block_score"))

    share = min(1.0, sample / sum(sizes.values()))
    chosen = lexical_features(known.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct())
    chosen = keep(chosen.repartition(4, "url"), f"{run_dir(pages.sparkSession, 'urls')}/sample")
    # One row a suffix of a bounded sample, so it is safe to send everywhere.
    suffixes = F.broadcast(chosen.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("f_suffix")))
    names = [c for c in chosen.columns if c.startswith("f_")] + ["f_suffix"]
    assemble = VectorAssembler(inputCols=names, outputCol="features")
    with_suffix = lambda urls: assemble.transform(urls.join(suffixes, "suffix", "left").fillna(0.5, ["f_suffix"]))
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=seed).fit(with_suffix(chosen))

    scored = model.transform(with_suffix(lexical_features(judged)))
    block = vector_to_array("probability")[1]
    return scored.select("page_id", "url", "host", "path", "rule",
                         F.when(F.coalesce(blocked, block > 0.5), "block").otherwise("allow").alias("verdict"),
                         F.coalesce(blocked.cast("double"), block).alias("block_score"))


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(read_corpus(spark, tables_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")
