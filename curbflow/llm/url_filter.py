"""Classify URLs as allowed or blocked using rules, with boosted trees as the fallback.

Parsing, rules, features and trees are all SQL expressions, so classification runs in a single JVM
pass with no shuffle. Only training collects data to the driver: two small statistics tables and a
bounded sample of feature rows.
"""

from __future__ import annotations

import json
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.boosting import BoostedTrees, fit_trees
from curbflow.llm.sampling import hash_sample

SAMPLE_ROWS = 20_000

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def _count_chars_sql(column: str, characters: str) -> str:
    return f"(length({column}) - length(translate({column}, '{characters}', '')))"


_CHAR_COUNT_SQL = "length(url) - length(replace(url, letter, ''))"
_CHAR_FREQUENCIES_SQL = f"transform(array_distinct(split(url, '')), letter -> ({_CHAR_COUNT_SQL}) / length(url))"

LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": _count_chars_sql("host", "."),
    "path_depth": _count_chars_sql("path", "/"),
    "digit_ratio": f"{_count_chars_sql('url', string.digits)} / greatest(length(url), 1)",
    "host_digit_ratio": f"{_count_chars_sql('host', string.digits)} / greatest(length(host), 1)",
    "separators": _count_chars_sql("url", "-_%@~"),
    "entropy": f"if(url = '', 0D, aggregate({_CHAR_FREQUENCIES_SQL}, 0D, (bits, p) -> bits - p * log2(p)))",
    "parameters": f"if(query = '', 0, {_count_chars_sql('query', '&')} + 1)",
    "query_length": "length(query)",
    "suffix_length": "length(substring_index(host, '.', -1))",
}

# URL components that are count-encoded and target-encoded from the labelled URLs.
_AFFIXES = {
    "top_domain": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": r"regexp_extract(path, '\\.([A-Za-z0-9]{1,5})$', 1)",
    "section": "substring_index(path, '/', 2)",
}
# Hashing affixes into a fixed number of buckets bounds the size of the statistics for any input.
_NUM_HASH_BUCKETS = 4096
# Weight of the prior, in URLs, when smoothing a bucket's block rate toward the global rate.
_PRIOR_URLS = 20
# Rarer affixes are treated as unseen, since their block rate would leak a URL's own label.
_MIN_URLS = 5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block ``verdict`` for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Trees predicting block log-odds, plus labelled and blocked URL counts per affix bucket."""

    trees: BoostedTrees
    statistics: Mapping[str, np.ndarray]


def label_urls_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return training labels (``url``, ``blocked``) for the pages that match a rule."""
    verdict = _longest_matching_rule(rules)["verdict"]
    labelled_df = _parse_urls(pages).select(
        "url", (verdict == "block").alias("blocked")
    )
    return labelled_df.filter("blocked IS NOT NULL")


def fit_url_model(labelled_df: DataFrame, sample_rows: int = SAMPLE_ROWS) -> UrlModel:
    """Train a model to predict the boolean ``blocked`` from ``url``, ignoring unlabelled rows.

    Affix statistics use all labelled rows, including duplicates. If there are no labelled rows,
    the model blocks nothing.

    Args:
        sample_rows: Maximum number of distinct rows used to train the trees, sampled by hash.
    """
    urls = _parse_urls(
        labelled_df.filter("blocked IS NOT NULL"), F.col("blocked").cast("int")
    )
    statistics = _affix_statistics(urls)
    sample = hash_sample(urls, "url", sample_rows)
    features = _feature_expressions(statistics)
    rows = np.array(sample.selectExpr("blocked", *features.values()).collect(), float)
    rows = rows.reshape(-1, 1 + len(features))
    return UrlModel(
        fit_trees(rows[:, 1:], rows[:, 0], trees=30, depth=3, rate=0.3), statistics
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased,
    and the path from there to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``.
    The longest matching rule applies; ties go to the longer host, then to the blocking rule.
    If no rule matches, ``rule`` is null and the URL is blocked when the model's ``block_score``
    is above 0.5.

    Rows are classified independently, so duplicates get the same verdict. Input columns are
    preserved unless an output column has the same name. Long URLs are not truncated, and empty
    input produces empty output.
    """
    features = _feature_expressions(model.statistics)
    scored_df = (
        _parse_urls(pages, F.struct("*").alias("page"))
        .withColumns({name: F.expr(sql) for name, sql in features.items()})
        .withColumn("log_odds", F.expr(model.trees.log_odds_sql(list(features))))
        .withColumn("fitting", _longest_matching_rule(rules))
    )
    output_exprs = {
        "host": "host",
        "path": "path",
        "rule": "fitting.name",
        "verdict": "coalesce(fitting.verdict, if(log_odds > 0, 'block', 'allow'))",
        "block_score": "1 / (1 + exp(-log_odds))",
    }
    passthrough_cols = [
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in output_exprs
    ]
    return scored_df.select(
        *passthrough_cols,
        *(F.expr(sql).alias(name) for name, sql in output_exprs.items()),
    )


def _parse_urls(pages: DataFrame, *passthrough_cols: Column) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parts = {"url": url, "host": host, "path": path, "query": query}
    return pages.select(
        *passthrough_cols, *(part.alias(name) for name, part in parts.items())
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching a parsed URL, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"the verdict for {rule.name} is neither allow nor block")
        is_match = dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(
            rule.path
        )
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(is_match, rule_struct)
    return case_expr


def _hash_bucket_sql(affix: str) -> str:
    return f"int(pmod(xxhash64({_AFFIXES[affix]}), {_NUM_HASH_BUCKETS}))"


def _affix_statistics(urls: DataFrame) -> dict[str, np.ndarray]:
    stack_args = ", ".join(
        f"'{affix}', {_hash_bucket_sql(affix)}" for affix in _AFFIXES
    )
    bucket_counts = (
        urls.selectExpr(
            f"stack({len(_AFFIXES)}, {stack_args}) AS (affix, slot)", "blocked"
        )
        .groupBy("affix", "slot")
        .agg(F.count("*").alias("urls"), F.sum("blocked"))
        .filter(F.col("urls") >= _MIN_URLS)
    )
    statistics = {
        affix: np.zeros((2, _NUM_HASH_BUCKETS), np.int64) for affix in _AFFIXES
    }
    for affix, bucket, *counts in bucket_counts.collect():
        statistics[affix][:, bucket] = counts
    return statistics


def _feature_expressions(statistics: Mapping[str, np.ndarray]) -> dict[str, str]:
    """Return the SQL expression for each feature of a parsed URL."""
    features = dict(LEXICAL_FEATURES)
    for affix, (url_counts, blocked_counts) in statistics.items():
        prior = _PRIOR_URLS * blocked_counts.sum() / max(url_counts.sum(), 1)
        per_mille = np.rint(
            1000 * (blocked_counts + prior) / (url_counts + _PRIOR_URLS)
        ).astype(int)
        for name, values in (("urls", url_counts), ("blocked_per_mille", per_mille)):
            lookup_sql = f"from_json('{json.dumps(values.tolist())}', 'array<bigint>')"
            features[f"{affix}_{name}"] = f"{lookup_sql}[{_hash_bucket_sql(affix)}]"
    return features
