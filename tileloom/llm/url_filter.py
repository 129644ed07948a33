"""URL allow/block filtering using explicit rules, with a fallback to association rules mined from labeled URLs.

FP-growth (Han, Pei and Yin 2000) finds the sets of URL tokens associated with a verdict, and each URL is classified
by its highest-confidence matching rule (Liu, Hsu and Ma 1998). All processing runs in the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nvl,
    pmod,
    regexp_extract,
    sequence,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
)

from tileloom.llm.staging import StagingArea, stored

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
_NUM_SALTS = 32


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for mined rules: minimum support (as a fraction of the examples), example count and confidence."""

    min_support: float = 0.005
    min_examples: int = 5
    min_confidence: float = 0.9


def create_rules_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (`verdict`, `host`, `path`). Prefer reading long lists from a file."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict: string, host: string, path: string>>"))
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    labels: DataFrame | None = None,
    config: RuleMiningConfig = RuleMiningConfig(),
) -> DataFrame:
    """Classify each row, returning `page_id`, `host`, `path`, the matching explicit `rule`, `verdict` and `evidence`.

    The host spans from the first `://` to the next `/`, `?` or `#` and is lowercased (ASCII only). The path spans
    from there to `?` or `#`. An explicit rule matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule takes precedence; ties go to the longer host, then to a block rule.

    If no explicit rule matches, mined rules apply and `evidence` contains the tokens of the selected rule. Mined
    rules are ranked by confidence, then support, then block over allow, then tokens in descending order. They are
    learned from `labels` (`url`, `verdict`), which defaults to the pages matched by explicit rules.

    A page that matches neither kind of rule is allowed. A page whose URL is null or has no `://` is also allowed,
    with an empty host and path. All tokens are used regardless of URL length. Duplicate rows and null IDs are
    classified like any other row. Extra columns are ignored, and empty input produces no rows.
    """
    # Wrap the join key in a struct for null-safe equality.
    urls = pages.select(struct("page_id", "url").alias("page"), "url")
    with StagingArea() as staging:
        annotated_urls = staging.keep(_apply_listed_rules(urls, rules))
        if labels is None:
            labels = annotated_urls.filter("rule IS NOT NULL")
        mined_rules = staging.keep(mine_rules(labels, staging, config))
        best_rules = _select_best_rules(
            annotated_urls.filter("rule IS NULL"), mined_rules
        )
        verdict = coalesce("verdict", "best.verdict", lit(ALLOW)).alias("verdict")
        columns = [
            "page.page_id",
            "host",
            "path",
            "rule",
            verdict,
            col("best.tokens").alias("evidence"),
        ]
        return stored(annotated_urls.join(best_rules, "page", "left").select(*columns))


def tokenize_url(url_col: str) -> Column:
    """Return a URL's distinct tokens, prefixed by component (e.g. `host:shop`). Numbers are dropped as noise."""

    def tokenize_component(prefix: str, group_index: int) -> Column:
        tokens = split(
            lower(regexp_extract(url_col, _URL_PARTS_PATTERN, group_index)),
            _TOKEN_SEPARATOR_PATTERN,
        )
        return transform(
            F.filter(tokens, lambda word: word.rlike(r"\D")),
            lambda word: concat(lit(prefix), word),
        )

    return array_distinct(
        concat(
            tokenize_component("host:", 1),
            tokenize_component("path:", 2),
            tokenize_component("query:", 3),
        )
    )


def mine_rules(
    labels: DataFrame,
    staging: StagingArea,
    config: RuleMiningConfig = RuleMiningConfig(),
) -> DataFrame:
    """Mine association rules from labeled URLs, returning `choices`, `verdict`, `confidence`, `support` and `domain`.

    A rule matches URLs that contain a token from each of its `choices`. It is pruned if a rule with one of its
    tokens removed has equal or higher confidence. A rule whose examples all share one `domain` applies only to
    that domain. Verdicts other than allow and block are ignored.

    Every subset of a common URL's tokens is frequent, so two lossless optimizations limit the search space. Tokens
    that occur in exactly the same examples are mined as a single item. A token whose examples all share a verdict
    becomes a single-item rule and is excluded from FP-growth, since no longer rule can improve on it.
    """
    valid_labels = labels.filter(
        col("verdict").isin(ALLOW, BLOCK) & col("url").isNotNull()
    )
    examples = staging.keep(
        valid_labels.select(
            monotonically_increasing_id().alias("page"), "verdict", "url"
        )
    )
    num_examples = max(examples.count(), 1)
    min_count = max(config.min_examples, config.min_support * num_examples, 1)

    page_tokens = examples.select(
        "page", "verdict", explode(tokenize_url("url")).alias("token")
    )
    token_stats = page_tokens.groupBy("token").agg(
        count("*").alias("n"),
        expr("if(min(verdict) = max(verdict), min(verdict), NULL) AS decides"),
        expr("concat(count(*), ':', bit_xor(xxhash64(page))) AS item"),
    )
    frequent_tokens = staging.keep(token_stats.filter(col("n") >= min_count))
    baskets = _salted_join(
        page_tokens, frequent_tokens.filter("decides IS NULL"), "token", "page"
    ).groupBy("page", "verdict")
    baskets = staging.keep(
        baskets.agg(array_append(collect_set("item"), col("verdict")).alias("items"))
    )

    items = frequent_tokens.groupBy("item", "n", "decides").agg(
        array_sort(collect_list("token")).alias("choice")
    )
    single_item_rules = items.filter("decides IS NOT NULL").selectExpr(
        "array(item)", "decides", "1D", "n"
    )
    rules = staging.keep(
        _mine_association_rules(baskets, min_count, config.min_confidence).union(
            single_item_rules
        )
    )
    parent_rules = rules.selectExpr("items AS rest", "verdict", "confidence AS without")
    pruned_rules = staging.keep(
        rules.withColumn("item", explode("items"))
        .withColumn("rest", expr("array_remove(items, item)"))
        .join(parent_rules, ["rest", "verdict"], "left")
        .join(items, "item")
        .groupBy(rules.columns)
        .agg(
            expr("sort_array(collect_list(struct(n, choice))).choice AS choices"),
            F.max("without").alias("without"),
        )
        .filter("without IS NULL OR confidence > without")
        .select(
            "choices",
            "verdict",
            "confidence",
            (col("examples") / num_examples).alias("support"),
        )
    )
    correct_matches = _match_rules(
        examples.withColumnRenamed("verdict", "label"), pruned_rules
    ).filter("label = verdict")
    return correct_matches.groupBy(pruned_rules.columns).agg(
        expr("if(min(site) = max(site), min(site), NULL) AS domain")
    )


def _mine_association_rules(
    baskets: DataFrame, min_count: float, min_confidence: float
) -> DataFrame:
    """Run FP-growth and return each rule's sorted `items`, `verdict`, `confidence` and support count (`examples`)."""
    num_baskets = baskets.count()
    min_support = min((min_count - 1e-9) / max(num_baskets, 1), 1.0)
    return (
        FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
        .fit(baskets)
        .associationRules.filter(col("consequent")[0].isin(ALLOW, BLOCK))
        .withColumn("examples", F.round(col("support") * num_baskets).cast("long"))
        .selectExpr(
            "array_sort(antecedent) AS items",
            "consequent[0] AS verdict",
            "confidence",
            "examples",
        )
    )


def _apply_listed_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `host`, `path`, and the best matching explicit `rule` with its `verdict`. Rules are joined on domain."""
    host, path = (
        regexp_extract(nvl("url", lit("")), _URL_PARTS_PATTERN, group_index)
        for group_index in (1, 2)
    )
    urls = urls.withColumns({"host": _ascii_lower(host), "path": path})
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        _ascii_lower(col("host")).alias("domain"),
        nvl("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(array_size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    page_domains = urls.select("page", "path", explode(domains).alias("domain"))
    rule = concat("domain", "prefix")
    best_rule = F.max(
        struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
    ).alias("best")
    matches = _salted_join(page_domains, rules, "domain", "page").filter(
        startswith("path", "prefix")
    )
    return urls.join(
        matches.groupBy("page")
        .agg(best_rule)
        .select("page", "best.rule", "best.verdict"),
        "page",
        "left",
    )


def _select_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the top-ranked matching mined rule for each `page` as `best`."""
    matches = _match_rules(urls.select("page", "url"), rules).filter(
        "domain IS NULL OR domain = site"
    )
    tokens = expr(
        "array_sort(transform(choices, choice -> array_max(array_intersect(choice, `all`)))) AS tokens"
    )
    return matches.groupBy("page").agg(
        F.max(struct("confidence", "support", "verdict", tokens)).alias("best")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join URLs to their matching rules, replacing `url` with `all` (its tokens) and `site` (last two host labels).

    The inverted index keys each rule only on its first choice, which is the least frequent.
    """
    site = substring_index(lower(regexp_extract("url", _URL_PARTS_PATTERN, 1)), ".", -2)
    page_tokens = urls.withColumns(
        {"all": tokenize_url("url"), "site": site}
    ).withColumn("token", explode("all"))
    inverted_index = rules.withColumn("token", explode(col("choices")[0]))
    candidates = _salted_join(page_tokens.drop("url"), inverted_index, "token", "page")
    return candidates.filter("forall(choices, choice -> arrays_overlap(choice, `all`))")


def _salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_source_col: str
) -> DataFrame:
    """Join on a salted key to mitigate skew when the lookup table is too large for Spark to broadcast."""
    salted = df.withColumn("salt", pmod(F.hash(salt_source_col), _NUM_SALTS))
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    return salted.join(replicated, [join_key, "salt"]).drop("salt")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
