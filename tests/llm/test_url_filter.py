"""Tests for explicit and mined URL rules. All URLs and labels in this module are synthetic."""

import random
import re
from itertools import combinations, product

from tests.llm import plain
from tests.llm.corpus import pairs
from tests.support.tables import assert_rows_equal, collect_rows, rows_of
from tileloom.llm.queries import URL_RULES, url_verdicts
from tileloom.llm.staging import StagingArea
from tileloom.llm.url_filter import (
    RuleMiningConfig,
    filter_urls,
    create_rules_table,
    mine_rules,
)

PAGES = "page_id long, url string"
LABELS = "url string, verdict string"
# Synthetic URLs. "free" and "spins" are allowed individually but blocked when they co-occur.
LABELLED_URLS = [
    (
        f"https://{subdomain}.{domain}.org/{path_segment}/{number}",
        "block" if (subdomain, path_segment) == ("free", "spins") else "allow",
    )
    for subdomain, domain, path_segment, number in product(
        ["free", "news"], ["alpha", "beta"], ["spins", "books"], range(6)
    )
]


def expected_rule_match(url):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (plain.lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
    ]
    longest_rule = max(
        matching_rules, key=lambda rule: len(rule[1] + rule[2]), default=None
    )
    return {
        "host": host,
        "path": path,
        "rule": longest_rule and longest_rule[1] + longest_rule[2],
        "verdict": longest_rule[0] if longest_rule else "allow",
    }


def test_longest_matching_explicit_rule_takes_precedence(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://com/",
            "http://example.com",
            "http://example.com?/en/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/A?b#c",
            "http://a.www.example.com/en/",
            "http://awww.example.com/en/x",
        ),
        *(
            "http://example.com/EN/",
            "http://example.com/en",
            "http://notexample.com/en/",
            "http://example.com:80/en/",
        ),
        *(
            "http://ÄB.net/es/#x?y",
            "http://cabinet/fr/",
            "x://a.net/fr/?u=http://b.com/",
            "http://a.net./es/",
        ),
        *(
            "http://a\n.net/es/\nb",
            "http://.com/",
            "http://" + "a." * 5000 + "net/fr/" + "b/" * 5000,
        ),
    ]
    rows = [*enumerate(urls), (7, urls[7]), (7, urls[9]), (None, urls[9]), (None, None)]
    pages_df = spark.createDataFrame(rows, PAGES).selectExpr(
        "*", "1 AS host", "2 AS verdict", "3 AS page"
    )
    result_df = filter_urls(
        pages_df,
        create_rules_table(spark, URL_RULES),
        spark.createDataFrame([], LABELS),
    )
    assert_rows_equal(
        result_df,
        [
            {"page_id": page_id, **expected_rule_match(url), "evidence": None}
            for page_id, url in rows
        ],
    )


def test_mined_rules_match_brute_force(spark):
    transactions = []
    for url, verdict in LABELLED_URLS:
        _, _, host, path_segment, _ = url.split("/")
        transactions.append(
            (
                {
                    f"path:{path_segment}",
                    *(f"host:{label}" for label in host.split(".")),
                },
                verdict,
            )
        )
    confidence_by_rule = {}
    for (tokens, verdict), size in product(transactions, range(1, 5)):
        for itemset in combinations(sorted(tokens), size):
            matching_verdicts = [
                other_verdict
                for other_tokens, other_verdict in transactions
                if other_tokens.issuperset(itemset)
            ]
            if (
                matching_verdicts.count(verdict) >= 6
                and matching_verdicts.count(verdict) / len(matching_verdicts) >= 0.7
            ):
                confidence_by_rule[itemset, verdict] = matching_verdicts.count(
                    verdict
                ) / len(matching_verdicts)
    expected = [
        {"tokens": list(itemset), "verdict": verdict, "confidence": confidence}
        for (itemset, verdict), confidence in confidence_by_rule.items()
        if all(
            confidence > confidence_by_rule.get((subset, verdict), 0)
            for subset in combinations(itemset, len(itemset) - 1)
        )
    ]
    labels_df = spark.createDataFrame(
        [*LABELLED_URLS, (None, "block"), ("http://a/", None), ("http://a/", "maybe")],
        LABELS,
    )
    with StagingArea() as staging:
        rules_df = mine_rules(
            labels_df, staging, RuleMiningConfig(min_examples=6, min_confidence=0.7)
        )
        actual = [
            {
                "tokens": sorted(tokens),
                "verdict": rule["verdict"],
                "confidence": rule["confidence"],
            }
            for rule in collect_rows(rules_df)
            for tokens in product(*rule["choices"])
        ]
    assert_rows_equal(actual, expected)


def brute_force_verdicts(labelled_urls, urls, min_examples, min_confidence):
    """The verdict and evidence of each URL of the form http://site/word/word, from trying all its combinations."""

    def tokenize_url(url):
        host, *path_segments = url.split("/")[2:]
        return host, {f"host:{host}", *(f"path:{segment}" for segment in path_segments)}

    examples = [(*tokenize_url(url), verdict) for url, verdict in labelled_urls]

    def evaluate_rule(itemset, verdict):
        matching_examples = [
            (host, label)
            for host, tokens, label in examples
            if itemset and tokens.issuperset(itemset)
        ]
        supporting_hosts = [
            host for host, label in matching_examples if label == verdict
        ]
        meets_thresholds = len(supporting_hosts) >= max(
            min_examples, min_confidence * len(matching_examples)
        )
        return (
            len(supporting_hosts) / len(matching_examples) if meets_thresholds else 0
        ), supporting_hosts

    for host, tokens in map(tokenize_url, urls):
        matching_rules = [(0, 0, "allow", None)]
        for size, verdict in product(range(1, len(tokens) + 1), ("allow", "block")):
            for itemset in combinations(sorted(tokens), size):
                (confidence, supporting_hosts), subsets = evaluate_rule(
                    itemset, verdict
                ), combinations(itemset, size - 1)
                if confidence and confidence > max(
                    evaluate_rule(subset, verdict)[0] for subset in subsets
                ):
                    matching_rules += [
                        (confidence, len(supporting_hosts), verdict, list(itemset))
                    ] * (len(set(supporting_hosts)) > 1 or host in supporting_hosts)
        yield dict(zip(("verdict", "evidence"), max(matching_rules)[2:]))


def verdicts(spark, labelled_urls, urls, mining_config=RuleMiningConfig()):
    pages_df = spark.createDataFrame(list(enumerate(urls)), PAGES)
    labels_df = spark.createDataFrame(labelled_urls, LABELS)
    verdicts_df = filter_urls(
        pages_df, create_rules_table(spark, []), labels_df, mining_config
    )
    return collect_rows(verdicts_df.orderBy("page_id").select("verdict", "evidence"))


def test_verdicts_match_brute_force(spark):
    rng = random.Random(0)
    words = ["a", "b", "c", "d", "e", "f", "twin/sibling", "bad"]
    urls = [
        f"http://{rng.choice('xyz')}/" + "/".join(rng.sample(words, 3))
        for _ in range(260)
    ]
    labelled_urls = [
        (
            url,
            (
                "block"
                if "bad" in url
                or {"a", "twin"} <= set(url.split("/"))
                or rng.random() < 0.15
                else "allow"
            ),
        )
        for url in urls[:200]
    ]
    held_out_urls = [
        *urls[200:],
        *(url.replace("twin/", "") for url in urls[200:]),
        "http://new/a/b",
    ]
    actual = verdicts(
        spark,
        labelled_urls,
        held_out_urls,
        RuleMiningConfig(min_examples=4, min_confidence=0.75),
    )
    assert actual == list(brute_force_verdicts(labelled_urls, held_out_urls, 4, 0.75))


def test_finds_predictive_token_pair_among_individually_stronger_tokens(spark):
    labelled_urls = []
    for number in range(100):
        first_bit, second_bit = number % 2, number // 2 % 2
        distractors = [
            f"word{index}x"
            for index in range(11)
            if first_bit == second_bit or (number // 4 + index) % 12
        ]
        url = f"http://site/{'/'.join(distractors)}/{('red', 'green')[first_bit]}/{('cat', 'dog')[second_bit]}"
        labelled_urls.append((url, "block" if first_bit == second_bit else "allow"))
    urls, labels = zip(*labelled_urls)
    assert (
        tuple(row["verdict"] for row in verdicts(spark, labelled_urls, urls)) == labels
    )


def test_only_multi_domain_rules_apply_to_unseen_domains(spark):
    def make_urls(*hosts):
        return [
            f"http://{host}/{path_segment}/{n}"
            for host in hosts
            for path_segment in ("bets", "news")
            for n in range(9)
        ]

    labelled_urls = [
        (url, "block" if "bets" in url else "allow")
        for url in make_urls("a.test", "www.b.test")
    ]
    labelled_urls += [
        (f"http://{subdomain}.a.test/en/{number}", "block")
        for subdomain in ("m", "old")
        for number in range(30)
    ]
    held_out_urls = [
        *make_urls("c.test", "d.example"),
        "http://c.test/en/1",
        "http://d.example/en/1",
    ]
    *held_out_rows, same_domain_row = verdicts(
        spark, labelled_urls, [*held_out_urls, "http://new.a.test/en/1"]
    )
    assert [row["verdict"] == "block" for row in held_out_rows] == [
        "bets" in url for url in held_out_urls
    ]
    assert same_domain_row == {"verdict": "block", "evidence": ["path:en"]}


def test_mined_rules_apply_when_no_explicit_rule_matches(spark):
    long_url = "http://wordy.test/" + "/".join(f"part{number}" for number in range(60))
    urls = [
        "http://free.x.io/spins",
        "http://free.x.io/cats",
        "http://x.io/spins",
        "http://free.x.com/spins",
        long_url,
    ]
    labels_df = spark.createDataFrame(
        LABELLED_URLS + [(long_url, "block")] * 20, LABELS
    )
    result_df = filter_urls(
        spark.createDataFrame(list(enumerate(urls)), PAGES),
        create_rules_table(spark, URL_RULES),
        labels_df,
    )
    rows = collect_rows(result_df.orderBy("page_id"))
    assert [row["verdict"] for row in rows] == [
        "block",
        "allow",
        "allow",
        "allow",
        "block",
    ]
    assert rows[0]["evidence"] == ["host:free", "path:spins"]


def test_empty_tables(spark):
    assert (
        filter_urls(
            spark.createDataFrame([], PAGES), create_rules_table(spark, [])
        ).count()
        == 0
    )


def test_query_on_sample_data(spark, samples):
    url_by_page = dict(pairs(rows_of(samples, "pages"), "page_id", "url"))
    rows = collect_rows(url_verdicts(spark, samples))
    assert sorted(row["page_id"] for row in rows) == sorted(url_by_page)
    assert any(row["evidence"] for row in rows)
    for row in rows:
        mined_overrides = (
            {"rule": None, "verdict": row["verdict"]} if row["evidence"] else {}
        )
        assert (
            expected_rule_match(url_by_page[row["page_id"]]) | mined_overrides
        ).items() <= row.items()
        assert row["rule"] == expected_rule_match(url_by_page[row["page_id"]])["rule"]
