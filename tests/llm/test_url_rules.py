import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import collect_row_counts, with_conflicting_columns
from waybill.llm.jobs import URL_LIST
from waybill.llm.url_rules import classify_urls, mine_rules

PAGES = "page_id long, url string"
LABELLED = "url string, unwanted boolean"


@pytest.fixture(scope="module")
def rules(spark):
    # Fictional sites. "free" and "bets" predict an unwanted URL only when they co-occur.
    sites = [
        ("free.test/bets", True, 9),
        ("free.test/bets", False, 1),
        ("free.test/books", False, 20),
        ("news.test/bets", False, 20),
        ("news.test/bets", None, 90),
        ("pills.test/shop", True, 6),
        ("toys.test/shop", False, 6),
        ("rare.test/odd", True, 4),
    ]
    rows = [
        (f"http://{site}/{n}", label)
        for site, label, count in sites
        for n in range(count)
    ]
    labelled_df = spark.createDataFrame([*rows, (None, True)], LABELLED)
    return mine_rules(with_conflicting_columns(labelled_df))


def test_mines_only_minimal_itemsets_meeting_support_and_confidence(rules):
    assert sorted(rules.select("tokens", "support", "confidence").collect()) == [
        (["host:free", "path:bets"], 9, 0.9),
        (["host:pills"], 6, 1.0),
    ]


def test_mined_rules_classify_unseen_urls_unless_url_list_overrides(frame, rules):
    cases = [
        ("https://FREE.example.org/x/Bets.html", "block", "host:free path:bets"),
        ("https://free-pills.example.org/bets", "block", "host:pills"),
        ("https://bets.example.org/free", "allow", None),
        ("https://rare.test/odd", "allow", None),
        ("https://pills.example.com/", "allow", "host:pills"),
    ]
    classified_df = classify_urls(
        frame(PAGES, *enumerate(url for url, *_ in cases)), rules, URL_LIST
    )
    verdicts = (
        classified_df.orderBy("page_id").select("verdict", "mined_rule").collect()
    )
    assert verdicts == [case[1:] for case in cases]
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_url_list_uses_longest_match_and_preserves_edge_case_rows(frame, rules):
    long_path = "/fr/" + "a/" * 50_000
    cases = [
        (
            1,
            "http://WWW.Example.com/en/1?/",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            1,
        ),
        (
            2,
            "http://m.example.com/en/#x",
            "m.example.com",
            "/en/",
            "example.com/en/",
            0,
        ),
        (3, "http://example.com/EN/", "example.com", "/EN/", "com/", 1),
        (4, "http://anexample.com/en/", "anexample.com", "/en/", "com/", 1),
        (5, "http://example.com?/en/", "example.com", "", None, 1),
        (6, "x://É.net/es/\n://com/", "É.net", "/es/\n://com/", "net/es/", 0),
        (6, "http://a.net:80/es/", "a.net:80", "/es/", None, 1),
        (7, f"http://net{long_path}", "net", long_path, "net/fr/", 0),
        (8, "example.com/en/", "", "", None, 1),
        (8, "example.com/en/", "", "", None, 1),
        (9, "", "", "", None, 1),
        (None, None, "", "", None, 1),
    ]
    pages_df = with_conflicting_columns(frame(PAGES, *(case[:2] for case in cases)))
    classified_df = classify_urls(pages_df, rules, URL_LIST)
    assert collect_row_counts(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter(
        (page_id, *fields, "allow" if allowed else "block")
        for page_id, _, *fields, allowed in cases
    )


def test_duplicate_urls_with_many_tokens_yield_only_single_token_rules(frame):
    url = "http://spam.test/" + "/".join(a + b for a in "abcdefgh" for b in "abcdefgh")
    mined_rules = mine_rules(frame(LABELLED, *[(url, True)] * 50)).collect()
    assert [len(rule.tokens) for rule in mined_rules] == [1] * 66
    assert mine_rules(frame(LABELLED, *[(url, True), (url, False)] * 25)).count() == 0


@pytest.mark.parametrize("tokens_per_url", [1, 12])
def test_rules_match_brute_force_regardless_of_fp_growth_token_limit(
    frame, tokens_per_url
):
    rng = random.Random(3)
    paths = [set(rng.sample("abcdefghi", rng.randrange(8))) for _ in range(400)]
    labelled_paths = [
        (words, words >= set("abc") or words >= set("de")) for words in paths
    ]

    def meets_thresholds(rule):
        labels = [unwanted for words, unwanted in labelled_paths if words >= rule]
        return sum(labels) >= 5 and 5 * sum(labels) >= 4 * len(labels)

    itemsets = (
        set(rule) for size in range(1, 8) for rule in combinations("abcdefghi", size)
    )
    qualifying_rules = list(filter(meets_thresholds, itemsets))
    expected = [
        rule
        for rule in qualifying_rules
        if not any(other < rule for other in qualifying_rules)
    ]
    rows = [
        ("http://1/" + "/".join(words), unwanted) for words, unwanted in labelled_paths
    ]
    rules_df = mine_rules(frame(LABELLED, *rows), tokens_per_url=tokens_per_url)
    assert set("abc") in expected
    assert sorted(rule.tokens for rule in rules_df.collect()) == sorted(
        [f"path:{word}" for word in sorted(rule)] for rule in expected
    )


def test_empty_input_returns_no_rules_and_no_rows(frame):
    empty_rules_df = mine_rules(frame(LABELLED))
    assert classify_urls(frame(PAGES), empty_rules_df).collect() == []
    assert (
        classify_urls(frame(PAGES, (1, "http://a.net/es/")), empty_rules_df)
        .first()
        .verdict
        == "allow"
    )
