from __future__ import annotations

import random

import numpy as np

from duebook.cluster.workspace import create_small_dataframe
from duebook.llm.queries import URL_RULES, read_corpus_table, url_verdicts
from duebook.llm.web.trees import fit_boosted_trees, fit_tree
from duebook.llm.web.urls import filter_urls, label_by_host_words, train_url_model
from tests.llm.corpus import collect_by_id, generate_text

# Synthetic URLs mapped to their expected host, path, rule and verdict.
URL_CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/1": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com?to=/en/": ("example.com", "", None, "allow"),
    "HTTP://Blog.EXAMPLE.com/en/A?b#c": (
        "blog.example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/#x?y": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com/en": ("example.com", "/en", "com/", "allow"),
    "://net/fr/http://example.com/": (
        "net",
        "/fr/http://example.com/",
        "net/fr/",
        "block",
    ),
    "http://É.example.net:80/es/\n": ("É.example.net:80", "/es/\n", None, "allow"),
    "http://example.net/es/"
    + "a" * 50_000: ("example.net", "/es/" + "a" * 50_000, "net/es/", "block"),
}


def made_up_url(seed: int) -> tuple[str, bool]:
    """Return a synthetic URL and whether its TLD, host digits or query parameters make it suspicious."""
    rng, (host, folder, page) = random.Random(seed), generate_text(seed, 3).split()
    kind = rng.choice(["plain"] * 5 + ["suffix", "digits", "parameters"])
    host += str(rng.getrandbits(30)) if kind == "digits" else ""
    query = "&".join(
        f"{name}=1"
        for name in "abcdef"[: 6 if kind == "parameters" else rng.randint(0, 2)]
    )
    return (
        f"https://{host}.{'invalid' if kind == 'suffix' else 'example'}/{folder}/{page}?{query}",
        kind != "plain",
    )


def test_longest_matching_rule_takes_precedence(spark):
    invalid_train_df = create_small_dataframe(
        spark,
        [(None, True), ("http://a.example/", None)],
        "url string, blocked boolean",
    )
    untrained_model = train_url_model(invalid_train_df)
    pages_df = create_small_dataframe(
        spark,
        [(url, "own", "own") for url in [*URL_CASES, ""]],
        "url string, host string, query string",
    )
    rows = filter_urls(pages_df, untrained_model, URL_RULES).collect()
    assert len(rows) == len(URL_CASES) + 1
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == URL_CASES
    assert {row.query for row in rows} == {"own"}


def test_held_out_accuracy(spark, as_if_huge):
    train_df, test_df = (
        create_small_dataframe(
            spark, map(made_up_url, seeds), "url string, blocked boolean"
        )
        for seeds in (range(1500), range(1500, 2000))
    )
    rows = filter_urls(test_df, train_url_model(train_df, max_urls=600)).collect()
    assert np.mean([(row.verdict == "block") == row.blocked for row in rows]) >= 0.98


def test_boosting_outperforms_single_shallow_tree():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, :3] ** 2).sum(axis=1) > 2.4
    boosted_trees = fit_boosted_trees(
        features[:3000], labels[:3000], rounds=60, depth=2
    )
    single_tree = fit_tree(features[:3000], labels[:3000], depth=2)
    assert (
        np.mean((boosted_trees.probability(features[3000:]) > 0.5) == labels[3000:])
        > 0.93
    )
    assert np.mean((single_tree.predict(features[3000:]) > 0.5) == labels[3000:]) < 0.8


def test_labelling_matches_only_whole_words_in_host(spark):
    urls = ["http://my-CASINO.example/", "http://roads.example/ads", None]
    labelled_df = label_by_host_words(
        create_small_dataframe(spark, [(url,) for url in urls], "url string")
    )
    assert [row.blocked for row in labelled_df.collect()] == [True, False, None]


def test_url_verdicts_blocks_only_flagged_hosts_when_no_rule_matches(spark, sample_dir):
    pages_df = read_corpus_table(spark, sample_dir, "pages")
    flagged_urls = {
        row.url for row in label_by_host_words(pages_df).collect() if row.blocked
    }
    pages_by_id = collect_by_id(pages_df, "page_id")
    rows = url_verdicts(spark, sample_dir).collect()
    model_verdicts = {
        (row.verdict, pages_by_id[row.page_id].url in flagged_urls)
        for row in rows
        if row.rule is None
    }
    assert len(rows) == len(pages_by_id)
    assert model_verdicts == {("block", True), ("allow", False)}
