"""Test URL rules on known cases and boosted trees on held-out data. All URLs are synthetic."""

from random import Random

from pyspark.sql import functions as F

from bidhouse.llm.boosting import BoostingConfig
from bidhouse.llm.queries import URL_RULES
from bidhouse.llm.urls import entropy, classify_urls
from tests.llm.support import VOCABULARY, with_conflicting_columns
from tests.support import assert_rows, final_plan, make_df

LONG_PATH = "/en/" + "x9/" * 20_000
EXPECTED_URL_DECISIONS = {
    "http://A.Example.COM/en/x?q#f": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "://net/es/a://b\nc": ("net", "/es/a://b\nc", "net/es/", "block"),
    f"http://example.com{LONG_PATH}": (
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "http://É.planet/fr/": ("É.planet", "/fr/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages(spark, rows):
    return with_conflicting_columns(make_df(spark, "page_id long, url string", rows))


def make_labelled_urls(spark, rows):
    return with_conflicting_columns(make_df(spark, "url string, blocked boolean", rows))


def make_synthetic_url(seed):
    """Return (url, blocked). Blocked URLs have a random hex host, many parameters or a bad TLD."""
    rng, category = Random(seed), seed % 6
    host = f"{rng.getrandbits(64):x}" if category == 0 else rng.choice(VOCABULARY)
    parameters = rng.sample(VOCABULARY, 6 if category == 1 else category % 2)
    query = "&".join(f"{name}=a" for name in parameters)
    tld = "bad" if category == 2 else rng.choice(["one", "two"])
    return f"http://{host}.{tld}/{rng.choice(VOCABULARY)}/{seed}?{query}", category < 3


def test_applies_longest_matching_rule_and_defaults_to_allow_without_labels(spark):
    rows = [*enumerate(EXPECTED_URL_DECISIONS), (None, ""), (None, "")]
    classified_df = classify_urls(
        make_pages(spark, rows),
        URL_RULES,
        make_labelled_urls(spark, [("http://a.b/", None)]),
    )
    assert_rows(
        classified_df,
        [(page_id, *EXPECTED_URL_DECISIONS[url], 0.5) for page_id, url in rows],
    )


def test_trees_classify_held_out_urls_without_python_udfs(spark):
    train_df = make_labelled_urls(
        spark, [make_synthetic_url(seed) for seed in range(600)] + [(None, False)]
    )
    held_out_df = make_pages(
        spark, [(seed, make_synthetic_url(seed)[0]) for seed in range(600, 900)]
    )
    classified_df = classify_urls(held_out_df, [], train_df, BoostingConfig(n_trees=5))

    is_correct = (F.col("verdict") == "block") == (F.col("page_id") % 6 < 3)
    assert (
        classified_df.count() == 300 and classified_df.filter(is_correct).count() >= 297
    )
    assert "Python" not in final_plan(classified_df)


def test_trees_learn_feature_interactions(spark):
    grid = [(x, y, None, (x > 2) != (y > 6)) for x in range(10) for y in range(10)] * 3
    train_df = make_df(spark, "x int, y int, z double, label boolean", grid)
    model = BoostingConfig(n_trees=3).fit(train_df, ["x", "y", "z"], "label")

    assert (
        model.with_probability(train_df, "chance")
        .filter("(chance > 0.5) != label")
        .isEmpty()
    )


def test_entropy_matches_known_values(spark):
    texts_df = make_df(spark, "text string", [[""], ["aaaa"], ["a📦"], ["aabc"]])
    assert_rows(texts_df.select(entropy(F.col("text"))), [[0.0], [0.0], [1.0], [1.5]])
