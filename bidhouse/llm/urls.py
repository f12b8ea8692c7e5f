"""Allow or block URLs by rule, falling back to boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.llm.boosting import BoostingConfig
from bidhouse.operators.joins import skew_join
from bidhouse.sources.scratch import materialize, replace_materialized

ALLOW, BLOCK = "allow", "block"

# Label statistics are computed out of fold, so a URL's own label never leaks into its features.
NUM_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labelled_urls: DataFrame | None = None,
    boosting: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, matched `rule`, `verdict` and `block_probability` per page.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    the URL is blocked when its predicted block probability exceeds 0.5. The model is trained on
    `labelled_urls` (`url` and boolean `blocked`) or, if omitted, on all pages that match a rule.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased. The path runs from
    there to `?` or `#`. Both are empty if the URL is null or lacks `://`. URLs are not truncated.
    Null and duplicate ids pass through, null labels and other columns are ignored, and empty input
    produces empty output. Without training data, any URL not blocked by a rule is allowed.
    """
    with_rules = _parse_urls(pages.select("page_id", "url")).withColumn(
        "ruling", _match_rule(rules)
    )
    if labelled_urls is None:
        urls = with_rules.withColumn("blocked", F.col("ruling.verdict") == BLOCK)
    else:
        examples = _parse_urls(labelled_urls.select("url", "blocked"))
        urls = with_rules.unionByName(examples, allowMissingColumns=True)

    lexical_cols = _lexical_features()
    fold = F.pmod(F.xxhash64("url"), NUM_FOLDS).cast("int")
    lexical_df = materialize(
        urls.withColumns({**lexical_cols, "fold": fold}).drop("url")
    )
    features_df = replace_materialized(lexical_df, _with_label_statistics(lexical_df))
    feature_cols = [
        *lexical_cols,
        *(name for name in features_df.columns if name not in lexical_df.columns),
    ]
    model = boosting.fit(features_df.dropna(subset="blocked"), feature_cols, "blocked")

    scored_df = model.with_probability(
        features_df.dropna(subset="ruling"), "block_probability"
    )
    predicted_verdict = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.ifnull("ruling.verdict", predicted_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "ruling.rule", verdict, "block_probability"
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    url, pattern = F.ifnull("url", F.lit("")), "://([^/?#]*)([^?#]*)"
    host = F.translate(
        F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase
    )
    return urls.withColumns(
        {"url": url, "host": host, "path": F.regexp_extract(url, pattern, 2)}
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching `rule` and its `verdict`, both null if none match."""

    def rule_struct(name: str | None, verdict: str | None) -> Column:
        return F.struct(F.lit(name), F.lit(verdict)).cast(
            "struct<rule: string, verdict: string>"
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    matches = (
        F.when(rule.fits(), rule_struct(rule.name, rule.verdict))
        for rule in longest_first
    )
    return F.coalesce(*matches, rule_struct(None, None))


def _lexical_features() -> dict[str, Column]:
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    return {
        "length": F.log1p(F.length(url)),
        "host_length": F.log1p(F.length(host)),
        "host_depth": F.log1p(count_matches(host, r"[^.]+")),
        "path_depth": F.log1p(count_matches(path, "[^/]+")),
        "host_hyphens": F.log1p(count_matches(host, "-")),
        "parameters": F.log1p(count_matches(query, "[^&;]+")),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
    }


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string column, in bits."""

    def add_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_remove(F.array_distinct(F.split(text, "")), ""), F.lit(0.0), add_term
    )


def _with_label_statistics(urls: DataFrame) -> DataFrame:
    """Add out-of-fold label counts and block rates by TLD, domain, extension and path section."""
    url_parts = {
        "top_domain": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "extension": F.regexp_extract("path", r"\.(\w{1,5})$", 1),
        "section": F.substring_index("path", "/", 2),
    }

    def count_out_of_fold(condition: Column) -> Column:
        return F.array(
            *(
                F.count_if(condition & (F.col("fold") != fold))
                for fold in range(NUM_FOLDS)
            )
        )

    counts = count_out_of_fold(F.lit(True)).alias("seen"), count_out_of_fold(
        F.col("blocked")
    ).alias("bad")
    n_labelled, n_blocked = (
        F.zeroifnull(F.get(column, "fold")) for column in ("seen", "bad")
    )
    examples = urls.dropna(subset="blocked")
    for name, url_part in url_parts.items():
        counts_df = examples.groupBy(url_part.alias("part")).agg(*counts)
        statistics = {
            f"{name}_count": F.log1p(n_labelled),
            f"{name}_rate": (n_blocked + 1) / (n_labelled + 2),
        }
        urls = skew_join(
            urls.withColumn("part", url_part), materialize(counts_df), ["part"], "left"
        )
        urls = urls.withColumns(statistics).drop("part", "seen", "bad")
    return urls
