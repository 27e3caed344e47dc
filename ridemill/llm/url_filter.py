"""Allow or block pages by explicit URL rules, falling back to link-based host reputation.

Trust propagates from trusted seeds along links, as personalised PageRank (Gyöngyi et al.,
"Combating Web Spam with TrustRank", 2004). Distrust propagates from blocked seeds along reversed
links, because good hosts rarely link to bad ones (Krishnan and Raj, "Web Spam Detection with
Anti-Trust Rank", 2006). Only built-in Spark functions are used, and the graph has one node per
host, not per page.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm.urls import extract_host, lower_ascii, extract_path
from ridemill.operators.joins import join_lookup, join_materialized_lookup
from ridemill.operators.lineage import (
    checkpoint,
    checkpoint_and_aggregate,
    sum_variable_bytes,
)

# Captures the host of an absolute link. Comments and scripts match with no host, so are skipped.
LINK_HOST_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s[^<>]*?(?<=\s)href\s*+=\s*+["']?+\s*+(?:https?:)?//([^/?#"'\s<>]++))"""
)

# Hostname keywords that indicate gambling, pornography, pill sales, spam or advertising.
BLOCKED_HOST_KEYWORDS = (
    "adult",
    "ads",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on a lowercase `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule can allow or block, but not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule's identifier in the output."""
        return self.host + self.path


@dataclass(frozen=True)
class PropagationSettings:
    """Damping and convergence settings, and the distrust threshold for blocking a host.

    Each seed contributes a total score of 1, so thresholds are independent of graph size.
    Propagation stops once the residual trust and distrust are both below `tolerance`. This bounds
    how far any host's score is underestimated, so it should be small relative to `min_distrust`.
    Setting `max_steps` may stop propagation earlier, without that error bound.
    """

    damping: float = 0.85
    max_steps: int | None = None
    tolerance: float = 1e-4
    min_distrust: float = 0.01

    def __post_init__(self):
        if self.max_steps is None and not (self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Without max_steps, damping must be below 1 and tolerance above 0"
            )


def match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `rule` and `verdict` of the longest rule matching `host` and `path`, or null.

    Block rules take precedence in a tie.
    """
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.name), r.verdict == "block", r.name), reverse=True
    )
    matches = (
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (`source`, `target`) host edges from `html`, excluding self-loops."""
    targets = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(LINK_HOST_PATTERN), 1
    )
    links = pages.select(
        extract_host().alias("source"), F.explode(F.array_distinct(targets))
    )
    links = links.select("source", lower_ascii(F.col("col")).alias("target"))
    return links.filter("source != '' AND target != '' AND source != target").distinct()


def derive_seeds_from_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS,
) -> DataFrame:
    """Derive seed rows (`host`, `trusted`) for use when no curated seed list is available.

    A host is blocked if its name contains a blocked keyword or the rules block most of its pages.
    Otherwise it is trusted if the rules allow most of its pages.
    """
    verdict = match_longest_rule(rules)["verdict"]
    majority_flags = (
        (2 * F.count_if(verdict == v) > F.count("*")).alias(v)
        for v in ("allow", "block")
    )
    hosts = (
        pages.select(extract_host(), extract_path())
        .groupBy("host")
        .agg(*majority_flags)
    )
    keywords = F.lit(list(blocked_keywords)).cast("array<string>")
    is_blocked = F.col("block") | F.arrays_overlap(F.split("host", "[^a-z]+"), keywords)
    return hosts.filter(is_blocked | F.col("allow")).select(
        "host", (~is_blocked).alias("trusted")
    )


def _compute_transition_weights(links: DataFrame) -> DataFrame:
    """Compute the transition weight (`share`) of each edge from `host` to `next`.

    Edges follow the link direction where `trusted` is true and are reversed otherwise.
    """

    def build_edge(trusted: bool, src_col: str, dst_col: str) -> Column:
        fields = F.lit(trusted), F.col(src_col), F.col(dst_col)
        return F.struct(*fields).cast(
            "struct<trusted boolean, host string, next string>"
        )

    edge_pair = F.array(
        build_edge(True, "source", "target"), build_edge(False, "target", "source")
    )
    edges = checkpoint(links.select("source", "target").dropna().distinct()).select(
        F.inline(edge_pair)
    )
    weights = edges.groupBy("trusted", "host").agg((1 / F.count("*")).alias("share"))
    return checkpoint(join_lookup(edges, weights, ["trusted", "host"]))


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute `trust`, `distrust` and `blocked` for every `host` reachable from a seed.

    Both scores are summed as one power series: each iteration propagates only the previous
    iteration's deltas, is aggregated per host before its shuffle, and is checkpointed. Seeds keep
    their own verdict, and a seed listed as both trusted and blocked is blocked. Any other host is
    blocked if its distrust is at least `min_distrust` and exceeds its trust. Links and seeds are
    deduplicated, and those containing nulls are dropped.
    """
    seeds = seeds.select("host", "trusted").dropna().groupBy("host")
    next_delta = seeds.agg(F.min("trusted").alias("trusted"), F.lit(1.0).alias("score"))
    conditions = F.col("trusted"), ~F.col("trusted")
    totals = [
        F.sum(F.when(condition, F.col("score")).otherwise(0))
        for condition in conditions
    ]
    transitions = _compute_transition_weights(links)
    deltas = []
    while settings.max_steps is None or len(deltas) <= settings.max_steps:
        delta, (residual, *size_stats) = checkpoint_and_aggregate(
            next_delta,
            F.greatest(*totals),
            F.count("*"),
            sum_variable_bytes(next_delta),
        )
        deltas.append(delta.withColumn("is_seed", F.lit(not deltas)))
        if not residual or residual < settings.tolerance:
            break
        next_delta = (
            join_materialized_lookup(
                transitions, delta, size_stats, ["trusted", "host"]
            )
            .groupBy(F.col("next").alias("host"), "trusted")
            .agg(
                (settings.damping * F.sum(F.col("score") * F.col("share"))).alias(
                    "score"
                )
            )
        )

    trust, distrust = ((1 - settings.damping) * total for total in totals)
    seed_is_blocked = F.max(F.when(F.col("is_seed"), ~F.col("trusted")))
    is_blocked = F.coalesce(
        seed_is_blocked, (distrust >= settings.min_distrust) & (distrust > trust)
    )
    hosts = reduce(DataFrame.unionByName, deltas).groupBy("host")
    return hosts.agg(
        trust.alias("trust"), distrust.alias("distrust"), is_blocked.alias("blocked")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust`.

    The verdict, allow or block, comes from `match_longest_rule` and falls back to
    `compute_host_reputation`. Seeds default to `derive_seeds_from_rules`, and hosts unreachable
    from any seed default to allow. A null URL, or one without `://`, has an empty host and path;
    null HTML has no links. Null ids and duplicate rows are classified normally. URLs and HTML are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    seeds = derive_seeds_from_rules(pages, rules) if seeds is None else seeds
    reputation = compute_host_reputation(extract_host_links(pages), seeds, settings)
    urls = pages.select("page_id", extract_host(), extract_path()).withColumn(
        "winner", match_longest_rule(rules)
    )
    fallback_verdict = F.when(F.col("blocked"), "block").otherwise("allow")
    return join_lookup(urls, reputation, ["host"], "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", fallback_verdict).alias("verdict"),
        *(
            F.coalesce(score_col, F.lit(0.0)).alias(score_col)
            for score_col in ("trust", "distrust")
        ),
    )
