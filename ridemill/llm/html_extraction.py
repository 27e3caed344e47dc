"""Extract the main text of HTML pages using per-host consensus on the article's container path.

Scored in isolation, a long advert can outrank a short article. Since a host's pages share
templates, each page votes for the path of its best container, Spark aggregates the votes per host,
and a second pass extracts each page at its host's consensus paths. The HTML is shuffled only if
the path lookup table is too large to broadcast.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.llm import blocks
from ridemill.llm.containers import ParsedPage
from ridemill.llm.urls import extract_host
from ridemill.operators.joins import join_lookup
from ridemill.operators.lineage import checkpoint, prepare_lookup_with_count

MIN_VOTES = 2

# Caps the size of the path array joined onto each page. Does not affect results.
MAX_INLINE_PATHS = 32


def _count_path_votes(batches: blocks.Batches) -> blocks.Batches:
    for block in blocks.split_batches(batches, "html"):
        page_counts, vote_counts = Counter(), Counter()
        for host, source in zip(block["host"].to_pylist(), block["html"].to_pylist()):
            page = ParsedPage(source)
            page_counts.update({(host, path) for path, _ in page.containers})
            vote_counts[host, page.best_path()] += 1
        if page_counts:
            columns = zip(
                *((*key, count, vote_counts[key]) for key, count in page_counts.items())
            )
            yield pa.record_batch(list(columns), ["host", "path", "pages", "votes"])


def find_consensus_paths(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return each `host` and `path` ranked first on most pages containing it, with its vote `share`.

    A host has one such path per template. Votes are pre-aggregated in each task before the shuffle,
    so even a host with a third of all pages causes no skew. Pages without a host do not vote.
    The share is smoothed by adding one to the denominator, so more votes give higher confidence.
    """
    host_pages = pages.select(
        extract_host(), blocks.to_valid_utf8("html").alias("html")
    ).filter("host != ''")
    schema = "host string, path string, pages long, votes long"
    return (
        blocks.map_batches(host_pages, _count_path_votes, schema)
        .groupBy("host", "path")
        .agg(F.sum("pages").alias("pages"), F.sum("votes").alias("votes"))
        .filter((F.col("votes") >= min_votes) & (2 * F.col("votes") > F.col("pages")))
        .select("host", "path", (F.col("votes") / (F.col("pages") + 1)).alias("share"))
    )


def _extract_container_paths(batches: blocks.Batches) -> blocks.Batches:
    for block in blocks.split_batches(batches, "html"):
        paths = [
            list(dict(ParsedPage(source).containers))
            for source in block["html"].to_pylist()
        ]
        paths_array = pa.array(paths, pa.list_(pa.string()))
        yield block.select(["host", "digest"]).append_column("paths", paths_array)


def _join_consensus_paths(pages: DataFrame, consensus_paths: DataFrame) -> DataFrame:
    """Join candidate consensus `paths` onto rows of `host` and `html`, highest vote share first.

    Most hosts have few paths, so each page gets the full list. For hosts with more than
    `MAX_INLINE_PATHS`, each page's own paths are joined to the consensus and the top match is kept.
    """
    sort_key = F.struct((-F.col("share")).alias("place"), "path").alias("ranked")
    consensus_paths = checkpoint(consensus_paths.select("host", "path", sort_key))
    path_counts = consensus_paths.groupBy("host").count()
    hosts_over_limit = path_counts.filter(F.col("count") > MAX_INLINE_PATHS).select(
        "host"
    )
    overflow_hosts, num_overflow_hosts = prepare_lookup_with_count(hosts_over_limit)

    inline_groups = consensus_paths.join(overflow_hosts, "host", "left_anti").groupBy(
        "host"
    )
    inline_paths = inline_groups.agg(
        F.sort_array(F.collect_list("ranked"))["path"].alias("paths")
    )
    if not num_overflow_hosts:
        return join_lookup(pages, inline_paths, ["host"], "left")

    overflow_pages = pages.join(overflow_hosts, "host", "left_semi").withColumn(
        "digest", F.sha2("html", 256)
    )
    schema = "host string, digest string, paths array<string>"
    parsed = blocks.map_batches(
        overflow_pages.select("host", "digest", "html"),
        _extract_container_paths,
        schema,
    )
    page_paths = checkpoint(parsed.distinct()).select(
        "host", "digest", F.explode("paths").alias("path")
    )
    best_paths = (
        join_lookup(
            page_paths,
            consensus_paths.join(overflow_hosts, "host", "left_semi"),
            ["host", "path"],
        )
        .groupBy("host", "digest")
        .agg(F.array(F.min("ranked")["path"]).alias("paths"))
    )
    overflow_joined = join_lookup(
        overflow_pages, best_paths, ["host", "digest"], "left"
    ).drop("digest")
    inline_joined = join_lookup(
        pages.join(overflow_hosts, "host", "left_anti"), inline_paths, ["host"], "left"
    )
    return inline_joined.unionByName(overflow_joined)


def _extract_text_batches(batches: blocks.Batches) -> blocks.Batches:
    for block in blocks.split_batches(batches, "html"):
        texts, selected_paths, by_consensus = [], [], []
        for source, candidate_paths in zip(
            block["html"].to_pylist(), block["paths"].to_pylist()
        ):
            page = ParsedPage(source)
            consensus_path = page.first_path(candidate_paths or ())
            selected_paths.append(consensus_path or page.best_path())
            texts.append(page.text_at(selected_paths[-1]))
            by_consensus.append(consensus_path is not None)
        columns = (
            pa.array(texts),
            pa.array(selected_paths, pa.string()),
            pa.array(by_consensus),
        )
        names = ["page_id", "url", "text", "path", "by_consensus"]
        yield pa.record_batch([block["page_id"], block["url"], *columns], names)


def extract_main_text(
    pages: DataFrame, consensus_paths: DataFrame | None = None
) -> DataFrame:
    """Return each page's `page_id`, `url`, article `text`, container `path` and `by_consensus` flag.

    `consensus_paths` defaults to `find_consensus_paths(pages)`. A page with no host or no matching
    path falls back to its own best container. Menus, headers, footers, sidebars, notices, adverts,
    forms and reader comments are removed, even inside the article. Entities are decoded, each block
    becomes one line with whitespace collapsed, and `<br>` ends a line.

    Null, empty or boilerplate-only HTML gives an empty text and a null path. Rows with null ids and
    duplicate rows are preserved, and each duplicate votes. Ties between paths are broken
    alphabetically. Pages are never truncated, other columns are ignored, and an empty input
    returns no rows.
    """
    consensus_paths = (
        find_consensus_paths(pages) if consensus_paths is None else consensus_paths
    )
    valid_html = blocks.to_valid_utf8("html").alias("html")
    df = pages.select(
        "page_id", F.col("url").cast("string"), extract_host(), valid_html
    )
    df = _join_consensus_paths(df, consensus_paths).drop("host")
    id_type = df.schema["page_id"].dataType.simpleString()
    schema = (
        f"page_id {id_type}, url string, text string, path string, by_consensus boolean"
    )
    return blocks.map_batches(df, _extract_text_batches, schema)
