"""Extract the main text of web pages using per-host voting on container paths.

Single-page extraction is unreliable: a page's comments may be longer than its article. Pages on the same
host share templates, so each page votes for the path of its best container and Spark aggregates the votes
per host. Each page is then extracted at the highest-ranked winning path that contains text.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.llm.markup import Outline
from trisketch.llm.tasks import make_arrow_udf, staged, text_or_empty
from trisketch.plans.joins import lookup_join
from trisketch.plans.windows import top_k_per_group

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"


def host_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Return the winning container paths for each host as ``host, n_votes, paths``.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's votes. Paths are sorted by
    descending vote count, with ties broken alphabetically. Pages without a host or without text do not vote.
    """
    require_positive(min_votes=min_votes)
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, got {min_share!r}")
    best_path = make_arrow_udf(pages.sparkSession, _best_paths, "string")(
        text_or_empty("html")
    )
    page_votes = (
        pages.select(_extract_host(), "html")
        .where("host <> ''")
        .select("host", best_path.alias("path"))
    )
    vote_counts = staged(page_votes.dropna().groupBy("host", "path").count()).frame
    top_paths = top_k_per_group(
        vote_counts, [F.desc("count"), F.asc("path")], int(1 / min_share), by=["host"]
    )
    return (
        top_paths.join(
            vote_counts.groupBy("host").agg(F.sum("count").alias("n_votes")), "host"
        )
        .where(
            F.col("count") >= F.greatest(F.lit(min_votes), F.col("n_votes") * min_share)
        )
        .groupBy("host", "n_votes")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "path")))["path"].alias(
                "paths"
            )
        )
    )


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Return ``page_id, url, text, path`` for every row of ``pages``, which must have ``page_id, url, html``.

    ``text`` contains the blocks at ``path``, one per line, with character references decoded and whitespace
    collapsed. Menus, headers, footers, sidebars, notices, adverts, forms and comments are excluded.

    A page with no host, or no text at any winning path, falls back to its own best container.
    Null HTML or HTML without text yields empty text and a null path. There is no size or depth limit.
    Duplicate rows each vote and are each returned. Null ids are passed through, and other columns are ignored.
    """
    paths_by_host = staged(host_paths(pages, min_votes, min_share))
    pages_with_host = pages.select(
        "page_id", "url", text_or_empty("html"), _extract_host()
    )
    joined = lookup_join(
        pages_with_host, paths_by_host.select("host", "paths"), ["host"]
    )
    extract = make_arrow_udf(pages.sparkSession, _extract, "text string, path string")
    return joined.select(
        "page_id", "url", extract("html", "paths").alias("found")
    ).select("page_id", "url", "found.*")


def _extract_host() -> Column:
    return F.regexp_extract(F.lower(text_or_empty("url")), _HOST, 1).alias("host")


def _best_paths(pages: pa.Array) -> pa.Array:
    containers = (Outline(html.as_py()).best_container() for html in pages)
    return pa.array(
        [container and container.path for container in containers], pa.string()
    )


def _extract(pages: pa.Array, winning_paths: pa.ListArray) -> pa.StructArray:
    results = [
        _text_and_path(Outline(html.as_py()), paths.as_py() or [])
        for html, paths in zip(pages, winning_paths)
    ]
    return pa.array(results, pa.struct([("text", pa.string()), ("path", pa.string())]))


def _text_and_path(
    outline: Outline, winning_paths: list[str]
) -> tuple[str, str | None]:
    for path in winning_paths:
        if text := outline.text_at(path):
            return text, path
    fallback = outline.best_container()
    return (outline.text_at(fallback.path), fallback.path) if fallback else ("", None)
