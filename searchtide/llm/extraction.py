"""Extract the main text of web pages using per-host consensus on the content container path.

Scoring a page in isolation picks the wrong container when the article is short and an aside is
long. Pages on the same host share a few templates, so each page votes for its best path, and
extraction then uses the host's top-voted paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lower, regexp_extract

from searchtide.llm.frames import pack, read_table, unpack
from searchtide.llm.html_page import Page
from searchtide.operators.combine import aggregate, top_per_group
from searchtide.operators.lineage import stage
from searchtide.operators.lookup import lookup

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def find_consensus_paths(
    pages: DataFrame, max_paths: int = 8, min_votes: int = 2
) -> DataFrame:
    """Return the top `paths` for each `host` in `pages` (`url`, `html`), by descending vote count.

    Keeps up to `max_paths` paths per host, each with at least `min_votes` votes; ties are broken by
    path. Every row casts one vote unless it has no host or no prose. Votes are pre-aggregated
    before the shuffle, so large hosts do not cause skew.
    """

    @arrow_udf("string")
    def find_best_path(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (Page(html.as_py() or "").best_path() for html in htmls), pa.string()
        )

    votes = pages.select(
        _extract_host("url").alias("host"), find_best_path("html").alias("path")
    )
    vote_counts = aggregate(
        votes.filter("host != ''"), ["host", "path"], {"votes": "count(path)"}
    )
    eligible_paths = vote_counts.filter(col("votes") >= max(min_votes, 1))
    top_paths = top_per_group(
        eligible_paths, ["host"], "votes DESC, path", max_paths, "place"
    )
    sorted_paths_expr = "sort_array(collect_list(struct(place, path))).path"
    return aggregate(top_paths, ["host"], {"paths": sorted_paths_expr})


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add the main `text` and its container `path` to each row of `pages` (`url`, `html`).

    Uses the host's highest-ranked consensus path present in the page, falling back to the page's
    own best path. Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user
    comments are removed. HTML entities are decoded, whitespace within a block is collapsed to one
    space, and blocks are separated by a blank line.

    Null or empty HTML and boilerplate-only pages produce empty text. A page without a URL uses its
    own best path. Duplicate rows get the same text. Other columns pass through, except that
    existing `text` and `path` columns are overwritten.

    Args:
        pages: the pages to extract text from.
        paths: `find_consensus_paths` output from an earlier crawl; computed from `pages` if None.
    """

    @arrow_udf("text string, path string")
    def extract_text(htmls: pa.Array, path_lists: pa.Array) -> pa.Array:
        results = [
            _extract(html.as_py(), host_paths.as_py())
            for html, host_paths in zip(htmls, path_lists)
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "path": pa.string()}))

    paths = (
        stage(find_consensus_paths(pages))
        if paths is None
        else paths.select("host", "paths")
    )
    with_paths = lookup(pack(pages, host=_extract_host("url")), paths, ["host"])
    extracted = with_paths.select(
        "row", extract_text("row.html", "paths").alias("main")
    )
    return unpack(extracted.select("row", "main.*"), "text", "path")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _extract(html: str | None, host_paths: list[str] | None) -> tuple[str, str | None]:
    page = Page(html or "")
    page_paths = page.paths()
    path = (
        next((path for path in host_paths or () if path in page_paths), None)
        or page.best_path()
    )
    return page.text(path), path


def _extract_host(url_col: str) -> Column:
    return lower(regexp_extract(url_col, _HOST_PATTERN, 1))
