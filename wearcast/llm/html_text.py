"""Extract the main text of web pages in a single scan with no shuffle."""

from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.arrays import iter_slices
from wearcast.llm.frames import sanitize_text
from wearcast.llm.tag_paths import THRESHOLD, extract_main_text


def extract_article_text(html: Column | str, threshold: float = THRESHOLD) -> Column:
    """Extract a page's article text, removing menus, notices, ads, comments, scripts and markup.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined with newlines in page order. ``threshold`` is the minimum score for content, as a
    fraction of the best tag path's score. Malformed markup is parsed on a best-effort basis. Null,
    empty or boilerplate-only pages yield an empty string, and plain text is treated as one block.
    """

    @F.arrow_udf("string")
    def extract_article(pages: pa.Array) -> pa.Array:
        page_iter = chain.from_iterable(
            pages[row_slice].to_pylist() for row_slice in iter_slices(pages)
        )
        return pa.array(
            (extract_main_text(page, threshold) for page in page_iter),
            pa.string(),
            size=len(pages),
        )

    return extract_article(sanitize_text(html))


def extract_articles(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``page_id``, ``url``, article ``text`` and its ``n_chars`` per row, keeping duplicates."""
    articles_df = pages.select(
        "page_id", "url", extract_article_text("html", threshold).alias("text")
    )
    return articles_df.withColumn("n_chars", F.length("text").cast("long"))
