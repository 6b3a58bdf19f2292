"""As-of joins of transfers to the chain head history, in which heights may regress at any time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    array_size,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from payledger.operators.joins import lookup_join
from payledger.operators.ordering import first_per_group, with_row_number
from payledger.sources.scratch import materialize, write_scratch

PAGE_SIZE = 32
HEAD_RESPONSE_COLUMNS = ("fetched_at", "height", "poll_id")


def _count_items_before_landing() -> Column:
    """Count the current page's timestamps before `landed_at`, avoiding the overhead of a lambda."""
    landed_at = col("landed_at")
    position = array_position(sort_array(array_append("_times", landed_at)), landed_at)
    return (position - 1).cast("int")


class HeadHistory:
    """A time-ordered, multi-level index of valid head responses, with pages of bounded size.

    Leaf pages hold consecutive responses. Internal pages hold the last response and maximum height
    of each child page. A lookup takes one equi-join per level, so transfers are never sorted by
    time or cross-joined with responses, and are not shuffled as long as the pages are small enough
    to broadcast. Twenty years of polls need four levels.
    """

    def __init__(self, heads: DataFrame, page_size: int = PAGE_SIZE) -> None:
        self._page_size = page_size
        responses = write_scratch(heads)
        self._widths = [1]
        while self._widths[0] * page_size < responses.count:
            self._widths.insert(0, self._widths[0] * page_size)
        self._pages = materialize(
            self._paginate(with_row_number(responses.rows, ["fetched_at", "poll_id"]))
        )

    def _paginate(self, numbered_responses: DataFrame) -> DataFrame:
        """Build one row per page, where `width` is the number of responses each item covers."""
        last_response = [
            max_by(name, "place").alias(name) for name in HEAD_RESPONSE_COLUMNS
        ]
        items = (
            numbered_responses.withColumn("width", explode(lit(self._widths)))
            .groupBy("width", expr("(place - 1) div width").alias("item"))
            .agg(F.max("height").alias("peak"), *last_response)
        )
        sorted_items = sort_array(
            collect_list(struct("item", "peak", *HEAD_RESPONSE_COLUMNS))
        )
        return (
            items.groupBy("width", expr(f"item div {self._page_size}").alias("_page"))
            .agg(sorted_items.alias("items"))
            .select(
                "width",
                "_page",
                col("items.peak").alias("_peaks"),
                col("items.fetched_at").alias("_times"),
                col("items.height").alias("_heights"),
                col("items.poll_id").alias("_polls"),
            )
        )

    def _open_page(self, df: DataFrame, width: int) -> DataFrame:
        """Add the array columns of the page referenced by each row's `_page`."""
        pages = self._pages.filter(col("width") == width).drop("width")
        if width != self._widths[0]:
            return lookup_join(df, pages, "_page", "left")
        root_page = pages.select(
            struct("_peaks", "_times", "_heights", "_polls")
        ).scalar()
        return df.withColumn("_top", root_page).select(*df.columns, "_top.*")

    def _page_below(self) -> Column:
        return (col("_page") * self._page_size + col("_item")).alias("_page")

    def with_known_head(self, transfers: DataFrame) -> DataFrame:
        """Add `known_head`, the maximum height reported strictly before `landed_at`."""
        df = transfers.withColumns(
            {"_page": lit(0).cast("bigint"), "known_head": lit(None).cast("bigint")}
        )
        known_head = greatest("known_head", array_max(F.slice("_peaks", 1, "_item")))
        for width in self._widths:
            df = (
                self._open_page(df, width)
                .withColumn("_item", _count_items_before_landing())
                .select(
                    *transfers.columns,
                    known_head.alias("known_head"),
                    self._page_below(),
                )
            )
        return df.drop("_page")

    def confirmations(self, transfers: DataFrame, depth: int) -> DataFrame:
        """Return the first confirming response at or after `landed_at` for each `seq`.

        A response confirms a transfer if its height is at least `block_number + depth`.
        Unconfirmed transfers are omitted.
        """
        required_height = col("block_number") + depth
        start_index = col("_start")
        candidate_indices = F.filter(
            sequence(start_index, array_size("_times")),
            lambda i: get("_peaks", i) >= required_height,
        )

        def search_level(df: DataFrame, width: int) -> DataFrame:
            # The item spanning `landed_at` may get its maximum height from an earlier response.
            # Unless its last response confirms the transfer, search the next candidate item too.
            indices = when(
                get("_heights", start_index) >= required_height, array(start_index)
            )
            return (
                self._open_page(df, width)
                .withColumn("_start", _count_items_before_landing())
                .withColumn(
                    "_item",
                    explode(indices.otherwise(F.slice(candidate_indices, 1, 2))),
                )
            )

        df = transfers.withColumn("_page", lit(0).cast("bigint"))
        for width in self._widths[:-1]:
            df = search_level(df, width).select(*transfers.columns, self._page_below())
        confirming_responses = search_level(df, 1).select(
            *transfers.columns,
            get("_polls", "_item").alias("poll_id"),
            get("_times", "_item").alias("confirmed_at"),
            get("_heights", "_item").alias("head_block"),
        )
        return first_per_group(confirming_responses, "seq", ["confirmed_at", "poll_id"])
