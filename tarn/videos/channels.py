"""Channel analyses: view share and grouping of titles that belong to the same channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from tarn.functions.numbers import percentage, sum_or_zero
from tarn.operators.components import find_connected_components
from tarn.operators.joins import broadcast_if_small, with_group_summary
from tarn.operators.ordered import with_running_totals
from tarn.operators.ranking import first_per_key
from tarn.scratch import checkpoint
from tarn.videos.columns import has_valid_id, valid_id


def view_share(videos: DataFrame) -> DataFrame:
    """Rank all channels in each country by views, with their individual and cumulative share.

    Each video counts once per country. Its peak views are attributed to the channel named on the peak row.
    """
    valid_videos = videos.filter(
        (col("views") > 0) & col("channel_title").isNotNull() & has_valid_id()
    )
    channels = (
        first_per_key(valid_videos, ["country", "video_id"], [desc("views"), "row_ord"])
        .groupBy("country", "channel_title")
        .agg(count("*").alias("videos"), F.sum("views").alias("peak_views"))
    )
    ranked = with_running_totals(
        channels,
        ["country"],
        [desc("peak_views"), "channel_title"],
        {"rank": lit(1), "so_far": "peak_views"},
    )
    country_totals = ranked.groupBy("country").agg(
        F.sum("peak_views").alias("country_views")
    )
    return ranked.join(broadcast_if_small(country_totals), "country").select(
        *channels.columns,
        "rank",
        percentage("peak_views", "country_views").alias("share_pct"),
        percentage("so_far", "country_views").alias("running_share_pct"),
    )


def alias_groups(videos: DataFrame) -> DataFrame:
    """Group channel titles that are connected through shared videos, so that renames do not split a channel.

    Each title is linked only to its video's smallest title rather than to all of them, which gives the same
    connected components with a linear number of edges. A group is named after its smallest title.
    """
    title_video_pairs = checkpoint(
        videos.filter(col("channel_title").isNotNull())
        .groupBy("channel_title", valid_id().alias("video_id"))
        .agg(F.sum("views").alias("views"))
    )
    min_title = F.min("channel_title").alias("smallest_title")
    edges = with_group_summary(
        title_video_pairs.dropna(subset="video_id"),
        ["video_id"],
        [min_title],
        min_rows=2,
    )
    components = find_connected_components(
        edges.select("channel_title", "smallest_title")
    )

    title_views = title_video_pairs.groupBy("channel_title").agg(
        F.sum("views").alias("views")
    )
    grouped = checkpoint(
        title_views.join(
            components, col("channel_title") == col("node"), "left"
        ).select(
            "channel_title",
            coalesce("root", "channel_title").alias("group_title"),
            "views",
        )
    )
    agg_exprs = [
        count("*").alias("group_size"),
        sum_or_zero("views").alias("group_views"),
    ]
    return with_group_summary(grouped, ["group_title"], agg_exprs).drop("views")
