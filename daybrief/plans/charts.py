"""Chart data for each report figure, usable with any plotting tool."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rint, when

from daybrief.functions.rows import explode_records, record

LINE, BAR = "line", "bar"

# Columns that identify a point's figure and panel, along with their titles.
LAYOUT_COLUMNS = ("figure", "figure_title", "position", "title")


@dataclass(frozen=True)
class Panel:
    name: str
    title: str
    mark: str
    metrics: tuple[str, ...]


@dataclass(frozen=True)
class Figure:
    """A titled group of panels, numbered from 1 in the order given."""

    name: str
    title: str
    panels: tuple[Panel, ...]


def line_panel(metric: str, title: str) -> Panel:
    return Panel(metric, title, LINE, (metric,))


_DAU = line_panel("dau", "DAU")
_CTR = line_panel("ctr", "CTR")
_VIEWS = line_panel("views", "Views")
_LIKES = line_panel("likes", "Likes")
_NEW_USERS = line_panel("new_users", "New users")
_POSTS = line_panel("posts", "Number of posts")
_OVERLAP_PANEL = line_panel("active_users", "Users using both feed & message services")
_PLATFORMS_PANEL = Panel(
    "platform", "Split by platform", BAR, ("android_users", "ios_users")
)
_SOURCES_PANEL = Panel(
    "source", "Split by source", BAR, ("ads_traffic", "organic_traffic")
)
_MESSAGES_PANEL = Panel("messages", "Messages sent", BAR, ("messages",))

BASIC_FIGURE = Figure("basic", "Feed activity", (_DAU, _LIKES, _VIEWS, _CTR))
FEED_FIGURE = Figure(
    "feed",
    "Feed audience and engagement",
    (_DAU, _PLATFORMS_PANEL, _NEW_USERS, _SOURCES_PANEL, _VIEWS, _POSTS, _LIKES, _CTR),
)
MESSENGER_FIGURE = Figure(
    "messenger",
    "Messenger audience and volume",
    (_DAU, _PLATFORMS_PANEL, _OVERLAP_PANEL, _MESSAGES_PANEL),
)


def build_chart_series(daily: DataFrame, figure: Figure) -> DataFrame:
    """Unpivot ``daily`` to one point per day and figure metric, skipping metrics it lacks.

    Bar values are not stacked.
    """
    columns = daily.columns
    points = (
        record(
            metric=metric,
            panel=panel.name,
            mark=panel.mark,
            value=col(metric).cast("double"),
            position=position,
            title=panel.title,
        )
        for position, panel in enumerate(figure.panels, start=1)
        for metric in panel.metrics
        if metric in columns
    )
    figure_columns = lit(figure.name).alias("figure"), lit(figure.title).alias(
        "figure_title"
    )
    return daily.select("date", explode_records(*points), *figure_columns)


def annotate_series(series: DataFrame) -> DataFrame:
    """Add an integer ``label`` to each bar and the figure's date range to each point."""
    # A figure has only a few points per calendar day, so an unpartitioned window is safe.
    global_window = Window.partitionBy()
    return series.withColumns(
        {
            "label": when(col("mark") == BAR, rint("value").cast("long")),
            "x_min": F.min("date").over(global_window),
            "x_max": F.max("date").over(global_window),
        }
    )


def build_basic_figure(feed_daily: DataFrame) -> DataFrame:
    return annotate_series(build_chart_series(feed_daily, BASIC_FIGURE))


def build_feed_figure(feed_report: DataFrame) -> DataFrame:
    return annotate_series(build_chart_series(feed_report, FEED_FIGURE))


def build_messenger_figure(
    messenger_report: DataFrame, cross_service_users: DataFrame
) -> DataFrame:
    messenger_series = build_chart_series(messenger_report, MESSENGER_FIGURE)
    return annotate_series(
        messenger_series.unionByName(
            build_chart_series(cross_service_users, MESSENGER_FIGURE)
        )
    )


def list_panels(points: DataFrame) -> DataFrame:
    """Return the position, titles, point count and date range of each non-empty panel."""
    return (
        points.filter(col("figure").isNotNull())
        .groupBy("figure", "position", "title", "figure_title")
        .agg(
            count("*").alias("points"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
