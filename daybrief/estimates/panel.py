"""A deterministic user sample (panel) for previewing any report on a fraction of the data."""

from pyspark.sql import DataFrame

from daybrief.functions.hashing import uniform_hash
from daybrief.operators.user_days import union_activity, service_counts
from daybrief.sources.events import get_table_path
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from daybrief.storage.ownership import overwrite_owned_table

PANEL_FRACTION = 0.1
PANEL_SEED = 1


def sample_panel_events(
    events_df: DataFrame, fraction: float = PANEL_FRACTION, seed: int = PANEL_SEED
) -> DataFrame:
    """Return all events for the users in the panel.

    Membership depends only on the user ID and the seed, so sampling needs no shuffle and is
    consistent across tables and runs. Increasing the fraction only adds users.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must lie between 0 and 1, got {fraction}")
    return events_df.filter(uniform_hash(seed, "user_id") < fraction)


def write_panel(
    feed_df: DataFrame,
    messages_df: DataFrame,
    output_dir: str,
    fraction: float = PANEL_FRACTION,
    seed: int = PANEL_SEED,
) -> DataFrame:
    """Write the panel as a data directory, overwriting any previous one; return per-user counts."""
    panel_dfs = (
        overwrite_owned_table(
            sample_panel_events(df, fraction, seed).drop("date"),
            get_table_path(output_dir, schema),
        )
        for df, schema in ((feed_df, FEED_ACTIONS), (messages_df, MESSAGE_ACTIONS))
    )
    return union_activity(*panel_dfs).groupBy("user_id").agg(*service_counts())
