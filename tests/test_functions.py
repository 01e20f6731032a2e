from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from daybrief.functions import bits, dates
from daybrief.functions.labels import PLATFORMS, greatest_label
from daybrief.functions.numbers import nearest_rank, percent

NULL_DOUBLE_SQL = "CAST(NULL AS DOUBLE)"


def evaluate_columns(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    "part, whole, expected",
    [(1, 32, 3.12), (51, 96, 53.12), (23, 4000, 0.57), (49, 4000, 1.23), (1, 0, None)],
)
def test_percent_rounds_scaled_double_half_to_even(spark, part, whole, expected):
    assert evaluate_columns(spark, percent(lit(part), lit(whole))) == (expected,)


def test_percent_matches_numpy(spark):
    table = (
        spark.range(40_001)
        .select("id", percent("id", lit(40_000)).alias("p"))
        .toArrow()
    )
    assert (
        table["p"].to_numpy() == (100 * table["id"].to_numpy() / 40_000).round(2)
    ).all()


def test_nearest_rank_is_exact(spark):
    for percentile in (50, 90, 99):
        ranks = (
            spark.range(1, 2001).select("id", nearest_rank("id", percentile)).collect()
        )
        assert all(rank == -(-count * percentile // 100) for count, rank in ranks)


def test_window_bounds_cover_full_days_before_report_date():
    assert dates.window_bounds(date(2024, 3, 1), 2) == (
        date(2024, 2, 28),
        date(2024, 2, 29),
    )
    with pytest.raises(ValueError, match="at least one day"):
        dates.window_bounds(date(2024, 3, 1), 0)


def test_timestamp_helpers_ignore_session_time_zone_dst_gap(spark):
    timestamp = dates.timestamp_ntz_literal(datetime(2024, 3, 10, 2, 44, 0, 500_000))
    one_am = dates.at_hour(dates.event_date(timestamp), 1)
    assert evaluate_columns(
        spark, dates.slot_start(timestamp, 15), dates.seconds_between(one_am, timestamp)
    ) == (
        datetime(2024, 3, 10, 2, 30),
        Decimal("6240.5"),
    )


_near_miss_label_strategy = st.sampled_from(
    ["iOS", "Android", "iO", "iOS ", "Androi", "Android\0", "", None]
)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(_near_miss_label_strategy | st.text(max_size=3), min_size=1),
        min_size=5,
        max_size=30,
    )
)
def test_greatest_label_matches_bytewise_maximum(spark, groups):
    rows = [
        {"key": key, "os": value}
        for key, values in enumerate(groups)
        for value in values
    ]
    table = pa.Table.from_pylist(
        rows, pa.schema({"key": pa.int64(), "os": pa.string()})
    )
    result_df = (
        spark.createDataFrame(table).groupBy("key").agg(greatest_label("os", PLATFORMS))
    )
    for key, label in result_df.collect():
        max_value = max(
            (value for value in groups[key] if value), key=str.encode, default=None
        )
        assert label == (max_value if max_value in PLATFORMS else "other")


def test_lowest_set_bit_after_shift_and_mask(spark):
    bitset = bits.bit_mask(lit(3)).bitwiseOR(bits.bit_mask(lit(40)))
    variants = bitset, bits.shift_right(bitset, 4), bits.below(bitset, 3)
    assert evaluate_columns(spark, *map(bits.lowest, variants)) == (3, 36, None)
