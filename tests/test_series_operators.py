"""Tests that ordered series operators match pandas regardless of how the series are chunked."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal

from gearwatch.kernels.moving import compute_rolling_mean_std
from gearwatch.operators.cleaning import (
    clean_measurements,
    select_channels,
    deduplicate_keep_first,
    deduplicate_keep_last,
)
from gearwatch.operators.gaps import fill_forward, interpolate
from gearwatch.operators.ordering import (
    FRAME_BEFORE_CURRENT_ROW,
    RunningAggregate,
    with_running_aggregates,
    with_ordered_running_aggregates,
    with_position,
)
from gearwatch.operators.quantiles import exact_quantile, exact_quantiles
from gearwatch.operators.relational import join_lookup
from gearwatch.operators.rolling import rolling_rate, rolling_stats, with_previous
from gearwatch.operators.splits import SplitFractions, with_split
from gearwatch.operators.windows import (
    WindowShape,
    compute_feature_errors,
    map_window_scores_to_rows,
    unpack_windows,
    build_window_blocks,
)

KEYS = ["key"]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Return four series: long with gaps of varying length, short, single-row and all-null."""
    rng = np.random.default_rng(0)
    lengths = [700, 45, 1, 8]
    pdf = pd.DataFrame({"key": np.repeat(range(4), lengths)})
    pdf["series_rows"] = np.repeat(lengths, lengths)
    pdf["pos"] = pdf.groupby("key").cumcount()
    is_missing = rng.random(len(pdf)) < 0.2
    pdf["value"] = np.where(is_missing, np.nan, rng.normal(size=len(pdf)))
    pdf.loc[np.r_[0:40, 200:480, 650:700, 746:754], "value"] = np.nan
    pdf["flag"] = (pdf.value.isna() | (pdf.value > 1)).astype(int)
    return pdf


@pytest.fixture(scope="module")
def series(cramped, rows):
    shuffled = pa.Table.from_pandas(
        rows.sample(frac=1, random_state=0), preserve_index=False
    )
    return cramped.createDataFrame(shuffled)


def to_sorted_pandas(df, *sort_cols) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(["key", *(sort_cols or ["pos"])], ignore_index=True)
    )


def test_positions_are_contiguous_across_chunks(series, rows):
    actual = to_sorted_pandas(
        with_position(series.selectExpr("key", "pos * pos AS ts"), KEYS)
    )
    assert_array_equal(actual[["pos", "series_rows"]], rows[["pos", "series_rows"]])
    assert_array_equal(actual.ts, rows.pos**2)


@pytest.mark.parametrize(
    "accumulate, order",
    [(with_running_aggregates, "pos"), (with_ordered_running_aggregates, ["pos"])],
)
def test_running_aggregates_span_chunks(series, rows, accumulate, order):
    aggregates = {
        "flags": RunningAggregate("sum", "flag"),
        "record": RunningAggregate("max", "value", FRAME_BEFORE_CURRENT_ROW),
    }
    actual = to_sorted_pandas(accumulate(series, KEYS, order, **aggregates))
    assert_array_equal(actual["flags"], rows.groupby("key").flag.cumsum())
    expected = rows.groupby("key").value.transform(lambda v: v.cummax().ffill().shift())
    assert_array_equal(actual.record, expected)


@pytest.mark.parametrize("window, min_periods", [(5, None), (60, 20), (1, 1)])
def test_rolling_statistics_span_blocks(series, rows, window, min_periods):
    actual = to_sorted_pandas(
        rolling_stats(series, KEYS, ["value"], window, min_periods)
    )
    pandas_rolling = rows.groupby("key").value.rolling(window, min_periods=min_periods)
    assert_allclose(actual.value_roll_mean, pandas_rolling.mean(), atol=1e-12)
    assert_allclose(actual.value_roll_std, pandas_rolling.std(), atol=1e-10)


@settings(deadline=None, database=None)
@given(st.floats(-1e6, 1e6), st.floats(-1e12, 1e12), st.integers(2, 70))
def test_constant_window_has_zero_std_after_spike(baseline, spike, window):
    mean, std = compute_rolling_mean_std(
        np.array([[spike]] + [[baseline]] * window), window, window
    )
    assert (mean[-1, 0], std[-1, 0]) == (baseline, 0)


def test_rolling_rates_and_lagged_values_span_blocks(series, rows):
    rate_df = rolling_rate(series, KEYS, "flag", 50, "rate")
    actual = to_sorted_pandas(with_previous(rate_df, KEYS, "value", "previous"))
    assert_allclose(
        actual.rate, rows.groupby("key").flag.rolling(50, min_periods=1).mean()
    )
    assert_array_equal(actual.previous, rows.groupby("key").value.shift())


def test_interpolation_fills_gaps_longer_than_a_chunk(series, rows):
    actual = to_sorted_pandas(
        interpolate(series, KEYS, ["value", "flag"], deltas=["value"])
    )
    expected = rows.groupby("key").value.transform(
        lambda v: v.interpolate().ffill().bfill()
    )
    assert_allclose(actual.value, expected)
    assert_allclose(
        actual.value_delta, expected.groupby(rows.key).diff().fillna(0), atol=1e-12
    )
    assert_array_equal(actual.filled_count, rows.value.isna() & expected.notna())


def test_forward_fill_never_looks_ahead(series, rows):
    actual = to_sorted_pandas(fill_forward(series, KEYS, ["value"]))
    assert_array_equal(actual.value, rows.groupby("key").value.ffill())


@pytest.mark.parametrize("size, stride", [(50, 5), (7, 3), (4, 9), (1, 1)])
def test_builds_windows_and_maps_scores_to_rows(series, rows, size, stride):
    shape = WindowShape(size, stride)
    labeled_df = series.selectExpr("*", "pos AS ts", "flag AS is_anomaly")
    windows_df = unpack_windows(
        build_window_blocks(labeled_df, KEYS, shape, ["ts", "is_anomaly"]), KEYS, shape
    )
    expected = pd.DataFrame(
        (
            key,
            i // stride,
            i,
            i + size // 2,
            i + size - 1,
            group.flag[i : i + size].sum(),
        )
        for key, group in rows.groupby("key")
        for i in range(0, len(group) - size + 1, stride)
    ).set_axis(windows_df.columns, axis=1)
    assert_array_equal(to_sorted_pandas(windows_df, "window_no"), expected)

    aggregates = {agg: (agg, "anomalous_rows") for agg in ("max", "mean", "sum")}
    actual = to_sorted_pandas(
        map_window_scores_to_rows(series, windows_df, KEYS, shape, **aggregates)
    )
    window_rows = expected.assign(
        pos=[range(s, s + size) for s in expected.start_ts]
    ).explode("pos")
    aggregated = window_rows.groupby(["key", "pos"]).anomalous_rows.agg(
        list(aggregates)
    )
    scores = rows.join(aggregated, ["key", "pos"])
    assert_allclose(
        actual[list(aggregates)],
        scores.groupby("key")[list(aggregates)].ffill().dropna(),
    )


def test_invalid_window_arguments_are_rejected(series):
    with pytest.raises(ValueError, match="combine"):
        map_window_scores_to_rows(
            series, series, KEYS, WindowShape(), score=("median", "value")
        )
    with pytest.raises(ValueError, match="label rule"):
        WindowShape().label("all")
    with pytest.raises(ValueError, match="shape"):
        compute_feature_errors(lambda windows: windows[:, :1], np.zeros((2, 5, 3)))


@pytest.mark.parametrize("level", [0, 0.01, 0.5, 0.999, 1])
def test_quantiles_are_exact_after_range_narrowing(cramped, level):
    rng = np.random.default_rng(1)
    groups = [
        rng.lognormal(0, 8, 12_000),
        np.r_[np.zeros(3000), rng.normal(size=3001)],
        np.repeat([1.0, 2.0], 500),
        np.array([3.0]),
        np.array([5.0, np.nan, 4.0]),
        np.array([np.nan]),
    ]
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": v}) for key, v in enumerate(groups)
    )
    df = cramped.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
    actual = to_sorted_pandas(
        exact_quantile(df, KEYS, "value", level, "found"), "found"
    )
    assert_allclose(actual.found, pdf.groupby("key").value.quantile(level), rtol=1e-9)


def test_quantiles_outside_the_unit_interval_are_rejected(series):
    with pytest.raises(ValueError, match="quantiles"):
        exact_quantiles(series, KEYS, "value", [0.5, 1.01], "found")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(cramped, series, how):
    lookup_df = cramped.sql(
        "SELECT * FROM VALUES (0L, 1), (0L, 2), (2L, 3), (9L, 4) t(key, tag)"
    )
    salted_df = join_lookup(series, lookup_df, KEYS, how)
    plain_df = series.join(lookup_df, KEYS, how)
    assert Counter(salted_df.collect()) == Counter(plain_df.collect())


@pytest.mark.parametrize("order", ["sent", "(sent, key)"])
def test_deduplication_preserves_entire_selected_row(spark, order):
    records_df = spark.sql(
        "SELECT * FROM VALUES (1, 1L, NULL), (1, 1L, NULL), (1, 2L, 5), (NULL, 3L, 6),"
        " (NULL, 4L, NULL) t(key, sent, value)"
    )
    assert set(deduplicate_keep_first(records_df, KEYS, order).collect()) == {
        (1, 1, None),
        (None, 3, 6),
    }
    assert set(deduplicate_keep_last(records_df, KEYS, order).collect()) == {
        (1, 2, 5),
        (None, 4, None),
    }


def test_clean_measurements_keeps_only_finite_numbers(spark):
    raw_df = spark.sql(
        "SELECT * FROM VALUES (' 2 ', 1D), ('1.0d', double('nan')), ('inf', double('-inf')) t(a, b)"
    )
    assert clean_measurements(raw_df, ["a", "b"]).collect() == [
        (2, 1),
        (None, None),
        (None, None),
    ]


def test_select_channels_returns_requested_or_numeric_columns(spark):
    df = spark.sql("SELECT 1 AS a, 'x' AS note, 2D AS b, current_date() AS day")
    assert select_channels(df) == ("a", "b")
    assert select_channels(df, ["b", "absent", "a"]) == ("b", "a")
    with pytest.raises(ValueError, match="no channel"):
        select_channels(df, ["a", "absent"], exclude=["a"])


@pytest.mark.parametrize(
    "length, sizes",
    [(1, [0, 0, 1]), (90, [62, 14, 14]), (262_741, [183_918, 39_411, 39_412])],
)
def test_split_boundaries_use_double_precision(spark, length, sizes):
    positions_df = spark.range(length).selectExpr(
        "id AS pos", f"{length}L AS series_rows"
    )
    counts = dict(
        with_split(positions_df, SplitFractions()).groupBy("split").count().collect()
    )
    assert [counts.get(split, 0) for split in ("train", "val", "test")] == sizes
