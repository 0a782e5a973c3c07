"""Test sketch estimates against exact results, and models against holdout data."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from roomtide import session
from roomtide.defaults import HOLDOUT_FIRST_NIGHT, HOLDOUT_LAST_NIGHT
from roomtide.expected_sql import expected_sql
from roomtide.models import availability, prices, segments, sellout, training
from roomtide.reports.coverage import approx_room_coverage
from roomtide.reports.prices import PERCENTILES, approx_price_quantiles
from roomtide.schemas import DAILY_SNAPSHOTS, HOTEL_FACILITIES, HOTELS, ROOM_MASTER
from tests.support import (
    Collector,
    assert_same_rows,
    read_rows,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def sample(spark, sample_data, tmp_path_factory):
    """Return a factory that builds a Collector loaded with the sample tables.

    Each keyword argument maps a table name to a function that transforms a row, or returns None to drop it.
    """

    def load_sample(**transforms) -> Collector:
        collector = Collector(spark, tmp_path_factory.mktemp("sample"))
        for table in (DAILY_SNAPSHOTS, ROOM_MASTER, HOTELS, HOTEL_FACILITIES):
            rows = read_rows(sample_data / "sf0.01", table)
            collector.add(
                table, *filter(None, map(transforms.get(table.name, dict), rows))
            )
        return collector

    return load_sample


def records(name: str, collector: Collector) -> list[dict]:
    columns, rows = run_sql(expected_sql(name), collector.data_dir)
    return [dict(zip(columns, row)) for row in rows]


def get_available_room_counts(collector: Collector) -> dict[tuple, int]:
    return {
        (row["hotel_id"], row["room_id"], row["checkin"]): row["available_rooms"]
        for row in records("readings", collector)
    }


def get_model_metrics(collector: Collector, model: str) -> dict[str, float]:
    return dict(collector.stored(training.model_scores_table(model), "metric", "value"))


def rmse(pairs) -> float:
    return math.sqrt(
        statistics.fmean((predicted - actual) ** 2 for predicted, actual in pairs)
    )


def test_price_percentiles_are_observed_prices_within_rank_tolerance(sample):
    collector = sample()
    groups = {
        (row["country"], row["month_start"]): row["prices"]
        for row in records("one_night_prices", collector)
    }
    estimates = collector.run(approx_price_quantiles).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        sorted_prices = groups[row.country, row.month_start]
        assert row.price_count == len(sorted_prices)
        for name, fraction in PERCENTILES.items():
            min_rank = bisect_left(sorted_prices, row[name]) + 1
            max_rank = bisect_right(sorted_prices, row[name])
            tolerance = 0.001 * len(sorted_prices) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= fraction * len(sorted_prices)
                <= max_rank + tolerance
            )


def test_coverage_estimates_are_accurate_and_ignore_duplicates(sample):
    collector = sample()
    _, exact = run_sql(expected_sql("exact_room_coverage"), collector.data_dir)
    estimated = collect_sorted_rows(collector.run(approx_room_coverage))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert np.array([row[3:] for row in estimated]) == pytest.approx(
        np.array([row[3:] for row in exact]), rel=0.03, abs=1
    )
    collector.add(DAILY_SNAPSHOTS, *read_rows(collector.data_dir, DAILY_SNAPSHOTS))
    assert [
        row[3:] for row in collect_sorted_rows(collector.run(approx_room_coverage))
    ] == [row[3:] for row in estimated]


def test_incremental_coverage_reuses_stored_sketches(sample):
    full_sample = sample()
    start_date = date(2024, 10, 17)
    expected = collect_sorted_rows(full_sample.run(approx_room_coverage))
    recent_sample = sample(
        daily_snapshots=lambda row: row if row["checkin"] >= start_date else None
    )
    recent_sample.store_dir = full_sample.store_dir
    assert (
        collect_sorted_rows(recent_sample.run(approx_room_coverage, since=start_date))
        == expected
    )


def test_coverage_estimates_are_independent_of_row_order_and_file_layout(
    spark, tmp_path
):
    rows = [{"hotel_id": i // 2, "room_id": i + 1} for i in range(30_000)]
    single_file = Collector(spark, tmp_path / "one")
    two_files_reversed = Collector(spark, tmp_path / "two")
    single_file.add(DAILY_SNAPSHOTS, *rows)
    two_files_reversed.add(DAILY_SNAPSHOTS, *rows[::-1])
    two_files_reversed.add(DAILY_SNAPSHOTS, *rows[::3])
    estimates = collect_sorted_rows(
        single_file.run(approx_room_coverage), "hotel_estimate", "room_estimate"
    )
    assert estimates == collect_sorted_rows(
        two_files_reversed.run(approx_room_coverage), "hotel_estimate", "room_estimate"
    )
    assert estimates == [pytest.approx((15_000, 30_000), rel=0.03)] * 3


def test_forecast_beats_mean_baseline_without_holdout_leakage(sample):
    collector = sample()
    counts = get_available_room_counts(collector)
    history = defaultdict(list)
    for (*room_key, night), count in counts.items():
        if night < HOLDOUT_FIRST_NIGHT:
            history[tuple(room_key)].append(count)
    holdout_keys = [
        key
        for key in counts
        if HOLDOUT_FIRST_NIGHT <= key[2] <= HOLDOUT_LAST_NIGHT and key[:2] in history
    ]

    forecasts = collect_sorted_rows(collector.run(availability.forecast_availability))
    assert_same_rows(
        [row[:5] for row in forecasts],
        sorted(
            (*key, counts[key], statistics.fmean(history[key[:2]]))
            for key in holdout_keys
        ),
    )
    errors = {
        name: rmse((row[column], row[3]) for row in forecasts)
        for name, column in [("baseline_rmse", 4), ("predicted_rmse", 5)]
    }
    assert (
        errors["predicted_rmse"] < 0.8 * errors["baseline_rmse"]
        and min(row[5] for row in forecasts) >= 0
    )
    assert get_model_metrics(collector, availability.MODEL) == pytest.approx(errors)

    def triple_holdout_count(row: dict) -> dict:
        should_scale = row["checkin"] >= HOLDOUT_FIRST_NIGHT and row["available_rooms"]
        return (
            row | {"available_rooms": row["available_rooms"] * 3}
            if should_scale
            else row
        )

    perturbed = collect_sorted_rows(
        sample(daily_snapshots=triple_holdout_count).run(
            availability.forecast_availability
        )
    )
    assert [row[5] for row in perturbed] == pytest.approx([row[5] for row in forecasts])


def test_saved_forecast_model_imputes_missing_nights(sample, monkeypatch):
    full_sample = sample()
    backtest = {
        row[:3]: row[5]
        for row in collect_sorted_rows(
            full_sample.run(availability.forecast_availability)
        )
    }
    truncated_sample = sample(
        daily_snapshots=lambda row: (
            row if row["checkin"] <= HOLDOUT_FIRST_NIGHT else None
        )
    )
    truncated_sample.store_dir = full_sample.store_dir
    monkeypatch.delattr(training, "fit")
    imputed_df = truncated_sample.run(
        availability.forecast_missing_nights,
        first_night=HOLDOUT_FIRST_NIGHT,
        last_night=HOLDOUT_LAST_NIGHT,
    )
    predicted = {row[:3]: row[3] for row in collect_sorted_rows(imputed_df)}
    assert not predicted.keys() & get_available_room_counts(truncated_sample).keys()
    common_keys = sorted(predicted.keys() & backtest.keys())
    assert len(common_keys) > 3000 and [
        predicted[key] for key in common_keys
    ] == pytest.approx([backtest[key] for key in common_keys])


def test_sellout_model_has_high_auc_without_lookahead(sample, monkeypatch):
    collector = sample()
    counts = get_available_room_counts(collector)
    scored = collect_sorted_rows(collector.run(sellout.predict_sellout))
    expected_keys = [
        key
        for key in counts
        if key[2] >= HOLDOUT_FIRST_NIGHT and (*key[:2], key[2] - timedelta(1)) in counts
    ]
    assert [row[:4] for row in scored] == sorted(
        (*key, counts[key] == 0) for key in expected_keys
    )

    sold_out, probability = (
        np.array([row[column] for row in scored]) for column in (3, 4)
    )
    auc = (np.sign(probability[sold_out, None] - probability[~sold_out]).mean() + 1) / 2
    assert auc > 0.9 and abs(probability.mean() - sold_out.mean()) < 0.03
    assert get_model_metrics(collector, sellout.MODEL)[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.002)

    night = date(2024, 10, 20)
    truncated_sample = sample(
        daily_snapshots=lambda row: row if row["checkin"] < night else None
    )
    truncated_sample.store_dir = collector.store_dir
    monkeypatch.delattr(training, "fit")
    next_night_scores = {
        row[:3]: row[3]
        for row in collect_sorted_rows(truncated_sample.run(sellout.score_next_night))
    }
    backtest_scores = {row[:3]: row[4] for row in scored if row[2] == night}
    assert backtest_scores and {
        key: next_night_scores[key] for key in backtest_scores
    } == pytest.approx(backtest_scores)


def test_price_model_beats_median_baseline_on_unseen_hotels(
    spark, sample_data, tmp_path
):
    estimates = prices.estimate_room_prices(
        spark, str(sample_data / "sf0.1"), str(tmp_path)
    ).collect()
    assert len(estimates) == len(read_rows(sample_data / "sf0.1", ROOM_MASTER))
    assert all(0 < row.predicted_price < math.inf for row in estimates)
    median_price = statistics.median(
        row.price for row in estimates if row.subset == "train"
    )
    test_rows = [row for row in estimates if row.subset == "test"]
    error = statistics.median(
        abs(math.log(row.predicted_price / row.price)) for row in test_rows
    )
    assert error < 0.45 * statistics.median(
        abs(math.log(median_price / row.price)) for row in test_rows
    )


def test_holdout_prices_do_not_leak_into_price_model(sample):
    def inflate_holdout_price(row: dict) -> dict:
        return (
            row | {"price": row["price"] * 100}
            if row["hotel_id"] % 5 == 0 and row["price"]
            else row
        )

    original = sample()
    perturbed = sample(room_master=inflate_holdout_price)
    original_rows, perturbed_rows = (
        collect_sorted_rows(collector.run(prices.estimate_room_prices))
        for collector in (original, perturbed)
    )
    assert [row[4] for row in original_rows] == pytest.approx(
        [row[4] for row in perturbed_rows]
    )
    assert (
        get_model_metrics(original, prices.MODEL)["test_error"]
        < get_model_metrics(original, prices.MODEL)["baseline_error"]
    )
    assert training.load(original.store(), prices.MODEL) is not None


def test_price_model_is_deterministic_with_many_rare_tokens(spark, tmp_path):
    rooms = [
        {
            "hotel_id": n,
            "room_id": 1,
            "room_type": f"Suite w{n} v{n}",
            "price": 50 + n % 90,
        }
        for n in range(3000)
    ]
    estimates = []
    for name, rows in [("forwards", rooms), ("backwards", rooms[::-1])]:
        collector = Collector(spark, tmp_path / name)
        collector.add(ROOM_MASTER, *rows[:1000])
        collector.add(ROOM_MASTER, *rows[1000:])
        estimates.append(
            [
                row[4]
                for row in collect_sorted_rows(
                    collector.run(prices.estimate_room_prices)
                )
            ]
        )
    assert estimates[0] == pytest.approx(estimates[1])


def test_segments_have_low_inertia_and_profiles_are_persisted(sample):
    collector = sample()
    totals = defaultdict(lambda: np.zeros((2, 7)))
    nights = defaultdict(set)
    for row in records("sales", collector):
        totals[row["hotel_id"]][:, row["checkin"].weekday()] += (
            row["sold"],
            row["capacity"],
        )
        nights[row["hotel_id"]].add(row["checkin"])
    eligible_ids = sorted(
        hotel_id
        for hotel_id in totals
        if len(nights[hotel_id]) >= 28 and totals[hotel_id][1].all()
    )
    rates = np.array(
        [totals[hotel_id][0] / totals[hotel_id][1] for hotel_id in eligible_ids]
    )
    profiles = rates - rates.mean(axis=1, keepdims=True)

    assignments = collect_sorted_rows(collector.run(segments.segment_hotels))
    assert [row[:2] for row in assignments] == [
        (hotel_id, len(nights[hotel_id])) for hotel_id in eligible_ids
    ]
    labels = np.array([row[2] for row in assignments])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert (
        distances.min(axis=1).sum()
        < 0.15 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert np.array(
        [row[2] for row in collector.stored(segments.SEGMENT_PROFILES)]
    ) == pytest.approx(centroids)


@pytest.fixture
def rooms_per_task(collector, monkeypatch) -> list[int]:
    """Add snapshots for 400 rooms and set the target task size to 100 rows.

    Return a list that records the maximum number of rooms per task for each step that `sellout` materializes.
    """
    max_room_counts = []

    def materialize_spy(df):
        materialized_df = session.materialize(df)
        room_counts_df = (
            materialized_df.select("_metadata.file_name", "room_id")
            .distinct()
            .groupBy("file_name")
            .count()
        )
        max_room_counts.append(max(count for _, count in room_counts_df.collect()))
        return materialized_df

    rows = (
        {
            "room_id": room_id,
            "checkin": HOLDOUT_FIRST_NIGHT + timedelta(offset),
            "available_rooms": (room_id + offset) % 3,
        }
        for room_id in range(1, 401)
        for offset in range(-3, 2)
    )
    collector.add(DAILY_SNAPSHOTS, *rows)
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(sellout, "materialize", materialize_spy)
    return max_room_counts


def test_sellout_feature_computation_limits_rooms_per_task(collector, rooms_per_task):
    assert collector.run(sellout.predict_sellout).count() == 800
    assert max(rooms_per_task) <= 40


def test_next_night_training_and_scoring_limit_rooms_per_task(
    collector, rooms_per_task
):
    assert collector.run(sellout.score_next_night).count() == 400
    assert len(rooms_per_task) == 2 and max(rooms_per_task) <= 40
