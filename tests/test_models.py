"""Tests for model accuracy on holdout data and for data leakage."""

from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import avg, col

from slopeledger import open_database
from slopeledger.functions.seasons import FIRST_SEASON, Season
from slopeledger.plans import forecasts, patterns, predictions
from tests.support import tables as t
from tests.support.scores import (
    area_under_roc,
    root_mean_square,
    unexplained_variance_ratio,
)
from tests.support.tables import query, collect_sorted_rows

LATER_DATE = date(2024, 1, 10)


@pytest.fixture(scope="module")
def db(spark, larger_sample):
    return open_database(spark, larger_sample)


def filter_rentals_before(db, cutoff_date: str):
    return db.with_tables(rentals=db["rentals"].where(col("start_date") < cutoff_date))


def test_forecast_beats_baseline_without_leakage(spark, db):
    forecast_df = forecasts.forecast_category_demand(spark, db)
    train_only_df = forecasts.forecast_category_demand(
        spark, filter_rentals_before(db, "2024-03-01")
    )

    forecast_pdf = forecast_df.toPandas()
    mae = (
        forecast_pdf[["forecast_units", "baseline_units"]]
        .sub(forecast_pdf.actual_units, axis=0)
        .abs()
        .mean()
    )
    assert len(forecast_pdf) == 6 * 28
    assert mae.forecast_units <= 0.6 * mae.baseline_units
    assert collect_sorted_rows(forecast_df.drop("actual_units")) == collect_sorted_rows(
        train_only_df.drop("actual_units")
    )


def test_forecast_is_flat_for_constant_demand_without_prior_year(spark, source_of):
    start_dates = [date(2024, 2, 29) - timedelta(n) for n in range(28)]
    source = source_of(
        equipment=[t.item(1), t.item(2, category="HELMET")],
        rentals=[t.rental(n, start, start) for n, start in enumerate(start_dates)],
        rental_lines=[t.line(n, 1, 3) for n in range(28)],
    )

    forecast_df = forecasts.forecast_category_demand(spark, source).drop("day")

    assert (
        collect_sorted_rows(forecast_df)
        == [("HELMET", 0, 0.0, 0.0)] * 28 + [("SKIS", 0, 3.0, 3.0)] * 28
    )


def test_stock_plan_covers_next_season_peak_with_fewer_units(spark, db):
    plan_df = forecasts.plan_next_season_stock(
        spark,
        filter_rentals_before(db, "2023-07-01"),
        0.95,
        Season.starting(2021),
        FIRST_SEASON,
    )
    second_season_db = db.with_tables(
        rentals=db["rentals"].where("start_date >= '2023-07-01'")
    )
    actual_peaks_df = forecasts.plan_next_season_stock(spark, second_season_db)[
        "equipment_id", "peak_units"
    ]

    items_pdf = (
        plan_df.drop("peak_units")
        .join(actual_peaks_df, "equipment_id")
        .dropna(subset="stock")
        .toPandas()
    )

    assert (items_pdf.proposed_stock >= items_pdf.peak_units).mean() >= 0.9
    assert items_pdf.proposed_stock.sum() < items_pdf.stock.sum()


def test_late_returns_and_stockouts_increase_proposed_stock(spark, source_of):
    start_dates = [LATER_DATE + timedelta(2 * n) for n in range(20)]
    rental_specs = [
        (100 * item + n, item, start)
        for item in (1, 2)
        for n, start in enumerate(start_dates)
    ]
    source = source_of(
        equipment=[t.item(1, stock=3), t.item(2, stock=3), t.item(3, stock=None)],
        rentals=[
            t.rental(rental_id, start, start + timedelta(2))
            for rental_id, _, start in rental_specs
        ],
        rental_lines=[t.line(rental_id, item) for rental_id, item, _ in rental_specs],
        rental_log=[
            t.make_event(rental_id, rental_id, datetime(2024, 3, 1))
            for rental_id, item, _ in rental_specs
            if item == 2
        ],
    )

    on_time, late, never_rented = sorted(
        forecasts.plan_next_season_stock(spark, source).collect()
    )

    assert (on_time.sold_out_days, on_time.late_share) == (0, 0)
    assert (
        late.sold_out_days > 0
        and late.proposed_stock >= 20 > on_time.proposed_stock >= 1
    )
    assert (never_rented.proposed_stock, never_rented.units_to_buy) == (0, None)


def test_growth_estimate_is_shrunk_for_small_samples(spark, source_of):
    lines = (
        [(1, t.START_DATE)] * 400
        + [(1, LATER_DATE)] * 1200
        + [(2, t.START_DATE)]
        + [(2, LATER_DATE)] * 3
    )
    source = source_of(
        equipment=[t.item(1), t.item(2, category="HELMET")],
        rentals=[t.rental(n, start, start) for n, (_, start) in enumerate(lines)],
        rental_lines=[t.line(n, item) for n, (item, _) in enumerate(lines)],
    )

    high_volume, low_volume = sorted(
        forecasts.plan_next_season_stock(spark, source).collect()
    )

    assert 1 < low_volume.growth < 1.1 and 2.8 < high_volume.growth < 3
    assert high_volume.expected_peak == pytest.approx(1200 * high_volume.growth)


def test_late_return_model_meets_auc_threshold_without_leakage(spark, db):
    scored_df = predictions.predict_late_returns(spark, db)
    train_log_df = db["rental_log"].where("time_stamp < '2023-12-01'").repartition(3)
    train_only_df = predictions.predict_late_returns(
        spark, db.with_tables(rental_log=train_log_df)
    )

    labeled_pdf = scored_df.dropna(subset="was_late").toPandas()
    assert (
        scored_df.count() == db["rentals"].where("start_date >= '2023-12-01'").count()
    )
    assert labeled_pdf.late_probability.between(0, 1).all()
    assert area_under_roc(labeled_pdf.was_late, labeled_pdf.late_probability) >= 0.7
    assert collect_sorted_rows(scored_df.drop("was_late")) == collect_sorted_rows(
        train_only_df.drop("was_late")
    )


def test_rating_model_beats_mean_baseline(spark, db):
    train_rentals_df = filter_rentals_before(db, "2023-12-01")["rentals"]
    train_df = db["ratings"].dropna().join(train_rentals_df, "rental_id")
    (mean_rating,) = train_df.agg(avg("rating")).first()

    labeled_pdf = (
        predictions.predict_rating_from_review(spark, db)
        .dropna(subset="rating")
        .toPandas()
    )

    assert labeled_pdf.predicted_rating.between(0, 5).all()
    rmse = root_mean_square(labeled_pdf.rating - labeled_pdf.predicted_rating)
    assert rmse <= 0.65 * root_mean_square(labeled_pdf.rating - mean_rating)


def test_predicted_rating_depends_only_on_review_tokens(spark, source_of):
    labeled_reviews = [
        (5, "superb"),
        (5, "superb skis"),
        (0, "awful"),
        (1, "awful skis"),
    ]
    unlabeled_reviews = ["Superb!", "SUPERB", "awful", "", "never seen"]
    reviews = labeled_reviews + [(None, review) for review in unlabeled_reviews]
    source = source_of(
        rentals=[t.rental(n) for n in range(len(reviews))],
        ratings=[
            t.rating(n, score, review=review)
            for n, (score, review) in enumerate(reviews)
        ],
    )

    predicted = [
        row[-1]
        for row in collect_sorted_rows(
            predictions.predict_rating_from_review(spark, source)
        )
    ]

    assert predicted[0] == predicted[1] > predicted[3] == predicted[4] > predicted[2]


def test_rare_words_affect_predictions_with_large_vocabulary(spark, source_of):
    common_words = ["".join(letters) for letters in product("abcdefg", repeat=4)]
    reviews = [(2 + n % 2, word) for word in common_words for n in range(12)]
    reviews += [(5, "superb"), (0, "awful")] * 10 + [(None, "superb"), (None, "awful")]
    source = source_of(
        rentals=[t.rental(1)],
        ratings=[
            t.rating(1, score, n, review) for n, (score, review) in enumerate(reviews)
        ],
    )

    positive_score, negative_score = (
        row[-1]
        for row in collect_sorted_rows(
            predictions.predict_rating_from_review(spark, source)
        )
    )

    assert len(common_words) > 2_000 and positive_score > 4.5 and negative_score < 0.5


def test_models_predict_defaults_without_training_data(spark, source_of):
    source = source_of(
        rentals=[t.rental(1, LATER_DATE, LATER_DATE)],
        ratings=[t.rating(1, 4, review="ok")],
    )

    assert collect_sorted_rows(predictions.predict_late_returns(spark, source)) == [
        (1, None, 0.5)
    ]
    assert collect_sorted_rows(
        predictions.predict_rating_from_review(spark, source)
    ) == [(1, 1, 4, 2.5)]


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, db, larger_sample
):
    ((customer_count, baseline_hits),) = query(
        larger_sample,
        """
        WITH had AS (SELECT DISTINCT customer_id, equipment_id, start_date < '2023-12-01' AS early
                     FROM rentals JOIN rental_lines USING (rental_id) WHERE quantity > 0),
        regulars AS (SELECT DISTINCT customer_id FROM had WHERE early),
        best AS (SELECT equipment_id FROM had WHERE early
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5)
        SELECT (SELECT count(*) FROM regulars), count(*)
        FROM had NATURAL JOIN regulars NATURAL JOIN best WHERE NOT early
        """,
    ).fetchall()

    recommendations = collect_sorted_rows(predictions.recommend_equipment(spark, db))
    train_only_rows = collect_sorted_rows(
        predictions.recommend_equipment(spark, filter_rentals_before(db, "2023-12-01"))
    )

    assert (
        len(recommendations)
        == len({(customer, item) for customer, _, item, _ in recommendations})
        == 5 * customer_count
    )
    assert sum(hit for *_, hit in recommendations) >= 1.5 * baseline_hits
    assert [row[:3] for row in recommendations] == [row[:3] for row in train_only_rows]


def test_segmentation_finds_five_compact_clusters_regardless_of_partitioning(
    spark, spread_out, larger_sample
):
    segments_df = patterns.segment_customers(spark, larger_sample)

    segments_pdf = segments_df.toPandas()
    assert set(segments_pdf.segment) == {0, 1, 2, 3, 4}
    assert unexplained_variance_ratio(segments_pdf) <= 0.3
    assert collect_sorted_rows(segments_df) == collect_sorted_rows(
        patterns.segment_customers(spread_out, larger_sample)
    )


def test_identical_customers_share_one_segment(spark, source_of):
    source = source_of(
        equipment=[t.item(1)],
        rentals=[
            t.rental(1),
            t.rental(2, customer_id=2),
            t.rental(3, LATER_DATE, LATER_DATE),
        ],
        rental_lines=[t.line(1, 1), t.line(2, 1)],
    )

    segments_df = patterns.segment_customers(spark, source)

    assert collect_sorted_rows(segments_df) == [(1, 365, 1, 50, 0), (2, 365, 1, 50, 0)]


def test_injected_anomalies_score_highest_and_report_main_reason(spark, source_of):
    due_at = datetime(2023, 1, 15, 10)
    source = source_of(
        equipment=[t.item(1)],
        rentals=[t.rental(n) for n in range(100)],
        rental_lines=[t.line(n, 1, 500 if n == 3 else 1) for n in range(100)],
        rental_log=[
            t.make_event(n, n, due_at + timedelta(200 * (n == 1))) for n in range(100)
        ]
        + [t.make_event(100, 2, due_at)],
    )

    scored_df = patterns.unusual_rentals(spark, source)

    assert scored_df.count() == 100
    assert collect_sorted_rows(
        scored_df.where("score > 0"), "rental_id", "main_reason"
    ) == [
        (1, "days_late"),
        (2, "return_count"),
        (3, "largest_quantity"),
    ]
