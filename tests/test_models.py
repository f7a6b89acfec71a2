"""Tests for the fitted models, using brute-force reference results and held-out data."""

from datetime import date
from math import inf

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from panelkeeper.models import suspensions
from panelkeeper.models.bar_outliers import compute_outlier_scores
from panelkeeper.models.gap_clusters import cluster_profiles
from panelkeeper.queries import feed_quality, store_quality
from panelkeeper.schemas import BAR_COLUMNS
from tests.market import FRIDAY, Market, frame, collect_sorted_rows
from tests.sql_check import select


def compute_squared_mahalanobis(bars: list[tuple]) -> np.ndarray:
    opens, highs, lows, closes, volumes, amounts, prev_closes = np.array(bars).T
    ratios = [
        opens / prev_closes,
        closes / prev_closes,
        highs / lows,
        amounts / (volumes * closes),
    ]
    features = np.log(ratios)
    centred = features - features.mean(axis=1, keepdims=True)
    return (centred * np.linalg.solve(np.cov(features, bias=True), centred)).sum(axis=0)


def test_outlier_scores_match_squared_mahalanobis_distances(spark, sample_dir):
    valid_predicate = " AND ".join(f"{name} > 0" for name in BAR_COLUMNS)
    bars = select(
        sample_dir,
        f"SELECT board, date, symbol, {', '.join(BAR_COLUMNS)} FROM store"
        f" JOIN symbols USING (symbol) WHERE dataset = 'stock' AND {valid_predicate}",
    )
    scores = collect_sorted_rows(
        store_quality.bar_outlier_scores(spark, sample_dir), "board date symbol score"
    )
    assert [row[:3] for row in scores] == [row[:3] for row in bars]
    for board in ("main", "star", "chinext"):
        expected = compute_squared_mahalanobis(
            [row[3:] for row in bars if row[0] == board]
        )
        assert [row[3] for row in scores if row[0] == board] == pytest.approx(
            expected, rel=1e-6
        )


def test_outlier_scores_are_null_for_small_or_degenerate_boards(spark):
    rng = np.random.default_rng(1)

    def generate_bars(prefix, count, **overrides):
        for code in range(count):
            bar = dict(zip(BAR_COLUMNS, rng.uniform(1, 2, len(BAR_COLUMNS)).tolist()))
            bar |= {name: value_fn(bar) for name, value_fn in overrides.items()}
            yield FRIDAY, f"X.{prefix}{code}", *bar.values()

    rows = [
        *generate_bars("60", 30),
        *generate_bars("00", 5, amount=lambda bar: inf),
        *generate_bars("68", 29),
        *generate_bars("30", 40, open=lambda bar: 2 * bar["close"]),
        *generate_bars("99", 40, amount=lambda bar: bar["volume"] * bar["close"]),
    ]
    scores_df = compute_outlier_scores(
        frame(spark, f"date symbol {' '.join(BAR_COLUMNS)}", *rows)
    )
    assert collect_sorted_rows(
        scores_df.groupBy("board").agg(F.count("*"), avg("score"))
    ) == [
        ("chinext", 40, None),
        ("main", 30, pytest.approx(4)),
        ("other", 40, None),
        ("star", 29, None),
    ]


def test_gap_profiles_match_sql_and_clusters_explain_most_variance(spark, sample_dir):
    expected_profiles = select(
        sample_dir,
        "SELECT symbol, count_if(r.seq IS NULL) / count(*), count_if(b.seq IS NULL) / count(*),"
        " count_if(v.seq IS NULL) / count(*) FROM expected"
        " LEFT JOIN last_roster r USING (date, symbol) LEFT JOIN last_bars b USING (date, symbol)"
        " LEFT JOIN (FROM last_metrics WHERE endpoint = 'valuation') v USING (date, symbol)"
        " GROUP BY symbol",
    )
    rows = collect_sorted_rows(feed_quality.gap_profile_clusters(spark, sample_dir))
    assert [row[:4] for row in rows] == expected_profiles
    points = np.array([row[1:4] for row in rows])
    clusters = np.array([row[4] for row in rows])
    assert set(clusters) <= {0, 1, 2, 3}
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    groups = [points[clusters == cluster] for cluster in set(clusters)]
    within_cluster_sse = sum(len(group) * group.var(axis=0).sum() for group in groups)
    assert within_cluster_sse <= 0.5 * len(points) * points.var(axis=0).sum()


@pytest.mark.parametrize("shares", [0, 3])
def test_identical_profiles_form_one_cluster(spark, shares):
    profiles_df = spark.range(shares).selectExpr(
        "string(id) AS symbol", "0.5d AS bar_gap"
    )
    assert (
        collect_sorted_rows(cluster_profiles(profiles_df), "cluster") == [(0,)] * shares
    )


def test_suspension_classifier_meets_auc_threshold_on_held_out_days(spark, sample_dir):
    expected_labels = select(
        sample_dir,
        "SELECT date, symbol, flag FROM expected ANTI JOIN bars USING (date, symbol)"
        " JOIN last_status USING (date, symbol)"
        " WHERE flag IN (0, 1) AND date < '2026-01-30' AND day(date) % 3 = 0",
    )
    rows = collect_sorted_rows(feed_quality.suspension_classifier(spark, sample_dir))
    assert [row[:3] for row in rows] == expected_labels
    assert all(0 <= row[3] <= 1 for row in rows)
    trading_scores, suspended_scores = (
        [row[3] for row in rows if row[2] == label] for label in (0, 1)
    )
    assert min(len(trading_scores), len(suspended_scores)) >= 20
    roc_auc = (
        np.sign(np.subtract.outer(suspended_scores, trading_scores)).mean() + 1
    ) / 2
    assert roc_auc >= 0.8


def test_unlabelled_absences_are_scored_from_their_features(spark, tmp_path):
    days = [date(2025, 3, day) for day in range(1, 21)]
    symbols = [f"SHSE.6000{code:02}" for code in range(12)]
    market = Market.healthy(symbols, days)
    for gap_start, symbol in enumerate(symbols, start=1):
        is_suspended = gap_start % 2
        for day in days[gap_start : gap_start + (4 if is_suspended else 1)]:
            market.withhold("bar", day, symbol)
            market.deliver(
                "status",
                day,
                symbol,
                is_suspended=is_suspended if gap_start > 2 else None,
            )

    scores_df = feed_quality.unknown_absence_scores(spark, market.write(tmp_path))

    predictions = [
        (symbol, score > 0.5)
        for symbol, score in collect_sorted_rows(scores_df, "symbol score")
    ]
    assert predictions == [(symbols[0], True)] * 4 + [(symbols[1], False)]


@pytest.mark.parametrize(
    "training_label", ["int(id % 4 < 2)", "1"], ids=["both", "only one"]
)
def test_held_out_labels_do_not_affect_scores(spark, training_label):
    def compute_scores(held_out_label: int) -> list[float]:
        labelled_df = spark.range(40).selectExpr(
            "DATE'2024-01-02' AS date",
            "id AS symbol",
            f"if(id < 30, {training_label}, {held_out_label}) AS label",
            *(f"double(id % 4) AS {name}" for name in suspensions.FEATURES),
        )
        scored_df = suspensions.score_held_out(labelled_df, col("symbol") >= 30)
        return [score for _, score in collect_sorted_rows(scored_df, "symbol score")]

    assert compute_scores(0) == pytest.approx(compute_scores(1))
