"""Tests for the models: scoring population, holdout performance and target leakage."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from channelkpi import Store
from channelkpi.definitions import load_definition
from channelkpi.models.clusters import PEER_GROUPS_TABLE, dealer_peer_clusters
from channelkpi.models.lapse import customer_lapse_model
from channelkpi.models.recommendations import category_recommendations
from channelkpi.models.visit_status import visit_status_model
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_by_key, run_sql
from tests.support.rows import category_list, make_sales_line, save


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize(
    ("job", "outcomes", "learned"),
    [
        (customer_lapse_model, "customer_outcomes", ["lapse_probability"]),
        (category_recommendations, "unsold_categories", ["score", "list_rank"]),
        (visit_status_model, "visits_to_rate", ["predicted_status"]),
    ],
)
def test_scored_rows_match_reference_sql(spark, awkward_dir, job, outcomes, learned):
    scored_df = job(spark, awkward_dir).dropna(subset=learned)
    assert_matches_sql(scored_df.drop(*learned), awkward_dir, load_definition(outcomes))


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (customer_lapse_model, date(2026, 4, 1), "lapsed"),
        (category_recommendations, date(2026, 4, 1), "taken_up"),
    ],
)
def test_post_cutoff_and_undated_lines_do_not_leak_into_scores(
    spark, awkward_dir, tables, job, cutoff, outcome
):
    def generate_lines(seed, before_cutoff):
        rows = generate_edge_case_tables(seed)["sellout_lines"]
        return [
            row
            for row in rows
            if ((row["invoice_date"] or cutoff) < cutoff) == before_cutoff
        ]

    perturbed_dir = tables(
        sellout_lines=generate_lines(2, before_cutoff=False)
        + generate_lines(1, before_cutoff=True)[::-1]
    )
    scores = [
        job(spark, input_dir).drop(outcome).collect()
        for input_dir in (awkward_dir, perturbed_dir)
    ]
    assert sorted(scores[0]) == sorted(scores[1])


@pytest.mark.parametrize("job", [customer_lapse_model])
def test_scores_single_dealer_with_short_history(spark, tables, job):
    lines = [
        make_sales_line(day=f"2026-0{month}-01", purchase=5) for month in range(2, 6)
    ]
    (row,) = job(spark, tables(sellout_lines=lines)).collect()
    assert np.isfinite(row[-1])


def test_lapse_model_meets_auc_threshold(spark, large_dir):
    scored_pdf = customer_lapse_model(spark, large_dir).toPandas()
    assert area_under_curve(scored_pdf.lapsed, scored_pdf.lapse_probability) >= 0.68


def test_top_recommendations_meet_lift_threshold(spark, large_dir):
    scored_pdf = category_recommendations(spark, large_dir).toPandas()
    assert (
        scored_pdf[scored_pdf.list_rank <= 3].taken_up.mean()
        >= 1.5 * scored_pdf.taken_up.mean()
    )
    sorted_pdf = scored_pdf.merge(pd.DataFrame(category_list())).sort_values(
        ["score", "category_order"], ascending=[False, True]
    )
    assert (
        sorted_pdf.groupby("dealer_code").cumcount() + 1 == sorted_pdf.list_rank
    ).all()


def test_visit_status_model_meets_holdout_accuracy_threshold(spark, large_dir):
    holdout_pdf = visit_status_model(spark, large_dir).dropna().toPandas()
    assert len(holdout_pdf) >= 300
    assert (holdout_pdf.overall_status == holdout_pdf.predicted_status).mean() >= 0.7


def test_visit_status_model_is_case_insensitive_and_handles_missing_classes(
    spark, tables
):
    # These notes are synthetic test data.
    notes = [
        ("Größer than ever", "green"),
        ("Orders fell", "red"),
        ("Orders fell again", "red"),
    ]
    notes += [("GRÖSSER THAN EVER", None), ("orders FELL", "Green")]
    saves = [
        save(
            save_seq,
            {
                "status": "submitted",
                "visit_date": "2026-01-05",
                "form_data": {"visit_notes": text, "overall_status": label},
            },
            visit=f"V{save_seq}",
        )
        for save_seq, (text, label) in enumerate(notes)
    ]
    predictions_df = visit_status_model(spark, tables(capture_saves=saves))
    assert collect_by_key(predictions_df, "visit_id", "predicted_status") == {
        "V3": "green",
        "V4": "red",
    }


def test_peer_clusters_have_low_inertia_and_correct_summaries(spark, sample_dir, out):
    categories = [row["aftersales_category"] for row in category_list()]
    sales = defaultdict(dict)
    for row in run_sql(
        sample_dir,
        f"SELECT dealer_code, category, sum(amount)::DOUBLE AS amount "
        f"FROM ({load_definition('priced_lines')}) "
        "WHERE in_last_year AND dealer_code IS NOT NULL AND amount > 0 GROUP BY ALL",
    ):
        sales[row["dealer_code"]][row["category"]] = row["amount"]
    amounts = (
        pd.DataFrame(sales)
        .T.reindex(columns=categories)
        .dropna(how="all")
        .fillna(0)
        .sort_index()
    )
    shares = amounts.div(amounts.sum(axis=1), axis=0)

    clusters_pdf = dealer_peer_clusters(spark, sample_dir, out).toPandas()
    clusters_pdf = clusters_pdf.set_index("dealer_code").sort_index()
    centroids = shares.groupby(clusters_pdf.cluster_id).mean()
    distances = centroids.apply(
        lambda centroid: np.sqrt(((shares - centroid) ** 2).sum(axis=1)), axis=1
    )
    assert list(clusters_pdf.top_category.items()) == list(
        shares.idxmax(axis=1).items()
    )
    assert np.allclose(
        clusters_pdf.distance,
        [distances[d][c] for d, c in clusters_pdf.cluster_id.items()],
    )
    assert (clusters_pdf.distance**2).sum() <= 0.65 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()
    assert (distances.idxmin() == clusters_pdf.cluster_id).mean() >= 0.95
    for cluster in Store(spark, out).read(PEER_GROUPS_TABLE).collect():
        assert (
            cluster.dealer_count
            == (clusters_pdf.cluster_id == cluster.cluster_id).sum()
        )
        assert cluster.mean_mix == pytest.approx(
            centroids.loc[cluster.cluster_id].to_dict()
        )


def test_clustering_handles_fewer_dealers_than_clusters(spark, tables):
    (row,) = dealer_peer_clusters(
        spark, tables(sellout_lines=[make_sales_line()])
    ).collect()
    assert row == ("D1", "Filters", 0, 0)
