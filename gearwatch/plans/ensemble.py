"""Combine and compare the density and reconstruction detectors on a labeled feed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.literals import double_literal
from gearwatch.functions.numeric import TOLERANCE
from gearwatch.operators.curves import curve_areas, cutoff_counts
from gearwatch.operators.metrics import compute_confusion_metrics
from gearwatch.operators.ordering import with_position
from gearwatch.operators.relational import aggregate, assign, join_lookup
from gearwatch.plans import density
from gearwatch.plans.detection import Detection, build_baseline_detection
from gearwatch.schema import SAMPLE_KEY, TURBINE_KEY
from gearwatch.settings import DensitySettings
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.model_store import ModelStore
from gearwatch.staging import run_concurrently, stage

_DETECTORS = ("density", "reconstruction", "either", "both")

# Scores span ten orders of magnitude, so scale them to [0, 1) to stop outliers dominating the fit.
_CLASSIFIER_FEATURES = [f"{name}_score / (1 + {name}_score)" for name in _DETECTORS[:2]]


def combine_detector_scores(
    feed: DataFrame,
    settings: DensitySettings = DensitySettings(),
    build_detection: Callable[[DataFrame], Detection] = build_baseline_detection,
) -> DataFrame:
    """Inner join the scores and flags of both detectors on the sample key.

    ``ensemble_score`` is the mean of ``log2(1 + score / threshold)``, so it increases with either
    score and equals 1 when both are at their thresholds.
    """

    def select_detector_columns(
        name: str, df: DataFrame, score_col: str, flag_col: str, *extra_cols: str
    ) -> DataFrame:
        return df.selectExpr(
            *SAMPLE_KEY,
            *extra_cols,
            f"{score_col} AS {name}_score",
            f"{flag_col} AS {name}_flag",
            f"log1p({score_col} / greatest(threshold, {double_literal(TOLERANCE)})) / ln(2) AS {name}_level",
        )

    density_results_df, reconstruction_results_df = run_concurrently(
        feed.sparkSession,
        lambda: density.fit(feed, settings).results,
        lambda: build_detection(feed).rows,
    )
    density_df = select_detector_columns(
        "density", density_results_df, "anomaly_score", "is_anomaly"
    )
    reconstruction_df = select_detector_columns(
        "reconstruction",
        reconstruction_results_df,
        "max_score",
        "flagged",
        "is_anomaly",
    )
    return density_df.join(reconstruction_df, list(SAMPLE_KEY)).selectExpr(
        *SAMPLE_KEY,
        "is_anomaly",
        "density_score",
        "density_flag",
        "reconstruction_score",
        "reconstruction_flag",
        "greatest(density_flag, reconstruction_flag) AS either_flag",
        "least(density_flag, reconstruction_flag) AS both_flag",
        "(density_level + reconstruction_level) / 2 AS ensemble_score",
    )


def compare_detectors(combined_df: DataFrame, turbines_df: DataFrame) -> DataFrame:
    """Compute confusion metrics for each detector and combination, grouped by gearbox model."""
    stack_args = ", ".join(f"'{name}', {name}_flag" for name in _DETECTORS)
    unpivoted_df = join_lookup(
        combined_df,
        turbines_df.select(*TURBINE_KEY, "gearbox_model"),
        TURBINE_KEY,
        "left",
    ).selectExpr(
        *TURBINE_KEY,
        "nvl(gearbox_model, 'unknown') AS gearbox_model",
        "is_anomaly",
        f"stack({len(_DETECTORS)}, {stack_args}) AS (detector, flag)",
    )
    turbine_count_expr = "count(DISTINCT turbine_id) AS turbine_count"
    return compute_confusion_metrics(
        unpivoted_df,
        ["gearbox_model", "detector"],
        "is_anomaly",
        "flag",
        turbine_count_expr,
    )


@dataclass(frozen=True)
class FaultClassifier:
    """A logistic regression on the two scores, or a ``constant`` if trained on a single class."""

    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    constant: float | None = None

    @classmethod
    def fit(cls, training_df: DataFrame) -> FaultClassifier:
        """Fit with non-negative weights, so a higher score never lowers the fault probability."""
        positive_rate = aggregate(training_df, [], "nvl(avg(is_anomaly), 0D)").first()[
            0
        ]
        if positive_rate in (0, 1):
            return cls(constant=positive_rate)
        feature_vector = array_to_vector(
            F.expr(f"array({', '.join(_CLASSIFIER_FEATURES)})")
        )
        estimator = LogisticRegression(
            labelCol="is_anomaly",
            regParam=1e-6,
            lowerBoundsOnCoefficients=Matrices.dense(
                1, len(_CLASSIFIER_FEATURES), [0.0] * len(_CLASSIFIER_FEATURES)
            ),
        )
        model = estimator.fit(
            training_df.select(feature_vector.alias("features"), "is_anomaly")
        )
        return cls(tuple(model.coefficients.toArray().tolist()), model.intercept)

    @classmethod
    def load(cls, output: OutputFolder) -> FaultClassifier:
        return cls(**ModelStore(output / "classifier").require().manifest["classifier"])

    def save(self, output: OutputFolder) -> None:
        ModelStore(output / "classifier").save(
            {"inputs": _CLASSIFIER_FEATURES, "classifier": asdict(self)}
        )

    @property
    def probability(self) -> str:
        if self.constant is not None:
            return double_literal(self.constant)
        terms = (
            f"{double_literal(weight)} * {feature}"
            for weight, feature in zip(self.weights, _CLASSIFIER_FEATURES)
        )
        return (
            f"1 / (1 + exp(-({double_literal(self.intercept)} + {' + '.join(terms)})))"
        )


def fit_and_predict_probabilities(
    combined_df: DataFrame, output: OutputFolder, test_every: int = 4
) -> DataFrame:
    """Fit and save the classifier, then predict the fault probability of every row.

    Every ``test_every``-th turbine by id is held out. AUC per split is written to ``roc_areas.json``.
    """
    combined_df = stage(combined_df)
    turbines_df = combined_df.selectExpr("0 AS fleet", *TURBINE_KEY).distinct()
    splits_df = with_position(turbines_df, ["fleet"], TURBINE_KEY).selectExpr(
        *TURBINE_KEY, f"IF((pos + 1) % {test_every} = 0, 'test', 'fit') AS split"
    )
    samples_df = join_lookup(combined_df, stage(splits_df), TURBINE_KEY)
    FaultClassifier.fit(samples_df.where("split = 'fit'")).save(output)
    predictions_df = assign(
        samples_df, probability=FaultClassifier.load(output).probability
    )
    cutoffs_df = cutoff_counts(predictions_df, ["split"], "probability", "is_anomaly")
    output.write("roc_areas.json", curve_areas(cutoffs_df, ["split"]))
    return predictions_df.select(*SAMPLE_KEY, "split", "is_anomaly", "probability")
