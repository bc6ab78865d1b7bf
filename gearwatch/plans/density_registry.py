"""Registry of density model versions and the active version for each turbine."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearwatch.functions.numeric import safe_divide
from gearwatch.models.density import DensityFit
from gearwatch.operators.relational import aggregate, join_lookup
from gearwatch.plans.density import SavedModels, Source, save_models
from gearwatch.schema import SAMPLE_KEY, TURBINE_KEY
from gearwatch.sources.datasets import OutputFolder
from gearwatch.sources.model_store import ModelStore, NotTrainedError
from gearwatch.staging import stage, temporary_staging

_PROMOTION_LOG_SCHEMA = "entry int, turbine_id bigint, version int, replaced int, reason string, promoted_at timestamp"
# The (label, prediction) pair for each confusion matrix cell.
_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


class UnknownVersionError(LookupError):
    """Raised when the requested version has not been committed to the registry."""


def _fingerprint(df: DataFrame) -> str:
    """Return a content hash that is independent of row order."""
    hash_sum = F.sum(F.xxhash64(*df.columns).cast("decimal(38, 0)"))
    return str(df.select(hash_sum).first()[0])


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned storage for density models.

    Version ``n`` is stored in ``versions/n``. It becomes visible once its commit marker
    (``receipt``) is written, after which its models are immutable. Active versions are derived from
    a log to which each promotion atomically appends one entry. Concurrent writers are not supported.
    """

    folder: OutputFolder

    def versions(self) -> list[int]:
        return list(
            takewhile(lambda version: self._receipt(version).latest(), count(1))
        )

    def models(self, version: int) -> SavedModels:
        if not self._receipt(version).latest():
            raise UnknownVersionError(f"{self.folder.path} has no version {version}")
        return SavedModels.load(self._home(version))

    def register(
        self, density_fit: DensityFit, labeled_df: DataFrame, source: Source = Source()
    ) -> int:
        """Save a fit as the next version, along with its metrics on ``labeled_df``.

        If a version with the same settings, source and rows already exists, return its number
        without training.
        """
        identity = repr((density_fit.settings, source, _fingerprint(density_fit.rows)))
        existing_identities = [
            self._receipt(n).require().manifest["identity"] for n in self.versions()
        ]
        if identity in existing_identities:
            return existing_identities.index(identity) + 1
        version = len(existing_identities) + 1
        with temporary_staging():
            save_models(density_fit.for_saving(), self._home(version), source)
            self._judge(version, labeled_df, _fingerprint(labeled_df))
        self._receipt(version).save({"identity": identity})
        return version

    def promote(self, version: int, labeled_df: DataFrame) -> None:
        """Activate ``version`` for turbines that have no active version or one with a lower F1.

        Versions are compared on ``labeled_df``; any last evaluated on other data are re-evaluated.
        """
        self.models(version)
        feed_fingerprint = _fingerprint(labeled_df)
        for candidate in {version, *self._versions_in_use()}:
            if self._metrics(candidate).require().manifest["feed"] != feed_fingerprint:
                self._judge(candidate, labeled_df, feed_fingerprint)
        comparison_df = aggregate(
            self.records(),
            TURBINE_KEY,
            f"max(f1) FILTER (WHERE version = {version:d}) AS challenger",
            "max(f1) FILTER (WHERE is_active) AS holder",
        )
        promoted_df = comparison_df.where("challenger > nvl(holder, -1)")
        self._log(
            version,
            promoted_df.selectExpr(
                *TURBINE_KEY, "nvl2(holder, 'higher F1', 'first') AS reason"
            ),
        )

    def activate(
        self, version: int, turbine_ids: Sequence[int] = (), reason: str = "chosen"
    ) -> None:
        """Activate ``version`` regardless of metrics, for the given turbines or all that it covers."""
        turbines_df = self.models(version).metadata.select(
            *TURBINE_KEY, F.lit(reason).alias("reason")
        )
        turbine_filter = (
            F.col("turbine_id").isin(*turbine_ids) if turbine_ids else F.lit(True)
        )
        self._log(version, turbines_df.where(turbine_filter))

    def promotions(self) -> DataFrame:
        """Return the new version, replaced version and reason for each log entry and turbine."""
        log_folder = self.folder / "promotions"
        paths = [
            f"{log_folder.path}/{entry + 1}.parquet" for entry in range(self._entries())
        ]
        return self.folder.spark.read.schema(_PROMOTION_LOG_SCHEMA).parquet(*paths)

    def active(self) -> DataFrame:
        """Return the active ``version`` for each turbine."""
        return aggregate(
            self.promotions(), TURBINE_KEY, "max_by(version, entry) AS version"
        )

    def records(self) -> DataFrame:
        """Return parameters, threshold, counts, ``f1`` and ``is_active`` per turbine and version."""
        if not (versions := self.versions()):
            raise NotTrainedError(f"no version is registered in {self.folder.path}")
        metrics_dfs = (
            self._metrics(n).require().folder.read("metrics.parquet") for n in versions
        )
        active_df = self.active().withColumnRenamed("version", "active")
        joined_df = reduce(DataFrame.union, metrics_dfs).join(
            active_df, list(TURBINE_KEY), "left"
        )
        return joined_df.selectExpr("*", "version <=> active AS is_active").drop(
            "active"
        )

    def score(self, feed: DataFrame, version: int | None = None) -> DataFrame:
        """Score and flag a feed with ``version``, defaulting to each turbine's active version."""

        def score_with_version(model_version: int, readings_df: DataFrame) -> DataFrame:
            saved_models = self.models(model_version)
            return saved_models.model.score(
                saved_models.features(readings_df)
            ).selectExpr(
                *SAMPLE_KEY,
                f"{model_version:d} AS version",
                "anomaly_score",
                "threshold",
                "is_anomaly",
            )

        if version is not None:
            return score_with_version(version, feed)
        active_df = stage(self.active())
        scored_dfs = [
            score_with_version(
                n,
                join_lookup(
                    feed, active_df.where(f"version = {n}"), TURBINE_KEY, "left_semi"
                ),
            )
            for n in self._versions_in_use()
        ]
        if not scored_dfs:
            raise NotTrainedError(f"no version is active in {self.folder.path}")
        return reduce(DataFrame.union, scored_dfs)

    def _home(self, version: int) -> OutputFolder:
        return self.folder / "versions" / f"{version:d}"

    def _receipt(self, version: int) -> ModelStore:
        return ModelStore(self._home(version) / "receipt")

    def _metrics(self, version: int) -> ModelStore:
        return ModelStore(self._home(version) / "metrics")

    def _entries(self) -> int:
        return len(self.folder.file("promotions").files("*/_SUCCESS"))

    def _versions_in_use(self) -> list[int]:
        return sorted(self.active().selectExpr("collect_set(version)").first()[0])

    def _judge(
        self, version: int, labeled_df: DataFrame, feed_fingerprint: str
    ) -> None:
        saved_models = SavedModels.load(self._home(version))
        features_df = saved_models.features(
            labeled_df.withColumnRenamed("is_anomaly", "label"), ["label"]
        )
        counts_df = aggregate(
            saved_models.model.score(features_df, ["label"]),
            TURBINE_KEY,
            *(
                f"count_if(label = {label} AND is_anomaly = {prediction}) AS {name}"
                for name, (label, prediction) in _OUTCOMES.items()
            ),
        )
        evaluation_df = saved_models.metadata.join(
            counts_df, list(TURBINE_KEY), "left"
        ).fillna(0, list(_OUTCOMES))
        metrics_df = evaluation_df.selectExpr(
            *TURBINE_KEY,
            f"{version:d} AS version",
            f"{saved_models.model.settings.n_neighbors:d} AS n_neighbors",
            "contamination",
            "threshold",
            *_OUTCOMES,
            f"{safe_divide('2 * tp', '2 * tp + fp + fn')} AS f1",
        )
        with self._metrics(version).publish({"feed": feed_fingerprint}) as folder:
            folder.write("metrics.parquet", metrics_df)

    def _log(self, version: int, turbines_df: DataFrame) -> None:
        entry = self._entries() + 1
        changes_df = turbines_df.join(
            self.active().toDF(*TURBINE_KEY, "replaced"), list(TURBINE_KEY), "left"
        )
        changes_df = changes_df.where(
            f"replaced IS DISTINCT FROM {version:d}"
        ).selectExpr(
            f"{entry} AS entry", "*", f"{version:d} AS version", "now() AS promoted_at"
        )
        if not (changes_df := stage(changes_df)).isEmpty():
            (self.folder / "promotions").write(f"{entry}.parquet", changes_df)
