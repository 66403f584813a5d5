"""Backtesting and forecasting with time-based splits to avoid data leakage."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibrescout.models.classifier import Classifier, area_under_roc
from fibrescout.storage import materialize


@dataclass(frozen=True)
class Examples:
    """A labelled dataset with one row per ``key`` and ``period``.

    The ``features`` use only data available as of that period, with nulls filled with 0. The ``outcome`` is
    observed in the next period, so it is not meaningful for the latest one.
    """

    rows: DataFrame
    key: Sequence[str]
    periods: Sequence[date]
    features: Mapping[str, Column]
    outcome: Column

    def backtest(self, model_folder: str) -> DataFrame:
        """Return ``score`` and the actual ``label`` for the second-latest period, training on earlier periods.

        The model and its ROC AUC are saved to ``model_folder``.
        """
        train_df, test_df = self._split(periods_back=2)
        classifier = Classifier.fit(train_df, list(self.features))
        scored = classifier.score(test_df, outcome=1)
        classifier.save(
            self.rows.sparkSession,
            model_folder,
            {"area_under_roc": area_under_roc(scored)},
        )
        return scored.select(*self.key, "label", "score")

    def forecast(self, model_folder: str | None = None) -> DataFrame:
        """Score the latest period with a saved backtest model if given, otherwise train on all earlier periods."""
        train_df, latest_df = self._split(periods_back=1)
        if model_folder:
            classifier = Classifier.load(self.rows.sparkSession, model_folder)
        else:
            classifier = Classifier.fit(train_df, list(self.features))
        return classifier.score(latest_df, outcome=1).select(*self.key, "score")

    def _split(self, periods_back: int) -> tuple[DataFrame, DataFrame]:
        """Split into rows before a period and rows in it, materialized once. Both are empty if it does not exist."""
        period = F.lit(
            self.periods[-periods_back] if len(self.periods) >= periods_back else None
        )
        expressions = {"label": self.outcome, **self.features}
        columns = (
            F.coalesce(value.cast("int"), F.lit(0)).alias(name)
            for name, value in expressions.items()
        )
        history = self.rows.filter(F.col("period") <= period).select(
            *self.key, "period", *columns
        )
        materialized = materialize(history, "examples")
        return materialized.filter(F.col("period") < period), materialized.filter(
            F.col("period") == period
        )
