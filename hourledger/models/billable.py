"""Predict whether an entry is billable using logistic regression on hashed features.

The features are the task, the project's billable flag, the bucketed hours and the words in the
notes. The billing rate is excluded: it leaks the label, and is missing wherever the label is.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourledger.functions.money import finite_or_null
from hourledger.models.evaluation import TRAIN, round_estimate, assign_split
from hourledger.operators.joins import is_broadcastable
from hourledger.sources.tables import Tables
from hourledger.workspace import cached, new_scratch_path

log = logging.getLogger(__name__)

_NUM_HASH_FEATURES = 1 << 16
_REGULARIZATION = 1e-3


def predict_billable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of being billable for unlabelled and held-out entries."""
    tables = Tables(spark, data_dir)
    entries = tables.entries.select(
        "id", "project_id", "task", "notes", "hours", "billable"
    ).withColumn("split", assign_split("id", F.col("billable"), "missing"))
    enriched = with_project_flag(entries, tables.projects)
    model = BillableModel.fit(enriched.filter(F.col("split") == TRAIN))
    scored = model.score(enriched.filter(F.col("split") != TRAIN))
    return scored.select(F.col("id").alias("entry_id"), "split", "billable", "score")


def with_project_flag(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Add the project's ``is_billable`` flag, or null if the project is unknown.

    If the projects are too large to broadcast, a shuffle hash join is used: each task holds only
    its partition of the projects and streams the entries without sorting, however many a project
    has. Both sides come directly from scans, so adaptive execution can split skewed partitions
    once they are large enough.
    """
    flags = projects.select(F.col("id").alias("project_id"), "is_billable")
    build_side = flags if is_broadcastable(flags) else flags.hint("shuffle_hash")
    return entries.join(build_side, "project_id", "left")


@dataclass(frozen=True)
class BillableModel:
    """A fitted model. ``classifier`` is None unless the training data had both classes."""

    base_rate: float
    classifier: PipelineModel | None
    converged: bool = True

    @classmethod
    def fit(
        cls, entries: DataFrame, tolerance: float = 1e-6, max_iterations: int = 500
    ) -> BillableModel:
        """Fit on ``billable``, merging entries with the same terms and label into weighted examples.

        Training stops when the improvement falls below ``tolerance``. If ``max_iterations`` is
        reached first, a warning is logged and ``converged`` is False.
        """
        label = F.col("billable").cast("double").alias("label")
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=_REGULARIZATION,
            tol=tolerance,
            maxIter=max_iterations,
        )
        with cached(
            entries.groupBy(_terms().alias("terms"), label).count()
        ) as examples:
            billable_count, total_count = examples.agg(
                F.zeroifnull(F.sum(F.col("label") * F.col("count"))),
                F.zeroifnull(F.sum("count")),
            ).first()
            base_rate = (billable_count + 1) / (total_count + 2)
            if billable_count in (0, total_count):
                return cls(base_rate, None)
            classifier = Pipeline(stages=[hashing_tf, regression]).fit(examples)
        converged = classifier.stages[-1].summary.totalIterations < max_iterations
        if not converged:
            log.warning(
                "the billable model did not converge in %d iterations", max_iterations
            )
        return cls(
            base_rate,
            _strip_training_summary(entries.sparkSession, classifier),
            converged,
        )

    def score(self, entries: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability that the entry is billable."""
        if self.classifier is None:
            return entries.withColumn("score", F.lit(self.base_rate))
        scored = self.classifier.transform(entries.withColumn("terms", _terms()))
        score = round_estimate(vector_to_array("probability")[1], places=6)
        return scored.select(*entries.columns, score.alias("score"))


def _strip_training_summary(
    spark: SparkSession, classifier: PipelineModel
) -> PipelineModel:
    """Save and reload the model to drop its summary, which holds the non-serializable session."""
    path = new_scratch_path(spark, "billable-model")
    classifier.save(path)
    return PipelineModel.load(path)


def _terms() -> Column:
    features = {
        "task": F.col("task"),
        "project": F.col("is_billable"),
        "hours": F.floor(F.log2(finite_or_null("hours"))),
    }
    feature_terms = [
        F.concat_ws("=", F.lit(f"#{name}"), v.cast("string"))
        for name, v in features.items()
    ]
    notes = F.lower(F.coalesce("notes", F.lit("")))
    words = F.sort_array(
        F.array_distinct(F.regexp_extract_all(notes, F.lit(r"\p{L}+"), 0))
    )
    return F.concat(F.array(*feature_terms), words)
