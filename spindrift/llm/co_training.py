"""A quality classifier trained with co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and another its page metadata. Both are first trained on
the labelled documents. In each round, both score every unlabelled document, and a sample of each
one's confident predictions is added to the other's training set as pseudo-labels. Finally, the two
calibrated views are combined using weights fitted on labels held out from both.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    struct,
    xxhash64,
)

from spindrift.llm.arrays import apply_in_chunks, to_struct_array, matrix_to_list_array
from spindrift.llm.corpus import row_key, with_struct_fields
from spindrift.llm.logistic import LinearModel, fit_platt_scaling, sigmoid
from spindrift.llm.views import VIEWS_SCHEMA, VIEWS, describe, view_inputs
from spindrift.operators.joins import materialize_with_join_hint, with_join_hint
from spindrift.session import checkpoint


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Fitting runs in a single process, so these bound the training set size.

    At most `max_labelled` labelled documents are sampled by hash; one in `held_out_one_in` is held
    out for calibration. In each of the `exchanges` rounds, a view pseudo-labels about
    `per_exchange` documents per class, sampled from those it predicts with a probability of at
    least `confidence`. A model has at most `max_terms` terms. `metadata` lists the page metadata
    columns.
    """

    max_labelled: int = 10_000
    held_out_one_in: int = 4
    exchanges: int = 3
    per_exchange: int = 200
    confidence: float = 0.95
    max_terms: int = 128
    metadata: Sequence[str] = ("source", "lang")


@dataclass(frozen=True)
class CriterionModel:
    """The calibrated per-view models for one criterion, and the weights that combine them.

    Without examples of both classes, `models` is empty and the intercept `shift` gives the
    log-odds. `received` is the number of pseudo-labels each view was trained on.
    """

    models: tuple[LinearModel, ...]
    slopes: np.ndarray
    shift: float
    received: tuple[int, ...] = (0, 0)

    def by_view(self, views: pa.StructArray) -> np.ndarray:
        """Return the log-odds of passing, with one row per document and one column per view."""
        if not self.models:
            return np.full((len(views), len(VIEWS)), self.shift)
        return np.column_stack(
            [m.log_odds(views.field(v)) for m, v in zip(self.models, VIEWS)]
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents against each of its `criteria`."""

    criteria: dict[str, CriterionModel]
    metadata: Sequence[str]

    def verdict(self, threshold: float = 0.5) -> Column:
        """Return a struct of scores and `kept`, true if all combined scores reach `threshold`.

        For each criterion, `NAME_score` is the combined probability of passing, and `NAME_content`
        and `NAME_metadata` are the per-view probabilities.
        """
        criteria = self.criteria
        suffixes = ("score", *VIEWS)

        def score_batch(texts: pa.Array, tags: pa.Array) -> pa.Array:
            views, scores = describe(texts, tags), {}
            for name, criterion in criteria.items():
                view_log_odds = criterion.by_view(views)
                log_odds = (
                    view_log_odds @ criterion.slopes + criterion.shift,
                    *view_log_odds.T,
                )
                scores |= {
                    f"{name}_{suffix}": sigmoid(logits)
                    for suffix, logits in zip(suffixes, log_odds)
                }
            min_scores = np.min([scores[f"{name}_score"] for name in criteria], axis=0)
            return to_struct_array(kept=min_scores >= threshold, **scores)

        fields = ", ".join(
            f"`{name}_{suffix}`: double" for name in criteria for suffix in suffixes
        )
        return apply_in_chunks(
            score_batch, f"struct<kept: boolean, {fields}>", *view_inputs(self.metadata)
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the fields of `verdict` to every row, in one pass and without a shuffle.

        Texts are never truncated, null text is treated as empty, and null metadata is a separate
        category. Rows are scored independently, so ids may be null or duplicated, and empty input
        yields empty output. Existing columns with the same names as the fields are overwritten.
        """
        return with_struct_fields(docs, self.verdict(threshold))


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityClassifier:
    """Train one criterion per column of `labels` other than `doc_id`; 1 is pass and 0 is fail.

    Null labels are treated as unknown, duplicate labels for an id resolve to the minimum, and
    labels with no matching document are ignored. Documents are deduplicated by text. A criterion
    without examples of both classes gives every document its smoothed pass rate, which is 0.5 if
    it has no labels at all.
    """
    label_columns = [name for name in labels.columns if name != "doc_id"]
    views = apply_in_chunks(describe, VIEWS_SCHEMA, *view_inputs(config.metadata))
    features_df = checkpoint(
        docs.select(row_key().alias("key"), views.alias("views")).select(
            "key.*", monotonically_increasing_id().alias("row"), "views"
        )
    )
    sample_df = with_join_hint(
        _sample_labelled(features_df, labels, label_columns, config),
        config.max_labelled,
    )
    labelled_table = (
        features_df.join(sample_df.drop("hash"), "row").toArrow().sort_by("hash")
    )
    unlabelled_df = features_df.join(sample_df, "hash", "left_anti")

    training_sets = {
        name: _TrainingSets(labelled_table, name, config) for name in label_columns
    }
    criteria = {
        name: training_set.learn() for name, training_set in training_sets.items()
    }
    trainable_names = [name for name in label_columns if criteria[name].models]
    for round_index in range(config.exchanges if trainable_names else 0):
        pseudo_labels = _sample_pseudo_labels(
            unlabelled_df,
            [criteria[name] for name in trainable_names],
            round_index,
            config,
        )
        for criterion_index, name in enumerate(trainable_names):
            for view_index in range(len(VIEWS)):
                teacher_index = criterion_index * len(VIEWS) + view_index
                training_sets[name].receive(
                    1 - view_index,
                    pseudo_labels.filter(pc.field("teacher") == teacher_index),
                )
            criteria[name] = training_sets[name].learn()
    return QualityClassifier(criteria, config.metadata)


def _sample_labelled(
    features_df: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str],
    config: CoTrainingConfig,
) -> DataFrame:
    """Sample up to `max_labelled` texts, each with its `hash`, one matching `row` and `labels`."""
    distinct_labels_df = labels.select(
        col("doc_id").alias("id"), struct(*label_columns).alias("labels")
    ).distinct()
    min_labels = (
        F.min(col("labels")[name].cast("int")).alias(name) for name in label_columns
    )
    text_labels_df = (
        features_df.drop("views")
        .join(distinct_labels_df, "id")
        .groupBy("hash")
        .agg(min_by("row", "id").alias("row"), struct(*min_labels).alias("labels"))
    )
    return checkpoint(text_labels_df.orderBy("hash").limit(config.max_labelled))


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    criteria: Sequence[CriterionModel],
    round_index: int,
    config: CoTrainingConfig,
) -> pa.Table:
    """Score all documents with every view and sample each view's high-confidence predictions.

    The result contains each text's `hash`, `views` and predicted `label`, plus `teacher`, the
    index of the predicting view among the views of all criteria.
    """

    def predict_log_odds(views: pa.StructArray) -> pa.Array:
        return matrix_to_list_array(
            np.hstack([criterion.by_view(views) for criterion in criteria])
        )

    scored_df = unlabelled_df.withColumn(
        "opinions", apply_in_chunks(predict_log_odds, "array<double>", "views")
    )
    confident_df = checkpoint(
        scored_df.select(
            "id", "hash", "row", posexplode_outer("opinions").alias("teacher", "odds")
        )
        .filter(F.abs("odds") >= math.log(config.confidence / (1 - config.confidence)))
        .groupBy("hash", "teacher", (col("odds") > 0).cast("int").alias("label"))
        .agg(min_by("row", coalesce("id", "row")).alias("row"))
    )
    # Small enough to broadcast: at most two rows per teacher.
    counts_df = broadcast(confident_df.groupBy("teacher", "label").count())
    hash_bucket = pmod(xxhash64(lit(round_index), "teacher", "hash"), col("count"))
    sample_df = confident_df.join(counts_df, ["teacher", "label"]).filter(
        hash_bucket < config.per_exchange
    )
    pseudo_labels_df = unlabelled_df.select("row", "views").join(
        materialize_with_join_hint(sample_df), "row"
    )
    return pseudo_labels_df.toArrow().sort_by(
        [("hash", "ascending"), ("label", "ascending")]
    )


class _TrainingSets:
    """Training data for one criterion: shared labelled examples and per-view pseudo-labels."""

    def __init__(
        self, labelled_table: pa.Table, name: str, config: CoTrainingConfig
    ) -> None:
        labelled_table = labelled_table.append_column(
            "label", pc.struct_field(labelled_table["labels"], name)
        )
        self.known = labelled_table.select(["hash", "views", "label"]).drop_null()
        self.is_held_out = self.known["hash"].to_numpy() % config.held_out_one_in == 0
        self.received = [self.known.slice(0, 0) for _ in VIEWS]
        self.max_terms = config.max_terms

    def receive(self, view_index: int, pseudo_labels: pa.Table) -> None:
        """Upsert pseudo-labels into a view's training set, keyed by text hash."""
        existing = self.received[view_index]
        existing = existing.filter(
            pc.invert(pc.is_in(existing["hash"], pseudo_labels["hash"]))
        )
        pseudo_labels = pseudo_labels.select(existing.column_names).cast(
            existing.schema
        )
        self.received[view_index] = pa.concat_tables([existing, pseudo_labels])

    def learn(self) -> CriterionModel:
        """Fit a model per view, then calibrate each and their combination on the holdout set."""
        labels = self.known["label"].to_numpy()
        if len(set(labels)) < 2:
            odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
            return CriterionModel((), np.zeros(len(VIEWS)), math.log(odds))
        train_mask, calibration_mask = ~self.is_held_out, self.is_held_out
        if any(len(set(labels[mask])) < 2 for mask in (train_mask, calibration_mask)):
            train_mask = calibration_mask = np.ones(len(labels), bool)

        calibration_views = (
            self.known["views"].filter(calibration_mask).combine_chunks()
        )
        models = []
        for view, pseudo_labels in zip(VIEWS, self.received):
            examples = pa.concat_tables([self.known.filter(train_mask), pseudo_labels])
            features = pc.struct_field(examples["views"], view).combine_chunks()
            model = LinearModel.fit(
                features, examples["label"].to_numpy(), self.max_terms
            )
            raw_log_odds = model.log_odds(calibration_views.field(view))
            (slope,), intercept = fit_platt_scaling(
                raw_log_odds[:, None], labels[calibration_mask]
            )
            models.append(model.rescaled(slope, intercept))
        view_log_odds = CriterionModel(tuple(models), np.ones(len(VIEWS)), 0.0).by_view(
            calibration_views
        )
        slopes, intercept = fit_platt_scaling(view_log_odds, labels[calibration_mask])
        return CriterionModel(
            tuple(models), slopes, intercept, tuple(map(len, self.received))
        )
