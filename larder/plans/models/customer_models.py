"""Customer-level models: churn, lifetime value and behavioural clustering."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.draws import TEST, assign_split
from larder.ml import churn, clusters, lifetime_value
from larder.ml.fitting import classify, fit_on_train
from larder.operators.features import compute_product_diversity
from larder.operators.segments import value_by_segment
from larder.plans.models.tracking import record_classifier_metrics, record_metrics
from larder.plans.views import Views
from larder.sources.inputs import history_fingerprint
from larder.sources.warehouse import GOLD, ML, REPORTS, Warehouse
from larder.workspace import materialize

CUSTOMER_KEYS = ["user_id"]
VALUE_MODEL = "lifetime_value"


def churn_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each customer's churn probability from their earlier orders.

    The label is whether the gap before the latest order exceeds three weeks. 20% of customers are
    held out as a test set, and the test metrics are appended to `ml.model_metrics`.
    """
    warehouse = Warehouse.open(spark, output)
    examples = _with_split(churn.build_churn_examples(Views(spark, data_dir).orders()))
    model = fit_on_train(churn.build_estimator(), examples, CUSTOMER_KEYS)
    scored = classify(model, examples)
    record_classifier_metrics(
        warehouse, "churn", warehouse.save_model("churn", model), scored
    )
    probability = F.col("probability").alias("churn_probability")
    scores = scored.select(
        "user_id", "earlier_orders", "earlier_avg_gap", "label", "split", probability
    )
    return warehouse.store(GOLD, "churn_scores", scores)


def lifetime_value_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Use each customer's first three orders to predict how many items they buy afterwards.

    Item count is a proxy for value, as the data has no prices. 20% of customers are held out as a
    test set, and the test mean absolute error is appended to `ml.model_metrics`.
    """
    warehouse = Warehouse.for_inputs(
        spark, history_fingerprint(spark, data_dir), output
    )
    return _train_lifetime_value(
        warehouse, _build_lifetime_value_examples(Views(spark, data_dir))
    )


def segment_lifetime_value(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the actual and predicted lifetime value of each RFM segment, in items.

    `item_pct` is the segment's share of all items, and `value_index` is the segment mean divided by
    the overall mean. Predictions come from the saved lifetime value model, which is trained only if
    none exists. The report is written to `reports.segment_lifetime_value`.
    """
    views = Views(spark, data_dir)
    warehouse = Warehouse.for_inputs(
        spark, history_fingerprint(spark, data_dir), output
    )
    examples = _build_lifetime_value_examples(views)
    if warehouse.model_location(VALUE_MODEL) is None:
        _train_lifetime_value(warehouse, examples)
    model = PipelineModel.load(warehouse.model_location(VALUE_MODEL))
    report = value_by_segment(
        views.rfm(), lifetime_value.predict_items(model, examples)
    )
    return warehouse.store(REPORTS, "segment_lifetime_value", report)


def customer_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit seven behavioural clusters, and return each customer's cluster and RFM segment."""
    views = Views(spark, data_dir)
    customers = views.rfm().join(
        compute_product_diversity(views.purchases()), "user_id"
    )
    clustering = clusters.cluster_customers(
        customers.select("user_id", "rfm_segment", *clusters.FEATURES)
    )
    model_tables = {
        "cluster_scaling": clustering.scaling,
        "cluster_centres": clustering.centres,
    }
    Warehouse.open(spark, output).store_all(ML, model_tables)
    return clustering.members


def _build_lifetime_value_examples(views: Views) -> DataFrame:
    return _with_split(
        lifetime_value.build_lifetime_value_examples(
            views.orders(), views.catalogued_lines()
        )
    )


def _train_lifetime_value(warehouse: Warehouse, examples: DataFrame) -> DataFrame:
    model = fit_on_train(lifetime_value.estimator(), examples, CUSTOMER_KEYS)
    model_path = warehouse.save_model(VALUE_MODEL, model)
    predictions = lifetime_value.predict_items(model, examples).select(
        "user_id", "early_items", "later_items", "split", "predicted_items"
    )
    stored = warehouse.store(GOLD, "lifetime_value", predictions)
    abs_error = F.abs(F.col("predicted_items") - F.col("later_items"))
    test_metrics = stored.filter(F.col("split") == TEST).agg(
        F.count("*").alias("test_customers"),
        F.avg(abs_error).alias("mean_absolute_error"),
    )
    record_metrics(warehouse, VALUE_MODEL, model_path, test_metrics)
    return stored


def _with_split(examples: DataFrame) -> DataFrame:
    return materialize(examples.withColumn("split", assign_split(CUSTOMER_KEYS)))
