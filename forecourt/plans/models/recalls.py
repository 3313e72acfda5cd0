"""Vehicle recall models, trained on Spark and saved to the lake."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from forecourt.feeds import recalls
from forecourt.operators.frames import skew_aware_join
from forecourt.operators.word_model import NaiveBayesModel
from forecourt.plans.models.evaluation import report_quality
from forecourt.runtime import materialize, run_concurrently
from forecourt.sources.lake import Lake
from forecourt.warehouse import views

RISK_YEAR = 2024
TRAINING_YEARS = 4
RISK_FEATURES = ("own_rate", "recent_recalls", "make_rate", "volume", "age")

TEST_ID_ENDINGS = ("0", "1", "2")


def recall_risk_model(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    year: int = RISK_YEAR,
    training_years: int = TRAINING_YEARS,
) -> DataFrame:
    """Predict the probability of a recall in `year` for each vehicle sold in the previous year.

    Fits a logistic regression on the recall history of each vehicle and its make. Labels come from
    the preceding `training_years` years, with features built from all years before each label's year.
    `year` itself is held out. The model is saved to `models/recall_risk`.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    examples = build_risk_examples(lake, year, training_years)
    # Add one all-zero example per class so the fit is defined when history is short or has only one class.
    zero_features = [f"0D AS {name}" for name in RISK_FEATURES]
    synthetic_examples = spark.range(2, numPartitions=1).selectExpr(
        "id = 1 AS recalled", *zero_features
    )
    train_df = (
        examples.filter(f"outlook < {year}")
        .select(*synthetic_examples.columns)
        .union(synthetic_examples)
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features"),
            LogisticRegression(regParam=0.01, tol=1e-4),
        ]
    )
    model = pipeline.fit(train_df.withColumn("label", col("recalled").cast("double")))

    # Round because the order of gradient aggregation across tasks can change the last digits of the fit.
    risk = F.round(vector_to_array(col("probability"))[1], 8)
    scored = model.transform(examples.filter(f"outlook = {year}"))
    risk_scores = scored.select("vehicle_id", risk.alias("risk"), "recalled")
    model_path = lake.new_output("models/recall_risk")
    metrics = _evaluate_ranking(risk_scores)
    run_concurrently(
        spark,
        [
            lambda: model.save(model_path),
            lambda: report_quality(lake, "recall_risk", metrics),
        ],
    )
    return risk_scores


def recall_component_classifier(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Predict the affected component from each recall's summary, including for unlabelled recalls.

    Trains a naive Bayes text classifier on the labelled recalls, holding out IDs that end in 0, 1
    or 2. The model is saved to `models/recall_component` and can be loaded with `NaiveBayesModel.load`.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    summaries = materialize(
        _extract_recall_summaries(lake.read("record_files")), "recall-summaries"
    )
    train_df = summaries.filter("split = 'train'").selectExpr(
        "summary AS text", "component AS label"
    )
    model = NaiveBayesModel.fit(train_df, lake.new_output("models/recall_component"))
    scored = model.predict(summaries.withColumnRenamed("summary", "text"))
    predictions = materialize(
        scored.select("recall_id", "split", "component", "predicted"), "components"
    )
    metrics = predictions.filter("split = 'test'").selectExpr(
        "count(*) AS held_out_recalls", "avg(int(predicted = component)) AS accuracy"
    )
    report_quality(lake, "recall_component", metrics)
    return predictions


def build_risk_examples(
    lake: Lake, end_year: int, training_years: int = TRAINING_YEARS
) -> DataFrame:
    """Build one row of features and a label per target year (`outlook`) and vehicle sold the year before."""
    sales_events = views.read_dated_sales(lake).selectExpr(
        "vehicle_id",
        "year(full_date) AS year",
        "1 AS sales",
        "units_sold AS units",
        "0 AS recalls",
    )
    recall_events = lake.read("fact_recalls").selectExpr(
        "vehicle_id", "year", "0", "0", "1"
    )
    vehicle_history = (
        sales_events.union(recall_events)
        .filter(f"year BETWEEN 1 AND {end_year}")
        .groupBy("vehicle_id", "year")
        .agg(*(F.sum(name).alias(name) for name in ("sales", "units", "recalls")))
        .selectExpr(
            "*",
            f"explode(sequence({end_year - training_years}, {end_year})) AS outlook",
        )
        .selectExpr("*", "outlook - year AS ago")
        .groupBy("vehicle_id", "outlook")
        .agg(
            expr("bool_or(ago = 0 AND recalls > 0) AS recalled"),
            expr("bool_or(ago = 1 AND sales > 0) AS on_sale"),
            expr("double(count_if(ago > 0)) AS age"),
            expr("count_if(ago > 0 AND recalls > 0) AS bad_years"),
            expr("sum(if(ago > 0, recalls, 0)) AS past_recalls"),
            expr("log1p(sum(if(ago IN (1, 2), recalls, 0))) AS recent_recalls"),
            expr("log1p(greatest(sum(if(ago = 1, units, 0)), 0)) AS volume"),
        )
        .filter("on_sale")
        .join(views.vehicles(lake, "make"), "vehicle_id", "left")
    )
    vehicle_stats = materialize(vehicle_history, "track-records")
    make_stats = vehicle_stats.groupBy("make", "outlook").agg(
        F.sum("bad_years").alias("make_bad_years"), F.sum("age").alias("make_age")
    )
    # Rates are per year on the market, smoothed with a prior of one recall in four years.
    leave_one_out_rate = "(coalesce(make_bad_years - bad_years, 0) + 1) / (coalesce(make_age - age, 0) + 4)"
    return skew_aware_join(
        vehicle_stats, make_stats, ["make", "outlook"], "left"
    ).selectExpr(
        "*",
        "ln((past_recalls + 1) / (age + 4)) AS own_rate",
        f"ln({leave_one_out_rate}) AS make_rate",
    )


def _evaluate_ranking(risk_scores: DataFrame) -> DataFrame:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", metricName="areaUnderROC", numBins=0
    )
    auc = evaluator.evaluate(
        risk_scores.withColumn("label", col("recalled").cast("double"))
    )
    totals = risk_scores.selectExpr(
        "count(*) AS held_out_vehicles", "count_if(recalled) AS recalled"
    )
    return totals.withColumn("area_under_roc", lit(auc))


def _extract_recall_summaries(files: DataFrame) -> DataFrame:
    """Return one row per recall that has a summary, with its `summary`, `component` and dataset `split`."""
    split = f"""CASE WHEN component IS NULL THEN 'unlabelled'
                     WHEN right(recall_id, 1) IN {TEST_ID_ENDINGS} THEN 'test' ELSE 'train' END"""
    return (
        recalls.select_text_fields(files, "recall_id", "summary", "component")
        .dropna(subset=["recall_id", "summary"])
        .groupBy("recall_id")
        .agg(F.min("summary").alias("summary"), F.min("component").alias("component"))
        .selectExpr("*", f"{split} AS split")
    )
