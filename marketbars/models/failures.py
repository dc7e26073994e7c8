"""Risk model for hard failures of fetch jobs, meaning failures for any reason other than an empty range."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    row_number,
    when,
)

from marketbars.models.storage import save_model
from marketbars.operators.ordered import preceding_frame
from marketbars.operators.outcomes import NO_DATA
from marketbars.operators.reports import deduplicate_results
from marketbars.schemas import JOB, SERIES
from marketbars.session import cached
from marketbars.sinks.tables import publish


def backtest(job_log: DataFrame, cutoff: datetime, output_dir: str) -> DataFrame:
    """Train on the results that finished before `cutoff`, and predict a `risk` for each later result.

    Writes the `model`, the `risks` and their area under the ROC curve (`quality`) to `output_dir`. Without
    training data, the risk falls back to the series' smoothed failure rate.
    """
    is_hard_failure = ~col("ok") & ~col("reason").eqNullSafe(NO_DATA)
    labelled = job_log.withColumns(
        {"hard_failure": is_hard_failure, "past": col("finished_at") < cutoff}
    )
    with cached(
        deduplicate_results(
            labelled, *JOB, "from_day", "to_day", "hard_failure", "past"
        )
    ) as results:
        past_results, scored = results.filter("past"), _with_features(results).filter(
            "NOT past"
        )
        if past_results.isEmpty():
            risk = col("rate")
        else:
            training = _with_features(past_results).withColumn(
                "label", col("hard_failure").cast("double")
            )
            with cached(training.select("features", "label")) as examples:
                model_path = save_model(
                    LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples),
                    output_dir,
                )
            scored = LogisticRegressionModel.load(model_path).transform(scored)
            risk = 1 - vector_to_array("probability")[0]
        risks = publish(
            scored.select("result_id", "hard_failure", risk.alias("risk")),
            f"{output_dir}/risks",
        )
    publish(_compute_auc(risks), f"{output_dir}/quality", file_format="json")
    return risks


def _compute_auc(risks: DataFrame) -> DataFrame:
    """Return one row with the result count and the ROC `auc`, which is null unless both classes are present."""
    labelled = risks.withColumn("label", col("hard_failure").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled
    )
    has_both_classes = F.min("hard_failure") != F.max("hard_failure")
    return risks.agg(
        count("*").alias("results"), when(has_both_classes, auc).alias("auc")
    )


def _with_features(results: DataFrame) -> DataFrame:
    """Add features from each result's date range and its series' earlier runs (about one run per day)."""
    run_window = Window.partitionBy(*SERIES).orderBy("run_id")
    prior_failures = coalesce(
        F.sum("share").over(preceding_frame(run_window)), lit(0.0)
    )
    rate = (prior_failures + 0.5) / (row_number().over(run_window) + 3)

    def trailing_rate(num_runs: int) -> Column:
        return coalesce(avg("share").over(run_window.rowsBetween(-num_runs, -1)), rate)

    history = (
        results.groupBy(*JOB)
        .agg(avg(col("hard_failure").cast("double")).alias("share"))
        .select(
            *JOB,
            rate.alias("rate"),
            array(rate, log(rate), *map(trailing_rate, (1, 3, 7))).alias("history"),
        )
    )
    range_length = log1p(greatest(datediff("to_day", "from_day"), lit(0)))
    return results.join(history, JOB).withColumn(
        "features", array_to_vector(array_append("history", range_length))
    )
