"""Model evaluation metrics. Classification labels must be 0 or 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, as_column
from millrace.operators.ordered import PrefixScan, prefix_scan
from millrace.operators.reshape import stack

# Exclusive lower bound on ROC AUC for each grade, best grade first.
AUC_GRADE_THRESHOLDS = {"good": 0.9, "fair": 0.8, "not great": 0.7}
LOWEST_GRADE = "poor"

# Probabilities are clipped to this minimum so that one confidently wrong prediction cannot make log loss infinite.
MIN_PROBABILITY = 1e-15


def rmse(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg((as_column(label) - as_column(prediction)) ** 2))


def grade(auc: ColumnOrName) -> Column:
    """Map a ROC AUC value to a descriptive grade."""
    cases = [
        F.when(as_column(auc) > threshold, name)
        for name, threshold in AUC_GRADE_THRESHOLDS.items()
    ]
    return F.coalesce(*cases, F.lit(LOWEST_GRADE))


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return one row with `examples`, `rmse`, `mae` (mean absolute error) and `malr` (mean absolute log ratio)."""
    return df.agg(
        F.count("*").alias("examples"),
        rmse(label, prediction).alias("rmse"),
        F.avg(F.abs(F.col(label) - F.col(prediction))).alias("mae"),
        F.avg(F.abs(F.log1p(prediction) - F.log1p(label))).alias("malr"),
    )


def r_squared(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return an aggregate expression for the coefficient of determination; null if the label has zero variance."""
    return 1 - F.try_divide(
        F.avg((as_column(label) - as_column(prediction)) ** 2), F.var_pop(label)
    )


def classification_report(
    df: DataFrame,
    label: str,
    probability: str,
    threshold: float,
    classes: Sequence[str],
    **overall_metrics: Column,
) -> DataFrame:
    """Return one row of metrics for each of the two `classes`, which name labels 0 and 1.

    Label 1 is predicted at or above `threshold`. Each row has the class's confusion matrix counts, and precision,
    recall and F1 with that class as positive (0 on division by zero). Accuracy, log loss and `overall_metrics` are
    aggregated over all rows in the same pass.
    """
    actual = F.col(label)
    predicted = (F.col(probability) >= threshold).cast("int")
    likelihood = F.when(actual == 1, F.col(probability)).otherwise(
        1 - F.col(probability)
    )

    def build_class_row(pos_label: int) -> Column:
        tp = F.count_if((actual == pos_label) & (predicted == pos_label))
        support = F.count_if(actual == pos_label)
        num_predicted = F.count_if(predicted == pos_label)
        ratios = {
            "precision": (tp, num_predicted),
            "recall": (tp, support),
            "f1": (2 * tp, support + num_predicted),
        }
        return F.struct(
            F.lit(classes[pos_label]).alias("class_label"),
            *[
                F.count_if((actual == pos_label) & (predicted == i)).alias(
                    f"predicted_{classes[i]}"
                )
                for i in (1, 0)
            ],
            *[
                F.zeroifnull(F.try_divide(*operands)).alias(f"{name}_score")
                for name, operands in ratios.items()
            ],
        )

    overall_metrics = {
        "accuracy": F.avg((actual == predicted).cast("int")),
        "log_loss": F.avg(-F.ln(F.greatest(likelihood, F.lit(MIN_PROBABILITY)))),
        **overall_metrics,
    }
    class_rows = F.array(build_class_row(0), build_class_row(1)).alias("_rows")
    report = df.agg(
        class_rows, *[metric.alias(name) for name, metric in overall_metrics.items()]
    )
    return report.select(F.inline("_rows"), *overall_metrics)


def decision_metrics(
    label: str, probability: str, threshold: float, decisions: Sequence[str]
) -> list[Column]:
    """Return aggregate expressions for the count and precision of each of two decisions, plus `rmse`.

    The first of `decisions` applies below `threshold` and corresponds to label 0; the second corresponds to label 1.
    """
    metrics = []
    for expected_label, name in enumerate(decisions):
        predicted = (F.col(probability) >= threshold) == bool(expected_label)
        precision = F.try_divide(
            F.count_if(predicted & (F.col(label) == expected_label)),
            F.count_if(predicted),
        )
        metrics += [
            F.count_if(predicted).alias(f"total_{name}"),
            F.zeroifnull(precision).alias(f"correct_{name}"),
        ]
    return [*metrics, rmse(label, probability).alias("rmse")]


def group_by_slices(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    """Group by `slice_column` and `slice_value`, with an "overall" slice and one per value of each of `columns`."""
    slices = [{"slice_column": F.lit("overall"), "slice_value": F.lit("all")}]
    slices += [
        {"slice_column": F.lit(name), "slice_value": F.col(name).cast("string")}
        for name in columns
    ]
    return stack(df, df.columns, slices).groupBy("slice_column", "slice_value")


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Return one row with the exact area under the ROC curve (`auc`) and its `grade`. Tied pairs count as half."""
    counts = df.groupBy(score).agg(
        F.sum(label).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )
    cumulative = prefix_scan(counts, [], [score], beaten=PrefixScan("sum", "negatives"))
    u_statistic = "sum(positives * (coalesce(beaten, 0) + negatives / 2))"
    auc_df = cumulative.selectExpr(
        f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
    )
    return auc_df.withColumn("grade", grade("auc"))


def calibration_curve(
    df: DataFrame, label: str, probability: str, mistake_means: Sequence[str] = ()
) -> DataFrame:
    """Return `positives`, `negatives`, `tpr` and `fpr` per `score_percent` bin, with the overall `auc` and `grade`.

    For each column in `mistake_means`, `mistake_<column>` is its mean over the bin's misclassified examples, treating
    scores above 50 percent as positive.
    """
    binned = df.withColumn(
        "score_percent", F.floor(100 * F.col(probability) + 0.5).cast("int")
    )
    is_misclassified = F.expr(f"(score_percent > 50) != ({label} = 1)")
    bins = binned.groupBy("score_percent").agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
        *[
            F.avg(F.when(is_misclassified, F.col(name))).alias(f"mistake_{name}")
            for name in mistake_means
        ],
    )
    # There are at most 101 bins, so an unpartitioned window is safe.
    running_window = Window.orderBy(F.desc("score_percent"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def divide_by_total(numerator: Column, count_col: str) -> Column:
        return F.try_divide(numerator, F.sum(count_col).over(full_window))

    midpoint_tpr = divide_by_total(
        F.sum("positives").over(running_window) - F.col("positives") / 2, "positives"
    )
    points = bins.withColumns(
        {
            "tpr": divide_by_total(
                F.sum("positives").over(running_window), "positives"
            ),
            "fpr": divide_by_total(
                F.sum("negatives").over(running_window), "negatives"
            ),
            "trapezoid": midpoint_tpr
            * divide_by_total(F.col("negatives"), "negatives"),
        }
    )
    curve = points.withColumn("auc", F.sum("trapezoid").over(full_window)).drop(
        "trapezoid"
    )
    return curve.withColumn("grade", grade("auc"))
