"""Exact evaluation metrics for regression and binary classification."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from starwright.functions.columns import alias_columns
from starwright.operators.ordering import running_total

# Clip probabilities so that log loss stays finite when the true class is assigned probability zero.
MIN_PROBABILITY = 1e-15


def regression_metrics(actual: str, predicted: str) -> list[Column]:
    """Return the ``mae``, ``mse``, ``rmse`` and ``r2`` aggregates. ``r2`` is null if ``actual`` has zero variance."""
    error = f"(double({predicted}) - double({actual}))"
    mse = f"avg({error} * {error})"
    r2 = f"1 - try_divide({mse}, var_pop(double({actual})))"
    return alias_columns(
        {"mae": f"avg(abs({error}))", "mse": mse, "rmse": f"sqrt({mse})", "r2": r2}
    )


def log_loss_sql(is_positive: str, probability: str) -> str:
    """Return SQL for per-row log loss: the negative log of the probability assigned to the true class."""
    return _negative_log_sql(f"IF({is_positive}, {probability}, 1 - {probability})")


def _negative_log_sql(probability: str) -> str:
    return f"-ln(greatest({probability}, {MIN_PROBABILITY}))"


def probability_metrics(df: DataFrame, is_positive: str, probability: str) -> DataFrame:
    """Return a single row with the ``scored`` row count, exact ``roc_auc`` and ``log_loss``.

    AUC is the fraction of correctly ranked (positive, negative) pairs, with ties counting half. To avoid a cross join,
    the positive count at each distinct probability is multiplied by the running total of negatives ranked below it.
    """
    class_counts = {
        "positives": f"count_if({is_positive})",
        "negatives": f"count_if(NOT ({is_positive}))",
    }
    histogram = df.groupBy(expr(probability).alias("p")).agg(
        *alias_columns(class_counts)
    )
    concordant_pairs = "sum(positives * (running_total - negatives / 2))"
    total_loss = f"sum(positives * {_negative_log_sql('p')} + negatives * {_negative_log_sql('1 - p')})"
    return running_total(histogram, ["p"], "negatives").selectExpr(
        "nvl(sum(positives + negatives), 0) AS scored",
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc",
        f"{total_loss} / sum(positives + negatives) AS log_loss",
    )


def confusion_metrics(
    df: DataFrame, is_positive: str, predictions: Mapping[str, str]
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 for each model in one pass.

    ``predictions`` maps each model name to a SQL predicate that is true for a positive prediction.
    """
    counts = [
        struct(
            lit(model).alias("model"),
            expr("count(*) AS scored"),
            expr(f"count_if(({is_positive}) AND ({predicted})) AS tp"),
            expr(f"count_if(NOT ({is_positive}) AND NOT ({predicted})) AS tn"),
            expr(f"count_if(NOT ({is_positive}) AND ({predicted})) AS fp"),
            expr(f"count_if(({is_positive}) AND NOT ({predicted})) AS fn"),
        )
        for model, predicted in predictions.items()
    ]
    per_model = df.agg(array(*counts).alias("models")).select(inline("models"))
    return per_model.selectExpr(
        "*",
        "try_divide(tp + tn, scored) AS accuracy",
        "try_divide(tp, tp + fp) AS precision_score",
        "try_divide(tp, tp + fn) AS recall_score",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def confusion_matrix(metrics: DataFrame) -> DataFrame:
    """Reshape ``confusion_metrics`` output into matrices: a row per actual class, a column per predicted class."""
    return metrics.selectExpr(
        "model",
        "stack(2, 0, tn, fp, 1, fn, tp) AS (actual_class, predicted_0, predicted_1)",
    )
