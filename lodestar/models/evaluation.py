"""Model evaluation as DataFrame jobs: confusion counts, curves, errors, agreement.

Curves group tied scores first, then take distributed running sums over
the distinct scores, so nothing is collected and no task sees all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators.windows import prefix_sums
from lodestar.session import cut_lineage


def classification_report(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, macro and micro precision.

    A class whose precision is undefined (never predicted) counts as 0 in
    the macro mean.
    """
    pred = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    counts = df.agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(~pred & y).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn
    prec1 = F.when(tp + fp > 0, tp / (tp + fp))
    prec0 = F.when(tn + fn > 0, tn / (tn + fn))
    accuracy = F.when(total > 0, (tp + tn) / total)
    return counts.select(
        "tp",
        "fp",
        "tn",
        "fn",
        accuracy.alias("accuracy"),
        prec1.alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        ((F.coalesce(prec1, F.lit(0.0)) + F.coalesce(prec0, F.lit(0.0))) / 2).alias("macro_precision"),
        accuracy.alias("micro_precision"),
    )


def _score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )


def _curve_inputs(df: DataFrame, label: str, score: str):
    """Per-score counts with inclusive running counts (descending score) and the class totals.

    The running counts are written once as a reliable checkpoint (one row per
    distinct score), and the totals, the area and the curve all read that
    instead of re-running the running-sum plan as repeated subqueries.
    """
    counts = _score_counts(df, label, score)
    cum = cut_lineage(prefix_sums(counts, "threshold", ["pos", "neg"], descending=True))
    totals = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    return cum, float(totals["P"] or 0), float(totals["N"] or 0)


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """TPR and FPR per distinct score (predict 1 when score >= it) and trapezoid AUC.

    Tied scores move together. Each point's trapezoid uses its own counts
    and the cumulative counts before it, so the area is one more sum.
    """
    cum, P, N = _curve_inputs(df, label, score)
    tpr = F.col("cum_pos") / F.lit(P)
    fpr = F.col("cum_neg") / F.lit(N)
    prev_tpr = (F.col("cum_pos") - F.col("pos")) / F.lit(P)
    area = (F.col("neg") / F.lit(N)) * (tpr + prev_tpr) / 2
    auc = cum.agg(F.sum(area)).first()[0]
    points = cum.select("threshold", fpr.alias("fpr"), tpr.alias("tpr"))
    origin = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return points.unionByName(origin).withColumn("auc", F.lit(auc).cast("double"))


def precision_recall_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """Precision and recall per distinct score and average precision sum((R_n - R_{n-1}) P_n)."""
    cum, P, _ = _curve_inputs(df, label, score)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    recall = F.col("cum_pos") / F.lit(P)
    ap = cum.agg(F.sum(F.col("pos") / F.lit(P) * precision)).first()[0]
    return cum.select("threshold", precision.alias("precision"), recall.alias("recall")).withColumn(
        "average_precision", F.lit(ap).cast("double")
    )


def auc_of(df: DataFrame, label: str, score: str) -> float:
    """Trapezoid ROC AUC as a number (for model quality checks)."""
    row = roc_curve(df, label, score).select("auc").first()
    return float(row["auc"]) if row and row["auc"] is not None else float("nan")


def regression_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, MAE, MSE, RMSE and R-squared over rows where both values are present."""
    both = df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(prediction) - F.col(label)
    stats = both.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("ss_res"),
        F.var_pop(F.col(label)).alias("var_y"),
    )
    ss_tot = F.col("var_y") * F.col("n")
    return stats.select(
        "n",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(ss_tot > 0, 1 - F.col("ss_res") / ss_tot).alias("r2"),
    )


def r2_score(df: DataFrame, label: str, prediction: str) -> float:
    row = regression_report(df, label, prediction).select("r2").first()
    return float(row["r2"]) if row and row["r2"] is not None else float("nan")
