"""Logistic regression of a yes/no outcome, with standard errors."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, UnsupportedOperationException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Estimates that exist settle in about ten steps; those that grow without end add about one to the log odds per step.
MOST_STEPS = 25


def _estimates(points: DataFrame, terms: list[str]) -> list[tuple[float, float]] | None:
    """Coefficient and standard error of each term, intercept last; None where no finite, unique maximum exists."""
    vectors = VectorAssembler(inputCols=terms, outputCol="features").transform(points)
    model = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="outcome", weightCol="rows",
                                        maxIter=MOST_STEPS, tol=1e-9)
    try:
        fitted = model.fit(vectors)
        errors = fitted.summary.coefficientStandardErrors
    except (Py4JJavaError, PySparkException) as error:
        # Terms that depend on each other leave no standard errors, or no solution at all.
        if isinstance(error, UnsupportedOperationException) or "SingularMatrixException" in str(error):
            return None
        raise
    if fitted.summary.numIterations >= MOST_STEPS:
        return None
    return list(zip([*fitted.coefficients.toArray().tolist(), fitted.intercept], errors))


def outcome_odds(df: DataFrame, outcome: str, terms: dict[str, Column]) -> DataFrame:
    """How each term moves the log odds of ``outcome`` with the others held equal.

    Maximum likelihood without penalty.  Equal rows are folded into one
    weighted point first, so each step of the fit reads distinct points only.
    Rows with a null or NaN term or a null outcome are left out.  Returns one
    row per term and one for the intercept; estimates are null where the
    outcome can be told apart perfectly, or terms depend on each other.
    """
    names = list(terms)
    values = df.select(F.col(outcome).cast("double").alias("outcome"), *[c.cast("double").alias(t) for t, c in terms.items()])
    complete = values.dropna().where(~F.greatest("outcome", *names).eqNullSafe(F.lit(float("nan"))))
    points = complete.groupBy("outcome", *names).agg(F.count(F.lit(1)).cast("double").alias("rows")).persist()
    try:
        spread = points.agg(F.sum("rows"), *[F.min(c) != F.max(c) for c in ["outcome", *names]]).first()
        found = _estimates(points, names) if all(spread[1:]) else None
    finally:
        points.unpersist()
    n = int(spread[0] or 0)
    estimates = found or [(None, None)] * (len(names) + 1)
    rows = [(term, n, c, e) for term, (c, e) in zip([*names, "intercept"], estimates)]
    return (df.sparkSession.createDataFrame(rows, "term string, n bigint, coefficient double, std_error double")
            .select("term", "n", "coefficient", F.exp("coefficient").alias("odds_ratio"), "std_error"))
