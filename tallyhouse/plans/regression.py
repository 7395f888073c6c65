"""Feature preparation, training and scoring for the grade, income and review score linear models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import is_finite, round_half_down
from tallyhouse.models import linear, metrics
from tallyhouse.models.features import fit_encoder, fit_scaler
from tallyhouse.models.linear import Design, LinearModel, Standardise
from tallyhouse.models.storage import load_model, save_model
from tallyhouse.models.wide import cross_validate_wide, fit_wide
from tallyhouse.operators.aggregates import product_sums
from tallyhouse.operators.joins import join_group_summary
from tallyhouse.operators.ordering import Order, number_rows, shuffled
from tallyhouse.operators.rows import keep_first, require_columns
from tallyhouse.operators.sampling import (
    TRAIN,
    balanced_folds,
    block_folds,
    expand_folds,
    ordered_split,
)
from tallyhouse.plans.defaults import FOLD_SEED, FOLDS, SPLIT_SEED, output_folder
from tallyhouse.runtime import materialise, run_concurrently, create_small_df
from tallyhouse.sinks.text_files import export_csv, write_predictions
from tallyhouse.sources.delimited import CENSUS_FIELDS, parse_census
from tallyhouse.sources.landed import accepted, read_feed
from tallyhouse.sources.tables import read_table

# Features used to predict a student's final grade, g3.
STUDENT_NUMERIC_COLUMNS = "age studytime failures famrel freetime goout dalc walc health absences g1 g2".split()
STUDENT_CATEGORICAL_COLUMNS = (
    "school sex famsize activities higher internet romantic".split()
)
GRADE_COLUMN = "g3"

# Features used to predict income. The education column is excluded as redundant with education_num.
CENSUS_NUMERIC_COLUMNS = [
    name for name, dtype in CENSUS_FIELDS.items() if dtype != "string"
]
CENSUS_CATEGORICAL_COLUMNS = [
    name
    for name, dtype in CENSUS_FIELDS.items()
    if dtype == "string" and name != "education"
]

# Features used to predict a goal's review score. Several are high-cardinality: nearly one level per person or goal.
REVIEW_CATEGORICAL_COLUMNS = (
    "owner_id reviewer_name goal_name org directorate goal_type".split()
)

# The prior strengths that are cross-validated, and the one used for scoring.
ALPHAS = (2.0, 1.0, 0.8, 0.1, 0.5)
SCORING_ALPHA = 2.0

# Rare category levels need much stronger regularisation than standardised columns.
REVIEW_ALPHAS = (0.5, 2.0, 8.0, 32.0, 128.0)


def _student_order() -> Order:
    return shuffled("student_id", seed=SPLIT_SEED)


def _filter_complete_students(students: DataFrame) -> DataFrame:
    """Return the students usable for training: those with a final grade and no missing numeric features."""
    require_columns(
        students,
        [
            "student_id",
            *STUDENT_NUMERIC_COLUMNS,
            *STUDENT_CATEGORICAL_COLUMNS,
            GRADE_COLUMN,
        ],
        "students",
    )
    return students.dropna(subset=[*STUDENT_NUMERIC_COLUMNS, GRADE_COLUMN])


def _read_complete_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return _filter_complete_students(read_table(spark, data_dir, "students"))


def _fit_grade_design(students: DataFrame) -> Design:
    return Design.fit(
        students, STUDENT_NUMERIC_COLUMNS, STUDENT_CATEGORICAL_COLUMNS, GRADE_COLUMN
    )


def _split_students(students: DataFrame) -> tuple[DataFrame, Design]:
    steps = [
        lambda: ordered_split(students, _student_order()),
        lambda: _fit_grade_design(students),
    ]
    return tuple(run_concurrently(students.sparkSession, steps))


def shuffled_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all students in a seeded random order and assign the first 80% to the training set."""
    student_ids = read_table(spark, data_dir, "students").select("student_id")
    return number_rows(
        ordered_split(student_ids, _student_order()), _student_order()
    ).select("student_id", "row_no", "split")


def block_fold_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the graded students into five contiguous folds and return each fold's training and test rows."""
    graded_students = read_table(spark, data_dir, "students").dropna(
        subset=[GRADE_COLUMN]
    )
    return expand_folds(
        block_folds(graded_students, _student_order(), FOLDS), FOLDS
    ).select("fold", "student_id", "split")


def student_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for all students, using a one-hot encoder fitted on the graded students."""
    students = read_table(spark, data_dir, "students")
    encoder = fit_encoder(
        students.dropna(subset=[GRADE_COLUMN]),
        STUDENT_NUMERIC_COLUMNS,
        STUDENT_CATEGORICAL_COLUMNS,
    )
    return encoder.transform(students).select("student_id", "features", GRADE_COLUMN)


def student_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for both splits from training statistics, and inverse-transform the grade."""
    students = ordered_split(_read_complete_students(spark, data_dir), _student_order())
    columns = [*STUDENT_NUMERIC_COLUMNS, GRADE_COLUMN]
    scaler = fit_scaler(students.filter(F.col("split") == TRAIN), columns)
    scaled_df = students.select(
        "student_id", "split", scaler.z_scores(columns).alias("z")
    )
    return scaled_df.withColumn(
        "g3_restored", scaler.restore(F.element_at("z", -1), -1)
    )


def gram_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's Gram matrix over a constant term, the numeric features and the grade."""
    students = _read_complete_students(spark, data_dir).withColumn("constant", F.lit(1))
    return product_sums(
        students, ["constant", *STUDENT_NUMERIC_COLUMNS, GRADE_COLUMN], by=["school"]
    )


def _fit_unscaled_weights(
    spark: SparkSession, data_dir: str, families: dict
) -> DataFrame:
    students = _read_complete_students(spark, data_dir)
    design = _fit_grade_design(students)
    moments = design.moments(students)
    rows = [
        (name, with_bias, term, weight)
        for name, make_regressor in families.items()
        for with_bias in (True, False)
        for term, weight in LinearModel.solve(
            design, moments, make_regressor(with_bias), Standardise.NOTHING
        ).terms
    ]
    return create_small_df(
        spark, rows, "model string, with_bias boolean, term string, weight double"
    )


def least_squares_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minimum-norm least-squares weights for the rank-deficient one-hot design, with and without a bias."""
    return _fit_unscaled_weights(spark, data_dir, {"ols": linear.ols}).drop("model")


def penalised_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of the ridge and Bayesian grade models, with and without a bias."""
    families = {
        "ridge": lambda with_bias: linear.ridge(1.0, with_bias),
        "bayes": lambda with_bias: linear.bayesian(1.0, with_bias),
    }
    return _fit_unscaled_weights(spark, data_dir, families)


def compare_grade_models(
    students: DataFrame, csv_path: str
) -> tuple[DataFrame, DataFrame]:
    """Fit the four linear grade models and write the test set's actual and predicted grades to CSV.

    Returns the models' test errors and the rows read back from the CSV file.
    """
    comparison = linear.compare_regressors(
        *_split_students(_filter_complete_students(students))
    )
    predictions = comparison.predictions.select(
        "student_id", GRADE_COLUMN, *comparison.models
    )
    return comparison.scores, export_csv(predictions, csv_path)


def grade_regressor_comparison(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the test errors of the four linear grade models, in standardised units."""
    path = output_folder(spark, output, "grade_comparison")
    scores, _ = compare_grade_models(read_table(spark, data_dir, "students"), path)
    return scores


def grade_comparison_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the test set's actual grades and the four models' predictions to CSV, and read them back."""
    path = output_folder(spark, output, "grade_comparison")
    _, exported_df = compare_grade_models(read_table(spark, data_dir, "students"), path)
    return exported_df


def grade_alpha_cross_validation(
    spark: SparkSession, data_dir: str, *, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Run five-fold cross-validation of the Bayesian grade model for each prior strength."""
    students = _read_complete_students(spark, data_dir)
    steps = [
        lambda: block_folds(students, _student_order(), FOLDS),
        lambda: _fit_grade_design(students),
    ]
    return linear.cross_validate_alpha(*run_concurrently(spark, steps), alphas, FOLDS)


def fit_grade_model(students: DataFrame, alpha: float = SCORING_ALPHA) -> LinearModel:
    """Fit the Bayesian grade model on the training split, for use in scoring."""
    graded_students, design = _split_students(_filter_complete_students(students))
    return linear.fit_linear(
        graded_students.filter(F.col("split") == TRAIN), design, linear.bayesian(alpha)
    )


def grade_model_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = SCORING_ALPHA,
    output: str | None = None,
) -> DataFrame:
    """Fit the grade model, save it for the scoring stream, and return the reloaded model's weights."""
    path = output_folder(spark, output, "grade_model")
    save_model(
        spark, fit_grade_model(read_table(spark, data_dir, "students"), alpha), path
    )
    return create_small_df(
        spark, load_model(spark, path).terms, "term string, weight double"
    )


def grade_scoring_export(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = SCORING_ALPHA,
    output: str | None = None,
) -> DataFrame:
    """Predict integer grades for ungraded students and write them to a new tab-separated file."""
    students = read_table(spark, data_dir, "students")
    model = fit_grade_model(students, alpha)
    predictions = students.filter(F.col(GRADE_COLUMN).isNull()).select(
        "student_id", model.prediction().alias("estimate")
    )
    predictions = predictions.withColumn(
        "grade", round_half_down("estimate").cast("int")
    )
    write_predictions(
        predictions.select("student_id", "grade"),
        output_folder(spark, output, "predicted_grades"),
    )
    return predictions


def _load_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all census files, materialised to avoid reparsing on later passes."""
    valid_df = accepted(parse_census(read_feed(spark, data_dir, "census")))
    return materialise(valid_df.drop("education"), "census")


def _split_census(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Design]:
    census_df = _load_census(spark, data_dir)
    steps = [
        lambda: ordered_split(
            census_df, shuffled("file_id", "line_no", seed=SPLIT_SEED)
        ),
        lambda: Design.fit(
            census_df, CENSUS_NUMERIC_COLUMNS, CENSUS_CATEGORICAL_COLUMNS, "income"
        ),
    ]
    return tuple(run_concurrently(spark, steps))


def census_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the raw census files into wide one-hot feature vectors with a binary label."""
    census_df = _load_census(spark, data_dir)
    encoded_df = fit_encoder(
        census_df, CENSUS_NUMERIC_COLUMNS, CENSUS_CATEGORICAL_COLUMNS
    ).transform(census_df)
    return encoded_df.select("file_id", "line_no", "features", "income")


def income_regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four linear models of high income from the raw census files and return their test errors."""
    return linear.compare_regressors(*_split_census(spark, data_dir)).scores


def income_linear_classifier(
    spark: SparkSession, data_dir: str, *, cut: float = 0.75, intercept: bool = False
) -> DataFrame:
    """Classify high income by thresholding a least-squares fit, and add the test accuracy to every row."""
    predictions = linear.classify_by_regression(
        *_split_census(spark, data_dir), linear.ols(intercept), cut
    )
    predictions = materialise(
        predictions.select("file_id", "line_no", "income", "score", "prediction"),
        "income",
    )
    return join_group_summary(
        predictions,
        predictions.agg(metrics.accuracy("income", "prediction").alias("accuracy")),
        by=(),
    )


def _deduplicate_goals(goals: DataFrame) -> DataFrame:
    """Keep the first exported row per goal and set ``is_training`` where the review score is finite."""
    columns = ["goal_id", "row_id", "review_score", *REVIEW_CATEGORICAL_COLUMNS]
    deduplicated_goals = keep_first(
        require_columns(goals, columns, "goals").select(*columns),
        ["goal_id"],
        ["row_id"],
    )
    return deduplicated_goals.withColumn(
        "is_training", is_finite("review_score").eqNullSafe(True)
    )


def estimate_review_scores(
    goals: DataFrame, weights_path: str, alpha: float = SCORING_ALPHA
) -> DataFrame:
    """Fit on the first exported row of each reviewed goal, save the weights, and use them to score all goals."""
    deduplicated_goals = materialise(_deduplicate_goals(goals), "goals")
    model = fit_wide(
        deduplicated_goals.filter("is_training"),
        [],
        REVIEW_CATEGORICAL_COLUMNS,
        "review_score",
        linear.bayesian(alpha),
    )
    return (
        model.save(weights_path)
        .transform(deduplicated_goals)
        .select("goal_id", "is_training", "known_levels", "estimate")
    )


def review_score_wide_model(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = SCORING_ALPHA,
    output: str | None = None,
) -> DataFrame:
    """Estimate every goal's review score using one weight per owner, reviewer, goal name and organisational unit."""
    goals = read_table(spark, data_dir, "goals")
    return estimate_review_scores(
        goals, output_folder(spark, output, "review_score_weights"), alpha
    )


def review_score_alpha_search(
    spark: SparkSession, data_dir: str, *, alphas: Sequence[float] = REVIEW_ALPHAS
) -> DataFrame:
    """Choose the prior strength of the wide review-score model by five-fold cross-validation."""
    reviewed_goals = materialise(
        _deduplicate_goals(read_table(spark, data_dir, "goals")).filter("is_training"),
        "goals",
    )
    goals_with_folds = materialise(
        balanced_folds(reviewed_goals, "goal_id", FOLDS, FOLD_SEED), "folds"
    )
    return cross_validate_wide(
        goals_with_folds, [], REVIEW_CATEGORICAL_COLUMNS, "review_score", alphas, FOLDS
    )
