"""DuckDB reference SQL for the feature profiles and evaluation metrics at their default settings."""

_FEATURES = "(SELECT 'x' || number AS feature FROM range(1, 31) numbers(number))"
_FEATURE_VALUES = " UNION ALL ".join(
    f"SELECT 'x{number}' AS feature, x{number} AS x, label FROM binary_samples"
    for number in range(1, 31)
)

FEATURE_MOMENTS = f"""
    SELECT feature, count(finite) AS value_count, count(seen) - count(finite) AS missing_count,
           avg(finite) AS mean, stddev_samp(finite) AS sample_std
    FROM {_FEATURES}
    LEFT JOIN (SELECT feature, 1 AS seen, if(isfinite(x), x, NULL) AS finite FROM ({_FEATURE_VALUES})) USING (feature)
    GROUP BY feature
"""

RANDOM_HOLDOUT = """
    SELECT sample_id, if(row_number() OVER (ORDER BY md5('2021:' || sample_id) DESC)
                         <= (count(*) OVER () + 4) // 5, 'test', 'train') AS split
    FROM binary_samples
"""

STRATIFIED_FOLDS = """
    SELECT sample_id, label,
           ((row_number() OVER (PARTITION BY label ORDER BY md5('1:' || sample_id)) - 1) % 5)::INT AS fold
    FROM binary_samples WHERE label IS NOT NULL
"""

BASELINE_ERRORS = """
    SELECT school, predictor, count(*) AS row_count, sqrt(avg((guess - g3) ** 2)) AS rmse,
           avg((guess = g3)::INT) AS accuracy
    FROM (SELECT school, g3, unnest(['g1', 'g2']) AS predictor, unnest([g1, g2]) AS guess FROM students)
    WHERE g3 IS NOT NULL AND guess IS NOT NULL GROUP BY ALL
"""

_GRADE_PAIRS = """
    pairs AS (SELECT g2, g3 FROM students WHERE g2 IS NOT NULL AND g3 IS NOT NULL),
    classes AS (SELECT g2 AS class FROM pairs UNION SELECT g3 FROM pairs)
"""

CONFUSION_MATRIX = f"""
    WITH {_GRADE_PAIRS}
    SELECT t.class AS true_class, p.class AS predicted_class,
           (SELECT count(*) FROM pairs WHERE g3 = t.class AND g2 = p.class) AS row_count
    FROM classes t, classes p
"""

CLASS_REPORT = f"""
    WITH {_GRADE_PAIRS},
    rates AS (
        SELECT class, (SELECT count(*) FROM pairs WHERE g3 = class) AS support,
               (SELECT coalesce(avg((g2 = g3)::INT), 0) FROM pairs WHERE g2 = class) AS p,
               (SELECT coalesce(avg((g2 = g3)::INT), 0) FROM pairs WHERE g3 = class) AS r
        FROM classes),
    measures AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f FROM rates)
    SELECT class::VARCHAR AS entry, p AS "precision", r AS recall, f AS f1, support FROM measures
    UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM measures HAVING count(*) > 0
    UNION ALL SELECT 'weighted', wavg(p, support), wavg(r, support), wavg(f, support), sum(support)::BIGINT
              FROM measures HAVING count(*) > 0
    UNION ALL SELECT 'accuracy', avg((g2 = g3)::INT), avg((g2 = g3)::INT), avg((g2 = g3)::INT), count(*)
              FROM pairs HAVING count(*) > 0
"""

_USABLE_SCORES = f"FROM ({_FEATURE_VALUES}) WHERE label IN (0, 1) AND isfinite(x)"

# ROC AUC uses the rank-sum formula; average precision is the mean precision over positive-class rows.
_AREAS = f"""
    SELECT feature, count(*) AS row_count, sum(label) AS ones, sum(1 - label) AS zeros,
           (sum(label * mid_rank) - ones * (ones + 1) / 2) / nullif(ones * zeros, 0) AS auc,
           avg(share_of_ones) FILTER (label = 1) AS average_precision
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                 avg(label) OVER (PARTITION BY feature ORDER BY x DESC) AS share_of_ones
          {_USABLE_SCORES} WINDOW rising AS (PARTITION BY feature ORDER BY x))
    GROUP BY feature
"""

_X1_POINTS = f"""
    FROM (SELECT DISTINCT feature, x + 0 AS threshold, sum(label) OVER (ORDER BY x DESC)::BIGINT AS tp,
                          sum(1 - label) OVER (ORDER BY x DESC)::BIGINT AS fp
          {_USABLE_SCORES} AND feature = 'x1')
    JOIN ({_AREAS}) USING (feature)
"""

ROC_CURVE = f"""
    SELECT threshold, tp, fp, tp / nullif(ones, 0) AS tpr, fp / nullif(zeros, 0) AS fpr, auc {_X1_POINTS}
"""

PRECISION_RECALL_CURVE = f"""
    SELECT threshold, tp + fp AS flagged_rows, tp / (tp + fp) AS "precision", tp / nullif(ones, 0) AS recall,
           average_precision {_X1_POINTS}
"""

SCORER_AREAS = f"""
    SELECT feature AS scorer, coalesce(row_count, 0) AS row_count, auc AS roc_auc,
           if(zeros > 0, average_precision, NULL) AS average_precision
    FROM {_FEATURES} LEFT JOIN ({_AREAS}) USING (feature)
"""

SCORER_LOSSES = f"""
    SELECT feature AS scorer, count(p) AS row_count,
           avg(-ln(least(greatest(if(label = 1, p, 1 - p), 1e-7), 1 - 1e-7))) FILTER (p IS NOT NULL) AS log_loss,
           avg((label = (p > 0.75)::INT)::INT) AS accuracy
    FROM {_FEATURES} LEFT JOIN (SELECT *, 1 / (1 + exp(least(-x, 700))) AS p {_USABLE_SCORES}) USING (feature)
    GROUP BY feature
"""
