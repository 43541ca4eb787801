"""DuckDB reference SQL for the scorecards with exact results, used for comparison in tests."""

_SCORES_WITH_PREDICTIONS = """
SELECT *, CASE WHEN isnan(probability) THEN NULL
               WHEN model_name = 'readmission' THEN probability >= 0.4::DOUBLE
               ELSE probability > 0.5 END::INT AS predicted
FROM binary_scores
"""

VALID_SCORES = f"SELECT * FROM ({_SCORES_WITH_PREDICTIONS}) WHERE actual IN (0, 1) AND predicted IS NOT NULL"

PREDICTIONS = (
    f"SELECT score_id, model_name, predicted FROM ({_SCORES_WITH_PREDICTIONS})"
)

BINARY_CONFUSION_MATRICES = f"""
SELECT model_name, model_version, (cell // 2)::INT AS actual, (cell % 2)::INT AS predicted,
       count(*) FILTER (own_cell = cell) AS row_count
FROM (SELECT model_name, model_version, 2 * actual + predicted AS own_cell, unnest(range(4)) AS cell
      FROM ({VALID_SCORES}))
GROUP BY ALL
"""

BINARY_MODEL_METRICS = f"""
SELECT model_name, model_version, count(*) AS row_count,
       coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall,
       avg((predicted = actual)::INT) AS accuracy,
       avg(-ln(least(greatest(IF(actual = 1, probability, 1 - probability), 1e-7), 1 - 1e-7))) AS cross_entropy
FROM ({VALID_SCORES})
GROUP BY ALL
"""

THRESHOLD_TRADEOFFS = f"""
SELECT model_name, model_version, pct::INT AS threshold_pct,
       count(*) FILTER (probability >= pct / 100 AND actual = 1) AS true_positives,
       count(*) FILTER (probability >= pct / 100 AND actual = 0) AS false_positives,
       true_positives / greatest(sum(actual), 1) AS recall_rate,
       true_positives / greatest(true_positives + false_positives, 1) AS precision_rate
FROM (SELECT *, unnest(range(101)) AS pct FROM ({VALID_SCORES}))
GROUP BY model_name, model_version, pct
"""

_DECODED = """
SELECT *, (list_position(truth, list_max(truth)) - 1)::INT AS actual_class,
       (list_position(probabilities, list_max(probabilities)) - 1)::INT AS predicted_class
FROM epoch_scores
WHERE len(truth) = 4 AND len(probabilities) = 4
  AND len([value FOR value IN truth || probabilities IF isfinite(value)]) = 8
"""

DECODED_CLASSES = f"""
SELECT run_id, epoch_no, split_name, sample_no, actual_class, predicted_class, list_max(probabilities) AS confidence
FROM ({_DECODED})
"""

RUN_CONFUSION_MATRICES = f"""
WITH final AS (
    SELECT * FROM ({_DECODED}) WHERE split_name = 'test' QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id)
)
SELECT run_id, (cell // 4)::INT AS actual_class, (cell % 4)::INT AS predicted_class,
       count(*) FILTER (own_cell = cell) AS row_count
FROM (SELECT run_id, 4 * actual_class + predicted_class AS own_cell, unnest(range(16)) AS cell FROM final)
GROUP BY ALL
"""

_EPOCH_METRICS = f"""
SELECT run_id, split_name, epoch_no, count(*) AS row_count,
       list_avg(list_sort(list(-ln(least(greatest(given, 1e-7), 1 - 1e-7))))) AS loss,
       avg((actual_class = predicted_class)::INT) AS accuracy,
       count(*) FILTER (given > 0.5) / greatest(sum(len([p FOR p IN probabilities IF p > 0.5])), 1) AS "precision",
       avg((given > 0.5)::INT) AS recall
FROM (SELECT *, probabilities[actual_class + 1] AS given FROM ({_DECODED}))
GROUP BY ALL
"""

FINAL_METRICS = f"""
SELECT run_id, split_name, epoch_no, row_count, loss, accuracy, "precision" AS micro_precision, recall AS micro_recall
FROM ({_EPOCH_METRICS})
QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id)
"""

LEARNING_CURVES = f"""
SELECT run_id, epoch_no, split_name, unnest(['loss', 'accuracy', 'precision', 'recall']) AS metric,
       unnest([loss, accuracy, "precision", recall]) AS metric_value
FROM ({_EPOCH_METRICS})
WHERE split_name IN ('train', 'val')
"""

BEST_EPOCHS = f"""
SELECT DISTINCT ON (run_id, metric) run_id, metric, epoch_no AS best_epoch_no, metric_value AS best_value
FROM ({LEARNING_CURVES})
WHERE split_name = 'val'
ORDER BY run_id, metric, IF(metric = 'loss', metric_value, -metric_value), epoch_no
"""
