-- uses: prediction_confusion
SELECT * FROM prediction_confusion
QUALIFY count(DISTINCT predicted) FILTER (entries > 0) OVER (PARTITION BY model_version) = 2
