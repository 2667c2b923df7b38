-- uses: survival_batch_inference
SELECT passenger_id, prediction, survived FROM survival_batch_inference WHERE prediction IS NOT NULL
