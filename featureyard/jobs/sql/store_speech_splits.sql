-- uses: finite_clips
SELECT clip_id, CASE WHEN split_name = 'test' THEN 'test' ELSE 'train' END AS split_name, sentence, sampling_rate,
    len(samples) AS n_samples,
    CASE WHEN len(samples) = 0 THEN 0 ELSE list_sum(list_transform(samples, lambda x: x * x)) END AS energy
FROM finite_clips WHERE split_name IN ('train', 'validation', 'test')
