-- uses: finite_clips
SELECT clip_id, segment_no, start_sample, len(piece) AS n_samples, piece[1] AS first_sample, piece[-1] AS last_sample,
    list_sum(list_transform(piece, lambda x: x * x)) AS energy
FROM (
    SELECT clip_id, unnest([0, 1]) AS segment_no, unnest([0, size]) AS start_sample,
        unnest([samples[1:size], samples[size + 1:2 * size]]) AS piece
    FROM (SELECT *, 5 * CAST(sampling_rate AS BIGINT) AS size FROM finite_clips WHERE sampling_rate > 0)
)
WHERE len(piece) > 0
