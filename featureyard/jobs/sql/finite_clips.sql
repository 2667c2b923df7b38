-- The speech clips with their samples as doubles, and 0 for each sample that is null or not finite.
SELECT clip_id, split_name, sentence, audio.sampling_rate,
    list_transform(audio.samples, lambda x: CASE WHEN isfinite(x) THEN CAST(x AS DOUBLE) ELSE 0 END) AS samples
FROM speech_clips
