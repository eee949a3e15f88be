SELECT coalesce(sum(successes), 0)::BIGINT AS successes,
    coalesce(sum(failures), 0)::BIGINT AS failures
FROM run_counts
