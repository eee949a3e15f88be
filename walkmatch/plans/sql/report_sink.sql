SELECT run_id,
    format(e'Successful attacks: {}\nUnsuccessful attacks: {}\n', successes, failures) AS report
FROM run_counts
