-- Tables that the other statements build on.
WITH baseline AS (
    SELECT * EXCLUDE (seq)
        REPLACE (coalesce(current_depth, 1) AS current_depth, valuable IS TRUE AS valuable)
    FROM baseline_nodes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), observed AS (
    SELECT * EXCLUDE (seq)
        REPLACE (coalesce(current_depth, 1) AS current_depth, valuable IS TRUE AS valuable)
    FROM observed_nodes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
), edges AS (
    SELECT from_id AS src, to_id AS dst FROM observed_actions
), graph_ids AS (
    SELECT id FROM observed_nodes UNION SELECT src FROM edges UNION SELECT dst FROM edges
), all_vertices AS (
    SELECT 'baseline' AS snapshot, * FROM baseline UNION ALL SELECT 'observed', * FROM observed
), all_edges AS (
    SELECT 'baseline' AS snapshot, from_id AS src, to_id AS dst FROM baseline_actions
    UNION ALL SELECT 'observed', src, dst FROM edges
), graphs AS (
    SELECT i.snapshot, i.id, v.id IS NULL AS implicit, v.* EXCLUDE (snapshot, id),
        (SELECT count(*) FROM all_edges WHERE snapshot = i.snapshot AND src = i.id) AS out_degree,
        (SELECT count(*) FROM all_edges WHERE snapshot = i.snapshot AND dst = i.id) AS in_degree
    FROM (SELECT snapshot, id FROM all_vertices
          UNION SELECT snapshot, src FROM all_edges
          UNION SELECT snapshot, dst FROM all_edges) i
    LEFT JOIN all_vertices v ON v.snapshot = i.snapshot AND v.id = i.id
), targets AS MATERIALIZED (
    SELECT src, list(dst ORDER BY dst) AS ids FROM edges GROUP BY src
), matches AS (
    SELECT o.id, b.id AS match_id, 1e0 - abs(b.stored_value - o.stored_value) AS score,
        o.valuable, b.valuable AS match_valuable, b.stored_value AS match_value
    FROM observed o
    JOIN baseline b ON b.stored_value BETWEEN o.stored_value - 0.002 AND o.stored_value + 0.002
    WHERE isfinite(score) AND score > 0.999e0
), candidates AS MATERIALIZED (
    SELECT id, valuable, list(match_id ORDER BY match_value, match_id) AS ids,
        list(match_valuable ORDER BY match_value, match_id) AS flags
    FROM matches GROUP BY id, valuable
), listed AS (
    SELECT * FROM baseline
    INTERSECT
    SELECT * REPLACE (coalesce(current_depth, 1) AS current_depth, valuable IS TRUE AS valuable)
    FROM watch_nodes
), logged AS (
    SELECT DISTINCT *,
        CASE WHEN match_id IS NULL THEN 'no_match'
             WHEN id NOT IN (SELECT id FROM observed WHERE valuable) THEN 'not_valuable'
             WHEN match_id IN (SELECT id FROM baseline WHERE valuable) THEN 'success'
             ELSE 'failure' END AS outcome
    FROM visit_log
), run_counts AS (
    SELECT run_id, count(*) FILTER (outcome = 'success') AS successes,
        count(*) FILTER (outcome = 'failure') AS failures
    FROM (FROM logged
          QUALIFY row_number() OVER (PARTITION BY run_id, step, id ORDER BY event_id) = 1)
    GROUP BY run_id
), winning_changes AS (
    FROM node_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
), changed_vertices AS (
    SELECT *, NULL::BIGINT AS change_id FROM observed ANTI JOIN winning_changes USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (op, changed_at, arrived_at)
        REPLACE (coalesce(current_depth, 1) AS current_depth, valuable IS TRUE AS valuable)
    FROM winning_changes WHERE op = 'upsert'
)
