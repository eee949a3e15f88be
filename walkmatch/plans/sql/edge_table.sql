SELECT * FROM all_edges
