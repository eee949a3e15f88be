SELECT * FROM graphs
