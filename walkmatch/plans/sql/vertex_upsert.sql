SELECT * FROM changed_vertices
