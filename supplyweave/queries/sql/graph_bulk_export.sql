SELECT * FROM graph_load
