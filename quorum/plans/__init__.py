"""Jobs over a folder of forum tables: each reads the tables it needs and runs an operator."""
