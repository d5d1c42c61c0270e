"""Jobs over a folder of input tables, each a function of (spark, tables_dir)."""
