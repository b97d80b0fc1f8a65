"""Jobs, one function per job taking (spark, tables_dir), with reference SQL beside them."""
