"""Jobs: functions of (spark, data_dir) that read the input tables and return a DataFrame."""
