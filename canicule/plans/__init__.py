"""Named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame:
heatwave, analysis, text, archive, report and streaming jobs over the tables
stored in ``data_dir``."""
