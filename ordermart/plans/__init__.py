"""Jobs: each reads the tables of a source folder, writes its results to a warehouse and
returns the resulting DataFrame.  Every job is a function of ``(spark, source_dir, ...)``
with keyword parameters defaulting to the usual business values."""
