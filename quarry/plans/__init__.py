"""End-to-end jobs. Each domain module has DataFrame-level functions (tables in, result out) and job
functions taking ``(spark, base_dir)`` that read the named tables under ``base_dir`` and run them."""
