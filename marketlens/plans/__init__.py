"""Jobs: each query as a function of ``(spark, base_dir)``.

``models`` wires the thirteen warehouse models over one set of raw inputs;
``<area>/jobs.py`` holds the jobs of one area (warehouse, reports, dashboard,
profiling, quality, streaming), with a ``<query>.sql`` reference statement
beside each job that has one; ``sections`` packs several small reports into one
result for runs and pages; ``concurrency`` submits independent writes side by
side.
"""
