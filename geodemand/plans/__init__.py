"""End-to-end jobs. Each takes a SparkSession and a city's data directory, and returns a DataFrame.

Jobs that write output also take `out_dir`, which defaults to scratch space. Where a job can be expressed
in SQL, `sql/<job>.sql` is a simple reference implementation that the tests compare the job against.
"""
