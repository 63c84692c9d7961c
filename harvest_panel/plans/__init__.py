"""Jobs over an input folder: each takes (spark, base_dir) and returns a DataFrame.

They read the raw tables by name from ``base_dir``, chain the operators into
one lazy plan and, where the job stores a table, write it under the shared
folder named by ``spark.checkpoint.dir``.
"""
