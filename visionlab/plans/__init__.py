"""End-to-end jobs over an experiment folder of Parquet tables.

Every job takes ``(spark, folder)``: the folder holds the tables named in the
README, and the job returns a lazy DataFrame over them.
"""
