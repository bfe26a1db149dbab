"""Batch jobs over a data folder, one function per job.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the stored topics
``reading_lines`` and ``alert_messages`` and the ``fleet_roster`` table as
Parquet.  Jobs return a lazy DataFrame; nothing is collected to the driver.
"""
