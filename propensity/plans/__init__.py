"""End-to-end jobs over a data folder.

Each job takes ``(spark, data_dir)`` -- ``data_dir`` holds the Parquet tables
``coupon_receipts``, ``coupon_offers`` and the stored feature tables -- and
returns a DataFrame.  Jobs that store tables write them under the session's
shared folder unless an output folder is given.
"""
