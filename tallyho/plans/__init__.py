"""End-to-end jobs. Each takes ``(spark, tables, out=None, ...)``: ``tables``
is a folder of ``<name>.parquet`` inputs (or a name -> path mapping, where a
non-Parquet path is read as plain or compressed text), and ``out`` the folder
for the files a job writes (a fresh folder under the session's shared
checkpoint folder when omitted). Each returns a DataFrame."""
