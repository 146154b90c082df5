"""Runnable jobs: each takes a Spark session and the folder of input tables
(``position_messages``, ``message_uploads``, ``weather_files`` as Parquet)
and returns the job's result as a DataFrame."""
