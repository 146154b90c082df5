"""Sources and sinks: Parquet inputs, uploaded CSV files, weather JSON, JDBC."""
