"""Reading and writing payroll data: Parquet tables, CSV folders and Excel workbooks."""
