"""End-to-end jobs: validation, writing reports safely, upserts and the workbook job."""
